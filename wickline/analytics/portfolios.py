"""Market-wide portfolio optimization and risk, without materializing a coin-by-coin matrix."""

import math
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import evaluate_once
from wickline.functions.numeric import growth_factor
from wickline.functions.vectors import dot
from wickline.models.returns import drop_null_returns, with_returns
from wickline.models.staging import closes_between, current_candles
from wickline.operators.matrices import as_matrix, gram_matrix
from wickline.session import checkpoint_to_parquet

# Finite substitute for log(0) on a total loss, low enough that no sequence of gains can offset it.
_TOTAL_LOSS_LOG_GROWTH = -1e9
_MAX_CELLS_PER_CHUNK = 2**18
_SCENARIOS_PER_BATCH = 10_000


def compute_min_variance_weights(
    vectors: DataFrame, shrinkage: float = 0.1
) -> DataFrame:
    """Compute long-only minimum-variance weights from unit ``vector``s and their ``deviation``s.

    Covariances between coins are shrunk by ``shrinkage``, giving a diagonal-plus-low-rank matrix.
    Each weight can then be derived from the portfolio's daily returns. That low-dimensional vector
    is solved for by Newton's method, with one pass over the coins per iteration.
    """
    vectors = checkpoint_to_parquet(vectors)
    num_days = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    stddev = F.col("deviation")
    scale = math.sqrt((1 - shrinkage) / shrinkage)
    loadings = F.transform("vector", lambda x: x * scale)

    def risk_exposure(returns: np.ndarray) -> Column:
        return F.greatest(1 / stddev - scale * dot("vector", returns), F.lit(0.0))

    def compute_cost_and_step(returns: np.ndarray) -> tuple[float, np.ndarray]:
        active_coins = vectors.where(risk_exposure(returns) > 0)
        gram = gram_matrix(
            active_coins, F.array_append(loadings, 1 / stddev), num_days + 1
        )
        augmented = np.append(-returns, 1)
        target = np.linalg.solve(np.eye(num_days) + gram[:-1, :-1], gram[:-1, -1])
        return returns @ returns + augmented @ gram @ augmented, target - returns

    returns = np.zeros(num_days)
    cost, step = compute_cost_and_step(returns)
    while np.linalg.norm(step) > 1e-10 * np.linalg.norm(returns):
        next_cost, next_step = compute_cost_and_step(returns + step)
        if next_cost <= cost * (1 + 1e-12):
            returns, cost, step = returns + step, next_cost, next_step
        else:
            step = step / 2

    # Recompute the reported metrics from the final weights.
    exposures = vectors.withColumn("risk", risk_exposure(returns))
    gram = gram_matrix(
        exposures, F.concat(loadings, F.array(1 / stddev, "risk")), num_days + 2
    )
    returns, total_weight = gram[-1, :num_days], float(gram[-1, num_days]) or 1.0
    variance = float(returns @ returns + gram[-1, -1])
    covariance = stddev * (scale * dot("vector", returns) + F.col("risk"))
    return exposures.select(
        F.col("id").alias("coin_id"),
        stddev.alias("volatility_pct"),
        (F.col("risk") / stddev / total_weight).alias("weight"),
        F.try_divide(covariance * total_weight, F.lit(variance)).alias(
            "portfolio_beta"
        ),
        F.lit(math.sqrt(shrinkage * variance) / total_weight).alias(
            "portfolio_volatility_pct"
        ),
    )


def get_market_holdings(
    prices: DataFrame, as_of: date, lookback_days: int = 90
) -> DataFrame:
    """Return coins with a positive market cap on ``as_of`` and their trailing daily ``log_growth``."""
    start_date = as_of - timedelta(lookback_days - 1)
    returns = drop_null_returns(with_returns(closes_between(prices, start_date, as_of)))
    log_growth = F.coalesce(
        F.log(growth_factor("daily_return_pct")), F.lit(_TOTAL_LOSS_LOG_GROWTH)
    )
    entries = F.collect_list(
        F.struct(F.datediff("date", F.lit(start_date)), log_growth)
    )
    holdings = current_candles(prices.where(F.col("date") == as_of)).where(
        "market_cap_usd > 0"
    )
    joined = holdings.join(
        returns.groupBy("coin_id").agg(entries.alias("entries")), "coin_id", "left"
    )
    daily_log_growth = F.transform(
        F.sequence(F.lit(0), F.lit(lookback_days - 1)),
        lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0.0)),
    )
    with_growth_map = joined.withColumn(
        "by_day", evaluate_once(F.map_from_entries("entries"))
    )
    return with_growth_map.select(
        "coin_id", "market_cap_usd", daily_log_growth.alias("log_growth")
    )


def simulate_portfolio_risk(
    holdings: DataFrame,
    horizons: Sequence[int] = (7, 30),
    tails_pct: Sequence[int] = (1, 5),
    num_scenario_batches: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Simulate the value at risk and expected shortfall of the market-cap-weighted holdings.

    Each scenario bootstraps the same historical dates for all coins, preserving their correlation.
    Every task generates the same ``num_scenario_batches`` batches of 10,000 scenarios from the seed
    and computes its own coins' contribution to each scenario's return.
    """
    spark = holdings.sparkSession
    holdings = checkpoint_to_parquet(holdings)
    num_holdings, total_market_cap = holdings.agg(
        F.count("*"), F.sum("market_cap_usd")
    ).first()

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains = np.zeros((len(horizons), num_scenario_batches, _SCENARIOS_PER_BATCH))
        for batch in batches:
            log_growth = as_matrix(batch["log_growth"]).T
            market_caps = batch["market_cap_usd"].to_numpy()
            probs = np.full(len(log_growth), 1 / len(log_growth))
            chunk_size = _MAX_CELLS_PER_CHUNK // len(batch) + 1
            for horizon_idx, scenario_batch in np.ndindex(gains.shape[:2]):
                rng = np.random.default_rng(
                    [seed, horizons[horizon_idx], scenario_batch]
                )
                day_counts = rng.multinomial(
                    horizons[horizon_idx], probs, _SCENARIOS_PER_BATCH
                ).astype(float)
                for start in range(0, _SCENARIOS_PER_BATCH, chunk_size):
                    chunk = slice(start, start + chunk_size)
                    gains[horizon_idx, scenario_batch, chunk] += np.expm1(
                        day_counts[chunk] @ log_growth
                    ) @ (market_caps / total_market_cap)
        yield pa.record_batch(
            {"scenario": np.arange(gains.size), "gain": gains.ravel()}
        )

    rows = []
    if num_holdings:
        repartitioned = holdings.repartition(
            min(num_holdings // 100 + 1, spark.sparkContext.defaultParallelism * 4)
        )
        partial_gains = repartitioned.mapInArrow(
            simulate_partition, "scenario long, gain double"
        )
        total_gains = (
            partial_gains.groupBy("scenario").agg(F.sum("gain").alias("gain")).toArrow()
        )
        sorted_gains = np.sort(
            total_gains.sort_by("scenario")["gain"]
            .to_numpy()
            .reshape(len(horizons), -1)
        )
        for horizon, returns_pct in zip(horizons, 100 * sorted_gains):
            for tail_pct in tails_pct:
                tail = returns_pct[: math.ceil(len(returns_pct) * tail_pct / 100)]
                rows.append(
                    (
                        horizon,
                        tail_pct,
                        num_holdings,
                        float(tail[-1]),
                        float(tail.mean()),
                    )
                )
    schema = """horizon_days long, tail_pct long, holdings long, var_pct double,
        expected_shortfall_pct double"""
    return spark.createDataFrame(rows, schema).coalesce(1)
