"""Risk metrics derived from returns and rolling volatility."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import (
    round_half_up,
    rounded_percent_change,
    has_variation,
)
from wickline.functions.vectors import array_sum
from wickline.models.returns import drop_null_returns
from wickline.operators.ranking import with_rank
from wickline.operators.windows import (
    cumulative_window,
    rolling_window,
    preceding_window,
    with_run_ids,
)
from wickline.schemas import CANDLE_KEY, CANDLE_PRICES

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_95 = 3.841459


def risk_adjusted_returns(returns: DataFrame) -> DataFrame:
    """Compute each coin's per-candle Sharpe and Sortino ratios (no risk-free rate, not annualized)."""
    daily_return = F.col("daily_return_pct")
    loss = F.least(daily_return, F.lit(0.0))
    moments = (
        drop_null_returns(returns)
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg(daily_return).alias("mean_return_pct"),
            (
                F.stddev_samp(daily_return) * has_variation(daily_return).cast("int")
            ).alias("stddev_return_pct"),
            F.sqrt(F.avg(loss * loss)).alias("downside_deviation_pct"),
        )
    )
    return moments.withColumns(
        {
            "sharpe_ratio": F.try_divide("mean_return_pct", "stddev_return_pct"),
            "sortino_ratio": F.try_divide("mean_return_pct", "downside_deviation_pct"),
        }
    )


def rolling_sharpe(volatility: DataFrame) -> DataFrame:
    """Compute the rolling Sharpe ratio (mean return / volatility) and rank it within each date."""
    ratio_cols = ("rolling_7d_avg_return", "rolling_7d_volatility")
    ratios = volatility.select(
        *CANDLE_KEY,
        *ratio_cols,
        round_half_up(F.try_divide(*ratio_cols)).alias("rolling_sharpe"),
    )
    ranked = with_rank(ratios, "date", "rolling_sharpe", "sharpe_rank")
    has_ratio = F.col("rolling_sharpe").isNotNull()
    return ranked.withColumn("sharpe_rank", F.when(has_ratio, F.col("sharpe_rank")))


def rising_volatility_spells(volatility: DataFrame) -> DataFrame:
    """Find runs of consecutive candles where short-term volatility exceeds long-term volatility."""
    short_volatility = F.col("rolling_7d_volatility")
    flagged = volatility.withColumn(
        "is_rising", short_volatility > F.col("rolling_30d_volatility")
    )
    runs = (
        with_run_ids(flagged, "is_rising").where("is_rising").groupBy("coin_id", "run")
    )
    return runs.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("candles"),
        F.max(short_volatility).alias("peak_7d_volatility"),
        F.min(F.struct(-short_volatility, "date"))["date"].alias("peak_date"),
        F.bool_or("is_last_row").alias("is_ongoing"),
    ).drop("run")


def calendar_volatility(
    returns: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute volatility over calendar-day windows, comparable across candle intervals.

    Each return is first normalized to one day by dividing by the square root of the days it covers.
    """
    gap_days = F.datediff("date", "prev_date").cast("long")
    scaled = drop_null_returns(returns).select(
        *CANDLE_KEY,
        gap_days.alias("gap_days"),
        (F.col("daily_return_pct") / F.sqrt(gap_days)).alias("scaled_return_pct"),
        F.unix_date("date").alias("day"),
    )
    metrics = {}
    for days in window_days:
        window = Window.partitionBy("coin_id").orderBy("day").rangeBetween(1 - days, 0)
        metrics[f"returns_{days}d"] = F.count("*").over(window)
        metrics[f"volatility_{days}d"] = F.stddev_samp("scaled_return_pct").over(window)
    return scaled.withColumns(metrics).drop("day")


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each coin's maximum and current drawdown from its running peak close."""
    drawdowns = closes.withColumn(
        "peak", F.max(F.struct("close_usd", "date")).over(cumulative_window())
    ).withColumn("drawdown", rounded_percent_change("close_usd", "peak.close_usd"))
    trough = F.min(F.when(F.col("drawdown") < 0, F.struct("drawdown", "date", "peak")))
    has_recovered = (F.col("date") > F.col("worst.date")) & (
        F.col("close_usd") >= F.col("worst.peak.close_usd")
    )
    with_trough = drawdowns.withColumn(
        "worst", trough.over(Window.partitionBy("coin_id"))
    )
    return with_trough.groupBy("coin_id").agg(
        F.min("drawdown").alias("max_drawdown_pct"),
        F.min("worst.peak.date").alias("peak_date"),
        F.min("worst.date").alias("trough_date"),
        F.min(F.when(has_recovered, F.col("date"))).alias("recovery_date"),
        F.max_by("drawdown", "date").alias("current_drawdown_pct"),
    )


def rolling_value_at_risk(
    returns: DataFrame, lookback: int = 90, min_periods: int = 20
) -> DataFrame:
    """Compute the 95% historical value at risk and expected shortfall from prior returns only.

    The tail is the worst 5% of the previous ``lookback`` returns, with the count rounded up.
    """
    prior_returns = F.collect_list("daily_return_pct").over(preceding_window(lookback))
    with_history = (
        drop_null_returns(returns)
        .select(*CANDLE_KEY, "daily_return_pct", prior_returns.alias("earlier"))
        .withColumn("n_history", F.size("earlier").cast("long"))
        .where(F.col("n_history") >= min_periods)
    )
    tail_size = F.ceil(F.col("n_history") / 20).cast("int")
    tails = with_history.withColumn(
        "tail", F.slice(F.sort_array("earlier"), 1, tail_size)
    )
    value_at_risk = F.element_at("tail", -1)
    return tails.select(
        *CANDLE_KEY,
        "daily_return_pct",
        "n_history",
        value_at_risk.alias("var_95_pct"),
        (array_sum("tail") / F.size("tail")).alias("expected_shortfall_pct"),
        (F.col("daily_return_pct") < value_at_risk).alias("is_breach"),
    )


def value_at_risk_coverage(estimates: DataFrame) -> DataFrame:
    """Test whether each coin's 95% value at risk was breached at the expected 5% rate.

    Uses the likelihood-ratio test of Kupiec (1995) at the 5% significance level.
    """
    num_estimates = F.col("n_estimates")
    breaches = F.col("breaches")

    def likelihood_ratio_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (num_estimates * expected_rate)),
        ).otherwise(0.0)

    likelihood_ratio = likelihood_ratio_term(breaches, 0.05) + likelihood_ratio_term(
        num_estimates - breaches, 0.95
    )
    verdict = (
        F.when(F.col("likelihood_ratio") <= _CHI_SQUARED_95, "consistent")
        .when(F.col("breach_rate") > 0.05, "understates_risk")
        .otherwise("overstates_risk")
    )
    return (
        estimates.groupBy("coin_id")
        .agg(
            F.count("*").alias("n_estimates"), F.count_if("is_breach").alias("breaches")
        )
        .withColumn("breach_rate", breaches / num_estimates)
        .withColumn("likelihood_ratio", likelihood_ratio)
        .withColumn("verdict", verdict)
    )


def range_volatility(candles: DataFrame, window_size: int = 30) -> DataFrame:
    """Estimate rolling per-candle volatility from OHLC prices.

    The Parkinson (1980) and Garman-Klass (1980) estimators need several times fewer candles than
    the standard deviation of returns, which matters for coins with short histories. Only candles
    with a positive low and an open and close within the low-high range are included.
    """
    open_price, high, low, close = map(F.col, CANDLE_PRICES)
    valid_candles = candles.where(
        (low > 0) & open_price.between(low, high) & close.between(low, high)
    )
    window = rolling_window(window_size)
    means = valid_candles.select(
        *CANDLE_KEY,
        F.count("*").over(window).alias("candles"),
        F.avg(F.pow(F.log(high / low), 2)).over(window).alias("range"),
        F.avg(F.pow(F.log(close / open_price), 2)).over(window).alias("body"),
    )
    variances = {
        "parkinson_volatility_pct": F.col("range") / math.log(16),
        "garman_klass_volatility_pct": F.col("range") / 2
        - (math.log(4) - 1) * F.col("body"),
    }
    volatilities = {
        name: 100 * F.sqrt(variance) for name, variance in variances.items()
    }
    return means.withColumns(volatilities).drop("range", "body")


def depeg_episodes(
    closes: DataFrame, limit_pct: float = 1, min_peg_candles: int = 7
) -> DataFrame:
    """Find periods in which a dollar-pegged coin closed more than ``limit_pct`` away from $1.

    A coin is permanently classified as pegged after ``min_peg_candles`` consecutive closes within
    half that limit, so later data, even a permanent collapse, never removes an episode.
    """
    abs_deviation = F.abs("deviation")
    near_peg_count = F.count_if(abs_deviation <= limit_pct / 2).over(
        rolling_window(min_peg_candles)
    )
    pegged = (
        closes.withColumn("deviation", rounded_percent_change("close_usd", F.lit(1.0)))
        .withColumn("holds_peg", near_peg_count == min_peg_candles)
        .withColumn("is_pegged", F.bool_or("holds_peg").over(cumulative_window()))
        .where("is_pegged")
        .withColumn("is_off", abs_deviation > limit_pct)
    )
    episodes = with_run_ids(pegged, "is_off").where("is_off").groupBy("coin_id", "run")
    return episodes.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("candles"),
        F.min(F.struct(-abs_deviation, "date", "deviation"))["deviation"].alias(
            "worst_deviation_pct"
        ),
        F.bool_or("is_last_row").alias("is_ongoing"),
    ).drop("run")
