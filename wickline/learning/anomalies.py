"""Multivariate anomaly detection on candle price, range, volume and market cap.

Each candle is described by signals normalised to be comparable across coins of any size. Their
mean and covariance are estimated from the inliers, and a candle's score is its Mahalanobis
distance from that distribution. A large move with a wide range and high volume is normal; the same
move with neither is anomalous, even though no single value is an outlier.
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName, evaluate_once
from wickline.functions.numeric import finite_or_null
from wickline.operators.matrices import gram_matrix
from wickline.schemas import CANDLE_KEY
from wickline.session import create_small_dataframe
from wickline.sources.stored import StoredTable

SIGNALS = (
    "price_move",
    "opening_gap",
    "range_width",
    "close_beyond_range",
    "volume_level",
    "implied_supply",
    "turnover_for_rank",
)

# The 99.9th percentile of the Mahalanobis distance for a seven-dimensional normal distribution.
_MAX_INLIER_DISTANCE = 4.93

# Standard deviation floor: signals such as close_beyond_range are exactly 0 on nearly every candle.
_MIN_DEVIATION = 0.1

# Floor the baseline range at 0.1%, or every tick of a pegged coin would be an outlier.
_MIN_BASELINE_RANGE = 1e-3

# Tolerance for a close outside the high-low range, as a fraction of the coin's baseline range.
_RANGE_TOLERANCE = 0.1

# Log volume more than about this far below the baseline is progressively compressed.
_VOLUME_SCALE = 4.0


class AnomalyModel(NamedTuple):
    """The mean and covariance of the signals over inlier candles.

    ``ordinary_candles`` is the inlier count and ``passes`` is the number of fitting iterations.
    If there were no inliers, the mean and covariance are the initial estimates.
    """

    mean: np.ndarray
    covariance: np.ndarray
    ordinary_candles: int = 0
    passes: int = 0

    def contributions(self) -> Column:
        """Return each signal's contribution to the squared distance; nulls contribute 0."""
        centred = [
            F.coalesce(F.col(name) - mean, F.lit(0.0))
            for name, mean in zip(SIGNALS, self.mean.tolist())
        ]
        precision = np.linalg.inv(self.covariance).tolist()
        weighted = [
            sum(delta * weight for delta, weight in zip(centred, row) if weight)
            for row in precision
        ]
        return F.array(
            *(
                delta * weighted_delta
                for delta, weighted_delta in zip(centred, weighted)
            )
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by :meth:`save`."""
        rows = sorted(table.read().collect(), key=lambda row: SIGNALS.index(row.signal))
        means, covariances = (
            np.array([row[field] for row in rows]) for field in ("mean", "covariances")
        )
        return cls(means, covariances, rows[0].ordinary_candles, rows[0].passes)

    def save(self, table: StoredTable) -> None:
        """Overwrite the stored model with one row per signal."""
        fit_stats = {"ordinary_candles": self.ordinary_candles, "passes": self.passes}
        rows = [
            {"signal": name, "mean": mean, "covariances": row, **fit_stats}
            for name, mean, row in zip(
                SIGNALS, self.mean.tolist(), self.covariance.tolist()
            )
        ]
        table.replace(create_small_dataframe(table.spark, rows))


def compute_candle_signals(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute each candle's signals; a signal is null if a required input is missing.

    Price signals are scaled by the coin's baseline range. Turnover is compared with coins of
    similar rank, because inflated volume would look normal against the coin's own history.
    """
    log_ratios = _compute_log_ratios(returns.join(coins, "coin_id", "left"))
    by_coin = Window.partitionBy("coin_id")
    with_baselines = log_ratios.withColumns(
        {
            f"usual_{name}": F.median(F.when(F.col(name) != 0, F.col(name))).over(
                by_coin
            )
            for name in ("width", "volume", "supply")
        }
    )
    # Safe to broadcast: ranks have at most 64 bits, which bounds the number of log2 bands.
    peer_turnover = log_ratios.groupBy("rank_band").agg(
        F.percentile_approx("turnover", 0.5, 1000).alias("peers")
    )

    scale = F.greatest("usual_width", F.lit(_MIN_BASELINE_RANGE))
    volume_level = F.col("volume") - F.col("usual_volume")
    signal_exprs = (
        *(F.log1p(F.col(name) / scale) for name in ("move", "gap", "width")),
        F.log1p(F.col("beyond") / (scale * _RANGE_TOLERANCE)),
        F.greatest(volume_level, F.asinh(volume_level / _VOLUME_SCALE) * _VOLUME_SCALE),
        F.col("supply") - F.col("usual_supply"),
        F.col("turnover") - F.col("peers"),
    )
    return with_baselines.join(F.broadcast(peer_turnover), "rank_band").select(
        *CANDLE_KEY,
        "symbol",
        *(
            finite_or_null(expr).alias(name)
            for name, expr in zip(SIGNALS, signal_exprs)
        ),
    )


def fit_anomaly_model(signals: DataFrame, tolerance: float = 1e-3) -> AnomalyModel:
    """Fit an outlier-robust estimate of the signals' mean and covariance.

    The initial estimate uses only quartiles. Each iteration refits on the previous model's inliers,
    until the estimate is within ``tolerance`` of any earlier one. ``signals`` is scanned once per
    iteration, so it should be checkpointed.
    """
    quartiles_df = signals.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in SIGNALS)
    )
    q1, median, q3 = np.array(
        [quartiles or [0.0] * 3 for quartiles in quartiles_df.first()]
    ).T
    variance_floor = np.eye(len(SIGNALS)) * _MIN_DEVIATION**2
    model = AnomalyModel(median, np.diag(((q3 - q1) / 1.349) ** 2) + variance_floor)

    estimates = []
    while True:
        inliers = _with_anomaly_score(signals, model).where(
            F.col("anomaly_score") <= _MAX_INLIER_DISTANCE
        )
        imputed = (
            F.coalesce(name, F.lit(mean))
            for name, mean in zip(SIGNALS, model.mean.tolist())
        )
        moments = gram_matrix(inliers, F.array(*imputed, F.lit(1.0)), len(SIGNALS) + 1)
        count = int(moments[-1, -1])
        if not count:
            return model
        mean = moments[-1, :-1] / count
        covariance = moments[:-1, :-1] / count - np.outer(mean, mean) + variance_floor
        model = AnomalyModel(mean, covariance, count, model.passes + 1)
        estimate = np.vstack([mean, covariance])
        if any(
            np.abs(estimate - previous).max() <= tolerance for previous in estimates
        ):
            return model
        estimates.append(estimate)


def score_candles(
    signals: DataFrame, model: AnomalyModel, threshold: float = 8
) -> DataFrame:
    """Score each candle, report its top contributing signal and flag scores above ``threshold``."""
    top_signal_index = F.array_position(
        "contributions", F.array_max("contributions")
    ).cast("int")
    return _with_anomaly_score(signals, model).select(
        *CANDLE_KEY,
        "symbol",
        "anomaly_score",
        F.element_at(F.lit(list(SIGNALS)), top_signal_index).alias("main_signal"),
        (F.col("anomaly_score") > threshold).alias("is_anomaly"),
    )


def _compute_log_ratios(candles: DataFrame) -> DataFrame:
    """Compute log ratios per candle. Zero volume with zero range is valid, so volume is nulled."""
    close, high, low, volume = map(
        F.col, ("close_usd", "high_usd", "low_usd", "volume_usd")
    )
    return candles.select(
        *CANDLE_KEY,
        "symbol",
        F.coalesce(F.floor(F.log2("market_cap_rank")), F.lit(-1)).alias("rank_band"),
        (
            _log_distance(close, "prev_close_usd")
            / F.sqrt(F.datediff("date", "prev_date"))
        ).alias("move"),
        _log_distance("open_usd", "prev_close_usd").alias("gap"),
        _log_distance(high, low).alias("width"),
        _log_distance(close, F.least(F.greatest(close, low), high)).alias("beyond"),
        F.when((volume > 0) | (high > low), F.log1p(volume)).alias("volume"),
        (F.log("market_cap_usd") - F.log(close)).alias("supply"),
        (F.log(volume) - F.log("market_cap_usd")).alias("turnover"),
    )


def _with_anomaly_score(signals: DataFrame, model: AnomalyModel) -> DataFrame:
    squared_distance = sum(F.col("contributions")[i] for i in range(len(SIGNALS)))
    with_contributions = signals.withColumn(
        "contributions", evaluate_once(model.contributions())
    )
    return with_contributions.withColumn(
        "anomaly_score", F.sqrt(F.greatest(squared_distance, F.lit(0.0)))
    )


def _log_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute log ratio of two prices; null unless both are positive."""
    return F.abs(F.log(left) - F.log(right))
