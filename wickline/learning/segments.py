"""K-means clustering of coins by volatility, liquidity and share of up days."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import has_variation
from wickline.operators.ranking import with_position
from wickline.session import create_small_dataframe
from wickline.sources.stored import StoredTable

FEATURES = ("log_volatility", "log_volume", "up_share")


class Segmentation(NamedTuple):
    """Feature scaling parameters and one centroid per segment, in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: np.ndarray

    def point(self) -> list[Column]:
        """Return a coin's standardised features; zero-variance features are set to 0."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def distances(self) -> Column:
        """Return a coin's squared Euclidean distance to each centroid."""
        point = self.point()
        deltas = (
            [feature - value for feature, value in zip(point, centroid)]
            for centroid in self.centres.tolist()
        )
        return F.array(
            *(sum(delta * delta for delta in per_axis) for per_axis in deltas)
        )

    def segment(self) -> Column:
        """Return the 1-based index of a coin's nearest centroid."""
        distances = self.distances()
        return F.array_position(distances, F.array_min(distances))

    def moved_to(self, centroids: Sequence[Sequence[float]]) -> Self:
        """Return a copy with the given centroids and the same scaling parameters."""
        return self._replace(centres=np.array(centroids))

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by :meth:`save`."""
        pivoted = table.read().toPandas().pivot(index="segment", columns="feature")
        means, stddevs, centroids = (
            pivoted[field][list(FEATURES)].to_numpy()
            for field in ("mean", "deviation", "centre")
        )
        return cls(means[0].tolist(), stddevs[0].tolist(), centroids)

    def save(self, table: StoredTable) -> None:
        """Overwrite the stored model with one row per segment and feature."""
        rows = [
            {
                "segment": segment,
                "feature": name,
                "mean": mean,
                "deviation": stddev,
                "centre": value,
            }
            for segment, centroid in enumerate(self.centres.tolist(), start=1)
            for name, mean, stddev, value in zip(
                FEATURES, self.means, self.deviations, centroid
            )
        ]
        table.replace(create_small_dataframe(table.spark, rows))


def build_risk_profiles(coin_stats: DataFrame) -> DataFrame:
    """Build features for each coin with non-null volatility and non-negative volume."""
    valid_stats = coin_stats.where(
        F.col("stddev_daily_return_pct").isNotNull()
        & (F.col("avg_daily_volume_usd") >= 0)
    )
    return valid_stats.select(
        "coin_id",
        F.log1p("stddev_daily_return_pct").alias("log_volatility"),
        F.log1p("avg_daily_volume_usd").alias("log_volume"),
        (F.col("up_days") / F.col("trading_days")).alias("up_share"),
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, tolerance: float = 1e-3
) -> Segmentation:
    """Run Lloyd's algorithm until no centroid moves more than ``tolerance`` standard deviations.

    Centroids are initialised from equal-frequency volatility buckets, which Spark ML's k-means does
    not support. The result is therefore deterministic, with a within-cluster variance no higher
    than that of the buckets. ``profiles`` is scanned once per iteration, so it should be
    checkpointed.
    """
    stddev_exprs = (
        F.when(has_variation(name), F.stddev_pop(name)) for name in FEATURES
    )
    feature_stats = profiles.agg(*map(F.avg, FEATURES), *stddev_exprs).first()
    means, stddevs = np.split(np.array([value or 0.0 for value in feature_stats]), 2)
    model = Segmentation(means.tolist(), stddevs.tolist(), np.zeros((1, len(FEATURES))))

    ranked = with_position(profiles, [], ["log_volatility", "coin_id"])
    bucket = F.floor(num_segments * F.col("position") / F.col("group_size"))
    centroid = F.array(*map(F.avg, model.point())).alias("middle")
    buckets = sorted(ranked.groupBy(bucket).agg(centroid).collect())
    if not buckets:
        return model

    model = model.moved_to([row.middle for row in buckets])
    while True:
        clusters = sorted(profiles.groupBy(model.segment()).agg(centroid).collect())
        updated = model.moved_to([row.middle for row in clusters])
        if len(clusters) < num_segments and (
            outlier := _find_farthest_point(profiles, updated)
        ):
            updated = updated.moved_to([*updated.centres, outlier])
        elif len(clusters) == len(model.centres):
            if np.abs(updated.centres - model.centres).max() <= tolerance:
                return updated
        model = updated


def _find_farthest_point(
    profiles: DataFrame, model: Segmentation
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, to reseed an empty cluster.

    Return ``None`` if every point already coincides with a centroid.
    """
    candidate = F.struct(F.array_min(model.distances()), F.array(*model.point()))
    distance, point = profiles.agg(F.max(candidate)).first()[0]
    return point if distance > 1e-24 else None
