"""Find pairs and groups of coins with correlated returns."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import evaluate_once
from wickline.functions.numeric import has_variation
from wickline.models.returns import drop_null_returns, with_returns
from wickline.models.staging import closes_between
from wickline.operators.similarity import find_similar_pairs_lsh, cluster_by_similarity


class Period(NamedTuple):
    """The date range for comparing coins and the minimum number of returns required per coin."""

    last: date
    days: int = 60
    min_returns: int = 45

    @property
    def first(self) -> date:
        """The period's first date."""
        return self.last - timedelta(self.days - 1)


def build_return_vectors(prices: DataFrame, period: Period) -> DataFrame:
    """Build a mean-centred, L2-normalized daily return vector per eligible coin as ``(id, vector)``.

    Missing returns are filled with 0 and constant vectors are excluded. The dot product of two
    such vectors is the Pearson correlation of the coins' returns.
    """
    return build_scaled_return_vectors(prices, period).drop("deviation")


def build_scaled_return_vectors(prices: DataFrame, period: Period) -> DataFrame:
    """Build the same vectors as :func:`build_return_vectors`, plus a ``deviation`` column.

    ``deviation`` is the vector's sample standard deviation before normalization.
    """
    returns = drop_null_returns(
        with_returns(closes_between(prices, period.first, period.last))
    )
    daily_return = F.col("daily_return_pct")
    count = F.count("*")
    entries = F.collect_list(
        F.struct(F.datediff("date", F.lit(period.first)), daily_return)
    )
    missing_fraction = 1 - count / period.days
    is_non_constant = has_variation(daily_return) | (
        (missing_fraction > 0) & (F.max(daily_return) != 0)
    )
    moments = returns.groupBy("coin_id").agg(
        ((count >= period.min_returns) & is_non_constant).alias("is_eligible"),
        (F.sum(daily_return) / period.days).alias("mean"),
        F.sqrt(
            count
            * (
                F.var_pop(daily_return)
                + missing_fraction * F.pow(F.avg(daily_return), 2)
            )
        ).alias("length"),
        entries.alias("entries"),
    )
    eligible = moments.where("is_eligible")
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(period.days - 1)),
        lambda day_offset: (
            F.coalesce(F.try_element_at("by_day", day_offset), F.lit(0.0))
            - F.col("mean")
        )
        / F.col("length"),
    )
    return_maps = eligible.withColumn(
        "by_day", evaluate_once(F.map_from_entries("entries"))
    )
    stddev = (F.col("length") / (period.days - 1) ** 0.5).alias("deviation")
    return return_maps.select(
        F.col("coin_id").alias("id"), vector.alias("vector"), stddev
    )


def find_correlation_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find connected components of coins, linking pairs with correlation >= ``threshold``.

    The search is exact, so no qualifying pair is missed.
    """
    members = cluster_by_similarity(vectors, threshold)
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    # Salt the join key to avoid skew, since one group may contain much of the market.
    salted_members = members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(1024)))
    salted_sizes = (
        salted_members.select("group_id", "salt")
        .distinct()
        .join(group_sizes, "group_id")
    )
    return salted_members.join(salted_sizes, ["group_id", "salt"]).select(
        F.col("id").alias("coin_id"), "group_id", "group_size", "links"
    )


def find_correlated_pairs(
    vectors: DataFrame, threshold: float = 0.9, miss_rate: float = 0.001
) -> DataFrame:
    """Find pairs with correlation >= ``threshold`` using locality-sensitive hashing (LSH).

    The cost is well below quadratic, but a small fraction of pairs may be missed.
    """
    return find_similar_pairs_lsh(vectors, threshold, miss_rate).toDF(
        "coin_a", "coin_b", "correlation"
    )
