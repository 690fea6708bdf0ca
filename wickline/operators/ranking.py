"""Exact ranks, medians and row positions for groups too large to sort in one task.

Each date has a row for every coin in the market, so ``Window.partitionBy("date")`` would send an
unbounded group to one task. These operators split each group into ordered partitions, count the
rows in each, and offset each row's local position by the row count of all preceding partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName
from wickline.functions.numeric import TICKS_PER_PERCENT
from wickline.session import checkpoint_to_parquet

_BUCKET_WIDTH = 0.2
_MAX_BUCKETED_VALUE = 1e7


def _log_bucket(value: Column) -> Column:
    """Map a value to one of 254 order-preserving, log-scale buckets, each about 20% wide."""
    magnitude = F.log1p(
        F.least(F.abs(value), F.lit(_MAX_BUCKETED_VALUE)) * TICKS_PER_PERCENT
    )
    # A non-nullable join key adds no null filter, so all consumers can reuse the same shuffle.
    return F.coalesce(F.floor(F.signum(value) * magnitude / _BUCKET_WIDTH), F.lit(0))


def _with_bucket_stats(df: DataFrame, period: str, value: str) -> DataFrame:
    """Add each row's bucket (``band``) and the row counts needed to rank it.

    ``size`` counts the rows in the bucket, ``above`` those in higher buckets, and ``total`` those
    in the period. The stats are broadcast: at most 254 rows per period, regardless of market size.
    """
    bucketed_df = df.withColumn("band", _log_bucket(F.col(value)))
    sizes_df = bucketed_df.groupBy(period, "band").agg(F.count("*").alias("size"))
    period_window = Window.partitionBy(period)
    rows_above = F.sum("size").over(period_window.orderBy(F.desc("band"))) - F.col(
        "size"
    )
    stats_df = sizes_df.withColumns(
        {"above": rows_above, "total": F.sum("size").over(period_window)}
    )
    return bucketed_df.join(F.broadcast(stats_df), [period, "band"])


def _count_greater_in_bucket(period: str, value: str) -> Column:
    """Count rows with a greater value in the same bucket, given per-value counts in ``equal``."""
    bucket_window = Window.partitionBy(period, "band").orderBy(F.desc(value))
    return F.sum("equal").over(bucket_window) - F.col("equal")


def with_rank(
    rows: DataFrame,
    period: str,
    value: str,
    name: str,
    member: str = "coin_id",
    piece_rows: int = 2**20,
) -> DataFrame:
    """Add each row's descending rank within its calendar period, which must not be null.

    Ranks start at 1. Ties share a rank and leave a gap; null values tie for last. Rows are shuffled
    once, into partitions of at most about ``piece_rows``. A bucket within that limit is a single
    partition. Larger buckets are split by value and salted with a hash of ``member``, so the work
    is spread across tasks even when most rows tie.
    """
    keyed_df = rows.withColumn("sort_value", F.coalesce(value, F.lit(-math.inf)))
    is_skewed = F.col("size") > piece_rows
    salt = F.pmod(F.xxhash64(member), F.ceil(F.col("size") / piece_rows))
    salted_df = _with_bucket_stats(keyed_df, period, "sort_value").withColumns(
        {
            "tie": F.when(is_skewed, F.col("sort_value")).otherwise(0.0),
            "salt": F.when(is_skewed, salt).otherwise(0),
        }
    )
    ties = salted_df.where(is_skewed).groupBy(period, "band", "tie")
    ties = ties.agg(F.count("*").alias("equal"), F.collect_set("salt").alias("salts"))
    offsets_df = ties.withColumn(
        "greater", _count_greater_in_bucket(period, "tie")
    ).select(period, "band", "tie", F.explode("salts").alias("salt"), "greater")

    partition_cols = [period, "band", "tie", "salt"]
    local_rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("sort_value"))
    )
    rank = F.col("above") + F.coalesce("greater", F.lit(0)) + local_rank
    return salted_df.join(offsets_df, partition_cols, "left").select(
        *rows.columns, rank.alias(name)
    )


def exact_medians(rows: DataFrame, period: str, value: str, name: str) -> DataFrame:
    """Return the exact median for each calendar period that has non-null values.

    For an even count, the two middle values are averaged. Only the middle bucket is shuffled and
    sorted, after its duplicate values have been aggregated.
    """
    midpoint = F.col("total") / 2

    def contains_midpoint(offset: Column, size_col: str) -> Column:
        return midpoint.between(offset, offset + F.col(size_col))

    values_df = rows.select(period, value).where(F.col(value).isNotNull())
    middle_df = _with_bucket_stats(values_df, period, value).where(
        contains_midpoint(F.col("above"), "size")
    )
    counts_df = middle_df.groupBy(period, "band", "above", "total", value).agg(
        F.count("*").alias("equal")
    )
    counts_df = counts_df.withColumn(
        "greater", F.col("above") + _count_greater_in_bucket(period, value)
    )
    medians_df = counts_df.where(contains_midpoint(F.col("greater"), "equal"))
    return medians_df.groupBy(period).agg(F.avg(value).alias(name))


def with_range_partition_ids(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a partition ID (``piece``) and sequential row ID (``serial``), both in sort order.

    Row IDs are consecutive within a partition. Range partitioning balances partitions under skew,
    but its bounds are sampled, so the result is checkpointed: every downstream consumer must see
    the same partitions.
    """
    id_cols = {
        "piece": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_to_parquet(sorted_df.withColumns(id_cols))


def with_position(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a zero-based ``position`` and ``group_size``; ``order_by`` must be a total ordering."""
    sorted_df = with_range_partition_ids(rows, [*group_cols, *order_by])
    partition_stats_df = sorted_df.groupBy(*group_cols, "piece").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy("piece")) - F.col("size")
    offsets_df = partition_stats_df.select(
        *group_cols,
        "piece",
        (preceding_count - F.col("first_serial")).alias("offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return sorted_df.join(offsets_df, [*group_cols, "piece"], "left").select(
        *rows.columns,
        (F.col("serial") + F.col("offset")).alias("position"),
        "group_size",
    )
