"""Joins between a potentially skewed DataFrame and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions across tasks.

    AQE only does this when both sides come directly from a shuffle. A side that was just
    aggregated by the join key does not, so the rebalance hint adds a shuffle for it.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def filter_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the (usually few) rows with duplicate keys, counting on the key columns only."""
    duplicate_keys = df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    # Rebalance, as AQE would not split a skewed join if the next step could reuse its partitioning.
    return skew_join(df, duplicate_keys, key_cols, "left_semi").hint("rebalance")
