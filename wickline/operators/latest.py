"""Reducing repeated and restated rows to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Per key, the row that is greatest by the ``order`` columns in turn, nulls lowest.

    Only the key and order columns are kept, so the winner never depends on row order. This is an
    aggregate, not a window: copies of a hot key collapse where they are read, before the shuffle.
    """
    if not order:
        return rows.select(*key).distinct()
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*order)).alias("row"))
        .select(*key, "row.*")
    )


def get_rows_to_upsert(
    rivals: DataFrame, offered: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The offered rows that bring a new key or beat their stored rival, at most one per key.

    A row equal to the stored one loses, so offering the same rows again yields nothing.
    """
    columns = [*key, *order]
    contest = rivals.select(*columns, F.lit(True).alias("is_stored")).unionByName(
        offered.select(*columns, F.lit(False).alias("is_stored"))
    )
    winners = get_latest_per_key(contest, key, [*order, "is_stored"])
    return winners.where(~F.col("is_stored")).select(*columns)
