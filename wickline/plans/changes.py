"""Diff two builds of the marts to show what a refresh changes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.schemas import CANDLE_KEY


def compare_builds(
    old_marts: Mapping[str, DataFrame], new_marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per mart and key that was ``inserted``, ``deleted`` or ``updated``.

    Updates list their ``changed_columns`` in schema order. Comparisons are null-safe.
    """
    return reduce(
        DataFrame.unionByName,
        (_diff_mart(name, old_marts[name], new_marts[name]) for name in old_marts),
    )


def _diff_mart(model_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    key_cols = [name for name in CANDLE_KEY if name in old_df.columns]
    value_cols = [name for name in old_df.columns if name not in key_cols]
    joined_df = old_df.select(*key_cols, F.struct(*value_cols).alias("old")).join(
        new_df.select(*key_cols, F.struct(*value_cols).alias("new")), key_cols, "full"
    )
    before, after = F.col("old"), F.col("new")
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    )
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return joined_df.where(~before.eqNullSafe(after)).select(
        F.lit(model_name).alias("model"),
        "coin_id",
        "date" if "date" in key_cols else F.lit(None).cast("date").alias("date"),
        change_type.alias("change"),
        F.when(change_type == "updated", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
