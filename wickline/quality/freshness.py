"""Freshness checks on the raw data, per table and per coin."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.errors import StaleSources
from wickline.functions.text import lower_case
from wickline.functions.time import seconds_between, utc_timestamp


class FreshnessLimits(NamedTuple):
    """Maximum allowed data ages, inclusive.

    The defaults are one and two daily run intervals, each with a one-hour grace period.
    """

    warn_hours: float = 25
    error_hours: float = 49

    def grade(self, age_seconds: Column) -> Column:
        """Map an age to ``pass``, ``warn`` or ``error``. A null age (never loaded) is an error."""
        return (
            F.when(
                age_seconds.isNull() | (age_seconds > self.error_hours * 3600), "error"
            )
            .when(age_seconds > self.warn_hours * 3600, "warn")
            .otherwise("pass")
        )


DAILY_LIMITS = FreshnessLimits()


def source_freshness(
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    limits: FreshnessLimits = DAILY_LIMITS,
) -> DataFrame:
    """Return each table's freshness status, based on its latest row's age in whole seconds."""
    latest_loads = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.max("extracted_at").alias("max_loaded_at"),
        )
        for name, df in tables.items()
    ]
    age = seconds_between("max_loaded_at", utc_timestamp(as_of)).cast("long")
    table_ages = reduce(DataFrame.unionByName, latest_loads).withColumn(
        "age_seconds", age
    )
    return table_ages.withColumn("status", limits.grade(F.col("age_seconds")))


def raise_if_stale(report: DataFrame) -> None:
    """Raise ``StaleSources`` if any table has status ``error``. Warnings do not raise."""
    if stale := sorted(
        row.table_name for row in report.where("status = 'error'").collect()
    ):
        raise StaleSources(", ".join(stale), report)


def coin_coverage(
    prices: DataFrame,
    coins: DataFrame,
    universe: DataFrame,
    as_of: datetime,
    limits: FreshnessLimits = DAILY_LIMITS,
) -> DataFrame:
    """Return source coverage and price freshness for each coin found in any raw table.

    A table-level freshness check can pass even when individual coins are stale.
    """
    price_rows = prices.select(
        "coin_id", F.lit("prices").alias("source"), "date", "extracted_at"
    )
    reference_rows = coins.select(
        "coin_id", F.lit("metadata").alias("source")
    ).unionByName(universe.select("coin_id", F.lit("universe").alias("source")))
    combined = price_rows.unionByName(reference_rows, allowMissingColumns=True).dropna(
        subset="coin_id"
    )
    source = F.col("source")
    per_coin = combined.groupBy(lower_case("coin_id").alias("coin_id")).agg(
        F.bool_or(source == "universe").alias("in_universe"),
        F.bool_or(source == "metadata").alias("has_metadata"),
        F.count_if(source == "prices").alias("price_rows"),
        F.max("date").alias("last_date"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    age = seconds_between("last_extracted_at", utc_timestamp(as_of))
    return per_coin.withColumn("freshness", limits.grade(age))
