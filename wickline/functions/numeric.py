"""Percentages, rounding and exact statistics.

Published percentages have four decimal places, so each is an integer number of *ticks* of 0.0001.
Their means, standard deviations and products often fall exactly halfway between two ticks.
Computing in ticks makes rounding these ties independent of floating-point error and row order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName, as_column

TICKS_PER_PERCENT = 10_000.0
_TICKS_PER_UNIT = 100 * TICKS_PER_PERCENT

# Tolerances for floating-point error that leaves a statistic just short of a half-tick tie.
_RELATIVE_TOLERANCE = 4e-15
_ABSOLUTE_TOLERANCE = 2e-9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every number."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_whole(value: Column) -> Column:
    """Check whether a double is finite and has no fractional part."""
    return finite_or_null(value) == F.rint(value)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded percent change from ``base`` to ``value``, or null for a zero base."""
    base = as_column(base)
    return F.try_divide(as_column(value) - base, base) * 100


def round_half_up(value: ColumnOrName, decimals: int = 4) -> Column:
    """Round a double's decimal representation, with ties away from zero.

    Equivalent to Spark's ``round``, which converts every value to a string. Only very large values
    and near-ties take that slow path here; all others are rounded arithmetically.
    """
    value = as_column(value)
    scaled = value * 10.0**decimals
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.4999) & (F.abs(scaled) < 1e11)
    return F.when(use_fast_path, nearest / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def rounded_percent_change(
    value: ColumnOrName, base: ColumnOrName, decimals: int = 4
) -> Column:
    """Return the percent change, rounded to the published precision by default."""
    return round_half_up(percent_change(value, base), decimals)


def to_ticks(percent: ColumnOrName) -> Column:
    """Convert a four-decimal percentage to integer ticks, stored as a double to avoid overflow."""
    return F.rint(as_column(percent) * TICKS_PER_PERCENT)


def from_ticks(ticks: ColumnOrName) -> Column:
    """Convert a statistic in ticks to a four-decimal percentage, rounding ties away from zero."""
    ticks = as_column(ticks)
    adjusted_ticks = (
        ticks * (1 + _RELATIVE_TOLERANCE) + F.signum(ticks) * _ABSOLUTE_TOLERANCE
    )
    return F.rint(adjusted_ticks) / TICKS_PER_PERCENT + 0.0


def growth_factor(return_pct: ColumnOrName) -> Column:
    """Convert a four-decimal percent return to a growth factor, or 1 if the return is null."""
    return F.coalesce(
        (to_ticks(return_pct) + _TICKS_PER_UNIT) / _TICKS_PER_UNIT, F.lit(1.0)
    )


def compounded_return(growth: ColumnOrName) -> Column:
    """Convert a product of growth factors to a four-decimal percent return."""
    return from_ticks((as_column(growth) - 1) * _TICKS_PER_UNIT)


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value.

    A variance merged from partial aggregates may be nonzero even when all values are equal.
    """
    return F.min(value) < F.max(value)


def decimal_mean(value: ColumnOrName, decimals: int) -> Column:
    """Compute a group's rounded mean in decimal arithmetic, so it is independent of row order.

    Values too large for a decimal have no fractional part to round and are averaged as doubles.
    """
    return mean_from_sums(decimal_sums(value), decimals)


def decimal_sums(value: ColumnOrName) -> Column:
    """Aggregate values into the intermediate state needed by :func:`decimal_mean`."""
    value = as_column(value)
    return F.struct(
        F.count(value).alias("count"),
        F.try_sum(value.try_cast("decimal(38,18)")).alias("exact"),
        F.sum(value).alias("rough"),
        F.max(F.abs(value)).alias("largest"),
    )


def merge_decimal_sums(sums: ColumnOrName) -> Column:
    """Merge a group's partial :func:`decimal_sums` aggregates into one."""
    sums = as_column(sums)
    all_exact = F.bool_and(sums["exact"].isNotNull() | (sums["count"] == 0))
    return F.struct(
        F.sum(sums["count"]).alias("count"),
        F.when(all_exact, F.try_sum(sums["exact"])).alias("exact"),
        F.sum(sums["rough"]).alias("rough"),
        F.max(sums["largest"]).alias("largest"),
    )


def mean_from_sums(sums: Column, decimals: int) -> Column:
    """Compute the rounded mean from a :func:`decimal_sums` struct."""
    exact_mean, approx_mean = (
        F.round(F.try_divide(sums[name], sums["count"]), decimals)
        for name in ("exact", "rough")
    )
    return F.coalesce(
        F.when(sums["largest"] < 1e19, exact_mean.cast("double")), approx_mean
    )
