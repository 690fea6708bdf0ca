"""Window specs and window operators for daily data.

Inputs must already have one row per coin and date. This bounds each coin's partition to 366 rows
per year, regardless of the raw row count. Use :mod:`wickline.operators.long_series` for series
without such a bound, and :mod:`wickline.operators.ranking` for comparisons across all coins on
a date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.numeric import to_ticks


def coin_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date."""
    return Window.partitionBy("coin_id").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a per-coin window from the first row through the current row."""
    return coin_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_window(size: int) -> WindowSpec:
    """Return a per-coin window of ``size`` rows ending at the current row, ignoring date gaps."""
    return coin_window().rowsBetween(1 - size, Window.currentRow)


def preceding_window(size: int) -> WindowSpec:
    """Return a per-coin window of the ``size`` rows before the current row."""
    return coin_window().rowsBetween(-size, -1)


def is_last_row() -> Column:
    """Return a boolean column that is true for each coin's latest row."""
    return F.lead("date").over(coin_window()).isNull()


def with_rolling_moments(
    df: DataFrame, percent_col: str, window: WindowSpec, window_sizes: Sequence[int]
) -> DataFrame:
    """Add the rolling mean (``mean_<n>``) and sample stddev (``deviation_<n>``), in ticks.

    Each covers the last ``n`` values of ``percent_col``, a percentage with four decimal places.
    The standard deviation is computed from differences to the running mean, so it stays
    numerically stable when large values are close together.
    """
    moments = {
        f"{name}_{size}": agg_fn("ticks").over(
            window.rowsBetween(1 - size, Window.currentRow)
        )
        for size in window_sizes
        for name, agg_fn in (("mean", F.avg), ("deviation", F.stddev_samp))
    }
    return (
        df.withColumn("ticks", to_ticks(percent_col)).withColumns(moments).drop("ticks")
    )


def with_run_ids(df: DataFrame, column: str) -> DataFrame:
    """Assign a per-coin ID to each run of consecutive rows with the same ``column`` value.

    Adds ``run`` and ``is_last_row``. Comparisons are null-safe.
    """
    flagged_df = df.withColumns(
        {
            "starts_run": ~F.col(column).eqNullSafe(F.lag(column).over(coin_window())),
            "is_last_row": is_last_row(),
        }
    )
    numbered_df = flagged_df.withColumn(
        "run", F.count_if("starts_run").over(cumulative_window())
    )
    return numbered_df.drop("starts_run")
