"""Window calculations over series too long for one task, such as one coin's intraday points."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK_COLUMN = "time_block"


@dataclass(frozen=True)
class TimeSeriesPartitioner:
    """Partitions ordered series into time blocks that can be processed in parallel.

    ``key`` identifies a series, ``time`` orders it and is unique within it, and ``block`` is
    non-decreasing over time. None may be null. A task processes either one block or a fixed number
    of rows from each block of one series; results are identical to a window over the whole series.
    """

    key: Sequence[str]
    time: str
    block: Column

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _BLOCK_COLUMN).orderBy(self.time)

    def slide(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``transform(df, window)`` as a sliding window calculation.

        The transform may read at most ``before`` preceding and ``after`` following rows. Interior
        rows have their whole window frame within one block. Boundary rows are computed in a
        series-wide window over only the first and last ``before + after`` rows of each block.
        """
        full_block_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = df.withColumn(_BLOCK_COLUMN, self.block).withColumns(
            {
                "block_row": F.row_number().over(self._in_block()),
                "block_rows": F.count("*").over(full_block_window),
            }
        )
        rows_before = F.col("block_row") - 1
        rows_after = F.col("block_rows") - F.col("block_row")
        is_interior = (rows_before >= before) & (rows_after >= after)
        boundary_size = before + after

        interior = transform(
            numbered.where(F.col("block_rows") > boundary_size), self._in_block()
        )
        boundary = transform(
            numbered.where(
                (rows_before < boundary_size) | (rows_after < boundary_size)
            ),
            Window.partitionBy(*self.key).orderBy(self.time),
        )
        combined = interior.where(is_interior).unionByName(boundary.where(~is_interior))
        return combined.drop(_BLOCK_COLUMN, "block_row", "block_rows")

    def with_first(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the series' earliest value of ``value_col`` to each row."""
        joined = self._join_blocks(
            df, F.min_by(value_col, self.time), F.first, Window.currentRow
        )
        return joined.select(*df.columns, F.col("carried").alias(output_col))

    def with_running_count(
        self, df: DataFrame, flag_col: str, output_col: str
    ) -> DataFrame:
        """Add a per-series running count of true ``flag_col`` values, including the current row."""
        joined = self._join_blocks(df, F.count_if(flag_col), F.sum, -1)
        running_count = F.coalesce("carried", F.lit(0)) + F.count_if(flag_col).over(
            self._in_block()
        )
        return joined.select(*df.columns, running_count.alias(output_col))

    def _join_blocks(
        self,
        df: DataFrame,
        block_agg: Column,
        combine: Callable[[str], Column],
        frame_end: int,
    ) -> DataFrame:
        """Add ``carried``, combining block aggregates from the first to offset ``frame_end``."""
        # A nullable block would add a not-null filter to one join side, forcing a second scan.
        with_blocks = df.withColumn(_BLOCK_COLUMN, F.coalesce(self.block, F.lit(0)))
        window = Window.partitionBy(*self.key).orderBy(_BLOCK_COLUMN)
        running_agg = combine("summary").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        summaries = with_blocks.groupBy(*self.key, _BLOCK_COLUMN).agg(
            block_agg.alias("summary")
        )
        running_summaries = summaries.select(
            *self.key, _BLOCK_COLUMN, running_agg.alias("carried")
        )
        return with_blocks.join(running_summaries, [*self.key, _BLOCK_COLUMN], "left")
