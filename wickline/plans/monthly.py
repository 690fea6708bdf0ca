"""Full-history metrics per coin, maintained incrementally from monthly partial aggregates."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import rounded_percent_change
from wickline.models.returns import with_returns
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.stored import filter_by_coins


class MonthlyAggregates(DerivedTable):
    """A table with one row per coin, stored together with its monthly partial aggregates.

    Each month's aggregates exclude its first daily return, so they depend only on that month's
    candles. A batch therefore needs only the candles of the months it affects.
    """

    @abstractmethod
    def of_month(self) -> dict[str, Column]:
        """Return aggregate expressions for one month's candles; the first has a null return."""

    @abstractmethod
    def of_coin(self, monthly_df: DataFrame) -> DataFrame:
        """Roll up the monthly aggregates into the table's rows using :meth:`per_coin`.

        Besides the aggregates from :meth:`of_month`, each month has ``candles``, ``last_date``,
        ``first_close``, ``last_close``, and its first ``daily_return_pct`` and ``is_up_day``.
        """

    @staticmethod
    def per_coin(monthly_df: DataFrame, agg_exprs: Mapping[str, Column]) -> DataFrame:
        """Aggregate by coin, retaining the monthly aggregates for the next incremental update."""
        aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
        return monthly_df.groupBy("coin_id").agg(
            *aliased_exprs, F.collect_list("kept").alias("months")
        )

    def read(self) -> DataFrame:
        return super().read().drop("months")

    def build(self, source_df: DataFrame) -> DataFrame:
        return self._combined(self._months(source_df))

    def revise(self, source_df: DataFrame, changes_df: DataFrame) -> Revision:
        month = F.trunc("date", "month")
        changed_months_df = changes_df.groupBy("coin_id").agg(
            F.collect_set(month).alias("touched")
        )
        recomputed_df = self._months(
            filter_by_coins(
                source_df, changed_months_df, F.array_contains("touched", month)
            )
        )
        stored_df = self.table.read().join(changed_months_df, "coin_id")
        unchanged_months = F.filter(
            "months", lambda month_agg: ~F.array_contains("touched", month_agg["month"])
        )
        unchanged_df = stored_df.select("coin_id", F.inline(unchanged_months))
        return Revision(self._combined(recomputed_df.unionByName(unchanged_df)))

    def _months(self, candles_df: DataFrame) -> DataFrame:
        month = F.trunc("date", "month")
        intra_month_cols = {
            name: F.when(F.col("prev_date") >= month, F.col(name))
            for name in ("daily_return_pct", "is_up_day")
        }
        returns_df = with_returns(candles_df).withColumns(
            {"month": month, **intra_month_cols}
        )
        return returns_df.groupBy("coin_id", "month").agg(
            F.count("*").alias("candles"),
            F.max("date").alias("last_date"),
            F.min_by("close_usd", "date").alias("first_close"),
            F.max_by("close_usd", "date").alias("last_close"),
            *(expr.alias(name) for name, expr in self.of_month().items()),
        )

    def _combined(self, monthly_df: DataFrame) -> DataFrame:
        first_close = F.col("first_close")
        prev_close = F.lag("last_close").over(
            Window.partitionBy("coin_id").orderBy("month")
        )
        derived_cols = {
            "kept": F.struct(*monthly_df.columns[1:]),
            "daily_return_pct": rounded_percent_change(first_close, "previous"),
            "is_up_day": F.when(
                first_close != F.col("previous"), first_close > F.col("previous")
            ),
        }
        return self.of_coin(
            monthly_df.withColumn("previous", prev_close).withColumns(derived_cols)
        )
