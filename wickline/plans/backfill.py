"""Backfill the full price history from all archived responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.raw import stitched_price_rows
from wickline.schemas import CANDLE_KEY, PRICES_SCHEMA
from wickline.session import cached
from wickline.sources.responses import (
    CHART,
    OHLC,
    answered,
    parse_responses,
    sound_responses,
    unsound_responses,
)
from wickline.sources.warehouse import Warehouse


class PriceHistory:
    """Merged price history, partitioned by month so date ranges can be processed independently."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("price_history", [*CANDLE_KEY, "month"], "month")

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the candles from ``first`` through ``last``, pruning other month partitions."""
        return _filter_date_range(self.table.read(), first, last).select(
            *PRICES_SCHEMA.names
        )

    def rebuild(
        self,
        responses_df: DataFrame,
        first: date | None = None,
        last: date | None = None,
        strict: bool = False,
    ) -> None:
        """Overwrite the full history, or only the dates from ``first`` through ``last``."""
        with cached(
            parse_responses(answered(responses_df, [OHLC, CHART]))
        ) as parsed_df:
            rejected_df = unsound_responses(parsed_df)
            self.warehouse.quarantine("rejected_history_responses", rejected_df, strict)
            prices_df = stitched_price_rows(
                sound_responses(parsed_df, OHLC), sound_responses(parsed_df, CHART)
            )
            with_month_df = prices_df.withColumn("month", F.trunc("date", "month"))
            backfill_df = _filter_date_range(with_month_df, first, last)
            if (first or last) and self.table.version:
                self.table.upsert(
                    backfill_df,
                    withdrawn=_filter_date_range(self.table.read(), first, last),
                )
            else:
                self.table.replace(backfill_df)


def _filter_date_range(
    df: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    if first:
        df = df.where(
            (F.col("month") >= first.replace(day=1)) & (F.col("date") >= first)
        )
    if last:
        df = df.where((F.col("month") <= last) & (F.col("date") <= last))
    return df
