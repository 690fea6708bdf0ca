"""Streaming ingestion of candle and chart responses into the raw price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.raw import candle_entries, price_rows
from wickline.schemas import PRICES_SCHEMA
from wickline.session import cached, run_concurrently
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.responses import (
    CHART,
    OHLC,
    answered,
    parse_responses,
    sound_responses,
    unsound_responses,
)
from wickline.sources.warehouse import Warehouse
from wickline.streaming.job import StreamJob


class ResponseIngest(StreamJob):
    """Keeps the latest valid response per coin and endpoint, regardless of arrival order."""

    columns = PRICES_SCHEMA.simpleString()

    def __init__(self, warehouse: Warehouse, universe: DataFrame):
        super().__init__(warehouse, "response_ingest")
        self.universe = universe
        self.responses = warehouse.table("ingest_responses", ["coin_id", "endpoint"])
        self.rejected = warehouse.table("ingest_rejected_responses", ["response_id"])
        self.prices = _IngestedPricesTable(
            warehouse.table("ingest_prices", ["coin_id"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_responses(answered(stream, [OHLC, CHART], self.universe))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        order_cols = ["fetched_at", "response_id", "outcome", OHLC, CHART]
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: self.rejected.upsert(unsound_responses(batch)),
                lambda: self.responses.merge(
                    batch.where(F.col("outcome") == "sound"), order_cols
                ),
            )
        self.prices.catch_up(self.responses)

    def read(self) -> DataFrame:
        return self.prices.read()


class _IngestedPricesTable(DerivedTable):
    """Replaces all of a coin's prices when a newer response arrives, even if it yields no rows."""

    def build(self, source: DataFrame) -> DataFrame:
        candles = candle_entries(sound_responses(source, OHLC))
        return price_rows(candles, sound_responses(source, CHART))

    def revise(self, source: DataFrame, changes: DataFrame) -> Revision:
        coins = changes.select("coin_id").distinct()
        return Revision(
            self.build(source.join(coins, "coin_id", "left_semi")), withdrawn=coins
        )
