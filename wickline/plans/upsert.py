"""Upsert new extracts into stored tables instead of overwriting them."""

import math
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.staging import (
    CANDLE_PRECEDENCE,
    COIN_PRECEDENCE,
    valid_coins,
    valid_candles,
)
from wickline.quality.records import find_invalid_candles
from wickline.schemas import CANDLE_KEY, COIN_ATTRIBUTES, COINS_SCHEMA, PRICES_SCHEMA
from wickline.session import run_concurrently
from wickline.sources.stored import StoredTable
from wickline.sources.warehouse import Warehouse

_BUCKETS_PER_DAY = 64


class CandleStore:
    """Stores the current candle per coin and date, with a separate table for rejected rows."""

    def __init__(self, warehouse: Warehouse, name: str = "current_candles"):
        self.table = warehouse.daily_table(name)
        self.rejected = warehouse.table(f"{name}_rejected", PRICES_SCHEMA.names)

    def read(self) -> DataFrame:
        """Return the stored candles with the raw price table's schema."""
        return self.table.read().select(*PRICES_SCHEMA.names)

    def start_from(self, history: DataFrame) -> None:
        """Load the initial history unless the table is already initialized."""
        if not self.table.version:
            self.table.merge(valid_candles(history), CANDLE_PRECEDENCE)

    def merge(self, updates: DataFrame) -> None:
        """Upsert valid candles, ignoring stale rows and recording invalid rows as rejected."""
        run_concurrently(
            self.table.spark,
            lambda: self.table.merge(valid_candles(updates), CANDLE_PRECEDENCE),
            lambda: _record_rejected_rows(self.rejected, find_invalid_candles(updates)),
        )


class CoinStore:
    """Stores the current staged row per coin, with a separate table for rejected rows."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("current_coins", ["coin_id"])
        self.rejected = warehouse.table("current_coins_rejected", COINS_SCHEMA.names)

    def read(self) -> DataFrame:
        """Return the stored coins with the raw coin table's schema."""
        return self.table.read().select(*COINS_SCHEMA.names)

    def start_from(self, coins: DataFrame) -> None:
        """Load the initial coin dimension unless the table is already initialized."""
        if not self.table.version:
            self._merge(coins)

    def merge(self, snapshots: DataFrame) -> DataFrame:
        """Upsert snapshots and return every coin with its ``merge_action``.

        The action is ``inserted``, ``updated`` (a column other than the extraction time changed)
        or ``unchanged``. Older snapshots never overwrite newer ones, and no coin is deleted.
        """
        self.start_from(snapshots.limit(0))
        attributes = F.struct(*COIN_ATTRIBUTES)
        before = self.read().select("coin_id", attributes.alias("before"))
        self._merge(snapshots)
        action = (
            F.when(F.col("before").isNull(), "inserted")
            .when(F.col("before") == attributes, "unchanged")
            .otherwise("updated")
        )
        joined = self.read().join(before, "coin_id", "left")
        return joined.select(*COINS_SCHEMA.names, action.alias("merge_action"))

    def _merge(self, coins: DataFrame) -> None:
        null_keys = coins.where(F.col("coin_id").isNull()).withColumn(
            "reason", F.lit("null_key")
        )
        _record_rejected_rows(self.rejected, null_keys)
        self.table.merge(valid_coins(coins), COIN_PRECEDENCE)


def split_into_batches(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split updates into at most ``max_batches`` batches, ordered by extraction date.

    Every row is in exactly one batch. Each day is hash-bucketed by key to balance batch sizes,
    so even a single extraction can produce several batches.
    """
    day = F.coalesce(F.unix_date(F.col("extracted_at").cast("date")), F.lit(0)).cast(
        "long"
    )
    key_cols = [name for name in CANDLE_KEY if name in updates.columns]
    bucket = day * _BUCKETS_PER_DAY + F.pmod(
        F.xxhash64(*key_cols), F.lit(_BUCKETS_PER_DAY)
    )
    bucket_sizes = sorted(updates.groupBy(bucket).count().collect())
    total_rows = sum(size for _, size in bucket_sizes)
    row_offsets = accumulate((size for _, size in bucket_sizes), initial=0)
    batch_starts = {}
    for (bucket_id, size), offset in zip(bucket_sizes, row_offsets):
        batch_starts.setdefault(
            int((offset + size / 2) * max_batches / total_rows), bucket_id
        )
    bounds = [-math.inf, *list(batch_starts.values())[1:], math.inf]
    return [
        updates.where((bucket >= low) & (bucket < high))
        for low, high in pairwise(bounds)
    ]


def _record_rejected_rows(table: StoredTable, rejected: DataFrame) -> None:
    """Upsert rejected rows keyed by their content, so replaying a batch is idempotent."""
    table.upsert(rejected.groupBy(*rejected.columns).agg(F.count("*").alias("copies")))
