"""Intraday feed monitoring: uptime sessions and data quality metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import is_positive
from wickline.functions.text import lower_case
from wickline.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    time_bucket_start,
    time_bucket,
    to_epoch_ms,
)
from wickline.schemas import POINT_KEY
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.stored import StoredTable, filter_by_periods
from wickline.sources.warehouse import Warehouse
from wickline.streaming.job import StreamJob

_STORED_POINT_KEY = [*POINT_KEY, "hour"]


class FeedSessions(StreamJob):
    """Sessionizes each coin's points, valid or not, splitting on gaps over ``max_gap_ms``."""

    columns = (
        "coin_id string, start_ms long, end_ms long, points long, outage_before_ms long"
    )

    def __init__(self, warehouse: Warehouse, max_gap_ms: int = 15 * MINUTE_MS):
        super().__init__(warehouse, "feed_sessions")
        self.times = warehouse.table("feed_sessions_times", _STORED_POINT_KEY, "hour")
        table = warehouse.table("feed_sessions", ["coin_id", "start_ms"])
        self.sessions = _SessionsTable(table, max_gap_ms)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_key_columns(stream).select(*_STORED_POINT_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.times.merge(batch, order=[])
        self.sessions.catch_up(self.times)

    def read(self) -> DataFrame:
        return self.sessions.read()


class _SessionsTable(DerivedTable):
    """Merges new timestamps into the stored sessions.

    Sessions only grow or merge, so previously processed timestamps need not be read again.
    """

    def __init__(self, table: StoredTable, max_gap_ms: int):
        super().__init__(table)
        self.max_gap_ms = max_gap_ms

    def build(self, source: DataFrame) -> DataFrame:
        return self._join_up(self._spans(source))

    def revise(self, source: DataFrame, changes: DataFrame) -> Revision:
        earliest_changes = changes.groupBy("coin_id").agg(
            F.min("ts_ms").alias("first_new_ms")
        )
        existing = self.table.read().join(earliest_changes, "coin_id")
        intervals = self._spans(changes)
        merged = self._join_up(
            intervals.unionByName(existing.select(*intervals.columns))
        )
        affected = merged.join(earliest_changes, "coin_id").where(
            F.col("end_ms") >= F.col("first_new_ms")
        )
        return Revision(
            affected.drop("first_new_ms"),
            withdrawn=existing.where(F.col("start_ms") > F.col("first_new_ms")),
        )

    def _spans(self, timestamps: DataFrame) -> DataFrame:
        """Pre-aggregate timestamps into one interval per coin and ``max_gap_ms`` time bucket.

        Points in the same bucket always share a session, regardless of the feed's density.
        """
        bucket = time_bucket("ts_ms", self.max_gap_ms).alias("slot")
        return (
            timestamps.groupBy("coin_id", bucket)
            .agg(
                F.min("ts_ms").alias("start_ms"),
                F.max("ts_ms").alias("end_ms"),
                F.count("*").alias("points"),
            )
            .drop("slot")
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        coin_window = Window.partitionBy("coin_id").orderBy("start_ms")
        prev_max_end = F.max("end_ms").over(
            coin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn("silence", F.col("start_ms") - prev_max_end)
            .withColumn(
                "session",
                F.count_if(F.col("silence") > self.max_gap_ms).over(coin_window),
            )
            .groupBy("coin_id", "session")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("points").alias("points"),
                F.min_by("silence", "start_ms").alias("outage_before_ms"),
            )
            .drop("session")
        )


class FeedQuality(StreamJob):
    """Tracks row counts, bad prices, late rows, maximum delay and redeliveries per arrival hour.

    The counts are additive, so each batch must be applied exactly once. Batch ``n`` writes version
    ``n + 1`` of both tables, and a replay skips any table that already has that version.
    """

    columns = """hour_start timestamp_ntz, rows_received long, bad_prices long, late_rows long,
        max_delay_ms long, redeliveries long"""
    _COUNTS = ("rows_received", "bad_prices", "late_rows")

    def __init__(self, warehouse: Warehouse, late_after_ms: int = HOUR_MS):
        super().__init__(warehouse, "feed_quality")
        self.late_after_ms = late_after_ms
        self.firsts = warehouse.table(
            "feed_quality_first_arrivals", _STORED_POINT_KEY, "hour"
        )
        self.report = warehouse.table("feed_quality", ["hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_ms = to_epoch_ms("fetched_at").alias("arrival_ms")
        return _with_key_columns(stream).select(
            *_STORED_POINT_KEY, "price_usd", arrival_ms
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.report.version not in (batch_id, batch_id + 1):
            raise ValueError(
                f"{self.checkpoint} does not belong to {self.report.folder.path}"
            )
        if self.firsts.version <= batch_id:
            # The merge keeps the greatest value, so negate the hour to keep the earliest arrival.
            negated_hour = -time_bucket("arrival_ms", HOUR_MS)
            self.firsts.merge(
                batch.withColumn("earliness", negated_hour), ["earliness"]
            )
        if self.report.version <= batch_id:
            self.report.upsert(self._revised_hours(batch, batch_id))

    def read(self) -> DataFrame:
        return self.report.read()

    def _revised_hours(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for the hours affected by the batch.

        An hour's redeliveries are its received rows minus its first arrivals.
        """
        delay_ms = F.col("arrival_ms") - F.col("ts_ms")
        arrivals = batch.select(
            time_bucket("arrival_ms", HOUR_MS).alias("hour"),
            F.lit(1).alias("rows_received"),
            F.when(is_positive("price_usd"), 0).otherwise(1).alias("bad_prices"),
            (delay_ms > self.late_after_ms).cast("int").alias("late_rows"),
            delay_ms.alias("max_delay_ms"),
            F.lit(1).alias("redeliveries"),
        )
        adjustments = self._first_arrival_credits(batch_id)
        changes = arrivals.unionByName(
            adjustments, allowMissingColumns=True
        ).withColumns(
            {
                "hour_start": time_bucket_start(F.col("hour") * HOUR_MS, HOUR_MS),
                "is_touched": F.lit(True),
            }
        )
        if batch_id:
            changes = changes.unionByName(self.report.read(), allowMissingColumns=True)
        totals = changes.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS),
            F.max("max_delay_ms").alias("max_delay_ms"),
            F.sum("redeliveries").alias("redeliveries"),
            F.bool_or("is_touched").alias("is_touched"),
        )
        return totals.where("is_touched").drop("is_touched")

    def _first_arrival_credits(self, batch_id: int) -> DataFrame:
        """Return the adjustments that exclude first arrivals from the redelivery counts.

        If an earlier arrival is found for a point, its previous first arrival becomes a redelivery.
        """

        def build_adjustments(first_arrivals: DataFrame, delta: int) -> DataFrame:
            hour = (-F.col("earliness")).alias("hour")
            return first_arrivals.select(hour, F.lit(delta).alias("redeliveries"))

        if not batch_id:
            return build_adjustments(self.firsts.read(), -1)
        new_first_arrivals = self.firsts.changes(since=batch_id)
        previous = filter_by_periods(
            self.firsts.read(as_of=batch_id), new_first_arrivals, "hour"
        )
        superseded = previous.join(new_first_arrivals, _STORED_POINT_KEY, "left_semi")
        return build_adjustments(new_first_arrivals, -1).unionByName(
            build_adjustments(superseded, 1)
        )


def _with_key_columns(points: DataFrame) -> DataFrame:
    hour = time_bucket("ts_ms", HOUR_MS)
    return points.withColumns({"coin_id": lower_case("coin_id"), "hour": hour})
