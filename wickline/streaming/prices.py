"""Streaming jobs for the intraday price feed: latest quotes, hourly candles and move alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.intraday import hourly_candles, detect_price_jumps
from wickline.functions.time import HOUR_MS, time_bucket
from wickline.models.marts import COIN_LABEL_COLUMNS, with_coin_labels
from wickline.models.staging import POINT_PRECEDENCE, valid_points
from wickline.operators.latest import get_latest_per_key
from wickline.schemas import POINT_KEY, POINT_NUMBERS
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.stored import StoredTable, filter_by_periods
from wickline.sources.warehouse import Warehouse
from wickline.streaming.job import StreamJob


class LatestQuotes(StreamJob):
    """Maintains each coin's latest valid point, enriched with its name, ticker and rank.

    The state is only one point per coin, so it is kept in Spark's state store.
    """

    columns = """coin_id string, name string, symbol string, market_cap_rank long, ts_ms long,
        price_usd double, volume_usd double, market_cap_usd double, fetched_at timestamp_ntz"""

    def __init__(self, warehouse: Warehouse, coins: DataFrame):
        super().__init__(warehouse, "latest_quotes")
        self.coins = coins
        self.quotes = warehouse.table("latest_quotes", ["coin_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_per_key(
            valid_points(stream), ["coin_id"], ["ts_ms", *POINT_PRECEDENCE]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        labelled = with_coin_labels(batch, self.coins)
        self.quotes.upsert(
            labelled.select(
                "coin_id", *COIN_LABEL_COLUMNS, "ts_ms", *POINT_NUMBERS, "fetched_at"
            )
        )

    def read(self) -> DataFrame:
        return self.quotes.read()


class _PointStreamJob(StreamJob):
    """Merges each batch into an hour-partitioned points table, then refreshes a derived table."""

    def __init__(self, warehouse: Warehouse, name: str, result: DerivedTable):
        super().__init__(warehouse, name)
        self.points = warehouse.table(f"{name}_points", [*POINT_KEY, "hour"], "hour")
        self.result = result

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_points(stream).withColumn("hour", _hour_slot())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.points.merge(batch, POINT_PRECEDENCE)
        self.result.catch_up(self.points)

    def read(self) -> DataFrame:
        return self.result.read()


class HourlyCandles(_PointStreamJob):
    """Maintains hourly candles, recomputing affected hours so corrections leave no stale values."""

    columns = """coin_id string, hour_start timestamp_ntz, open_usd double, high_usd double,
        low_usd double, close_usd double, volume_usd double, market_cap_usd double,
        points long"""

    def __init__(self, warehouse: Warehouse):
        table = warehouse.table("hourly_candles", ["coin_id", "hour_start"])
        super().__init__(warehouse, "hourly_candles", _CandlesTable(table))


class MoveAlerts(_PointStreamJob):
    """Detects price jumps between consecutive points at most an hour apart.

    Late points can insert, update or delete alerts.
    """

    columns = """coin_id string, ts_ms long, price_usd double, prev_ts_ms long,
        prev_price_usd double, move_pct double"""

    def __init__(self, warehouse: Warehouse, limit_pct: float = 5):
        table = warehouse.table("move_alerts", POINT_KEY)
        super().__init__(warehouse, "move_alerts", _AlertsTable(table, limit_pct))


class _CandlesTable(DerivedTable):
    def build(self, source: DataFrame) -> DataFrame:
        return hourly_candles(source)

    def revise(self, source: DataFrame, changes: DataFrame) -> Revision:
        hours = _get_surrounding_hours(changes, 0, 0)
        return Revision(
            hourly_candles(
                _filter_by_hours(filter_by_periods(source, hours, "hour"), hours)
            )
        )


class _AlertsTable(DerivedTable):
    """Recomputes alerts for each changed hour and the hour after it.

    A point affects its own alert and that of the next point, which is at most an hour later.
    """

    def __init__(self, table: StoredTable, limit_pct: float):
        super().__init__(table)
        self.limit_pct = limit_pct

    def build(self, source: DataFrame) -> DataFrame:
        return detect_price_jumps(source, self.limit_pct, max_gap_ms=HOUR_MS)

    def revise(self, source: DataFrame, changes: DataFrame) -> Revision:
        affected_hours = _get_surrounding_hours(changes, 0, 1)
        input_hours = _get_surrounding_hours(changes, 1, 1)
        alerts = self.build(
            _filter_by_hours(
                filter_by_periods(source, input_hours, "hour"), input_hours
            )
        )
        return Revision(
            _filter_by_hours(alerts, affected_hours),
            _filter_by_hours(self.table.read(), affected_hours),
        )


def _hour_slot() -> Column:
    return time_bucket("ts_ms", HOUR_MS)


def _get_surrounding_hours(points: DataFrame, before: int, after: int) -> DataFrame:
    """Return distinct (coin, hour) pairs within ``[hour - before, hour + after]`` of each point."""
    coin_hours = points.select("coin_id", _hour_slot().alias("hour")).distinct()
    expanded_hour = F.explode(F.sequence(F.col("hour") - before, F.col("hour") + after))
    return (
        coin_hours.withColumn("hour", expanded_hour).distinct()
        if before or after
        else coin_hours
    )


def _filter_by_hours(points: DataFrame, hours: DataFrame) -> DataFrame:
    matched = points.withColumn("hour", _hour_slot()).join(
        hours, ["coin_id", "hour"], "left_semi"
    )
    return matched.select(*points.columns)
