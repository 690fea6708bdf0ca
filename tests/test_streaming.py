"""Streaming jobs match batch results regardless of arrival order, batching and restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from tests.support import make_arrow_table, hours_after_base, point, rows, table
from wickline.functions.time import DAY_MS, MINUTE_MS
from wickline.sources.tables import stream_table
from wickline.streaming.health import FeedQuality, FeedSessions
from wickline.streaming.prices import HourlyCandles, MoveAlerts

# (job, source table, sink table). Each job is interrupted after writing to the sink table.
STREAMS = [
    ("stream_response_ingest", "api_responses", "ingest_responses"),
    ("stream_coin_risk", "price_updates", "coin_risk_candles"),
    ("stream_hourly_candles", "chart_points", "hourly_candles_points"),
    ("stream_latest_quotes", "chart_points", "latest_quotes"),
    ("stream_move_alerts", "chart_points", "move_alerts_points"),
    ("stream_feed_sessions", "chart_points", "feed_sessions"),
    ("stream_feed_quality", "chart_points", "feed_quality_first_arrivals"),
    ("stream_feed_quality", "chart_points", "feed_quality"),
]


def test_running_job_processes_new_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "chart_points.parquet"
    landing_dir.mkdir()
    job = HourlyCandles(warehouse)
    query = job.start(
        stream_table(spark, str(tmp_path), "chart_points"), every="100 milliseconds"
    )
    try:
        for hours, price in enumerate([9, 2]):
            batch = make_arrow_table(
                "chart_points",
                [point("a", 0, price, fetched_at=hours_after_base(hours))],
            )
            pq.write_table(batch, tmp_path / "draft")
            (tmp_path / "draft").rename(landing_dir / f"{hours}.parquet")
            query.processAllAvailable()
            assert rows(job.read(), "high_usd", "points") == [(price, 1)]
    finally:
        query.stop()


def test_feed_quality_rejects_report_from_different_checkpoint(spark, warehouse):
    job = FeedQuality(warehouse)
    with pytest.raises(ValueError, match="does not belong"):
        job.apply(job.prepare(table(spark, "chart_points", [])), 5)


def process_points(spark, job, *points):
    job.apply(job.prepare(table(spark, "chart_points", points)), 0)
    return job.read()


def test_late_point_retracts_alert_across_midnight_and_correction_triggers_alert(
    spark, warehouse
):
    job = MoveAlerts(warehouse)
    start_ms, middle_ms, end_ms = (
        DAY_MS + minutes * MINUTE_MS for minutes in (-50, -10, 10)
    )
    alerts = process_points(
        spark, job, point("a", start_ms, 100), point("a", end_ms, 106)
    )
    assert rows(alerts, "ts_ms", "move_pct") == [(end_ms, 6)]
    assert rows(process_points(spark, job, point("a", middle_ms, 103))) == []
    alerts = process_points(
        spark, job, point("a", middle_ms, 106, fetched_at=hours_after_base(1))
    )
    assert rows(alerts, "ts_ms", "move_pct") == [(middle_ms, 6)]


def test_late_points_merge_sessions_and_shorten_next_outage(spark, warehouse):
    job = FeedSessions(warehouse, max_gap_ms=15)
    process_points(spark, job, *(point("a", ts_ms, None) for ts_ms in (0, 30, 100)))
    sessions = process_points(
        spark, job, *(point("A", ts_ms, 1) for ts_ms in (0, 15, 45))
    )
    assert rows(sessions) == [("a", 0, 45, 4, None), ("a", 100, 100, 1, 55)]
