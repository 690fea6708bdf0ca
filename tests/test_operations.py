"""Tests for daily model runs: visibility across sessions, the model catalog and the run log."""

import pytest

from tests.support import (
    make_candle,
    make_coin,
    day,
    hours_after_base,
    rows,
    make_candle_series,
    write_tables,
)
from wickline.errors import FailedChecks
from wickline.models.descriptions import MODEL_COMMENTS
from wickline.models.market import Market
from wickline.plans import queries
from wickline.plans.changes import compare_builds
from wickline.plans.monitor import RunLog, run_with_monitoring
from wickline.plans.published import create_reader_session
from wickline.quality.freshness import DAILY_LIMITS


def test_models_and_descriptions_are_visible_in_new_session(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        historical_prices=make_candle_series("a", [1]),
        coin_metadata=[make_coin("a"), make_coin(None)],
    )
    catalog = queries.model_catalog(spark, data_dir, warehouse.root).collect()
    column_metadata = {
        (row.model, row.column_name): (row.materialized, *row[3:9]) for row in catalog
    }
    assert column_metadata["stg_coins", "coin_id"] == (
        "view",
        1,
        "string",
        True,
        True,
        2,
        1,
    )
    assert column_metadata["mart_price_volatility", "date"] == (
        "table",
        2,
        "date",
        True,
        False,
        0,
        0,
    )
    assert column_metadata["mart_coin_summary", "market_cap_rank"] == (
        "table",
        4,
        "bigint",
        False,
        False,
        1,
        1,
    )
    assert all(row.model_description and row.column_description for row in catalog)

    session = create_reader_session(spark, warehouse.root)
    column_comments = {
        (model, row.col_name): row.comment
        for model in MODEL_COMMENTS
        for row in session.sql(f"DESCRIBE {model}").collect()
    }
    assert column_comments == {
        (row.model, row.column_name): row.column_description for row in catalog
    }


def test_passed_failed_and_stale_runs_are_logged_idempotently(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        coin_metadata=[make_coin("a")],
        historical_prices=make_candle_series("a", [1, 2]),
        price_updates=[
            make_candle("a", n, close, extracted_at=hours_after_base(24))
            for n, close in ((3, 3), (4, None))
        ],
    )
    assert sorted(
        rows(queries.monitored_daily_runs(spark, data_dir, warehouse.root))
    ) == [
        (hours_after_base(3), "pass", "pass", "passed", 0, 0, 2, 1, 1, day(2)),
        (hours_after_base(27), "warn", "pass", "checks_failed", 2, 3, 3, 2, 1, day(3)),
        (hours_after_base(51), "error", "warn", "stale", None, 2, 3, 2, 1, day(3)),
    ]
    assert warehouse.table("mart_daily_returns").version == 2

    market = Market(spark, data_dir)
    run_log = RunLog(warehouse)
    raw_tables = {**market.raw_tables(), "historical_prices": market.all_extracts()}
    with pytest.raises(FailedChecks) as exc_info:
        run_with_monitoring(raw_tables, hours_after_base(27), DAILY_LIMITS, warehouse)
    assert exc_info.value.report.count() == 26
    assert [
        table.read().count()
        for table in (run_log.runs, run_log.alerts, run_log.results)
    ] == [3, 5, 58]


def test_runs_before_any_extraction_publish_nothing(spark, empty_dir):
    assert rows(queries.monitored_daily_runs(spark, empty_dir, days=1)) == [
        (hours_after_base(3), "error", "error", "stale", None, 2, 0, 0, 0, None)
    ]


def test_compare_builds_detects_changes_and_ignores_signed_zero(spark):
    def make_build(*records):
        return {
            "mart": spark.createDataFrame(
                records, "coin_id string, name string, value double"
            )
        }

    old_build = make_build(
        ("same", None, 0.0), ("gone", "x", 1.0), ("changed", "x", None)
    )
    new_build = make_build(
        ("same", None, -0.0), ("added", None, None), ("changed", "X", 1.0)
    )
    assert rows(
        compare_builds(old_build, new_build), "coin_id", "change", "changed_columns"
    ) == [
        ("added", "inserted", None),
        ("changed", "updated", "name,value"),
        ("gone", "deleted", None),
    ]
