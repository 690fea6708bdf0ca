"""Test batch job outputs, idempotency, recovery after interruption and invalid input handling."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import (
    BASE_TIMESTAMP,
    make_candle,
    make_coin,
    day,
    hours_after_base,
    response,
    rows,
    make_candle_series,
    table,
    write_tables,
)
from wickline.errors import RejectedInputError
from wickline.models import marts, staging
from wickline.models.returns import daily_returns
from wickline.models.sql import COIN_SUMMARY_MART
from wickline.plans import incremental, queries, refresh
from wickline.plans.backfill import PriceHistory
from wickline.plans.upsert import CandleStore, CoinStore, split_into_batches
from wickline.quality.sql import QUALITY_REPORT
from wickline.registry import QUERIES
from wickline.schemas import PRICES_SCHEMA
from wickline.sources.tables import read_table

JANUARY_MS = 1_704_067_200_000
FEBRUARY_MS = 1_706_745_600_000


def make_candles_payload(*closes_by_time):
    return str([[ts_ms, 1, 1, 1, close] for ts_ms, close in closes_by_time])


@pytest.mark.parametrize(
    ("name", "quarantine"),
    [
        ("backfill_price_history", "rejected_history_responses"),
        ("stream_response_ingest", "ingest_rejected_responses"),
    ],
)
def test_malformed_responses_are_quarantined(
    spark, tmp_path, warehouse, name, quarantine
):
    # The second payload simulates a response body truncated in transit.
    responses = [
        response(1, "a", "ohlc", make_candles_payload((0, 1))),
        response(2, "a", "ohlc", "[[1,"),
    ]
    data_dir = write_tables(
        tmp_path / "data", api_responses=responses, coin_universe=[{"coin_id": "a"}]
    )
    QUERIES[name](spark, data_dir, warehouse.root)
    assert rows(warehouse.table(quarantine).read(), "response_id", "reason") == [
        (2, "not_json")
    ]


def test_end_to_end_pipeline_writes_quality_and_freshness_reports(
    spark, tmp_path, warehouse
):
    responses = [response(1, "a", "coin", '{"id": "a", "symbol": "s"}')]
    data_dir = write_tables(
        tmp_path / "data", api_responses=responses, coin_universe=[{"coin_id": "a"}]
    )
    queries.responses_to_marts(
        spark, data_dir, warehouse.root, as_of=hours_after_base(26)
    )
    failed_checks_df = warehouse.table("quality_report").read().where("status = 'fail'")
    assert rows(failed_checks_df, "layer", "column_name") == [
        ("seed", "name"),
        ("staging", "name"),
    ]
    assert rows(warehouse.table("source_freshness").read(), "table_name", "status") == [
        ("coin_metadata", "warn"),
        ("historical_prices", "error"),
    ]


def test_rejected_input_is_not_retried():
    attempts = []

    def reject_input():
        attempts.append("load")
        raise RejectedInputError

    with pytest.raises(RejectedInputError):
        refresh.RetryPolicy(times=3).run("load", reject_input)
    assert attempts == ["load"]


def test_backfill_rebuilds_only_requested_date_range(spark, warehouse):
    def make_responses_df(*closes_by_time):
        responses = [response(1, "A", "ohlc", make_candles_payload(*closes_by_time))]
        return table(spark, "api_responses", responses)

    history = PriceHistory(warehouse)
    history.rebuild(
        make_responses_df((JANUARY_MS, 1), (FEBRUARY_MS, 1), (FEBRUARY_MS + 10**8, 1))
    )
    history.rebuild(
        make_responses_df((JANUARY_MS, 2), (FEBRUARY_MS, 2)), first=date(2024, 2, 1)
    )
    assert rows(history.read(), "date", "close_usd") == [(day(1), 1), (day(32), 2)]
    assert rows(history.read(last=day(31)), "coin_id", "date") == [("a", day(1))]


def test_batches_contain_each_update_exactly_once(spark, small_dir):
    updates_df = read_table(spark, small_dir, "price_updates")
    first_df, second_df, third_df = split_into_batches(updates_df, 3)
    assert not any(batch_df.isEmpty() for batch_df in (first_df, second_df, third_df))
    union_df = first_df.union(second_df).union(third_df)
    assert rows(union_df, "coin_id", "extracted_at") == rows(
        updates_df, "coin_id", "extracted_at"
    )


def test_single_extraction_is_split_into_balanced_batches(spark):
    batches = split_into_batches(
        table(spark, "price_updates", make_candle_series("a", [1] * 90)), 3
    )
    assert [batch_df.count() for batch_df in batches] == pytest.approx(
        [30, 30, 30], abs=4
    )


def test_candle_upsert_and_quarantine_are_idempotent(spark, warehouse):
    store = CandleStore(warehouse)
    store.start_from(
        table(spark, "historical_prices", make_candle_series("a", [1, 2, 3]))
    )
    updates = [
        make_candle("A", 1, 9, extracted_at=hours_after_base(1)),
        make_candle("a", 2, 9, extracted_at=hours_after_base(-1)),
        *[make_candle("a", 3, None, extracted_at=hours_after_base(1))] * 2,
    ]
    for _ in range(2):
        store.merge(table(spark, "price_updates", updates))
    assert rows(store.read(), "date", "close_usd") == [
        (day(1), 9),
        (day(2), 2),
        (day(3), 3),
    ]
    assert rows(store.rejected.read(), "reason", "copies") == [("null_close", 2)]


def test_coin_upsert_reports_merge_action_per_coin(spark, warehouse):
    store = CoinStore(warehouse)
    store.start_from(
        table(spark, "coin_metadata", [make_coin("a"), make_coin("b"), make_coin("c")])
    )
    snapshots = [
        make_coin("A", name="A COIN", extracted_at=hours_after_base(1)),
        make_coin("b", name=None, extracted_at=hours_after_base(1)),
        make_coin("c", name="older", extracted_at=hours_after_base(-1)),
        make_coin("d"),
        make_coin(None),
    ]
    merged_df = store.merge(table(spark, "coin_snapshots", snapshots))
    assert rows(merged_df, "coin_id", "name", "extracted_at", "merge_action") == [
        ("a", "A Coin", hours_after_base(1), "unchanged"),
        ("b", None, hours_after_base(1), "updated"),
        ("c", "A Coin", BASE_TIMESTAMP, "unchanged"),
        ("d", "A Coin", BASE_TIMESTAMP, "inserted"),
    ]
    assert rows(store.rejected.read(), "coin_id", "reason") == [(None, "null_key")]


@pytest.mark.parametrize("buckets", [0, 3])
def test_marts_update_incrementally_and_match_full_rebuild_after_restart(
    spark, warehouse, buckets
):
    warehouse.buckets = buckets

    def make_cyclic_candles(coin_id, first_day, count):
        return [
            make_candle(
                coin_id,
                n,
                10 + n * 7 % 5,
                high_usd=20 + (n + len(coin_id)) % 3,
                low_usd=1,
            )
            for n in range(first_day, first_day + count)
        ]

    history = [
        *make_cyclic_candles("corrected", 1, 70),
        *make_cyclic_candles("late", 5, 10),
        *make_cyclic_candles("idle", 1, 70),
    ]
    correction = [make_candle("corrected", 35, 3, extracted_at=hours_after_base(1))]
    stale_update = make_candle("idle", 9, 5, extracted_at=hours_after_base(-1))
    updates = [
        make_candle("late", 2, 4),
        *make_cyclic_candles("new", 69, 3),
        stale_update,
    ]
    coins_df = staging.current_coins(table(spark, "coin_metadata", [make_coin("late")]))

    def open_tables():
        return CandleStore(warehouse), [
            incremental.DailyReturnsMart(warehouse, coins_df),
            incremental.PriceVolatilityMart(warehouse),
            incremental.CoinSummaryMart(warehouse, coins_df),
        ]

    store, downstream_marts = open_tables()
    store.start_from(table(spark, "historical_prices", history))
    incremental.apply_updates(store, downstream_marts, [])
    store.merge(table(spark, "price_updates", correction))

    store, (daily_mart, volatility_mart, summary_mart) = open_tables()
    batch_df = table(spark, "price_updates", correction + updates)
    incremental.apply_updates(
        store, [daily_mart, volatility_mart, summary_mart], [batch_df]
    )

    all_prices_df = table(spark, "historical_prices", history + correction + updates)
    returns_df = daily_returns(staging.current_candles(all_prices_df))
    assert store.read().columns == PRICES_SCHEMA.names
    assert rows(daily_mart.read()) == rows(
        marts.daily_returns_mart(returns_df, coins_df)
    )
    assert rows(volatility_mart.read()) == rows(marts.price_volatility_mart(returns_df))
    assert rows(summary_mart.read()) == rows(
        marts.coin_summary_mart(returns_df, coins_df)
    )

    def get_changed_date_ranges(mart):
        ranges_df = (
            mart.table.changes(since=1)
            .groupBy("coin_id")
            .agg(F.min("date"), F.max("date"))
        )
        return {
            coin_id: (min_date, max_date)
            for coin_id, min_date, max_date in ranges_df.collect()
        }

    assert get_changed_date_ranges(daily_mart) == {
        "corrected": (day(35), day(70)),
        "late": (day(2), day(14)),
        "new": (day(69), day(71)),
    }
    reranked_dates = rows(
        volatility_mart.table.changes(since=1).where("coin_id = 'idle'"), "date"
    )
    assert reranked_dates == [(day(35),)]
    assert rows(summary_mart.table.changes(since=1), "coin_id") == [
        ("corrected",),
        ("late",),
        ("new",),
    ]


@pytest.mark.parametrize("name", ["daily_returns", "coin_summary"])
def test_coin_rename_updates_all_rows_for_that_coin_only(
    spark, tmp_path, warehouse, name
):
    def run_incremental_job(coin_name, updates):
        data_dir = write_tables(
            tmp_path / coin_name,
            historical_prices=make_candle_series("a", [1, 2])
            + make_candle_series("b", [1, 2]),
            coin_metadata=[make_coin("a", name=coin_name), make_coin("b")],
            price_updates=updates,
        )
        return QUERIES[f"incremental_{name}"](spark, data_dir, warehouse.root)

    run_incremental_job("old", [])
    mart_table = warehouse.table(f"live_{name}")
    previous_version = mart_table.version
    mart_df = run_incremental_job("new", [make_candle("a", 3, 4)])
    assert set(rows(mart_df, "coin_id", "name")) == {("a", "New"), ("b", "A Coin")}
    assert set(rows(mart_table.changes(since=previous_version), "coin_id")) == {("a",)}
