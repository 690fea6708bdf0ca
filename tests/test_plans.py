"""Tests for the physical plan properties that determine whether the queries scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_candle,
    day,
    get_executed_plan_nodes,
    hours_after_base,
    metered_writes,
    point,
    rows,
    make_candle_series,
    settings,
    table,
)
from wickline.functions.time import HOUR_MS
from wickline.models.marts import price_volatility_mart
from wickline.models.returns import ranged_returns
from wickline.operators.joins import skew_join
from wickline.operators.ranking import exact_medians, with_rank
from wickline.plans import incremental
from wickline.plans.backfill import PriceHistory
from wickline.plans.upsert import CandleStore
from wickline.registry import QUERIES
from wickline.sources.tables import read_table
from wickline.sources.warehouse import Warehouse
from wickline.streaming.health import FeedQuality, FeedSessions
from wickline.streaming.prices import HourlyCandles, MoveAlerts

PER_COIN_QUERIES = [
    "calendar_gaps",
    "calendar_volatility",
    "depeg_episodes",
    "direction_streaks",
    "filled_daily_prices",
    "max_drawdown",
    "monthly_liquidity",
    "moving_average_backtest",
    "range_volatility",
    "resampled_candles",
    "return_outliers",
    "rising_volatility_spells",
    "risk_adjusted_returns",
    "rolling_value_at_risk",
    "stale_price_runs",
    "summary_as_known_at",
    "supply_jumps",
    "trailing_returns",
    "trailing_stop_backtest",
    "value_at_risk_coverage",
    "volume_surges",
]


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan_of(spark, tiny_dir):
    """Disable auto-broadcast to simulate large tables and yield a function that explains a query."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with settings(spark, large_table_conf):
        yield lambda name: get_explain_output(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize("name", PER_COIN_QUERIES)
def test_per_coin_queries_shuffle_once_to_deduplicate_and_once_by_coin(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"Exchange ", plan)) == 2
    assert "Aggregate" in plan.rpartition("Exchange ")[2]
    assert not re.search("Python|Pandas|SinglePartition|Join", plan)


@pytest.mark.parametrize(
    "name", ["rolling_sharpe", "realized_volatility", "market_overview"]
)
def test_date_partitioned_windows_only_sum_band_counts(plan_of, name):
    date_windows = re.findall(r"Window \[(.*)\], \[date#\d+\]", plan_of(name))
    assert date_windows
    assert all(window.startswith("sum(size#") for window in date_windows)


@pytest.mark.parametrize(
    ("operator", "share"), [(with_rank, 1.1), (exact_medians, 0.3)]
)
def test_ranks_shuffle_rows_once_and_medians_shuffle_only_middle_band(
    spark, plan_of, operator, share
):
    """The middle band holds 10% of the values and is shuffled twice: to count and to sort."""
    values_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id coin_id", "id % 3 date", "id / 1e3 value"
    )
    nodes = get_executed_plan_nodes(operator(values_df, "date", "value", "result"))
    shuffle_metrics = (node.metrics().get("shuffleRecordsWritten") for node in nodes)
    assert (
        0
        < sum(metric.get().value() for metric in shuffle_metrics if metric.isDefined())
        < share * 30_000
    )


def test_ranking_spreads_tied_rows_across_tasks_without_aqe(spark, plan_of):
    tied_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id coin_id", "1 date", "1.5D value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_rank(tied_df, "date", "value", "rank", piece_rows=200)
        partition_counts = (
            ranked_df.groupBy(F.spark_partition_id(), "rank").count().collect()
        )
    assert {row["rank"] for row in partition_counts} == {1}
    assert max(row["count"] for row in partition_counts) < 30_000 / 4


def test_top_movers_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("daily_top_movers"))


@pytest.mark.parametrize(
    "name", ["risk_vs_return", "rank_tier_rollup", "lookback_coin_summary"]
)
def test_unbounded_tables_have_no_forced_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["benchmark_priced_points", "beta_to_majors", "returns_with_past_rank"]
)
def test_time_based_joins_avoid_nested_loops_and_cartesian_products(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert not re.search("volume_usd|market_cap_usd", plan_of("max_drawdown"))
    assert "payload" not in plan_of("request_outcomes")
    pushed_filters = "".join(
        re.findall(r"PushedFilters: \[(.*?)\]", plan_of("lookback_coin_summary"))
    )
    assert "GreaterThanOrEqual(date,2024-04-01)" in pushed_filters
    assert "GreaterThan(close_usd,0.0)" in pushed_filters


def test_selected_coins_are_broadcast_to_filter_prices_before_shuffle(spark, tiny_dir):
    plan = get_explain_output(QUERIES["volatility_history"](spark, tiny_dir))
    assert plan.index("partial_max") < plan.index("BroadcastHashJoin")


def test_history_range_read_prunes_month_partitions(
    spark, tiny_dir, warehouse, plan_of
):
    history = PriceHistory(warehouse)
    responses_df = read_table(spark, tiny_dir, "api_responses")
    history.rebuild(responses_df)
    history.rebuild(responses_df, first=day(100))
    scans = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_explain_output(history.read(first=day(160)))
    )
    assert len(scans) == 3
    assert all(">= 2024-06-01" in scan for scan in scans)


def test_joining_updates_does_not_shuffle_bucketed_history(spark, warehouse, plan_of):
    store = CandleStore(warehouse)
    store.start_from(table(spark, "historical_prices", make_candle_series("a", [1, 2])))
    updates_df = table(spark, "price_updates", make_candle_series("a", [3], first=2))
    store.merge(updates_df)
    matched_df = store.table.layout.match(store.read(), updates_df, "left_semi")
    plan_above_scan, _, _ = get_explain_output(matched_df).partition("Bucketed: true")
    assert "Exchange" not in plan_above_scan
    assert [row.close_usd for row in matched_df.collect()] == [3]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_incremental_update_shuffle_size_is_independent_of_history_length(
    spark, tmp_path, plan_of
):
    def count_shuffled_records(days):
        warehouse = Warehouse(spark, tmp_path / str(days))
        coins_df = table(spark, "coin_metadata", [])
        closes = [10 + i % 7 for i in range(days, 0, -1)]
        history = [
            candle
            for coin_id in "abcdef"
            for candle in make_candle_series(coin_id, closes, first=101 - days)
        ]
        downstream_marts = [
            incremental.DailyReturnsMart(warehouse, coins_df),
            incremental.PriceVolatilityMart(warehouse),
            incremental.CoinSummaryMart(warehouse, coins_df),
        ]
        store = CandleStore(warehouse)
        store.start_from(table(spark, "historical_prices", history))
        incremental.apply_updates(store, downstream_marts, [])
        batch = [
            make_candle("a", 101, 5),
            make_candle("b", 98, 5, extracted_at=hours_after_base(1)),
        ]
        with metered_writes("shuffleRecordsWritten") as counts:
            incremental.apply_updates(
                store, downstream_marts, [table(spark, "price_updates", batch)]
            )
        return sum(counts)

    assert 0 < count_shuffled_records(600) == count_shuffled_records(60) < 6 * 60


def test_mart_is_read_without_shuffle_after_batches_change_most_ranks(
    spark, warehouse, plan_of
):
    def make_candles_with_high(coin_id, high):
        return [
            make_candle(coin_id, n, 10 + n % 3, high_usd=high, low_usd=1)
            for n in range(1, 11)
        ]

    store = CandleStore(warehouse)
    mart = incremental.PriceVolatilityMart(warehouse)
    history = [
        candle
        for high in range(20, 26)
        for candle in make_candles_with_high(f"coin-{high}", high)
    ]
    store.start_from(table(spark, "historical_prices", history))
    null_open_candle = make_candle(
        "coin-22", 4, 7, open_usd=None, extracted_at=hours_after_base(1)
    )
    batches = [
        make_candles_with_high("wide", 50),
        [*make_candles_with_high("wider", 60), null_open_candle],
    ]
    incremental.apply_updates(
        store, [mart], (table(spark, "price_updates", b) for b in batches)
    )
    assert rows(mart.read()) == rows(
        price_volatility_mart(ranged_returns(store.read()))
    )
    assert "Exchange" not in get_explain_output(mart.read())


def test_patching_bucketed_rows_shuffles_only_patch_and_batches(
    spark, warehouse, plan_of
):
    def make_daily_df(num_rows, *value_exprs):
        key_exprs = [
            "string(id % 50) coin_id",
            "date_from_unix_date(int(id / 50)) date",
        ]
        return spark.range(num_rows).selectExpr(*key_exprs, *value_exprs)

    stored_table = warehouse.daily_table("figures")
    stored_table.replace(make_daily_df(1000, "1 kept", "1 patched"))
    stored_table.upsert(make_daily_df(10, "2 kept", "2 patched"))
    patched_df = stored_table.layout.overlay(
        stored_table.read(), make_daily_df(20, "nullif(3, 3) patched")
    )
    shuffle_metrics = (
        node.metrics().get("shuffleRecordsWritten")
        for node in get_executed_plan_nodes(patched_df)
    )
    assert (
        sum(metric.get().value() for metric in shuffle_metrics if metric.isDefined())
        == 2 * 10 + 20
    )
    counts_df = patched_df.groupBy("kept", "patched").count()
    assert rows(counts_df) == [(1, 1, 980), (1, None, 10), (2, None, 10)]


@pytest.mark.parametrize("kind", [HourlyCandles, MoveAlerts, FeedSessions, FeedQuality])
def test_small_batch_scans_only_affected_and_adjacent_hours(
    spark, warehouse, plan_of, kind
):
    job = kind(warehouse)
    hourly_points = [point("a", hour * HOUR_MS, 1) for hour in range(24)]
    job.apply(job.prepare(table(spark, "chart_points", hourly_points)), 0)
    with metered_writes("numFiles") as file_counts:
        job.apply(
            job.prepare(table(spark, "chart_points", [point("a", 9 * HOUR_MS + 1, 2)])),
            1,
        )
    assert 0 < max(file_counts) <= 3


def test_skewed_join_key_is_split_across_tasks(spark, plan_of):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id % 1000) AS key", "id"
    )
    with settings(spark, low_threshold_conf):
        nodes = get_executed_plan_nodes(
            skew_join(facts_df, facts_df.groupBy("key").count(), ["key"], "left")
        )
    assert any("skew=true" in node.nodeName() for node in nodes)
