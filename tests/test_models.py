"""Tests for the models on a small set of candles with hand-calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_candle,
    make_coin,
    day,
    hours_after_base,
    rows,
    make_candle_series,
    table,
)
from wickline.models import marts, reports, staging
from wickline.models.returns import daily_returns
from wickline.schemas import CANDLE_KEY

# Coin, day, open, high, low, close, volume.
CANDLES = [
    ("ALPHA", 1, 100, 105, 95, 100, None),
    ("alpha", 2, 100, 112, 100, 110, 0),
    ("alpha", 3, 110, 90, 100, 95, 10),
    ("alpha", 5, 110, 110, 95, 99, 500),
    ("alpha", 6, 99, 100, 98, 99, 250),
    ("beta", 1, 10, 10, 10, 10, 5),
    ("beta", 2, 50, 26, 20, 20, 8),
    ("beta", 5, 0, 21, 19, 20, None),
    ("beta", 6, 20, 20, 0, 0, 1),
    ("gamma", 2, 1, 2, 1, 2, 1),
    ("delta", 1, 4, 4, 4, 4, 1),
    ("delta", 2, 4, 4, 4, 4, 1),
    ("delta", 3, 4, 4, 4, None, 1),
    ("delta", 4, 4, None, 4, 4, 1),
    ("delta", 5, 4, 4, 4, math.nan, 1),
]


def make_returns_df(spark, candles):
    return daily_returns(
        staging.current_candles(table(spark, "historical_prices", candles))
    )


@pytest.fixture(scope="module")
def returns(spark):
    candles = [
        make_candle(
            coin_id,
            day_num,
            close,
            open_usd=open_price,
            high_usd=high,
            low_usd=low,
            volume_usd=volume,
        )
        for coin_id, day_num, open_price, high, low, close, volume in CANDLES
    ]
    return make_returns_df(spark, candles)


@pytest.fixture(scope="module")
def coins(spark):
    coin_records = [
        make_coin("Alpha", market_cap_rank=9, extracted_at=hours_after_base(-1)),
        make_coin("alpha", market_cap_rank=2, name="foo-bar ABC"),
        make_coin("beta", market_cap_rank=1),
        make_coin("gamma"),
        make_coin("omega"),
    ]
    return staging.current_coins(table(spark, "coin_metadata", coin_records))


def test_daily_returns_span_date_gaps_and_compound(returns, coins):
    columns = (
        "intraday_range_pct",
        "daily_return_pct",
        "is_up_day",
        "volume_change_pct",
    )
    mart_df = marts.daily_returns_mart(returns, coins)
    assert rows(mart_df, *CANDLE_KEY, "name", *columns, "cumulative_return_pct") == [
        ("alpha", day(1), "Foo-bar Abc", 10, None, None, None, 0),
        ("alpha", day(2), "Foo-bar Abc", 12, 10, True, None, 10),
        ("alpha", day(5), "Foo-bar Abc", 13.6364, -10, False, None, -1),
        ("alpha", day(6), "Foo-bar Abc", 2.0202, 0, None, -50, -1),
        ("beta", day(1), "A Coin", 0, None, None, None, 0),
        ("beta", day(2), "A Coin", 12, 100, True, 60, 100),
        ("beta", day(5), "A Coin", None, 0, None, None, 100),
        ("delta", day(1), None, 0, None, None, None, 0),
        ("delta", day(2), None, 0, 0, None, 0, 0),
        ("gamma", day(2), "A Coin", 100, None, None, None, 0),
    ]


def test_volatility_excludes_first_candles_and_skips_ranks_after_ties(returns):
    columns = (
        "rolling_7d_volatility",
        "rolling_7d_avg_return",
        "daily_volatility_rank",
    )
    assert rows(marts.price_volatility_mart(returns), *CANDLE_KEY, *columns) == [
        ("alpha", day(2), None, 10, 1),
        ("alpha", day(5), 14.1421, 0, 1),
        ("alpha", day(6), 10, 0, 1),
        ("beta", day(2), None, 100, 1),
        ("beta", day(5), 70.7107, 50, 2),
        ("delta", day(2), None, 0, 3),
    ]


def test_coin_statistics(returns):
    stats_df = marts.coin_statistics(returns).drop("first_date", "last_date")
    assert rows(stats_df) == [
        ("alpha", 4, 95, 112, 102, 0, 10, 10, -10, 1, 1, 250, 500, -1),
        ("beta", 3, 10, 26, 16.6667, 50, 70.7107, 100, 0, 1, 0, 7, 8, 100),
        ("delta", 2, 4, 4, 4, 0, None, 0, 0, 0, 0, 1, 1, 0),
        ("gamma", 1, 1, 2, 2, None, None, None, None, 0, 0, 1, 1, 0),
    ]


def test_report_sort_order(returns, coins):
    def collect_coin_ids(report_df):
        return [row.coin_id for row in report_df.collect()]

    summary_df = marts.coin_summary_mart(returns, coins)
    assert collect_coin_ids(reports.sort_coin_summary(summary_df)) == [
        "beta",
        "alpha",
        "delta",
        "gamma",
    ]
    assert collect_coin_ids(reports.risk_vs_return(summary_df)) == [
        "delta",
        "gamma",
        "beta",
        "alpha",
    ]
    assert collect_coin_ids(reports.top_performers(summary_df, 3)) == [
        "beta",
        "delta",
        "gamma",
    ]
    daily_df = reports.sort_daily_returns(marts.daily_returns_mart(returns, coins))
    assert collect_coin_ids(daily_df)[:6] == [
        "alpha",
        "beta",
        "alpha",
        "beta",
        "alpha",
        "delta",
    ]


def test_price_jump_exits_rolling_windows_after_7_and_30_returns(spark):
    rolling_df = marts.rolling_volatility(
        make_returns_df(spark, make_candle_series("a", [100] + [110] * 31))
    )
    first_zero_volatility_dates = [
        F.min(F.when(F.col(f"rolling_{window_size}d_volatility") == 0, F.col("date")))
        for window_size in (7, 30)
    ]
    assert tuple(rolling_df.agg(*first_zero_volatility_dates).first()) == (
        day(9),
        day(32),
    )


def test_rolling_statistics_round_half_away_from_zero(spark):
    closes = [100, 100, 100, 100, 99.9997, 99.9997, 99.9997]
    rolling_df = marts.rolling_volatility(
        make_returns_df(spark, make_candle_series("a", closes))
    )
    rows_by_date = {row.date: row for row in rolling_df.collect()}
    assert rows_by_date[day(5)].rolling_7d_volatility == 0.0002
    assert rows_by_date[day(7)].rolling_7d_avg_return == -0.0001


def test_large_constant_returns_have_zero_volatility(spark):
    closes = [1e-30 * 12_345.0**step for step in range(12)]
    rolling_df = marts.rolling_volatility(
        make_returns_df(spark, make_candle_series("a", closes))
    )
    assert set(rows(rolling_df, "rolling_7d_volatility")) == {(None,), (0.0,)}


def test_up_day_is_detected_when_return_rounds_to_zero(spark):
    last_row = (
        make_returns_df(spark, make_candle_series("a", [1_000_000, 1_000_000.1]))
        .orderBy("date")
        .collect()[-1]
    )
    assert (last_row.daily_return_pct, last_row.is_up_day) == (0, True)


def test_cumulative_return_does_not_recover_after_total_loss(spark, coins):
    mart_df = marts.daily_returns_mart(
        make_returns_df(spark, make_candle_series("a", [1e9, 1, 2])), coins
    )
    assert [row.cumulative_return_pct for row in mart_df.orderBy("date").collect()] == [
        0,
        -100,
        -100,
    ]


def test_deduplication_keeps_latest_valid_extraction_and_reconciles_row_counts(spark):
    versions = [
        make_candle("a", 1, 9, extracted_at=hours_after_base(-1)),
        make_candle("A", 1, 2, volume_usd=None),
        make_candle("a", 1, 2, volume_usd=0),
        make_candle("a", 1, -5, extracted_at=hours_after_base(1)),
        make_candle("a ", 1, 3),
        make_candle(None, 1, 4),
    ]
    prices_df = table(spark, "historical_prices", versions)
    current_df = staging.current_candles(prices_df)
    assert set(rows(current_df, "coin_id", "close_usd", "volume_usd")) == {
        ("a", 2, 0),
        ("a ", 3, 1),
    }
    assert staging.compute_dedup_counts(
        staging.stage_prices(prices_df), CANDLE_KEY
    ) == (2, 2, 1)


def test_lookback_bounds_are_inclusive(spark):
    prices_df = table(
        spark, "historical_prices", [make_candle("a", n, 1) for n in (9, 10, 100, 101)]
    )
    assert rows(staging.filter_to_lookback(prices_df, day(100), 90), "date") == [
        (day(10),),
        (day(100),),
    ]


def test_closes_between_includes_last_close_before_range(spark):
    prices_df = table(
        spark, "historical_prices", [make_candle("a", n, n) for n in (1, 2, 7, 8, 9)]
    )
    assert rows(staging.closes_between(prices_df, day(6), day(8)), "close_usd") == [
        (2,),
        (7,),
        (8,),
    ]
