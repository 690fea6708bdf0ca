"""Test analytics and audits on small synthetic inputs against results computed by hand, not SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

import pytest

from tests.support import (
    BASE_TIMESTAMP,
    make_candle,
    make_coin,
    day,
    hours_after_base,
    point,
    rows,
    make_candle_series,
    write_tables,
)
from wickline.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from wickline.registry import QUERIES

MIDNIGHT_MS = 1_704_067_200_000
SQRT_2 = math.sqrt(2)


class Example(NamedTuple):
    """A test case: raw input tables and expected rows (all columns) after the ``where`` filter."""

    expected: list[tuple]
    tables: dict[str, list]
    where: str = "true"


def make_example(expected, prices=(), where="true", **tables):
    return Example(expected, {"historical_prices": prices, **tables}, where)


def candles_from_closes(coin_id, closes, **overrides):
    return [
        make_candle(coin_id, day_number, close, **overrides)
        for day_number, close in closes.items()
    ]


def candles_from_returns(coin_id, returns):
    """Build daily candles from percentage returns, starting at a close of 100 on day 1."""
    closes = [100]
    for return_pct in returns:
        closes.append(closes[-1] * (100 + return_pct) / 100)
    return make_candle_series(coin_id, closes)


def make_timestamp(day_number, hour=0):
    return datetime(*day(day_number).timetuple()[:3], hour)


EXAMPLES = {
    "risk_adjusted_returns": make_example(
        [
            ("a", 3, 10, 20, math.sqrt(100 / 3), 0.5, math.sqrt(3)),
            ("even", 2, 100, 0, 0, None, None),
            ("once", 1, -50, None, 50, None, -1),
        ],
        candles_from_returns("a", [30, -10, 10])
        + make_candle_series("even", [1, 2, 4])
        + make_candle_series("once", [2, 1]),
    ),
    "rolling_sharpe": make_example(
        [
            ("a", day(4), 20, 10, 2, 1),
            ("b", day(4), 2, 1, 2, 1),
            ("c", day(4), -1, 3, -0.3333, 3),
            ("flat", day(4), 0, 0, None, None),
        ],
        candles_from_returns("a", [10, 20, 30])
        + candles_from_returns("b", [1, 2, 3])
        + candles_from_returns("c", [2, -1, -4])
        + candles_from_returns("flat", [0, 0, 0]),
        where="date = '2024-01-04'",
    ),
    "rising_volatility_spells": make_example(
        [
            ("a", day(9), day(15), 7, 2.6458, day(9), False),
            ("a", day(17), day(17), 1, 5.2915, day(17), True),
        ],
        candles_from_returns("a", [0] * 7 + [7] + [0] * 7 + [14]),
    ),
    "calendar_volatility": make_example(
        [
            ("a", day(2), 1, 10, 1, None, 1, None),
            ("a", day(3), 1, 10, 2, 0, 2, 0),
            ("a", day(4), 1, 10, 3, 0, 3, 0),
            ("a", day(8), 4, 30, 4, 10, 4, 10),
            ("a", day(9), 1, 10, 4, 10, 5, math.sqrt(80)),
        ],
        candles_from_closes(
            "a", {1: 1000, 2: 1100, 3: 1210, 4: 1331, 8: 2129.6, 9: 2342.56}
        ),
    ),
    "max_drawdown": make_example(
        [
            ("a", -50, day(3), day(4), day(6), -10),
            ("down", -75, day(1), day(2), None, -75),
            ("up", 0, None, None, None, 0),
        ],
        make_candle_series("a", [10, 8, 10, 5, 5, 10, 9])
        + make_candle_series("down", [4, 1])
        + make_candle_series("up", [1, 2]),
    ),
    "rolling_value_at_risk": make_example(
        [("a", day(22), -4, 20, -8, -8, False), ("a", day(23), -4, 21, -4, -6, False)]
        + [("a", day(24), -5, 22, -4, -6, True)],
        candles_from_returns("a", [-8] + [1] * 19 + [-4, -4, -5]),
    ),
    "value_at_risk_coverage": make_example(
        [
            ("calm", 2, 0, 0, -4 * math.log(0.95), "consistent"),
            ("falling", 2, 2, 1, 4 * math.log(20), "understates_risk"),
            ("frozen", 40, 0, 0, -80 * math.log(0.95), "overstates_risk"),
        ],
        candles_from_returns("calm", [0] * 22)
        + candles_from_returns("falling", [0] * 20 + [-1, -2])
        + candles_from_returns("frozen", [0] * 60),
    ),
    "range_volatility": make_example(
        [
            ("a", day(1), 1, 100 / math.sqrt(math.log(16)), 100 / SQRT_2),
            ("a", day(3), 2, 100 / math.sqrt(math.log(256)), 50),
        ],
        [
            make_candle("a", 1, 1, high_usd=math.e),
            make_candle("a", 2, 1, open_usd=2),
            make_candle("a", 3, 1),
        ],
    ),
    "depeg_episodes": make_example(
        [
            ("collapsed", day(31), day(70), 40, -80, True),
            ("wobbly", day(9), day(10), 2, 3, False),
        ],
        make_candle_series("collapsed", [1] * 30 + [0.2] * 40)
        + make_candle_series("wobbly", [1] * 7 + [0.99, 1.03, 0.97, 1])
        + make_candle_series("passing", [0.5] + [1] * 6 + [2]),
    ),
    "direction_streaks": make_example(
        [("a", 2, day(2), 1, day(7), -1), ("new", 0, None, 0, None, 0)],
        make_candle_series("a", [1, 2, 3, 3, 4, 5, 4, 4, 3])
        + make_candle_series("new", [1]),
    ),
    "trailing_returns": make_example(
        [
            ("a", day(1), 1, None, None, None),
            ("a", day(7), 2, None, None, None),
            ("a", day(8), 4, 300, None, None),
            ("a", day(97), 5, 25, 25, 150),
        ],
        candles_from_closes("a", {1: 1, 7: 2, 8: 4, 97: 5}),
    ),
    "resampled_candles": make_example(
        [
            ("a", "month", day(1), 3, 2, 9, 2, 6, 2, 1, None),
            ("a", "week", day(1), 2, 2, 9, 2, 4, 3, None, None),
            ("a", "week", day(15), 1, 6, 6, 6, 6, 1, 1, 50),
        ],
        [
            make_candle("a", 2, 2, high_usd=9, volume_usd=3),
            make_candle("a", 7, 4, volume_usd=None, market_cap_usd=None),
            make_candle("a", 15, 6),
        ],
    ),
    "filled_daily_prices": make_example(
        [
            ("a", day(1), day(1), 5, None, 1, False),
            ("a", day(2), day(2), 6, 0, 1, False),
            ("a", day(3), day(2), 6, 0, None, True),
            ("a", day(4), day(4), 7, 0, 1, False),
        ],
        candles_from_closes("a", {1: 5, 4: 7}, market_cap_usd=None)
        + [make_candle("a", 2, 6, market_cap_usd=0)],
    ),
    "volume_surges": make_example(
        [("over", day(9), 7, 2, 3.5, 12.5, None)],
        [
            make_candle(coin_id, day_number, day_number, volume_usd=volume)
            for coin_id, volumes in {
                "over": [0, 4, None, 2, 2, 2, 2, 2, 7],
                "at the limit": [2] * 7 + [6],
                "young": [2] * 6 + [None, 99],
                "untraded": [0] * 7 + [99],
            }.items()
            for day_number, volume in enumerate(volumes, start=1)
        ],
    ),
    "ewma_trend_and_volatility": make_example(
        [
            ("a", day(1), 31, 31, 31, None),
            ("a", day(5), 62, 38.75, 33, 100),
            ("a", day(6), 62, 44.5625, 33 + 58 / 31, math.sqrt(9400)),
        ],
        candles_from_closes("a", {1: 31, 5: 62, 6: 62}),
    ),
    "market_overview": make_example(
        [
            (day(1), 4, 0, 0, None, 3, 3, "b", 100 / 3),
            (day(2), 4, 2, 1, 5, 3, 3, "b", 100 / 3),
        ],
        candles_from_closes("a", {1: 1, 2: 2}, volume_usd=-1, market_cap_usd=0)
        + candles_from_returns("B", [10])
        + candles_from_returns("c", [0])
        + candles_from_returns("d", [-5]),
    ),
    "daily_top_movers": make_example(
        [
            (day(2), "gainer", rank, coin_id, None, None, 101, 1)
            for rank, coin_id in enumerate("abcd", start=2)
        ]
        + [(day(2), "gainer", 1, "z", "A Coin", "SYM", 109, 9)]
        + [(day(2), "loser", 1, "y", None, None, 98, -2)],
        [
            candle
            for coin_id, return_pct in zip("abcdexyz", [1, 1, 1, 1, 1, 0, -2, 9])
            for candle in candles_from_returns(coin_id, [return_pct])
        ],
        coin_metadata=[make_coin("z"), make_coin("Z")],
    ),
    "market_index": make_example(
        [(day(2), 2, 25, 50, 125), (day(3), 1, -50, -50, 62.5)],
        make_candle_series("a", [1, 2, 1])
        + candles_from_closes("b", {1: 1, 2: 1}, market_cap_usd=3)
        + candles_from_closes("gappy", {1: 1, 3: 9})
        + candles_from_closes("worthless", {1: 1, 2: 9}, market_cap_usd=0),
    ),
    "beta_to_majors": make_example(
        [("flat", "major", 10, 0, None), ("mirror", "major", 10, -2, -1)],
        candles_from_returns("major", [1, -2] * 5)
        + candles_from_returns("mirror", [-2, 4] * 5)
        + candles_from_returns("flat", [0] * 10)
        + candles_from_returns("young", [1] * 9),
        coin_metadata=[make_coin("major", market_cap_rank=7), make_coin("flat")],
    ),
    "rank_tier_rollup": make_example(
        [
            (month, *tier_row)
            for month in ("2024-01", "all")
            for tier_row in (
                ("top_10", 1, 2, 10, None, 2),
                ("top_100", 2, 3, 30, None, 3),
                ("other", 1, 1, None, None, 1),
                ("unranked", 1, 1, None, None, 1),
                ("all", 5, 7, 20, 10 * SQRT_2, 7),
            )
        ],
        candles_from_returns("10", [10])
        + candles_from_returns("11", [30])
        + [make_candle(coin_id, 1, 1) for coin_id in ("100", "101", "x")],
        coin_metadata=[
            make_coin(str(rank), market_cap_rank=rank)
            for rank in (10, 10, 11, 100, 101)
        ],
    ),
    "monthly_liquidity": make_example(
        [("a", "2024-01", 2, 0, 200, 25), ("a", "2024-02", 1, 1, 0, None)],
        candles_from_closes("a", {1: 1, 5: 2}, volume_usd=2e6, market_cap_usd=1e6)
        + [make_candle("a", 32, 3, volume_usd=0)],
    ),
    "moving_average_backtest": make_example(
        [("a", 3, 7, 1, 2, 50, 200), ("flat", 3, 7, 0, 0, 0, 0)],
        make_candle_series("a", [1] * 7 + [2, 4, 3])
        + make_candle_series("flat", [0.1] * 8)
        + make_candle_series("young", [1] * 7),
    ),
    "momentum_backtest": make_example(
        [
            (day(8), 1, 2, 55, 1, -50),
            (day(8), 2, 1, 50, 0, None),
            (day(8), 3, 1, 20, 0, None),
            (day(8), 4, 1, 10, 0, None),
            (day(8), 5, 1, 0, 0, None),
        ],
        [
            candle
            for coin_id, close in zip("abcdef", [16, 15, 15, 12, 11, 10])
            for candle in candles_from_closes(coin_id, {7: 10, 8: 99, 14: close})
        ]
        + [make_candle("b", 15, 7.5), make_candle("d", 22, 1)],
    ),
    "inverse_volatility_backtest": make_example(
        [(day(32), 2, 0, 100), (day(33), 2, 4242.64 / 56.5685, 9899.49 / 56.5685)],
        candles_from_returns("a", [10, -10])
        + candles_from_returns("b", [30, -30])
        + candles_from_returns("flat", [0, 0])
        + [make_candle("a", 33, 198)],
    ),
    "trailing_stop_backtest": make_example(
        [("a", 1, day(1), 80, day(4), 90, 12.5), ("a", 2, day(7), 55, None, None, -8)],
        make_candle_series("a", [80, 100, 91, 90, 50, 54, 55, 50.6]),
    ),
    "daily_candles_from_points": make_example(
        [
            ("a", day(1), 4, 4, 1, 1, None, None, 3, 2, hours_after_base(1)),
            ("a", day(2), 7, 7, 7, 7, None, None, 7, 1, BASE_TIMESTAMP),
        ],
        chart_points=[
            point("a", MIDNIGHT_MS + 6 * HOUR_MS, 9),
            point(
                "A",
                MIDNIGHT_MS + 6 * HOUR_MS,
                4,
                volume_usd=5,
                fetched_at=hours_after_base(1),
            ),
            point("a", MIDNIGHT_MS + 18 * HOUR_MS, 1),
            point("a", MIDNIGHT_MS + 19 * HOUR_MS, 0),
            point("a", MIDNIGHT_MS + DAY_MS, 7),
        ],
    ),
    "intraday_returns_volatility": make_example(
        [
            ("a", 7 * DAY_MS, 2, 0, 100 / math.sqrt(7), 100 / math.sqrt(7), 100),
            ("a", 8 * DAY_MS, 2, 0, 0, 100 / math.sqrt(8), 100),
        ],
        chart_points=[
            point("a", day_offset * DAY_MS, 2 if day_offset else 1)
            for day_offset in range(9)
        ],
        where=f"ts_ms >= {7 * DAY_MS}",
    ),
    "realized_volatility": make_example(
        [("a", day(1), 3, 500, 1), ("b", day(1), 2, 500, 1), ("c", day(1), 2, 0, 3)],
        chart_points=[
            point(coin_id, MIDNIGHT_MS + minute * MINUTE_MS, math.exp(log_price))
            for coin_id, log_prices in {
                "a": {-1: 9, 0: 9, 4: 0, 5: 3, 60: -1},
                "b": {0: 0, 5: 5},
                "c": {0: 1, 5: 1},
            }.items()
            for minute, log_price in log_prices.items()
        ],
    ),
    "benchmark_priced_points": make_example(
        [
            ("a", DAY_MS - 2, 1, None, None, None),
            ("a", DAY_MS - 1, 1, DAY_MS - 1, 4, 0.25),
            ("a", DAY_MS + HOUR_MS - 1, 1, DAY_MS - 1, 4, 0.25),
            ("a", DAY_MS + HOUR_MS, 1, None, None, None),
        ],
        chart_points=[point("ZORVANTH", DAY_MS - 1, 4)]
        + [point("a", DAY_MS + offset, 1) for offset in (-2, -1, HOUR_MS - 1, HOUR_MS)],
    ),
    "coin_attribute_history": make_example(
        [
            (
                "a",
                1,
                "X",
                "A Coin",
                None,
                hours_after_base(0),
                hours_after_base(2),
                False,
                2,
            ),
            (
                "a",
                2,
                "Y",
                "A Coin",
                None,
                hours_after_base(2),
                hours_after_base(3),
                False,
                1,
            ),
            ("a", 3, "X", "A Coin", None, hours_after_base(3), None, True, 1),
        ],
        coin_snapshots=[
            make_coin("a", symbol=symbol, extracted_at=hours_after_base(hour))
            for hour, symbol in (
                (0, "x"),
                (0, "x"),
                (1, "X"),
                (2, "x"),
                (2, "y"),
                (3, "x"),
            )
        ],
    ),
    "price_revisions": make_example(
        [
            (
                "a",
                day(1),
                hours_after_base(3),
                hours_after_base(1),
                "close_usd,volume_usd",
                4,
                5,
                25,
            )
        ],
        [make_candle("a", 1, 4)],
        price_updates=[
            make_candle("A", 1, 4, extracted_at=hours_after_base(1)),
            make_candle("a", 1, 0, extracted_at=hours_after_base(2)),
            {
                **make_candle("a", 1, 4, extracted_at=hours_after_base(3)),
                "close_usd": 5,
                "volume_usd": None,
            },
        ],
    ),
    "summary_as_known_at": make_example(
        [
            (day(32), "a", day(1), day(2), 2, 4, 33.33),
            (day(61), "a", day(1), day(2), 2, 6, 100),
        ],
        candles_from_closes("a", {1: 3, 2: 4}, extracted_at=make_timestamp(31, 23)),
        price_updates=[make_candle("a", 2, 6, extracted_at=make_timestamp(32))],
        where="known_on <= '2024-03-01'",
    ),
    "returns_with_past_rank": make_example(
        [
            ("a", day(1), 1, None, None, None, None),
            ("a", day(2), 2, 100, "SYM", 8, make_timestamp(2, 23)),
            ("a", day(3), 1, -50, "SYM", None, make_timestamp(3)),
        ],
        make_candle_series("a", [1, 2, 1]),
        coin_snapshots=[
            make_coin("A", market_cap_rank=rank, extracted_at=timestamp)
            for rank, timestamp in (
                (7, make_timestamp(2, 23)),
                (8, make_timestamp(2, 23)),
                (None, make_timestamp(3)),
                (1, make_timestamp(4)),
            )
        ],
    ),
    "calendar_gaps": make_example(
        [("a", day(3), day(8), 5, 2, 2), ("a", day(10), day(15), 5, 2, 2)],
        candles_from_closes("a", {1: 1, 3: 1, 5: -1, 8: 1, 10: 1, 15: 1}),
    ),
    "stale_price_runs": make_example(
        [("a", day(5), day(20), 5, 2, 1, True)],
        make_candle_series("a", [1, 1, 1, 1, 2, 2, None, 2])
        + [
            make_candle("a", 9, 2, volume_usd=None),
            make_candle("a", 20, 2, volume_usd=0),
        ],
    ),
    "return_outliers": make_example(
        [("a", day(11), 12, 2, 1, 6.745)],
        candles_from_returns("a", [1] * 5 + [3, 3, 3, 7, 12])
        + candles_from_returns("young", [1] * 4 + [3] * 4 + [99])
        + candles_from_returns("frozen", [0] * 9 + [99]),
    ),
    "candle_feed_reconciliation": make_example(
        [
            ("a", day(1), 2, 5, 4, 0, 25, "consistent"),
            ("a", day(2), 1, 6, 4, 1, 50, "outside"),
            ("a", day(3), 1, 4, None, None, None, "no_candle"),
        ],
        candles_from_closes("a", {1: 4, 2: 4}, high_usd=5),
        chart_points=[
            point("a", MIDNIGHT_MS + offset, price)
            for offset, price in ((0, 4), (DAY_MS - 1, 5), (DAY_MS, 6), (2 * DAY_MS, 4))
        ],
    ),
    "shared_tickers": make_example(
        [
            ("SYM", coin_id, "A Coin", rank, 3, "b")
            for coin_id, rank in zip("abc", (None, 5, 5))
        ],
        coin_metadata=[
            make_coin(coin_id, market_cap_rank=rank)
            for coin_id, rank in zip("abc", (None, 5, 5))
        ]
        + [
            make_coin(coin_id, symbol=symbol)
            for coin_id, symbol in zip("ddef", ("own", "own", None, None))
        ],
    ),
    "coin_coverage": make_example(
        [
            ("a", True, False, 2, day(9), hours_after_base(2), "pass"),
            ("b", False, False, 1, None, hours_after_base(-22), "warn"),
            ("c", False, True, 0, None, None, "error"),
        ],
        [
            make_candle("A", 1, 1, extracted_at=hours_after_base(2)),
            make_candle("a", 9, None),
            make_candle("b", None, 1, extracted_at=hours_after_base(-22)),
        ],
        coin_metadata=[make_coin("c"), make_coin(None)],
        coin_universe=[{"coin_id": "A"}],
    ),
    "missing_required_values": make_example(
        [("coin_metadata", "symbol", "A ", None, BASE_TIMESTAMP)] * 2
        + [
            ("historical_prices", column, "b", None, BASE_TIMESTAMP)
            for column in ("close_usd", "date")
        ],
        [make_candle("b", None, math.nan), make_candle("", 1, -1)],
        coin_metadata=[make_coin("A ", symbol=None, name="")] * 2,
    ),
    "repeated_keys": make_example(
        [
            ("stg_coins", "a", None, 2, 1, BASE_TIMESTAMP, hours_after_base(1)),
            ("stg_prices", "a", day(1), 3, 2, BASE_TIMESTAMP, BASE_TIMESTAMP),
        ],
        [make_candle("a", 1, 1, volume_usd=volume) for volume in (None, math.nan, 1)]
        + [
            make_candle("a", 1, 0),
            make_candle("a ", 1, 1),
            make_candle("a", None, 1),
            make_candle("a", None, 1),
        ],
        coin_metadata=[
            make_coin("a"),
            make_coin("A", symbol="SYM", extracted_at=hours_after_base(1)),
        ],
    ),
    "volatility_history": make_example(
        [
            ("a", day(2), None, None),
            ("a", day(3), 0.0141, 0.0141),
            ("a", day(4), 0.02, 0.02),
            ("b", day(2), None, None),
        ],
        candles_from_returns("a", [1e6, 1e6 + 0.02, 1e6 + 0.04])
        + candles_from_returns("b", [1])
        + candles_from_returns("renamed", [1]),
        coin_metadata=[
            make_coin(coin_id, symbol="zrvq") for coin_id in ("a", "B", "renamed")
        ]
        + [make_coin("renamed", extracted_at=hours_after_base(1))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and return their futures, keyed by query name."""
    selected_items = (
        item for item in request.session.items if item.originalname == "test_example"
    )

    def run_query(name, data_dir):
        return rows(QUERIES[name](spark, data_dir).where(EXAMPLES[name].where))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_query,
                name,
                write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name].tables),
            )
            for name in (item.callspec.params["name"] for item in selected_items)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    actual_rows = results[name].result()
    for expected_row in EXAMPLES[name].expected:
        approx_row = [
            pytest.approx(value, 1e-9, 1e-9) if type(value) in (int, float) else value
            for value in expected_row
        ]
        assert tuple(approx_row) in actual_rows
        actual_rows.remove(tuple(approx_row))
    assert actual_rows == []
