"""Synthetic market data with frequent ties, duplicates, boundary values and corrupt values.

Values are deliberately sampled from short lists to maximise collisions between rows.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import (
    make_candle,
    make_coin,
    day,
    point,
    response,
    make_candle_series,
)
from wickline import defaults
from wickline.functions.time import DAY_MS, HOUR_MS, MINUTE_MS

IDS = [
    "ab",
    "AB",
    "ab ",
    "Éclat",
    "éclat",
    "z",
    "zz",
    "\U0001fa99",
    "￥",
    "m-1",
    "m-2",
    "m-3",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]

# 2024-03-10 02:30 does not exist in New York local time (DST gap).
DST_TRANSITION = datetime(2024, 3, 10, 2, 30, 0, 500_000)
TIMESTAMPS = [
    DST_TRANSITION,
    datetime(2024, 5, 1),
    datetime(2024, 7, 1, 5),
    datetime(2024, 7, 3, 1),
]
FEED_START_MS = 1_710_028_800_000 - 3 * HOUR_MS


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    fixed_candles = [
        *make_candle_series("collapse", [1e9, 1.0, 2.0, 3.0], first=150),
        *make_candle_series("frozen", [2.5] * 40 + [2.500025] + [2.5] * 8, first=120),
        *make_candle_series("doubling", [2.0**step for step in range(35)], first=140),
        *make_candle_series("single", [7.0], first=170),
    ]
    return {
        "historical_prices": fixed_candles + _random_candles(rng, 2500),
        "price_updates": _random_candles(rng, 400)
        + make_candle_series("newcomer", [1.0, 2.0], first=183),
        "coin_metadata": _random_coins(rng, 30),
        "coin_snapshots": _random_coins(rng, 300),
        "coin_universe": [
            {"coin_id": coin_id} for coin_id in [*IDS[:8], "ab", "M-1", "unknown"]
        ],
        "chart_points": _random_points(rng, 3000),
        "api_responses": _random_responses(rng, 200),
    }


def _random_number(rng, typical_values, edge_case_rate=0.04):
    return rng.choice(
        EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else typical_values
    )


def _random_candles(rng, count):
    prices = [0.9, 0.99, 1.0, 1.0, 1.00005, 1.1, 1.25, 1.6, 2.0]
    return [
        make_candle(
            rng.choice([*IDS, None]),
            rng.choice([*range(55, 186), None]),
            _random_number(rng, prices),
            open_usd=_random_number(rng, [1.0, 1.6]),
            high_usd=_random_number(rng, [1.0, 2.0, 2.00005]),
            low_usd=_random_number(rng, [0.5, 1.0, 1.0, 1.05]),
            volume_usd=_random_number(rng, [0.0, 1.0, 2.0, 2.5, 40.0], 0.15),
            market_cap_usd=_random_number(rng, [10.0, 20.0], 0.15),
            extracted_at=rng.choice(TIMESTAMPS),
        )
        for _ in range(count)
    ]


def _random_coins(rng, count):
    return [
        make_coin(
            rng.choice([*IDS[:-2], "frozen", "doubling", None]),
            symbol=rng.choice(
                [defaults.SYMBOL, defaults.SYMBOL.lower(), "é", " x", None]
            ),
            name=rng.choice(["foo-bar ABC", "FOO-BAR abc", " two  spaces", "", None]),
            market_cap_rank=rng.choice([1, 1, 10, 11, 100, 101, None]),
            description=rng.choice(["<b>x</b>&nbsp;<a href", "<p\n>", "<>", None]),
            genesis_date=rng.choice([day(1), None]),
            extracted_at=rng.choice(TIMESTAMPS) + timedelta(minutes=rng.randrange(6)),
        )
        for _ in range(count)
    ]


def _random_points(rng, count):
    benchmark_ids = [defaults.BENCHMARK_COIN] * 4 + [defaults.BENCHMARK_COIN.upper()]

    def make_point():
        coin_id = rng.choice(IDS[:6] + benchmark_ids)
        if coin_id in IDS:
            offset = rng.randrange(400) * 5 * MINUTE_MS + rng.choice([0, 0, 0, 1])
        else:
            offset = (
                rng.choice([1, 2, 5, 6, 26]) * HOUR_MS + rng.randrange(61) * MINUTE_MS
            )
        return point(
            coin_id,
            FEED_START_MS + offset,
            _random_number(rng, [95.0, 100.0, 100.0, 104.99996, 105.0]),
            volume_usd=_random_number(rng, [1.0, 2.0], 0.3),
            market_cap_usd=_random_number(rng, [3.0, 4.0], 0.3),
            fetched_at=DST_TRANSITION + timedelta(minutes=30 * rng.randrange(-3, 4)),
        )

    return [make_point() for _ in range(count)]


def _random_responses(rng, count):
    def make_entries(num_values):
        return [
            [FEED_START_MS + rng.randrange(8) * DAY_MS // 2]
            + [
                rng.choice([1, 1.5, 2e-9, 3.25, 3.25, 0, None])
                for _ in range(num_values)
            ]
            for _ in range(rng.choice([0, 5, 12, 12]))
        ]

    def make_response(response_id):
        coin_id = rng.choice(IDS)
        endpoint = rng.choice(["coin", "ohlc", "market_chart"])
        description = rng.choice([' a,"b"\r\n\\ ', "\U0001fa99" * 501, "", "\r", None])
        well_formed_payloads = {
            "coin": {
                "id": coin_id,
                "symbol": rng.choice(["é", "", 5]),
                "name": rng.choice(["two\nlines", None]),
                "market_cap_rank": rng.choice([3, 3.5, None]),
                "description": {"en": description},
                "genesis_date": rng.choice(["2020-02-29", "2021-02-29", None]),
                "links": {
                    "homepage": rng.choice([[], ["https://a.example/", ""], None])
                },
            },
            "ohlc": make_entries(4),
            "market_chart": {
                "total_volumes": make_entries(1),
                "market_caps": make_entries(1),
            },
        }
        body = json.dumps(
            well_formed_payloads[endpoint], ensure_ascii=rng.random() < 0.5
        )
        malformed_bodies = [
            None,
            "",
            "null",
            body[:-1],
            body + "x",
            "[[1,2]]",
            '{"market_caps":[]}',
        ]
        return response(
            response_id,
            coin_id,
            endpoint,
            rng.choice(malformed_bodies) if rng.random() < 0.25 else body,
            http_status=rng.choice([200] * 8 + [429, 429, 500]),
            fetched_at=rng.choice(TIMESTAMPS) + timedelta(minutes=rng.randrange(3)),
        )

    return [make_response(response_id) for response_id in range(-count, 0)]
