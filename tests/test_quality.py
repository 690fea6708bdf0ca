import math
from datetime import datetime, timedelta

import pytest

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
)
from wickline.errors import FailedChecks
from wickline.models import staging
from wickline.quality import records
from wickline.quality.checks import (
    DECLARED_CHECKS,
    Check,
    declare_checks,
    evaluate_checks,
    run_checks,
)
from wickline.quality.feeds import request_outcomes
from wickline.quality.freshness import source_freshness
from wickline.quality.repairs import repair_closes
from wickline.quality.series import supply_jumps


def test_26_distinct_checks_are_declared():
    assert len(set(DECLARED_CHECKS)) == 26
    assert sum(check.check_name == "unique" for check in DECLARED_CHECKS) == 4


def test_report_includes_all_checks_counts_failures_and_raises(spark, warehouse):
    raw_df = table(
        spark,
        "coin_metadata",
        [make_coin("A"), make_coin("a", name=""), make_coin(None), make_coin(None)],
    )
    tables = {
        "raw": raw_df,
        "staged": staging.stage_coins(raw_df),
        "prices": table(
            spark, "historical_prices", make_candle_series("a", [1, math.nan, None, -1])
        ),
    }
    checks = [
        *declare_checks("source", "raw", ["coin_id", "name"], unique=["coin_id"]),
        *declare_checks("staging", "staged", [], unique=["coin_id"]),
        *declare_checks("source", "prices", ["close_usd"]),
    ]
    report = run_checks(tables, warehouse, checks)
    assert rows(report.rows.drop("layer")) == [
        ("prices", "close_usd", "not_null", 4, 2, "fail"),
        ("raw", "coin_id", "not_null", 4, 2, "fail"),
        ("raw", "coin_id", "unique", 4, 0, "pass"),
        ("raw", "name", "not_null", 4, 0, "pass"),
        ("staged", "coin_id", "unique", 4, 1, "fail"),
    ]
    assert not report.passed
    with pytest.raises(FailedChecks, match="staged.coin_id unique"):
        report.raise_if_failed()
    assert run_checks(tables, warehouse, [checks[1]]).passed


def test_unknown_check_type_raises():
    with pytest.raises(ValueError, match="Unknown check"):
        evaluate_checks({}, [Check("source", "raw", "coin_id", "positive")])


def test_age_equal_to_freshness_threshold_does_not_exceed_it(spark):
    ages = {
        "ahead": -0.5,
        "at 25": 90_000.9,
        "over 25": 90_001,
        "at 49": 176_400,
        "over": 176_401,
    }
    tables = {
        name: table(
            spark,
            "coin_metadata",
            [make_coin("a", extracted_at=hours_after_base(-age / 3600))],
        )
        for name, age in ages.items()
    }
    freshness_df = source_freshness(
        {**tables, "empty": table(spark, "coin_metadata", [])}, BASE_TIMESTAMP
    )
    assert set(rows(freshness_df, "table_name", "age_seconds", "status")) == {
        ("ahead", 0, "pass"),
        ("at 25", 90_000, "pass"),
        ("over 25", 90_001, "warn"),
        ("at 49", 176_400, "warn"),
        ("over", 176_401, "error"),
        ("empty", None, "error"),
    }


def test_all_duplicates_are_rejected_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(records, "_COPIES_PER_PIECE", 4)
    monkeypatch.setattr(records, "_HEATS", 3)
    versions = [
        make_candle("a", 1, close, extracted_at=hours_after_base(close))
        for close in range(1, 10)
    ]
    prices_df = table(
        spark, "historical_prices", versions + versions[:1] * 8 + versions[-1:] * 4
    )
    rejected_counts_df = (
        records.rejected_candles(prices_df).groupBy("close_usd").count()
    )
    assert dict(rows(rejected_counts_df)) == {
        1: 9,
        **dict.fromkeys(range(2, 9), 1),
        9: 4,
    }


def test_supply_jumps_distinguish_bad_closes_from_price_moves_and_supply_changes(spark):
    closes_and_caps = [
        (1, 100),
        (2, 200),
        (20, 200),
        (2, 200),
        (2, 300),
        (2, 300),
        (2, 900),
    ]
    candles = [
        make_candle("a", day_num, close, market_cap_usd=market_cap)
        for day_num, (close, market_cap) in enumerate(closes_and_caps, start=1)
    ]
    jumps_df = supply_jumps(table(spark, "historical_prices", candles))
    kind_by_day = {row.date.day: row.kind for row in jumps_df.collect()}
    assert kind_by_day == {3: "spike", 4: "rebound", 5: "shift", 7: "unconfirmed"}


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([1, 1, 10, 1, 10, 1, 1], {3: "spike", 4: "rebound", 5: "spike", 6: "rebound"}),
        ([1, 1, 10, 10, 1, 1], {3: "spike", 4: "spike", 5: "rebound"}),
        ([10, 1, 1, 1], {2: "unconfirmed"}),
        ([1, 1, 1, 50, 2, 2, 2], {4: "spike", 5: "shift"}),
    ],
)
def test_clustered_or_leading_bad_closes_are_not_classified_as_shifts(
    spark, closes, expected
):
    jumps_df = supply_jumps(
        table(spark, "historical_prices", make_candle_series("a", closes))
    )
    assert {row.date.day: row.kind for row in jumps_df.collect()} == expected


def test_request_outcomes_count_only_rate_limit_waits_and_use_first_attempt_date(spark):
    midnight = datetime(2024, 1, 2)
    attempts_by_coin = {
        "failed": [(60, 500), (43_260, 200)],
        "refused": [(60, 429), (180, 429), (86_460, 200)],
        "late": [(-30, 429), (30, 429), (150, 200), (900, 200)],
    }
    responses = [
        response(
            0,
            coin_id,
            "ohlc",
            None,
            http_status=status,
            fetched_at=midnight + timedelta(0, offset_seconds),
        )
        for coin_id, attempts in attempts_by_coin.items()
        for offset_seconds, status in attempts
    ]
    assert rows(
        request_outcomes(table(spark, "api_responses", responses)).drop("endpoint")
    ) == [
        ("failed", day(2), 2, 0, 0, "after_retry"),
        ("late", day(1), 3, 2, 180, "after_retry"),
        ("late", day(2), 1, 0, 0, "first_try"),
        ("refused", day(2), 2, 2, 120, "rate_limited"),
        ("refused", day(3), 1, 0, 0, "first_try"),
    ]


def test_close_is_repaired_only_if_exactly_one_power_of_ten_fits(spark):
    cases = [
        # Coin, low, high, close and market cap; then the expected close, power of ten and status.
        ("alone", 4, 6, 500, 100, 5, -2, "repaired"),
        ("alone", 4, 6, 0.00603, None, 6.03, 3, "repaired"),
        ("alone", 4, 6, 70, 100, 70, 0, "unresolved"),
        ("alone", 0, 6, 500, 100, 500, 0, "unresolved"),
        ("witnessed", 4, 6, 5, 100, 5, 0, "in_range"),
        ("witnessed", 1, 60, 500, 100, 5, -2, "repaired"),
        ("witnessed", 4, 6, 500, 1000, 500, 0, "unresolved"),
        ("witnessed", 4, 6, 500, 9000, 5, -2, "repaired"),
        ("witnessed", 4, 6, 3.97, 0, 3.97, 0, "in_range"),
        ("witnessed", 4, 6, 5, 10_000, 5, 0, "in_range"),
    ]
    candles = [
        make_candle(
            coin_id,
            day_num,
            close,
            low_usd=low,
            high_usd=high,
            market_cap_usd=market_cap,
        )
        for day_num, (coin_id, low, high, close, market_cap, *_) in enumerate(cases)
    ]
    repaired_df = repair_closes(table(spark, "historical_prices", candles)).orderBy(
        "date"
    )
    actual_rows = repaired_df.select(
        "original_close_usd", "close_usd", "power_of_ten", "status"
    ).collect()
    assert list(map(tuple, actual_rows)) == [
        pytest.approx((case[3], *case[5:])) for case in cases
    ]
