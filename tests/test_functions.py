import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from tests.support import settings
from wickline.functions import numeric, text, time


def evaluate(spark, values, expression):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("places", [0, 2, 4, 6])
def test_round_half_up_matches_spark_round(spark, places):
    rng = random.Random(places)
    ties = [(rng.randrange(-(10**9), 10**9) + 0.5) / 10**places for _ in range(5000)]
    near_ties = [math.nextafter(tie, rng.choice([-math.inf, math.inf])) for tie in ties]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-12, 18) for _ in range(20000)
    ]
    values = [*ties, *near_ties, *random_values, 1e308, math.inf, None]
    expected = evaluate(spark, values, F.round("value", places))
    assert evaluate(spark, values, numeric.round_half_up("value", places)) == expected


def test_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    results = evaluate(
        spark, [1.005, -1.005, -0.001], numeric.round_half_up("value", 2)
    )
    assert list(map(repr, results)) == ["1.01", "-1.01", "0.0"]


def test_finite_and_positive_checks_reject_nan_and_infinity(spark):
    values = [1.0, 0.0, math.nan, math.inf, -math.inf]
    assert evaluate(spark, values, numeric.finite_or_null("value")) == [
        1.0,
        0.0,
        None,
        None,
        None,
    ]
    assert evaluate(spark, values, numeric.is_positive("value")) == [True] + [False] * 4


def test_from_ticks_tolerates_floating_point_error_at_half_tick(spark):
    ticks = [math.nextafter(2.5, 0), -2.5, 2.4999]
    assert evaluate(spark, ticks, numeric.from_ticks("value")) == [
        0.0003,
        -0.0003,
        0.0002,
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([0.1, 0.7, 0.00035, 0.00025], 0.2002), ([1e30, 3e30], 2e30), ([9e18] * 20, 9e18)],
)
def test_decimal_mean_is_exact_and_does_not_overflow(spark, values, mean):
    assert evaluate(spark, values, numeric.decimal_mean("value", 4)) == [
        pytest.approx(mean, 1e-15)
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (LongType(), {"7": 7, "7.0": 7, "-3": -3}, ["7.5", " 7", "7\n", "9" * 20]),
        (
            DoubleType(),
            {"1.2e-05": 1.2e-5, "-.5": -0.5},
            ["1d", "1,2", "inf", "1e", "1.2.3", " 1"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020", "2020-2-3"],
        ),
        (
            TimestampNTZType(),
            {"2020-01-02 03:04:05": datetime(2020, 1, 2, 3, 4, 5)},
            ["2020-01-02", "2020-01-02 24:00:00", "2020-01-02T03:04:05"],
        ),
    ],
)
def test_read_as_parses_strings_strictly(spark, kind, readable, unreadable):
    parsed = evaluate(spark, [*readable, *unreadable], text.read_as("value", kind))
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_strip_tags_preserves_entities_and_truncated_tags(spark):
    texts = ["<b>x</b>&nbsp;<a href", "<p\nclass='a'>", "a<>b"]
    assert evaluate(spark, texts, text.strip_tags("value")) == [
        "x&nbsp;<a href",
        "",
        "a<>b",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_timezone(spark, zone):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 1, 999_999)
    timestamp_col = time.utc_timestamp(new_york_dst_gap_time)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            time.to_epoch_ms(timestamp_col),
            time.truncate_to_seconds(timestamp_col),
            time.time_bucket_start(time.to_epoch_ms(timestamp_col), time.HOUR_MS),
            time.utc_date(F.lit(-1)),
            time.utc_timestamp(
                datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
            ),
        )
        assert tuple(result_df.first()) == (
            1_710_037_801_999,
            datetime(2024, 3, 10, 2, 30, 1),
            datetime(2024, 3, 10, 2),
            date(1969, 12, 31),
            datetime(2024, 1, 1),
        )
