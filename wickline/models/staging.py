"""Staging transformations: standardise casing, drop invalid values and deduplicate by key."""

import math
import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import finite_or_null, is_positive, round_half_up
from wickline.functions.text import lower_case, strip_tags, upper_case
from wickline.operators.latest import get_latest_per_key
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_NUMBERS,
    CANDLE_PRICES,
    COIN_ATTRIBUTES,
    COINS_SCHEMA,
    POINT_KEY,
    POINT_NUMBERS,
)

# Deduplication order: keep the latest row per key, breaking ties by the greatest values.
COIN_PRECEDENCE = ("extracted_at", *COIN_ATTRIBUTES)
CANDLE_PRECEDENCE = ("extracted_at", *CANDLE_NUMBERS)
POINT_PRECEDENCE = ("fetched_at", *POINT_NUMBERS)


def stage_coins(coins: DataFrame) -> DataFrame:
    """Standardise the casing of ids, tickers and names, and strip HTML tags. No row is dropped."""
    return coins.withColumns(
        {
            "coin_id": lower_case("coin_id"),
            "symbol": upper_case("symbol"),
            "name": F.initcap("name"),
            "description": strip_tags("description"),
        }
    ).select(*COINS_SCHEMA.names)


def valid_coins(coins: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null ``coin_id``."""
    return stage_coins(coins.where(F.col("coin_id").isNotNull()))


def current_coins(coins: DataFrame) -> DataFrame:
    """Return the latest staged row per coin, so duplicate metadata cannot cause join fan-out."""
    latest = get_latest_per_key(valid_coins(coins), ["coin_id"], COIN_PRECEDENCE)
    return latest.select(*COINS_SCHEMA.names)


def is_valid_candle() -> Column:
    """Check that the close is positive, the high is at least the low, and all three are finite."""
    high, low = F.col("high_usd"), F.col("low_usd")
    return (
        is_positive("close_usd") & (high >= low) & (high < math.inf) & (low > -math.inf)
    )


def has_key(key_cols: Sequence[str]) -> Column:
    """Check that all key columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, key_cols))


def candle_rejection_reason() -> Column:
    """Return the rejection reason for a price row from :func:`normalise_rows`, or null if valid."""
    high = F.col("high_usd")
    low = F.col("low_usd")
    close = F.col("close_usd")
    return (
        F.when(close.isNull(), "null_close")
        .when(close <= 0, "nonpositive_close")
        .when(high.isNull() | low.isNull(), "null_range")
        .when(high < low, "high_below_low")
        .when(~has_key(CANDLE_KEY), "null_key")
    )


def intraday_range_pct() -> Column:
    """Return the high-low range as a percentage of the open; null if the open is null or zero."""
    return round_half_up(
        F.try_divide(F.col("high_usd") - F.col("low_usd"), "open_usd") * 100
    )


def normalise_rows(
    df: DataFrame, numeric_cols: Sequence[str] = CANDLE_NUMBERS
) -> DataFrame:
    """Lower-case ``coin_id`` and replace non-finite values in ``numeric_cols`` with null."""
    cleaned_cols = {name: finite_or_null(name) for name in numeric_cols}
    return df.withColumns({"coin_id": lower_case("coin_id"), **cleaned_cols})


def stage_prices(prices: DataFrame) -> DataFrame:
    """Drop invalid candles and add the intraday range. Duplicates and null keys are retained."""
    return normalise_rows(prices.where(is_valid_candle())).select(
        *CANDLE_KEY,
        *CANDLE_NUMBERS,
        round_half_up(F.col("high_usd") - F.col("low_usd"), 6).alias(
            "intraday_range_usd"
        ),
        intraday_range_pct().alias("intraday_range_pct"),
        "extracted_at",
    )


def valid_candles(
    prices: DataFrame, numeric_cols: Sequence[str] = CANDLE_NUMBERS
) -> DataFrame:
    """Return all valid candle versions with a non-null key, without deduplicating."""
    valid = _normalise_and_drop_null_keys(
        prices.where(is_valid_candle()), CANDLE_KEY, numeric_cols
    )
    return valid.select(*CANDLE_KEY, *numeric_cols, "extracted_at")


def current_candles(
    prices: DataFrame, numeric_cols: Sequence[str] = CANDLE_NUMBERS
) -> DataFrame:
    """Return the most recently extracted valid candle per coin and date.

    ``numeric_cols`` may be any prefix of ``CANDLE_NUMBERS``. The remaining columns only break ties
    between rows that match on that prefix, so they can be pruned from the scan.
    """
    versions = valid_candles(prices, numeric_cols)
    latest = get_latest_per_key(versions, CANDLE_KEY, ["extracted_at", *numeric_cols])
    return latest.select(*versions.columns)


def current_closes(prices: DataFrame) -> DataFrame:
    """Return the close of each current candle, without reading volume or market cap."""
    return current_candles(prices, CANDLE_PRICES).select(*CANDLE_KEY, "close_usd")


def closes_between(prices: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return current closes in the inclusive date range, plus each coin's latest prior close.

    The prior close is needed for the period's first return. All earlier rows share one group per
    coin, so map-side aggregation reduces them and the full history is never shuffled.
    """
    versions = valid_candles(prices.where(F.col("date") <= end_date), CANDLE_PRICES)
    binned = versions.withColumn(
        "slot", F.when(F.col("date") >= start_date, F.col("date"))
    )
    order_cols = ["date", "extracted_at", *CANDLE_PRICES]
    return get_latest_per_key(binned, ["coin_id", "slot"], order_cols).select(
        *CANDLE_KEY, "close_usd"
    )


def valid_points(
    points: DataFrame, numeric_cols: Sequence[str] = POINT_NUMBERS
) -> DataFrame:
    """Return intraday points with a positive price and a non-null key, without deduplicating."""
    valid = _normalise_and_drop_null_keys(
        points.where(is_positive("price_usd")), POINT_KEY, numeric_cols
    )
    return valid.select(*POINT_KEY, *numeric_cols, "fetched_at")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate valid points by coin and millisecond timestamp, keeping the latest fetch."""
    order_cols = [name for name in POINT_PRECEDENCE if name in points.columns]
    return get_latest_per_key(points, POINT_KEY, order_cols)


def filter_to_lookback(prices: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Keep rows dated from ``days`` before ``as_of`` through ``as_of``, inclusive."""
    return prices.where(F.col("date").between(as_of - timedelta(days), as_of))


def filter_to_universe(candles: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter current candles to the coins in ``universe``, ignoring the case of its ids.

    If the universe is small enough to broadcast, Spark pushes this join down to the scan. Otherwise
    it runs after deduplication, where skew is limited because a coin has at most one row per date.
    """
    universe_ids = universe.select(lower_case("coin_id").alias("coin_id")).distinct()
    return candles.join(universe_ids, "coin_id", "left_semi")


class DedupCounts(NamedTuple):
    """Staged row counts by deduplication outcome."""

    kept: int
    superseded: int
    without_key: int


def compute_dedup_counts(staged: DataFrame, key_cols: Sequence[str]) -> DedupCounts:
    """Count kept, superseded and null-key rows, reading little more than the key columns."""
    has_valid_key = has_key(key_cols)
    key_counts = staged.groupBy(*key_cols).agg(F.count("*").alias("rows"))
    totals = key_counts.agg(
        F.count_if(has_valid_key),
        F.sum(F.when(has_valid_key, F.col("rows") - 1)),
        F.sum(F.when(~has_valid_key, F.col("rows"))),
    ).first()
    return DedupCounts(*(total or 0 for total in totals))


def _normalise_and_drop_null_keys(
    df: DataFrame, key_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Drop rows with a null key and normalise the rest.

    The coalesce changes no values. It marks ``coin_id`` as non-nullable, so that a later join does
    not infer a not-null filter on one branch of the plan, which would force a second scan.
    """
    valid = normalise_rows(df.where(has_key(key_cols)), numeric_cols)
    return valid.withColumn("coin_id", F.coalesce("coin_id", F.lit("")))
