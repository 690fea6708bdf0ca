"""Audits of market data API responses and the intraday price feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import percent_change
from wickline.functions.time import (
    HOUR_MS,
    SECOND_MS,
    seconds_between,
    time_bucket,
    to_epoch_ms,
    utc_date,
)
from wickline.models.staging import deduplicate_points
from wickline.schemas import CANDLE_KEY, CANDLE_PRICES
from wickline.sources.responses import CHART, COIN, OHLC


def response_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each response's outcome and, for valid responses, its entry count."""
    endpoint = F.col("endpoint")
    entry_count = (
        F.when(F.col("outcome") != "sound", None)
        .when(endpoint == COIN, 1)
        .when(endpoint == OHLC, F.size(OHLC))
        .otherwise(F.size(f"{CHART}.total_volumes") + F.size(f"{CHART}.market_caps"))
    )
    return parsed.select(
        "response_id",
        "coin_id",
        "endpoint",
        "outcome",
        entry_count.cast("long").alias("entries"),
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize request outcomes and rate-limit delays per coin, endpoint and date.

    An attempt within an hour after an HTTP 429 counts as a retry. ``waited_seconds`` sums the retry
    delays, and a retry chain is attributed to the date of its first attempt. ``outcome`` is
    ``first_try`` or ``after_retry`` if any attempt succeeded. Otherwise it is ``rate_limited`` or
    ``http_error``, depending on the last attempt. Payloads are not read.
    """
    request_key = ("coin_id", "endpoint")
    is_rate_limited = F.col("http_status") == 429
    attempt = F.struct("fetched_at", "response_id", "http_status")
    attempts = responses.select(
        *request_key,
        time_bucket(to_epoch_ms("fetched_at"), HOUR_MS).alias("hour"),
        attempt.alias("first"),
        attempt.alias("last"),
        F.lit(1).alias("attempts"),
        is_rate_limited.cast("int").alias("rate_limited"),
        (F.col("http_status") == 200).alias("is_answered"),
        F.lit(0).alias("waited"),
    )
    # To limit skew from hot keys, pre-aggregate attempts into at most two spans per hour: the
    # first retry chain, which may continue from the previous hour, and the remaining attempts.
    hourly = _with_retry_waits(attempts, [*request_key, "hour"]).withColumn(
        "is_leading", F.col("chain") == 1
    )
    spans = _with_retry_waits(
        _aggregate_spans(hourly, *request_key, "hour", "is_leading"), request_key
    )
    outcome = (
        F.when(F.col("first.http_status") == 200, "first_try")
        .when(F.col("is_answered"), "after_retry")
        .when(F.col("last.http_status") == 429, "rate_limited")
        .otherwise("http_error")
    )
    waited_seconds = F.col("waited").cast("double").alias("waited_seconds")
    return _aggregate_spans(spans, *request_key, "date").select(
        *request_key,
        "date",
        "attempts",
        "rate_limited",
        waited_seconds,
        outcome.alias("outcome"),
    )


def _with_retry_waits(spans: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add each span's retry delay (if any), ``chain`` number and chain start date."""
    window = Window.partitionBy(*partition_cols).orderBy("first")
    previous = F.lag("last").over(window)
    gap = seconds_between(previous["fetched_at"], "first.fetched_at")
    is_retry = (previous["http_status"] == 429) & (gap <= HOUR_MS // SECOND_MS)
    starts_chain = F.col("wait").isNull()
    return spans.withColumn("wait", F.when(is_retry, gap)).withColumns(
        {
            "waited": F.col("waited") + F.coalesce("wait", F.lit(0)),
            "chain": F.count_if(starts_chain).over(window),
            "date": F.max(
                F.when(starts_chain, F.col("first.fetched_at").cast("date"))
            ).over(window),
        }
    )


def _aggregate_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    return spans.groupBy(*group_cols).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.bool_or("is_answered").alias("is_answered"),
        *(F.sum(name).alias(name) for name in ("attempts", "rate_limited", "waited")),
    )


def reconcile_candles(candles: DataFrame, price_points: DataFrame) -> DataFrame:
    """Check that intraday prices are within the candle's range for each coin and date in the feed.

    Each candle is replicated to every hour with price points, so the join key can include the hour
    to reduce skew from coins with many points.
    """
    time_cols = {"date": utc_date("ts_ms"), "hour": time_bucket("ts_ms", HOUR_MS)}
    join_keys = ["coin_id", *time_cols]
    hours = price_points.withColumns(time_cols).select(*join_keys).distinct()
    bounds = hours.join(candles, list(CANDLE_KEY)).select(*join_keys, *CANDLE_PRICES)
    joined = (
        deduplicate_points(price_points)
        .withColumns(time_cols)
        .join(bounds, join_keys, "left")
    )
    is_out_of_range = ~F.col("price_usd").between(F.col("low_usd"), F.col("high_usd"))
    daily_stats = joined.groupBy(*CANDLE_KEY).agg(
        F.count("*").alias("points"),
        F.max_by("price_usd", "ts_ms").alias("last_price_usd"),
        F.max("close_usd").alias("close_usd"),
        F.sum(is_out_of_range.cast("long")).alias("points_outside"),
    )
    status = (
        F.when(F.col("close_usd").isNull(), "no_candle")
        .when(F.col("points_outside") > 0, "outside")
        .otherwise("consistent")
    )
    return daily_stats.withColumns(
        {
            "close_gap_pct": percent_change("last_price_usd", "close_usd"),
            "status": status,
        }
    )
