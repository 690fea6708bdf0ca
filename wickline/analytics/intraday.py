"""Analytics on the intraday feed, which can be heavily skewed towards a single coin.

``deliveries`` are all valid feed rows, and ``points`` are those rows deduplicated by coin and
millisecond. A coin thus has at most 3.6 million points per hour, so work is partitioned by hour.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.numeric import (
    TICKS_PER_PERCENT,
    percent_change,
    round_half_up,
    rounded_percent_change,
)
from wickline.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from wickline.models.marts import LONG_WINDOW, SHORT_WINDOW
from wickline.models.staging import deduplicate_points
from wickline.operators.latest import get_latest_per_key
from wickline.operators.long_series import TimeSeriesPartitioner
from wickline.operators.ranking import with_rank
from wickline.operators.windows import with_rolling_moments
from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS, POINT_KEY


def _point_series() -> TimeSeriesPartitioner:
    return TimeSeriesPartitioner(["coin_id"], "ts_ms", time_bucket("ts_ms", HOUR_MS))


def _candle_aggregations() -> list[Column]:
    """Return the OHLCV aggregation expressions.

    Volume is a trailing 24-hour total, so like market cap it is taken from the last point.
    """
    return [
        F.min_by("price_usd", "ts_ms").alias("open_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        F.max_by("price_usd", "ts_ms").alias("close_usd"),
        F.max_by("volume_usd", "ts_ms").alias("volume_usd"),
        F.max_by("market_cap_usd", "ts_ms").alias("market_cap_usd"),
        F.count("*").alias("points"),
    ]


def hourly_candles(points: DataFrame) -> DataFrame:
    """Aggregate points into one candle per coin and UTC hour, omitting hours without points."""
    hour_start = time_bucket_start("ts_ms", HOUR_MS).alias("hour_start")
    return points.groupBy("coin_id", hour_start).agg(*_candle_aggregations())


def daily_candles(points: DataFrame) -> DataFrame:
    """Build one candle per coin and UTC day, with the time-weighted average price (TWAP).

    Each price is weighted by the time until the next point or midnight. Points are pre-aggregated
    by hour, so the daily step only adds the gap from each hour's last point to the next hour's first.
    """
    ts_ms = F.col("ts_ms")
    hour_window = Window.partitionBy("coin_id", "hour").orderBy("ts_ms")
    hourly = (
        points.withColumn("hour", time_bucket(ts_ms, HOUR_MS))
        .withColumn(
            "held_ms", F.coalesce(F.lead(ts_ms).over(hour_window) - ts_ms, F.lit(0))
        )
        .groupBy("coin_id", "hour")
        .agg(
            *_candle_aggregations(),
            F.sum(F.col("price_usd") * F.col("held_ms")).alias("area"),
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .withColumn("date", utc_date("first_ms"))
    )
    day_end_ms = (time_bucket("first_ms", DAY_MS) + 1) * DAY_MS
    next_point_ms = F.lead("first_ms").over(
        Window.partitionBy(*CANDLE_KEY).orderBy("hour")
    )
    with_gaps = hourly.withColumn(
        "held_ms", F.coalesce(next_point_ms, day_end_ms) - F.col("last_ms")
    )
    weighted_price_sum = F.sum(F.col("area") + F.col("close_usd") * F.col("held_ms"))
    return with_gaps.groupBy(*CANDLE_KEY).agg(
        F.min_by("open_usd", "hour").alias("open_usd"),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        *(F.max_by(name, "hour").alias(name) for name in CANDLE_NUMBERS[3:]),
        (weighted_price_sum / F.max(day_end_ms - F.col("first_ms"))).alias("twap_usd"),
        F.sum("points").alias("points"),
        F.max("fetched_at").alias("extracted_at"),
    )


def returns_and_volatility(points: DataFrame) -> DataFrame:
    """Compute each point's return, rolling volatility, and change since the coin's first point."""

    def with_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_sizes = (SHORT_WINDOW, LONG_WINDOW)
        lagged = df.withColumn("previous", F.lag("price_usd").over(window))
        returns = lagged.withColumn(
            "return_pct", rounded_percent_change("price_usd", "previous")
        )
        volatilities = (
            (F.col(f"deviation_{size}") / TICKS_PER_PERCENT).alias(
                f"rolling_{size}_volatility"
            )
            for size in window_sizes
        )
        moments = with_rolling_moments(returns, "return_pct", window, window_sizes)
        return moments.select(*df.columns, "return_pct", *volatilities)

    partitioner = _point_series()
    with_first_price = partitioner.with_first(
        points.select(*POINT_KEY, "price_usd"), "price_usd", "first_price"
    )
    metrics = partitioner.slide(with_first_price, with_metrics, before=LONG_WINDOW)
    change_pct = percent_change("price_usd", "first_price")
    return metrics.withColumn("change_since_first_pct", change_pct).drop("first_price")


def detect_price_jumps(
    points: DataFrame, limit_pct: float = 5, max_gap_ms: int = HOUR_MS
) -> DataFrame:
    """Return points that moved at least ``limit_pct`` from a previous point within ``max_gap_ms``."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"prev_{name}": F.lag(name).over(window)
                for name in ("ts_ms", "price_usd")
            }
        )

    lagged = _point_series().slide(
        points.select(*POINT_KEY, "price_usd"), with_previous, before=1
    )
    return (
        lagged.where(F.col("ts_ms") - F.col("prev_ts_ms") <= max_gap_ms)
        .withColumn("move_pct", rounded_percent_change("price_usd", "prev_price_usd"))
        .where(F.abs("move_pct") >= limit_pct)
    )


def realized_volatility(
    deliveries: DataFrame, bucket_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute each coin's daily realized volatility and rank it within the date.

    Prices are sampled from the latest point per time bucket, which also deduplicates redeliveries.
    """
    bucketed = deliveries.withColumn("slot", time_bucket("ts_ms", bucket_ms))
    bucket_closes = get_latest_per_key(
        bucketed, ["coin_id", "slot"], ["ts_ms", "fetched_at", "price_usd"]
    )
    prev_price = F.lag("price_usd").over(
        Window.partitionBy(*CANDLE_KEY).orderBy("slot")
    )
    daily = (
        bucket_closes.withColumn("date", utc_date("ts_ms"))
        .withColumn("move", F.log(F.col("price_usd") / prev_price))
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count("*").alias("slots"),
            round_half_up(100 * F.sqrt(F.sum(F.pow("move", 2)))).alias(
                "realized_volatility_pct"
            ),
        )
        .where(F.col("slots") > 1)
    )
    return with_rank(daily, "date", "realized_volatility_pct", "volatility_rank")


def convert_to_benchmark_units(
    deliveries: DataFrame, benchmark: str, max_age_ms: int = HOUR_MS
) -> DataFrame:
    """Convert other coins' prices to benchmark units using the latest quote within ``max_age_ms``.

    The as-of join runs on distinct timestamps only. They are partitioned by hour, each partition is
    seeded with the preceding benchmark quote, and the matches are joined back on timestamp.
    """
    is_benchmark = F.col("coin_id") == benchmark.lower()
    quote = F.max(F.when(is_benchmark, F.struct("ts_ms", "fetched_at", "price_usd")))
    timestamps = deliveries.groupBy("ts_ms").agg(
        time_bucket("ts_ms", HOUR_MS).alias("hour"), quote.alias("quote")
    )
    hour_offsets = F.sequence(F.lit(1), F.lit(max(1, -(-max_age_ms // HOUR_MS))))
    seed_quotes = (
        timestamps.groupBy("hour")
        .agg(F.max("quote").alias("quote"))
        .withColumn("ahead", F.explode(hour_offsets))
        .select((F.col("hour") + F.col("ahead")).alias("hour"), "quote")
    )
    latest_quote = F.max("quote").over(
        Window.partitionBy("hour").orderBy(F.asc_nulls_first("ts_ms"))
    )
    matches = (
        timestamps.unionByName(seed_quotes, allowMissingColumns=True)
        .withColumn("quote", latest_quote)
        .where(F.col("ts_ms") - F.col("quote.ts_ms") <= max_age_ms)
        .select(
            "ts_ms",
            F.col("quote.ts_ms").alias("benchmark_ts_ms"),
            F.col("quote.price_usd").alias("benchmark_price_usd"),
        )
    )
    non_benchmark_points = deduplicate_points(deliveries.where(~is_benchmark))
    return non_benchmark_points.join(matches, "ts_ms", "left").select(
        *POINT_KEY,
        "price_usd",
        "benchmark_ts_ms",
        "benchmark_price_usd",
        (F.col("price_usd") / F.col("benchmark_price_usd")).alias("price_in_benchmark"),
    )
