"""Market-wide estimates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.time import year_month
from wickline.models.returns import drop_null_returns

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly and overall return quantiles, with rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "daily_return_pct", list(QUANTILES.values()), accuracy
    )
    monthly = drop_null_returns(returns).withColumn("month", F.trunc("date", "month"))
    aggregated = monthly.rollup("month").agg(
        F.count("*").alias("n_returns"), estimates.alias("at")
    )
    return aggregated.select(
        F.coalesce(year_month("month"), F.lit("all")).alias("year_month"),
        "n_returns",
        *(F.col("at")[idx].alias(name) for idx, name in enumerate(QUANTILES)),
    )


def estimate_active_coins(candles: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct traded coins per date, over the trailing 7 and 30 days, and cumulatively.

    One pass builds a HyperLogLog sketch per date, with a standard error under 1% at the default
    precision. Longer periods are unions of those sketches, so no deduplication is needed.
    """
    traded = candles.where(F.col("volume_usd") > 0)
    daily = traded.groupBy("date").agg(
        F.hll_sketch_agg(F.xxhash64("coin_id"), precision_bits).alias("sketch")
    )
    date_window = Window.orderBy("day")
    frame_starts = {"7d": -6, "30d": -29, "ever": Window.unboundedPreceding}
    sketches = {"1d": F.col("sketch")} | {
        name: F.hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        for name, start in frame_starts.items()
    }
    return daily.withColumn("day", F.unix_date("date")).select(
        "date",
        *(
            F.hll_sketch_estimate(sketch).alias(f"active_{name}")
            for name, sketch in sketches.items()
        ),
    )
