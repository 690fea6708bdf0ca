"""Per-coin time series checks: calendar gaps, stale prices, return outliers and supply jumps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import rounded_percent_change
from wickline.models.returns import drop_null_returns
from wickline.operators.windows import coin_window, with_run_ids

# The median absolute deviation of a standard normal variable.
NORMAL_MAD = 0.6745


def calendar_gaps(candles: DataFrame) -> DataFrame:
    """Find pairs of consecutive candles further apart than their coin's most frequent interval."""
    intervals = candles.select(
        "coin_id",
        F.lag("date").over(coin_window()).alias("prev_date"),
        F.col("date").alias("next_date"),
    ).withColumn("gap_days", F.datediff("next_date", "prev_date").cast("long"))
    gap_days = F.col("gap_days")
    usual_days = F.col("usual_days")
    smallest_mode = F.mode(gap_days, deterministic=True).over(
        Window.partitionBy("coin_id")
    )
    return (
        intervals.withColumn("usual_days", smallest_mode)
        .where(gap_days > usual_days)
        .withColumn("missing_candles", F.ceil(gap_days / usual_days) - 1)
    )


def stale_price_runs(candles: DataFrame, min_candles: int = 5) -> DataFrame:
    """Find runs of consecutive candles with an identical close, indicating a stale feed or a peg."""
    runs = (
        with_run_ids(candles, "close_usd")
        .groupBy("coin_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("candles"),
            F.min("close_usd").alias("close_usd"),
            F.count_if(F.col("volume_usd") == 0).alias("zero_volume_candles"),
            F.bool_or("is_last_row").alias("is_ongoing"),
        )
    )
    return runs.where(F.col("candles") >= min_candles).drop("run")


def return_outliers(
    returns: DataFrame, threshold: float = 3.5, min_returns: int = 10
) -> DataFrame:
    """Find returns whose absolute modified z-score, computed per coin, exceeds ``threshold``.

    The score uses medians, so a misplaced decimal point cannot mask itself by inflating the spread.
    """
    window = Window.partitionBy("coin_id")
    deviation = F.col("daily_return_pct") - F.col("median_return_pct")
    scored = (
        drop_null_returns(returns)
        .select(
            "coin_id",
            "date",
            "daily_return_pct",
            F.median("daily_return_pct").over(window).alias("median_return_pct"),
            F.count("*").over(window).alias("returns"),
        )
        .withColumn("mad_pct", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(NORMAL_MAD * deviation, "mad_pct"))
    )
    is_outlier = (F.col("returns") >= min_returns) & (F.abs("score") > threshold)
    return scored.where(is_outlier).drop("returns")


def supply_jumps(
    candles: DataFrame, threshold_pct: float = 5, window_size: int = 5
) -> DataFrame:
    """Find candles whose implied supply (market cap / close) jumps by at least ``threshold_pct``.

    A real price move also moves the market cap, so it is never flagged. A ``spike`` deviates from
    the median of the ``window_size`` candles on each side, which suggests bad data, and a
    ``rebound`` returns to the pre-spike supply. Any other jump is a persistent ``shift``, such as a
    mint or burn, or ``unconfirmed`` if its only evidence is one candle at either end of the history.
    """

    def differs_from(baseline: str) -> Column:
        return F.abs(rounded_percent_change("supply", baseline)) >= threshold_pct

    def array_median(column: str) -> Column:
        sorted_values = F.sort_array(column)
        count = F.size(column)
        return sum(
            F.get(sorted_values, F.shiftright(count - offset, 1)) / 2
            for offset in (0, 1)
        )

    window, supply = coin_window(), F.col("supply")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_between = (supply > F.col("before")) != (supply > F.col("after"))
    is_spike = differs_from("before") & differs_from("after") & ~is_between
    non_spike_supply = F.when(~F.col("is_spike"), supply)
    supplies = (
        candles.where(F.col("market_cap_usd") > 0)
        .select(
            "coin_id",
            "date",
            (F.col("market_cap_usd") / F.col("close_usd")).alias("supply"),
        )
        .withColumns(
            {
                "prev_supply": F.lag(supply).over(window),
                "before": F.collect_list(supply).over(
                    window.rowsBetween(-window_size, -1)
                ),
                "after": F.collect_list(supply).over(
                    window.rowsBetween(1, window_size)
                ),
            }
        )
        .withColumns({"before": array_median("before"), "after": array_median("after")})
        .withColumn("is_spike", is_spike.eqNullSafe(True))
        .withColumns(
            {
                "level": F.last(non_spike_supply, ignorenulls=True).over(
                    preceding_window
                ),
                "sound_before": F.count(non_spike_supply).over(preceding_window),
            }
        )
    )
    jump_type = (
        F.when(F.col("is_spike"), "spike")
        .when(~differs_from("level"), "rebound")
        .when((F.col("sound_before") < 2) | F.col("after").isNull(), "unconfirmed")
        .otherwise("shift")
    )
    change_pct = rounded_percent_change(supply, "prev_supply").alias(
        "supply_change_pct"
    )
    jumps = supplies.where(F.col("is_spike") | differs_from("prev_supply"))
    return jumps.select(
        "coin_id", "date", "supply", "prev_supply", change_pct, jump_type.alias("kind")
    )
