"""Per-coin time series: streaks, trailing returns, resampling, gap filling and trend indicators."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import percent_change
from wickline.operators.histories import RaggedArray, pack_histories, unpack_histories
from wickline.operators.windows import (
    coin_window,
    cumulative_window,
    rolling_window,
    preceding_window,
    with_run_ids,
)
from wickline.schemas import CANDLE_KEY


def direction_streaks(returns: DataFrame) -> DataFrame:
    """Compute each coin's longest up streak, longest down streak and current streak.

    An unchanged close ends a streak. ``current_streak`` is negative during a down streak.
    """
    streaks = (
        with_run_ids(returns, "is_up_day")
        .groupBy("coin_id", "run", "is_up_day")
        .agg(
            F.count("*").alias("length"),
            F.min("date").alias("start"),
            F.bool_or("is_last_row").alias("is_current"),
        )
    )
    length = F.col("length")
    is_up = F.col("is_up_day")
    aggregations = []
    for direction, condition in (("up", is_up), ("down", ~is_up)):
        longest = F.min(F.when(condition, F.struct(-length, "start", "length")))
        aggregations.append(
            F.coalesce(longest["length"], F.lit(0)).alias(f"longest_{direction}")
        )
        aggregations.append(longest["start"].alias(f"longest_{direction}_start"))
    signed_length = F.when(is_up, length).when(~is_up, -length).otherwise(0)
    current_streak = F.max(F.when(F.col("is_current"), signed_length)).alias(
        "current_streak"
    )
    return streaks.groupBy("coin_id").agg(*aggregations, current_streak)


def trailing_returns(
    closes: DataFrame, horizons: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute trailing returns for each horizon, in calendar days.

    The base price is the coin's latest close at least that many days earlier.
    """
    day_window = Window.partitionBy("coin_id").orderBy("day")
    base_closes = {
        f"return_{days}d_pct": F.last("close_usd").over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        for days in horizons
    }
    with_base_closes = closes.withColumn("day", F.unix_date("date")).withColumns(
        base_closes
    )
    return with_base_closes.select(
        *CANDLE_KEY,
        "close_usd",
        *(percent_change("close_usd", name).alias(name) for name in base_closes),
    )


def resampled_candles(
    candles: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample candles to calendar periods and add period-over-period returns."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("date", grain).alias("period_start"),
            )
            for grain in grains
        )
    )
    # Repartition by coin so the aggregation and the window that follows share one shuffle.
    with_periods = candles.repartition("coin_id").select("*", F.inline(periods))
    resampled = with_periods.groupBy("coin_id", "grain", "period_start").agg(
        F.count("*").alias("candles"),
        F.min_by("open_usd", "date").alias("open_usd"),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        F.max_by("close_usd", "date").alias("close_usd"),
        F.avg("volume_usd").alias("avg_volume_usd"),
        F.max_by("market_cap_usd", "date").alias("market_cap_usd"),
    )
    period_window = Window.partitionBy("coin_id", "grain").orderBy("period_start")
    prev_close = F.lag("close_usd").over(period_window)
    return resampled.withColumn("return_pct", percent_change("close_usd", prev_close))


def filled_daily_prices(candles: DataFrame) -> DataFrame:
    """Return one row per coin and calendar day, forward-filling the close and market cap.

    Volume is a per-day measure, so it is null on filled rows.
    """
    spans = candles.select(
        "coin_id",
        F.col("date").alias("source_date"),
        "close_usd",
        F.last("market_cap_usd", ignorenulls=True)
        .over(cumulative_window())
        .alias("market_cap_usd"),
        "volume_usd",
        F.datediff(F.lead("date").over(coin_window()), "date").alias("days"),
    )
    offsets = F.sequence(F.lit(0), F.coalesce(F.col("days") - 1, F.lit(0)))
    is_filled = F.col("offset") > 0
    return spans.withColumn("offset", F.explode(offsets)).select(
        "coin_id",
        F.date_add("source_date", "offset").alias("date"),
        "source_date",
        "close_usd",
        "market_cap_usd",
        F.when(~is_filled, F.col("volume_usd")).alias("volume_usd"),
        is_filled.alias("is_filled"),
    )


def volume_surges(
    returns: DataFrame, threshold: float = 3, lookback: int = 30, min_periods: int = 7
) -> DataFrame:
    """Find candles whose volume exceeds ``threshold`` times the coin's trailing average.

    Each row includes the returns of that candle and the next.
    """
    baseline_window = preceding_window(lookback)
    has_baseline = F.count("volume_usd").over(baseline_window) >= min_periods
    volume_ratios = returns.withColumns(
        {
            "baseline_volume_usd": F.when(
                has_baseline, F.avg("volume_usd").over(baseline_window)
            ),
            "next_return_pct": F.lead("daily_return_pct").over(coin_window()),
        }
    ).select(
        *CANDLE_KEY,
        "volume_usd",
        "baseline_volume_usd",
        F.try_divide("volume_usd", "baseline_volume_usd").alias("volume_ratio"),
        "daily_return_pct",
        "next_return_pct",
    )
    return volume_ratios.where(
        (F.col("baseline_volume_usd") > 0) & (F.col("volume_ratio") > threshold)
    )


def exponential_moving_average(history: Column, alpha: float) -> Column:
    """Compute the exponential moving average at each position of a packed history array.

    The average is seeded with the first non-null value. ``alpha`` is the smoothing factor.
    """

    @F.pandas_udf("array<double>")
    def compute_ema(histories: pd.Series) -> pd.Series:
        batch = RaggedArray(histories)
        ema = batch.values.copy()
        for indices in batch.steps():
            value, prev_ema = ema[indices], ema[indices - 1]
            updated_ema = alpha * value + (1 - alpha) * prev_ema
            ema[indices] = np.where(np.isnan(prev_ema), value, updated_ema)
        return batch.split(ema)

    return compute_ema(history)


def ewma_trend_and_volatility(
    returns: DataFrame, spans: Sequence[int] = (7, 30), decay: float = 0.94
) -> DataFrame:
    """Compute exponential moving averages of the close and EWMA volatility."""
    ema_columns = {
        f"ema_{span}": exponential_moving_average(F.col("close_usd"), 2 / (span + 1))
        for span in spans
    }
    squared_returns = returns.withColumn("variance", F.pow("daily_return_pct", 2))
    smoothed = pack_histories(squared_returns, "close_usd", "variance").withColumns(
        {
            **ema_columns,
            "variance": exponential_moving_average(F.col("variance"), 1 - decay),
        }
    )
    unpacked = unpack_histories(smoothed, "close_usd", *ema_columns, "variance")
    return unpacked.withColumn("ewma_volatility_pct", F.sqrt("variance")).drop(
        "variance"
    )


def technical_indicators(
    candles: DataFrame, period: int = 14, band_period: int = 20
) -> DataFrame:
    """Compute Wilder's RSI and ATR, and Bollinger Bands at two standard deviations.

    Each indicator is null until the coin has enough candles. RSI also stays null until the close
    first changes.
    """
    close = F.col("close_usd")
    prev_close = F.col("previous")
    wilder_inputs = {
        "gain": F.greatest(close - prev_close, F.lit(0.0)),
        "loss": F.greatest(prev_close - close, F.lit(0.0)),
        "true_range": F.greatest("high_usd", prev_close)
        - F.least("low_usd", prev_close),
    }
    row_number = F.col("number")
    band_window = rolling_window(band_period)
    seeded_inputs = {
        name: F.when(row_number > period + 1, expr).when(
            row_number == period + 1, F.avg(expr).over(rolling_window(period))
        )
        for name, expr in wilder_inputs.items()
    }
    bands = {
        "middle": F.when(row_number >= band_period, F.avg(close).over(band_window)),
        "width": 2 * F.stddev_pop(close).over(band_window),
    }
    numbered = candles.withColumns(
        {
            "previous": F.lag(close).over(coin_window()),
            "number": F.row_number().over(coin_window()),
        }
    )
    columns = ("close_usd", *wilder_inputs, *bands)
    smoothed = pack_histories(
        numbered.withColumns(seeded_inputs | bands), *columns
    ).withColumns(
        {
            name: exponential_moving_average(F.col(name), 1 / period)
            for name in wilder_inputs
        }
    )
    return unpack_histories(smoothed, *columns).selectExpr(
        *CANDLE_KEY,
        "close_usd",
        f"try_divide(100 * gain, gain + loss) AS rsi_{period}",
        f"true_range AS atr_{period}_usd",
        "middle AS band_middle_usd",
        "middle + width AS band_upper_usd",
        "middle - width AS band_lower_usd",
    )
