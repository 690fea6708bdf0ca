"""Candle-to-candle change calculations shared by all marts.

"Daily" means between consecutive candles: a change can span missing dates, which are not filled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import rounded_percent_change
from wickline.models.staging import intraday_range_pct
from wickline.operators.windows import coin_window
from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS


def with_returns(candles: DataFrame) -> DataFrame:
    """Add ``prev_date``, ``prev_close_usd``, ``daily_return_pct`` and ``is_up_day``.

    The return is rounded to four decimal places, and all downstream models use the rounded value.
    ``is_up_day`` compares the closes directly and is null for a first candle or an unchanged close.
    """
    window = coin_window()
    close = F.col("close_usd")
    prev_close = F.col("prev_close_usd")
    return candles.withColumns(
        {
            "prev_date": F.lag("date").over(window),
            "prev_close_usd": F.lag(close).over(window),
        }
    ).withColumns(
        {
            "daily_return_pct": rounded_percent_change(close, prev_close),
            "is_up_day": F.when(close != prev_close, close > prev_close),
        }
    )


def drop_null_returns(returns: DataFrame) -> DataFrame:
    """Drop each coin's first candle, which is the only one with a null return."""
    return returns.where(F.col("prev_close_usd").isNotNull())


def ranged_returns(candles: DataFrame) -> DataFrame:
    """Add the return columns and ``intraday_range_pct``, which need only the OHLC prices."""
    return with_returns(candles).withColumn("intraday_range_pct", intraday_range_pct())


def daily_returns(candles: DataFrame, *extra_cols: str) -> DataFrame:
    """Add range, return, direction and volume change to current candles, keeping ``extra_cols``."""
    lagged = candles.withColumn(
        "prev_volume_usd", F.lag("volume_usd").over(coin_window())
    )
    return ranged_returns(lagged).select(
        *CANDLE_KEY,
        *CANDLE_NUMBERS,
        "intraday_range_pct",
        "prev_close_usd",
        "prev_volume_usd",
        "daily_return_pct",
        "is_up_day",
        rounded_percent_change("volume_usd", "prev_volume_usd").alias(
            "volume_change_pct"
        ),
        *extra_cols,
    )
