"""Transformations that build the three marts from daily returns and current coin metadata.

The coin table grows with the market, so no join here forces a broadcast. Spark broadcasts it
while it is below the size threshold; above that, the returns are already partitioned by coin.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import (
    compounded_return,
    decimal_mean,
    from_ticks,
    growth_factor,
    rounded_percent_change,
    to_ticks,
)
from wickline.models.returns import drop_null_returns
from wickline.operators.ranking import with_rank
from wickline.operators.windows import (
    coin_window,
    cumulative_window,
    with_rolling_moments,
)
from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS

# Rolling window sizes, in candles rather than days despite the "d" in the column names.
SHORT_WINDOW = 7
LONG_WINDOW = 30

COIN_LABEL_COLUMNS = ("name", "symbol", "market_cap_rank")


def with_coin_labels(df: DataFrame, coins: DataFrame, *extra_cols: str) -> DataFrame:
    """Left-join each coin's name, ticker and rank, which are null for coins without metadata."""
    return df.join(
        coins.select("coin_id", *COIN_LABEL_COLUMNS, *extra_cols), "coin_id", "left"
    )


def with_cumulative_growth(returns: DataFrame) -> DataFrame:
    """Add ``growth``, the unrounded cumulative product of each coin's growth factors.

    If the column already exists, a value on a coin's first row seeds the product.
    """
    factor = growth_factor("daily_return_pct")
    if "growth" in returns.columns:
        factor = F.coalesce("growth", factor)
    return returns.withColumn("growth", F.product(factor).over(cumulative_window()))


def build_cumulative_returns(
    returns_with_growth: DataFrame, coins: DataFrame
) -> DataFrame:
    """Build the daily returns mart columns from cumulative growth, retaining ``growth``."""
    return with_coin_labels(returns_with_growth, coins).select(
        "date",
        "coin_id",
        *COIN_LABEL_COLUMNS,
        *CANDLE_NUMBERS,
        "intraday_range_pct",
        "daily_return_pct",
        "is_up_day",
        "volume_change_pct",
        compounded_return("growth").alias("cumulative_return_pct"),
        "growth",
    )


def daily_returns_mart(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Enrich candles with coin attributes and the return compounded since the coin's first candle.

    Once a daily return rounds to -100, the cumulative return stays at -100 (a total loss).
    """
    return build_cumulative_returns(with_cumulative_growth(returns), coins).drop(
        "growth"
    )


def rolling_volatility(returns: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute rolling sample standard deviations and the rolling mean of non-null returns."""
    window_sizes = (SHORT_WINDOW, LONG_WINDOW)
    df = drop_null_returns(returns)
    return with_rolling_moments(
        df, "daily_return_pct", coin_window(), window_sizes
    ).select(
        *CANDLE_KEY,
        "close_usd",
        "daily_return_pct",
        "intraday_range_pct",
        from_ticks(f"deviation_{SHORT_WINDOW}").alias("rolling_7d_volatility"),
        from_ticks(f"deviation_{LONG_WINDOW}").alias("rolling_30d_volatility"),
        from_ticks(f"mean_{SHORT_WINDOW}").alias("rolling_7d_avg_return"),
        *extra_cols,
    )


def with_volatility_rank(df: DataFrame) -> DataFrame:
    """Rank coins within each date by intraday range, descending with nulls last."""
    return with_rank(df, "date", "intraday_range_pct", "daily_volatility_rank")


def price_volatility_mart(returns: DataFrame) -> DataFrame:
    """Compute rolling volatility and the daily rank, excluding each coin's first candle."""
    return with_volatility_rank(rolling_volatility(returns))


def period_return() -> Column:
    """Build an aggregate for the percent change from first to last close, to two decimal places."""
    return rounded_percent_change(
        F.max_by("close_usd", "date"), F.min_by("close_usd", "date"), 2
    )


def coin_statistics(returns: DataFrame) -> DataFrame:
    """Aggregate price range, return statistics, up/down day counts and volume per coin."""
    ticks = to_ticks("daily_return_pct")
    return returns.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("trading_days"),
        F.round(F.min("low_usd"), 4).alias("period_low_usd"),
        F.round(F.max("high_usd"), 4).alias("period_high_usd"),
        decimal_mean("close_usd", 4).alias("avg_close_usd"),
        from_ticks(F.avg(ticks)).alias("avg_daily_return_pct"),
        from_ticks(F.stddev_samp(ticks)).alias("stddev_daily_return_pct"),
        F.max("daily_return_pct").alias("best_day_return_pct"),
        F.min("daily_return_pct").alias("worst_day_return_pct"),
        F.count_if("is_up_day").alias("up_days"),
        F.count_if(~F.col("is_up_day")).alias("down_days"),
        decimal_mean("volume_usd", 0).alias("avg_daily_volume_usd"),
        F.round(F.max("volume_usd"), 0).alias("max_daily_volume_usd"),
        period_return().alias("period_total_return_pct"),
    )


def coin_summary_mart(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Build one row of attributes and full-period performance for each coin that has candles."""
    return enrich_summary(coin_statistics(returns), coins)


def enrich_summary(statistics: DataFrame, coins: DataFrame) -> DataFrame:
    """Join coin attributes to the statistics, placing them directly after ``coin_id``."""
    return with_coin_labels(statistics, coins, "genesis_date").select(
        "coin_id", *COIN_LABEL_COLUMNS, "genesis_date", *statistics.columns[1:]
    )
