"""Table and column descriptions for the published models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_COMMENTS = {
    "stg_coins": "Coin metadata with standard casing and without HTML tags; repeats included.",
    "stg_prices": "Every extracted candle with a positive close and a high not below its low.",
    "int_daily_returns": "The current candle of each coin and date, with its changes.",
    "mart_daily_returns": "Candles with returns and coin attributes, for charts and backtests.",
    "mart_price_volatility": "Rolling volatility, and each date's ranking by intraday range.",
    "mart_coin_summary": "One row per coin with its performance over its whole history.",
}

# A column has the same meaning in every model that contains it.
COLUMN_COMMENTS = {
    "coin_id": "The coin's lower-case slug, which links all models.",
    "symbol": "The upper-case ticker. Several coins may share one.",
    "name": "The coin's name, each word capitalised.",
    "market_cap_rank": "The coin's place by market cap, 1 for the largest; null if unranked.",
    "description": "The start of the coin's description, as plain text.",
    "genesis_date": "The day the coin was launched, if known.",
    "hashing_algorithm": "The coin's proof-of-work hash, if it has one.",
    "homepage": "The first address that the coin lists.",
    "extracted_at": "When the row was fetched, in UTC.",
    "date": "The candle's last day, in UTC.",
    "open_usd": "The candle's first price.",
    "high_usd": "The candle's highest price.",
    "low_usd": "The candle's lowest price.",
    "close_usd": "The candle's last price.",
    "volume_usd": "The value traded in one day.",
    "market_cap_usd": "The value of all circulating coins.",
    "intraday_range_usd": "The high less the low.",
    "intraday_range_pct": "The high less the low, in percent of the open.",
    "prev_close_usd": "The close of the coin's previous candle, however long ago.",
    "prev_volume_usd": "The volume of the coin's previous candle.",
    "daily_return_pct": "The change from the previous close, in percent.",
    "is_up_day": "Whether the close rose; null if it stayed or is the coin's first.",
    "volume_change_pct": "The change from the previous volume, in percent.",
    "cumulative_return_pct": "The returns compounded since the coin's first candle, in percent.",
    "rolling_7d_volatility": "The sample standard deviation of the last 7 returns.",
    "rolling_30d_volatility": "The sample standard deviation of the last 30 returns.",
    "rolling_7d_avg_return": "The mean of the last 7 returns.",
    "daily_volatility_rank": "The coin's place by intraday range that day, 1 for the widest.",
    "first_date": "The date of the coin's first candle.",
    "last_date": "The date of the coin's last candle.",
    "trading_days": "The number of the coin's candles.",
    "period_low_usd": "The lowest low.",
    "period_high_usd": "The highest high.",
    "avg_close_usd": "The mean close.",
    "avg_daily_return_pct": "The mean return per candle.",
    "stddev_daily_return_pct": "The sample standard deviation of all returns: the coin's risk.",
    "best_day_return_pct": "The greatest return.",
    "worst_day_return_pct": "The least return.",
    "up_days": "The number of candles that closed higher than the one before.",
    "down_days": "The number of candles that closed lower than the one before.",
    "avg_daily_volume_usd": "The mean volume, in whole dollars.",
    "max_daily_volume_usd": "The greatest volume, in whole dollars.",
    "period_total_return_pct": "The change from the first close to the last, in percent.",
}


def with_column_comments(model: DataFrame) -> DataFrame:
    """Attach column descriptions as comment metadata so that ``DESCRIBE`` shows them."""
    return model.select(
        *(
            F.col(name).alias(name, metadata={"comment": COLUMN_COMMENTS[name]})
            for name in model.columns
        )
    )
