"""Common reporting queries and display ordering for the marts.

Stored tables do not preserve row order, so sorting is done at presentation time, not on write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import upper_case


def sort_daily_returns(mart: DataFrame) -> DataFrame:
    """Sort by date descending, then by market cap rank with nulls last."""
    return mart.orderBy(F.desc("date"), F.asc_nulls_last("market_cap_rank"), "coin_id")


def sort_price_volatility(mart: DataFrame) -> DataFrame:
    """Sort by coin, then date."""
    return mart.orderBy("coin_id", "date")


def sort_coin_summary(mart: DataFrame) -> DataFrame:
    """Sort by market cap rank with nulls last."""
    return mart.orderBy(F.asc_nulls_last("market_cap_rank"), "coin_id")


def top_performers(summary: DataFrame, count: int = 5) -> DataFrame:
    """Return the top coins by total return descending, breaking ties by ascending ``coin_id``."""
    ranked = summary.orderBy(F.desc_nulls_last("period_total_return_pct"), "coin_id")
    return ranked.select("coin_id", "name", "symbol", "period_total_return_pct").limit(
        count
    )


def risk_vs_return(summary: DataFrame) -> DataFrame:
    """Report each coin's return and volatility, by volatility descending with nulls first."""
    return summary.select(
        "coin_id",
        "name",
        "avg_daily_return_pct",
        "stddev_daily_return_pct",
        "period_total_return_pct",
    ).orderBy(F.desc_nulls_first("stddev_daily_return_pct"), "coin_id")


def coins_with_symbol(coins: DataFrame, symbol: str) -> DataFrame:
    """Return the ids of the current coins with the given ticker. Tickers are not unique."""
    return coins.where(F.col("symbol") == upper_case(F.lit(symbol))).select("coin_id")


def volatility_history(volatility: DataFrame) -> DataFrame:
    """Select long- and short-window rolling volatility, sorted by date descending."""
    return volatility.select(
        "coin_id", "date", "rolling_30d_volatility", "rolling_7d_volatility"
    ).orderBy(F.desc("date"), "coin_id")
