"""Catalog of published models: three views, and three marts materialized as tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wickline.models import marts, staging
from wickline.models.returns import daily_returns

RAW_TABLES = ("coin_metadata", "historical_prices")


def define_views(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the staging and intermediate models from the two raw tables."""
    prices = raw_tables["historical_prices"]
    return {
        "stg_coins": staging.stage_coins(raw_tables["coin_metadata"]),
        "stg_prices": staging.stage_prices(prices),
        "int_daily_returns": daily_returns(staging.current_candles(prices)),
    }


def define_marts(
    raw_tables: Mapping[str, DataFrame], returns: DataFrame
) -> dict[str, DataFrame]:
    """Build the marts from the raw coin table and the daily returns."""
    coins = staging.current_coins(raw_tables["coin_metadata"])
    return {
        "mart_daily_returns": marts.daily_returns_mart(returns, coins),
        "mart_price_volatility": marts.price_volatility_mart(returns),
        "mart_coin_summary": marts.coin_summary_mart(returns, coins),
    }
