"""Entry points that run the models and reports against a directory of raw tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline import defaults
from wickline.models import marts, reports, staging
from wickline.models.market import Market
from wickline.models.returns import ranged_returns, with_returns
from wickline.schemas import CANDLE_KEY
from wickline.session import checkpoint_to_parquet
from wickline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stg_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of coin metadata with casing standardised and HTML tags stripped."""
    return _register_view(
        staging.stage_coins(Market(spark, data_dir).raw("coin_metadata")), "stg_coins"
    )


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of valid candles with their intraday range in USD and percent."""
    prices = Market(spark, data_dir).raw("historical_prices")
    return _register_view(staging.stage_prices(prices), "stg_prices")


def current_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata row per coin and log the deduplication counts."""
    market = Market(spark, data_dir)
    _log_dedup_counts(
        "current_coins", staging.stage_coins(market.raw("coin_metadata")), ["coin_id"]
    )
    return market.coins()


def int_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of candle-to-candle changes and log the deduplication counts."""
    market = Market(spark, data_dir)
    staged = staging.stage_prices(market.raw("historical_prices"))
    _log_dedup_counts("int_daily_returns", staged, CANDLE_KEY)
    return _register_view(market.daily_returns(), "int_daily_returns")


def mart_daily_returns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of candles with daily returns, cumulative returns and coin attributes."""
    market = Market(spark, data_dir)
    mart = marts.daily_returns_mart(market.daily_returns(), market.coins())
    stored = Warehouse(spark, target).table("mart_daily_returns").replace(mart)
    return reports.sort_daily_returns(stored)


def mart_price_volatility(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of rolling volatility and daily rank by intraday range."""
    mart = marts.price_volatility_mart(Market(spark, data_dir).ranged_returns())
    stored = Warehouse(spark, target).table("mart_price_volatility").replace(mart)
    return reports.sort_price_volatility(stored)


def mart_coin_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of each coin's performance over the whole period."""
    mart = Market(spark, data_dir).coin_summary()
    stored = Warehouse(spark, target).table("mart_coin_summary").replace(mart)
    return reports.sort_coin_summary(stored)


def top_performers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the coins with the highest return from their first close to their last."""
    return reports.top_performers(Market(spark, data_dir).coin_summary(), count)


def risk_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return and volatility for each coin."""
    return reports.risk_vs_return(Market(spark, data_dir).coin_summary())


def volatility_history(
    spark: SparkSession, data_dir: str, symbol: str = defaults.SYMBOL
) -> DataFrame:
    """Return the rolling volatility history of all coins with the given ticker."""
    market = Market(spark, data_dir)
    # Checkpointing gives Spark size statistics, so it can usually filter the prices at the scan.
    matching_coins = checkpoint_to_parquet(
        reports.coins_with_symbol(market.coins(), symbol)
    )
    returns = ranged_returns(
        staging.filter_to_universe(market.candle_prices(), matching_coins)
    )
    return reports.volatility_history(marts.rolling_volatility(returns))


def lookback_coin_summary(
    spark: SparkSession, data_dir: str, as_of: date = defaults.LAST_DATE, days: int = 90
) -> DataFrame:
    """Summarise the configured coins using only the lookback window ending on ``as_of``."""
    market = Market(spark, data_dir)
    recent = staging.filter_to_lookback(market.raw("historical_prices"), as_of, days)
    candles = staging.filter_to_universe(
        staging.current_candles(recent), market.raw("coin_universe")
    )
    return marts.coin_summary_mart(with_returns(candles), market.coins())


def _log_dedup_counts(name: str, staged: DataFrame, key: Sequence[str]) -> None:
    """Log deduplication counts, skipping the extra key scan when INFO logging is disabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, staging.compute_dedup_counts(staged, key))


def _register_view(model: DataFrame, name: str) -> DataFrame:
    model.createOrReplaceTempView(name)
    return model
