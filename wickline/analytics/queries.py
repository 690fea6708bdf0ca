"""Entry points that run each analytics query against a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline import defaults
from wickline.analytics import (
    backtests,
    correlation,
    cross_section,
    intraday,
    point_in_time,
    portfolios,
    risk,
    sketches,
    trends,
)
from wickline.functions.text import lower_case
from wickline.functions.time import MINUTE_MS
from wickline.models import staging
from wickline.models.market import Market
from wickline.schemas import CANDLE_PRICES
from wickline.sources.warehouse import Warehouse


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's Sharpe and Sortino ratios."""
    return risk.risk_adjusted_returns(Market(spark, data_dir).close_returns())


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by rolling Sharpe ratio within each date."""
    return risk.rolling_sharpe(Market(spark, data_dir).rolling_volatility())


def rising_volatility_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a coin's 7-candle volatility exceeds its 30-candle volatility."""
    return risk.rising_volatility_spells(Market(spark, data_dir).rolling_volatility())


def calendar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility over the last 7 and 30 calendar days."""
    return risk.calendar_volatility(Market(spark, data_dir).close_returns())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    return risk.max_drawdown(Market(spark, data_dir).closes())


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each return with the 95% value at risk estimated from prior returns."""
    return risk.rolling_value_at_risk(Market(spark, data_dir).close_returns())


def direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's longest and current streaks of rising or falling closes."""
    return trends.direction_streaks(Market(spark, data_dir).close_returns())


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's trailing returns over 7, 30 and 90 calendar days."""
    return trends.trailing_returns(Market(spark, data_dir).closes())


def resampled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles to weekly and monthly intervals."""
    return trends.resampled_candles(Market(spark, data_dir).candles())


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each coin's daily prices between its first and last candles."""
    return trends.filled_daily_prices(Market(spark, data_dir).candles())


def volume_surges(spark: SparkSession, data_dir: str, ratio: float = 3) -> DataFrame:
    """Find candles whose volume spikes to ``ratio`` times the coin's baseline."""
    return trends.volume_surges(Market(spark, data_dir).candle_returns(), ratio)


def ewma_trend_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMAs of each coin's closes and squared returns over its full history."""
    return trends.ewma_trend_and_volatility(Market(spark, data_dir).close_returns())


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market-wide metrics into one row per date."""
    return cross_section.market_overview(Market(spark, data_dir).candle_returns())


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List each date's biggest gainers and losers."""
    market = Market(spark, data_dir)
    return cross_section.daily_top_movers(market.close_returns(), market.coins(), count)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound all coins' one-day returns into a market-cap-weighted index."""
    return cross_section.market_index(Market(spark, data_dir).candle_returns())


def beta_to_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every coin's beta to each of the ten top-ranked coins."""
    market = Market(spark, data_dir)
    prices = market.raw("historical_prices")
    major_ids = cross_section.get_major_coin_ids(
        staging.valid_candles(prices, ()), market.coins()
    )
    major_closes = staging.current_closes(
        prices.where(lower_case("coin_id").isin(major_ids))
    )
    return cross_section.beta_to_majors(market.close_returns(), major_closes)


def rank_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and volume by month and market-cap tier."""
    market = Market(spark, data_dir)
    return cross_section.rank_tier_rollup(market.candle_returns(), market.coins())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of all coins' returns, by month and overall."""
    return sketches.estimate_return_quantiles(Market(spark, data_dir).close_returns())


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling and cumulative distinct counts of traded coins."""
    prices = Market(spark, data_dir).raw("historical_prices")
    return sketches.estimate_active_coins(staging.valid_candles(prices, ["volume_usd"]))


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest moving-average crossover strategies against buy-and-hold for each coin."""
    return backtests.moving_average_backtest(Market(spark, data_dir).closes())


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-week returns for each week's momentum quintiles."""
    return backtests.momentum_backtest(Market(spark, data_dir).closes())


def inverse_volatility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an inverse-volatility-weighted portfolio with monthly rebalancing."""
    return backtests.inverse_volatility_backtest(
        Market(spark, data_dir).rolling_volatility()
    )


def trailing_stop_backtest(
    spark: SparkSession, data_dir: str, stop_pct: float = 10
) -> DataFrame:
    """List each coin's simulated trades under a trailing-stop strategy with re-entry."""
    return backtests.trailing_stop_backtest(Market(spark, data_dir).closes(), stop_pct)


def daily_candles_from_points(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the daily candles table from the intraday feed."""
    candles = intraday.daily_candles(Market(spark, data_dir).points())
    return Warehouse(spark, target).table("daily_candles").replace(candles)


def intraday_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday point's return and rolling volatility."""
    points = staging.deduplicate_points(Market(spark, data_dir).delivered_prices())
    return intraday.returns_and_volatility(points)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank each coin's daily realized volatility from five-minute prices."""
    return intraday.realized_volatility(Market(spark, data_dir).delivered_prices())


def benchmark_priced_points(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = defaults.BENCHMARK_COIN,
    max_age_minutes: int = 60,
) -> DataFrame:
    """Quote every intraday price in units of a benchmark coin."""
    deliveries = Market(spark, data_dir).delivered_prices()
    return intraday.convert_to_benchmark_units(
        deliveries, benchmark, max_age_minutes * MINUTE_MS
    )


def coin_attribute_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history table of each coin's ticker, name and rank."""
    snapshots = staging.valid_coins(Market(spark, data_dir).raw("coin_snapshots"))
    history = point_in_time.build_attribute_history(snapshots)
    return Warehouse(spark, target).table("coin_attribute_history").replace(history)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change that a later extraction made to a published candle."""
    versions = staging.valid_candles(Market(spark, data_dir).all_extracts())
    return point_in_time.price_revisions(versions)


def summary_as_known_at(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = defaults.FIRST_CUTOFF,
    last_cutoff: date = defaults.LAST_CUTOFF,
) -> DataFrame:
    """Compute each coin's point-in-time summary metrics as of the start of each month."""
    versions = staging.valid_candles(
        Market(spark, data_dir).all_extracts(), CANDLE_PRICES
    )
    return point_in_time.summary_as_known_at(versions, first_cutoff, last_cutoff)


def returns_with_past_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each candle with its coin's ticker and rank as of the candle's date."""
    market = Market(spark, data_dir)
    snapshots = staging.valid_coins(market.raw("coin_snapshots"))
    return point_in_time.with_as_of_rank(market.close_returns(), snapshots)


def correlation_groups(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.LAST_DATE,
    threshold: float = 0.9,
) -> DataFrame:
    """Group coins with highly correlated 60-day return series, such as wrapped and staked tokens."""
    prices = Market(spark, data_dir).raw("historical_prices")
    vectors = correlation.build_return_vectors(prices, correlation.Period(as_of))
    return correlation.find_correlation_groups(vectors, threshold)


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.LAST_DATE,
    threshold: float = 0.9,
) -> DataFrame:
    """Find nearly all pairs of coins that were highly correlated over the last 60 days."""
    prices = Market(spark, data_dir).raw("historical_prices")
    vectors = correlation.build_return_vectors(prices, correlation.Period(as_of))
    return correlation.find_correlated_pairs(vectors, threshold)


def value_at_risk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each coin's rolling value at risk was breached at the expected rate."""
    return risk.value_at_risk_coverage(rolling_value_at_risk(spark, data_dir))


def range_volatility(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Estimate rolling volatility from OHLC prices rather than from closes alone."""
    return risk.range_volatility(Market(spark, data_dir).candle_prices(), length)


def depeg_episodes(
    spark: SparkSession, data_dir: str, limit_pct: float = 1
) -> DataFrame:
    """Find when dollar-pegged coins lost their peg, and by how much."""
    return risk.depeg_episodes(Market(spark, data_dir).closes(), limit_pct)


def monthly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's monthly turnover and price impact."""
    return cross_section.monthly_liquidity(Market(spark, data_dir).candle_returns())


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's relative strength, average true range and volatility bands."""
    return trends.technical_indicators(Market(spark, data_dir).candle_prices())


def minimum_variance_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = defaults.LAST_DATE
) -> DataFrame:
    """Compute the long-only minimum-variance portfolio over the last 60 days."""
    prices = Market(spark, data_dir).raw("historical_prices")
    vectors = correlation.build_scaled_return_vectors(prices, correlation.Period(as_of))
    return portfolios.compute_min_variance_weights(vectors)


def simulated_portfolio_risk(
    spark: SparkSession, data_dir: str, as_of: date = defaults.LAST_DATE
) -> DataFrame:
    """Simulate the market portfolio's 7-day and 30-day value at risk and expected shortfall."""
    prices = Market(spark, data_dir).raw("historical_prices")
    return portfolios.simulate_portfolio_risk(
        portfolios.get_market_holdings(prices, as_of)
    )
