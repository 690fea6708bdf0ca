"""Entry points for running data quality checks and audits on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline import defaults
from wickline.models import catalog, staging
from wickline.models.market import Market
from wickline.quality import checks, feeds, freshness, records, repairs, series
from wickline.session import cached
from wickline.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Evaluate every declared check on the raw tables, the staging models and the marts.

    Failures are logged. With ``must_pass``, they raise an error containing the stored report.
    """
    raw = Market(spark, data_dir).raw_tables()
    views = catalog.define_views(raw)
    with cached(views["int_daily_returns"]) as returns:
        tables = {**raw, **views, **catalog.define_marts(raw, returns)}
        report = checks.run_checks(tables, Warehouse(spark, target))
    if must_pass:
        report.raise_if_failed()
    return report.rows


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    warn_hours: float = freshness.DAILY_LIMITS.warn_hours,
    error_hours: float = freshness.DAILY_LIMITS.error_hours,
    must_pass: bool = False,
) -> DataFrame:
    """Check each raw table's freshness based on the age of its latest row.

    With ``must_pass``, a table older than ``error_hours`` raises an error containing the report.
    """
    limits = freshness.FreshnessLimits(warn_hours, error_hours)
    report = freshness.source_freshness(
        Market(spark, data_dir).raw_tables(), as_of, limits
    )
    if must_pass:
        freshness.raise_if_stale(report)
    return report


def coin_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Report whether each coin is configured, has metadata and still receives prices."""
    market = Market(spark, data_dir)
    tables = map(market.raw, ("historical_prices", "coin_metadata", "coin_universe"))
    return freshness.coin_coverage(*tables, as_of)


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with missing required values so they can be repaired."""
    read_raw = Market(spark, data_dir).raw
    return records.missing_required_values(
        read_raw("historical_prices"), read_raw("coin_metadata")
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate coin and candle keys after staging, and whether their rows conflict."""
    read_raw = Market(spark, data_dir).raw
    return records.repeated_keys(
        staging.stage_prices(read_raw("historical_prices")),
        staging.stage_coins(read_raw("coin_metadata")),
    )


def rejected_candles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every raw price row excluded from the marts, with its rejection reason."""
    rejected = records.rejected_candles(
        Market(spark, data_dir).raw("historical_prices")
    )
    return Warehouse(spark, target).table("rejected_candles").replace(rejected)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each coin's history that need backfilling."""
    return series.calendar_gaps(Market(spark, data_dir).closes())


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_candles: int = 5
) -> DataFrame:
    """Find runs of consecutive candles in which a coin's close price is unchanged."""
    return series.stale_price_runs(Market(spark, data_dir).candles(), min_candles)


def return_outliers(
    spark: SparkSession, data_dir: str, limit: float = 3.5
) -> DataFrame:
    """Find outliers in each coin's returns."""
    return series.return_outliers(Market(spark, data_dir).close_returns(), limit)


def candle_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day of the intraday feed with the stored candle for that day."""
    market = Market(spark, data_dir)
    return feeds.reconcile_candles(market.candle_prices(), market.delivered_prices())


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requests succeeded on the first attempt, succeeded after retries, or failed."""
    return feeds.request_outcomes(Market(spark, data_dir).raw("api_responses"))


def shared_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coins that share a ticker symbol."""
    return records.shared_tickers(Market(spark, data_dir).coins())


def supply_jumps(spark: SparkSession, data_dir: str, limit_pct: float = 5) -> DataFrame:
    """Find candles whose implied supply (market cap / close) deviates from the preceding supply."""
    return series.supply_jumps(Market(spark, data_dir).candles(), limit_pct)


def repaired_candles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Correct decimal-point errors in close prices, then write all candles and a repair log."""
    warehouse = Warehouse(spark, target)
    candles = repairs.repair_closes(Market(spark, data_dir).candles())
    stored = warehouse.table("repaired_candles").replace(candles)
    warehouse.table("candle_repairs").replace(repairs.list_repairs(stored))
    return stored
