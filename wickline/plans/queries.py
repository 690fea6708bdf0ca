"""Batch job entry points that run on a directory of raw tables.

``target`` is the warehouse directory. If omitted, a job publishes to a new directory under the
cluster's shared directory. With ``strict``, input that would be quarantined fails the job instead.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.time import utc_timestamp
from wickline.models.catalog import define_marts, define_views
from wickline.models.market import Market
from wickline.models.reports import sort_coin_summary
from wickline.plans import incremental, monitor, published, refresh
from wickline.plans.backfill import PriceHistory
from wickline.plans.build import publish
from wickline.plans.changes import compare_builds
from wickline.plans.upsert import CandleStore, CoinStore, split_into_batches
from wickline.quality.freshness import DAILY_LIMITS, FreshnessLimits
from wickline.session import checkpoint_to_parquet, create_small_dataframe
from wickline.sources.csv import get_records_or_fail
from wickline.sources.derived import DerivedTable
from wickline.sources.tables import read_table
from wickline.sources.warehouse import Warehouse


def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all views and marts from the raw tables, and describe each."""
    return publish(
        Market(spark, data_dir).raw_tables(), Warehouse(spark, target)
    ).describe()


def model_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the models and list each column's type, description, checks and null count."""
    warehouse = Warehouse(spark, target)
    publish(Market(spark, data_dir).raw_tables(), warehouse)
    return published.column_catalog(
        published.create_reader_session(spark, warehouse.root)
    )


def query_published_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the models, republish with price updates, and trace each coin in a new session."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    publish(market.raw_tables(), warehouse)
    publish(
        {**market.raw_tables(), "historical_prices": market.all_extracts()}, warehouse
    )
    return published.trace_coins(published.create_reader_session(spark, warehouse.root))


def mart_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a diff of the mart rows that the price updates and metadata snapshots would change."""
    market = Market(spark, data_dir)
    refreshed = {
        "coin_metadata": market.raw("coin_metadata").unionByName(
            market.raw("coin_snapshots")
        ),
        "historical_prices": market.all_extracts(),
    }
    old, new = (
        define_marts(raw, define_views(raw)["int_daily_returns"])
        for raw in (market.raw_tables(), refreshed)
    )
    return (
        Warehouse(spark, target).table("mart_changes").replace(compare_builds(old, new))
    )


def monitored_daily_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_run: datetime = defaults.FIRST_RUN,
    days: int = 3,
    warn_hours: float = DAILY_LIMITS.warn_hours,
    error_hours: float = DAILY_LIMITS.error_hours,
) -> DataFrame:
    """Replay monitored daily runs on the data extracted as of each run and return the run log."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    extracts = {**market.raw_tables(), "historical_prices": market.all_extracts()}
    limits = FreshnessLimits(warn_hours, error_hours)
    for run_at in (first_run + timedelta(day) for day in range(days)):
        is_available = F.col("extracted_at") <= utc_timestamp(run_at)
        raw = {name: df.where(is_available) for name, df in extracts.items()}
        monitor.run_with_monitoring(raw, run_at, limits, warehouse, must_pass=False)
    return monitor.RunLog(warehouse).runs.read().orderBy("run_at")


def responses_to_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = defaults.AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline from stored API responses to checked marts and return the coin summary."""
    result = refresh.refresh_from_responses(
        *_read_responses_and_universe(spark, data_dir),
        Warehouse(spark, target),
        as_of,
        strict,
    )
    return sort_coin_summary(result.models.marts["mart_coin_summary"])


def backfill_price_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the price history from archived responses, in full or for a date range."""
    history = PriceHistory(Warehouse(spark, target))
    history.rebuild(read_table(spark, data_dir, "api_responses"), first, last)
    return history.read(first, last)


def upsert_prices(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the price updates into the stored history and return the current candles."""
    return _apply_updates(
        Market(spark, data_dir), Warehouse(spark, target), [], batches
    ).read()


def upsert_coins(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert metadata snapshots into the coin table and return each coin with its merge action."""
    store = CoinStore(Warehouse(spark, target))
    store.start_from(read_table(spark, data_dir, "coin_metadata"))
    return store.merge(read_table(spark, data_dir, "coin_snapshots"))


def incremental_daily_returns(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the price updates to a stored daily returns mart without rebuilding it."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    mart = incremental.DailyReturnsMart(
        warehouse, checkpoint_to_parquet(market.coins())
    )
    mart.relabel(mart.coins)
    _apply_updates(market, warehouse, [mart], batches)
    return mart.read()


def incremental_price_volatility(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the price updates to a stored volatility mart, also updating other coins' ranks."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    mart = incremental.PriceVolatilityMart(warehouse)
    _apply_updates(market, warehouse, [mart], batches)
    return mart.read()


def incremental_coin_summary(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the price updates to a stored coin summary, rewriting only the affected coins."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    mart = incremental.CoinSummaryMart(warehouse, checkpoint_to_parquet(market.coins()))
    mart.relabel(mart.coins)
    _apply_updates(market, warehouse, [mart], batches)
    return mart.read()


def incremental_coin_attributes(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Interleave metadata snapshots and price updates, propagating renames to every mart row."""
    market = Market(spark, data_dir)
    warehouse = Warehouse(spark, target)
    candles = CandleStore(warehouse)
    coins = CoinStore(warehouse)
    candles.start_from(market.raw("historical_prices"))
    coins.start_from(market.raw("coin_metadata"))
    daily = incremental.DailyReturnsMart(warehouse, coins.read())
    summary = incremental.CoinSummaryMart(warehouse, coins.read())
    prices, snapshots = (
        split_into_batches(market.raw(name), batches)
        for name in ("price_updates", "coin_snapshots")
    )
    incremental.apply_interleaved(candles, coins, [daily, summary], prices, snapshots)
    labels = (F.col(name).alias(f"summary_{name}") for name in summary.labels)
    df = daily.read()
    attributes = summary.read().select("coin_id", *labels)
    return df.join(attributes, "coin_id", "left").select(
        *df.columns, *attributes.columns[1:]
    )


def _read_responses_and_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    read_raw = Market(spark, data_dir).raw
    return read_raw("api_responses"), read_raw("coin_universe")


def _apply_updates(
    market: Market,
    warehouse: Warehouse,
    derived_tables: list[DerivedTable],
    batches: int,
) -> CandleStore:
    store = CandleStore(warehouse)
    store.start_from(market.raw("historical_prices"))
    updates = split_into_batches(market.raw("price_updates"), batches)
    incremental.apply_updates(store, derived_tables, updates)
    return store
