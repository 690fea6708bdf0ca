"""Entry points that run the streaming jobs over all available data in a raw table directory.

When rerun with the same ``target``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.models.market import Market
from wickline.sources.tables import read_table, stream_table
from wickline.sources.warehouse import Warehouse
from wickline.streaming.health import FeedQuality, FeedSessions
from wickline.streaming.prices import HourlyCandles, LatestQuotes, MoveAlerts
from wickline.streaming.responses import ResponseIngest
from wickline.streaming.risk import CoinRisk


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the raw price table from new candle and chart responses."""
    job = ResponseIngest(
        Warehouse(spark, target), read_table(spark, data_dir, "coin_universe")
    )
    return job.run(stream_table(spark, data_dir, "api_responses", batch_files))


def stream_coin_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update each coin's latest returns and volatility from new price updates."""
    job = CoinRisk(
        Warehouse(spark, target), read_table(spark, data_dir, "historical_prices")
    )
    return job.run(stream_table(spark, data_dir, "price_updates", batch_files))


def stream_hourly_candles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the hourly candles from the intraday feed."""
    job = HourlyCandles(Warehouse(spark, target))
    return job.run(stream_table(spark, data_dir, "chart_points", batch_files))


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update each coin's latest quote from the intraday feed."""
    job = LatestQuotes(Warehouse(spark, target), Market(spark, data_dir).coins())
    return job.run(stream_table(spark, data_dir, "chart_points", batch_files))


def stream_move_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
    limit_pct: float = 5,
) -> DataFrame:
    """Update the price jump alerts from the intraday feed."""
    job = MoveAlerts(Warehouse(spark, target), limit_pct)
    return job.run(stream_table(spark, data_dir, "chart_points", batch_files))


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update each coin's feed uptime sessions and the outages between them."""
    job = FeedSessions(Warehouse(spark, target))
    return job.run(stream_table(spark, data_dir, "chart_points", batch_files))


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the hourly counts of invalid, late and redelivered points in the intraday feed."""
    job = FeedQuality(Warehouse(spark, target))
    return job.run(stream_table(spark, data_dir, "chart_points", batch_files))
