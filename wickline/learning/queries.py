"""Queries that fit models to a directory of raw tables and save the fitted models to ``target``.

With ``reuse_model``, a query applies the saved model instead of fitting a new one, so that
labels and scores stay comparable from one day to the next.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline import defaults
from wickline.analytics.correlation import Period, build_return_vectors
from wickline.learning import anomalies, factors, forecasts, garch, regimes, segments
from wickline.models.market import Market
from wickline.models.marts import coin_statistics
from wickline.session import checkpoint_to_parquet
from wickline.sources.warehouse import Warehouse


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = defaults.TRAINING_END,
) -> DataFrame:
    """Forecast volatility over the next seven candles for each candle after the training cutoff."""
    volatility = Market(spark, data_dir).rolling_volatility()
    forecast = forecasts.forecast_volatility(volatility, training_end)
    return forecast.publish(Warehouse(spark, target), "volatility_forecast")


def direction_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = defaults.TRAINING_END,
) -> DataFrame:
    """Estimate the probability of a higher next close for each candle after the training cutoff."""
    forecast = forecasts.forecast_direction(
        Market(spark, data_dir).ranged_returns(), training_end
    )
    return forecast.publish(Warehouse(spark, target), "direction_forecast")


def coin_risk_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    count: int = 5,
    reuse_model: bool = False,
) -> DataFrame:
    """Cluster coins by volatility, liquidity and share of up days."""
    statistics = coin_statistics(Market(spark, data_dir).candle_returns())
    profiles = checkpoint_to_parquet(segments.build_risk_profiles(statistics))
    model_table = Warehouse(spark, target).table("risk_segment_model")
    if not reuse_model:
        segments.fit_segments(profiles, count).save(model_table)
    return profiles.withColumn(
        "segment", segments.Segmentation.load(model_table).segment()
    )


def return_factors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = defaults.LAST_DATE,
) -> DataFrame:
    """Fit the top three return factors over the last 60 days and compute each coin's loadings."""
    period = Period(as_of)
    vectors = checkpoint_to_parquet(
        build_return_vectors(Market(spark, data_dir).raw("historical_prices"), period)
    )
    fitted_factors = factors.fit_factors(vectors, period)
    factors.save_factors(
        fitted_factors, period, Warehouse(spark, target).table("return_factors")
    )
    return factors.compute_factor_loadings(vectors, fitted_factors)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to every coin with enough history and forecast next-candle volatility."""
    return garch.garch_volatility(Market(spark, data_dir).close_returns())


def market_regimes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Label each coin's dates as calm or turbulent using a model fitted to all coins."""
    histories = checkpoint_to_parquet(
        regimes.build_signal_histories(Market(spark, data_dir).ranged_returns())
    )
    model_table = Warehouse(spark, target).table("regime_model")
    if not reuse_model:
        regimes.fit_regimes(histories).save(model_table)
    return regimes.label_regimes(histories, regimes.RegimeModel.load(model_table))


def candle_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    limit: float = 8,
    reuse_model: bool = False,
) -> DataFrame:
    """Compute each candle's multivariate anomaly score and top contributing signal."""
    market = Market(spark, data_dir)
    signals = checkpoint_to_parquet(
        anomalies.compute_candle_signals(market.candle_returns(), market.coins())
    )
    model_table = Warehouse(spark, target).table("anomaly_model")
    if not reuse_model:
        anomalies.fit_anomaly_model(signals).save(model_table)
    return anomalies.score_candles(
        signals, anomalies.AnomalyModel.load(model_table), limit
    )
