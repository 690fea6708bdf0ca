"""Test fitted models against reference fits, held-out outcomes and synthetic ground truth."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import compute_unit_return_vectors
from tests.support import (
    assert_results_equal,
    make_candle,
    make_coin,
    day,
    rows,
    run_sql,
    make_candle_series,
    table,
    write_tables,
)
from wickline.defaults import TRAINING_END
from wickline.learning import anomalies, forecasts, queries, regimes, segments
from wickline.models import marts, staging
from wickline.models.returns import ranged_returns
from wickline.models.sql import (
    COIN_SUMMARY_MART,
    NON_NULL_RETURNS,
    PRICE_VOLATILITY_MART,
)
from wickline.session import checkpoint_to_parquet
from wickline.sources.tables import read_table

KEY = ["coin_id", "date"]


def load_labeled_data(statement, data_dir, target_column, rows_ahead):
    pdf = run_sql(statement, data_dir).to_pandas().sort_values(KEY)
    lead_pdf = pdf.groupby("coin_id").shift(-rows_ahead)
    in_training_period = pd.to_datetime(lead_pdf.date) <= pd.Timestamp(TRAINING_END)
    outcome = lead_pdf[target_column].astype(float)
    return pdf.assign(outcome=outcome, trains=in_training_period & outcome.notna())


def held_out(examples_pdf, predictions_df):
    expected_pdf = examples_pdf[examples_pdf.date > TRAINING_END]
    joined_pdf = expected_pdf.merge(
        predictions_df.toPandas(), on=KEY, how="outer", validate="1:1"
    )
    assert len(joined_pdf) == len(expected_pdf)
    return joined_pdf


def test_volatility_forecast_beats_linear_regression_baseline(
    spark, small_dir, warehouse
):
    def build_design_matrix(pdf):
        features = pdf[
            ["rolling_7d_volatility", "rolling_30d_volatility", "intraday_range_pct"]
        ]
        return np.log1p(features.fillna(0).clip(lower=0)).assign(one=1).to_numpy()

    examples_pdf = load_labeled_data(
        PRICE_VOLATILITY_MART, small_dir, "rolling_7d_volatility", 7
    )
    examples_pdf = examples_pdf.dropna(subset="rolling_30d_volatility")
    train_pdf = examples_pdf[examples_pdf.trains]
    weights = np.linalg.lstsq(
        build_design_matrix(train_pdf), np.log1p(train_pdf.outcome)
    )[0]

    test_pdf = held_out(
        examples_pdf, queries.volatility_forecast(spark, small_dir, warehouse.root)
    )
    assert test_pdf.actual_volatility.equals(test_pdf.outcome)
    assert (test_pdf.predicted_volatility >= 0).all()
    model_error = (
        (np.log1p(test_pdf.predicted_volatility) - np.log1p(test_pdf.outcome)) ** 2
    ).mean()
    baseline_error = (
        (build_design_matrix(test_pdf) @ weights - np.log1p(test_pdf.outcome)) ** 2
    ).mean()
    assert model_error < baseline_error

    metrics = warehouse.table("volatility_forecast_evaluation").read().first()
    assert metrics.training_examples == len(train_pdf)
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    saved_model = forecasts.LinearModel.load(
        warehouse.table("volatility_forecast_model")
    )
    assert len(saved_model.weights) == 8


@pytest.mark.parametrize("examples", [0, 1, 4])
def test_fits_small_training_sets_and_reports_unfitted_when_empty(
    spark, warehouse, examples
):
    candles_df = table(
        spark,
        "historical_prices",
        make_candle_series("a", [10 + n * n % 7 for n in range(30)]),
    )
    volatility_df = marts.rolling_volatility(ranged_returns(candles_df))
    forecasts.forecast_volatility(volatility_df, day(9 + examples)).publish(
        warehouse, "few"
    )
    model = forecasts.LinearModel.load(warehouse.table("few_model"))
    metrics = warehouse.table("few_evaluation").read().first()
    assert metrics.training_examples == examples
    assert model.is_fitted == (len(model.weights) == 8) == (examples > 0)
    assert (metrics.baseline_error is None) == (examples == 0)


def test_direction_forecast_beats_last_direction_baseline(spark, small_dir, warehouse):
    examples_pdf = load_labeled_data(NON_NULL_RETURNS, small_dir, "is_up_day", 1)
    examples_pdf["state"] = examples_pdf.is_up_day.astype(str)
    outcomes_by_state = examples_pdf[examples_pdf.trains].groupby("state").outcome
    test_pdf = held_out(
        examples_pdf, queries.direction_forecast(spark, small_dir, warehouse.root)
    )
    assert test_pdf.next_is_up.astype(float).equals(test_pdf.outcome)
    assert test_pdf.up_probability.between(0, 1, inclusive="neither").all()

    probabilities = test_pdf.up_probability, test_pdf.state.map(
        (outcomes_by_state.sum() + 1) / (outcomes_by_state.count() + 2)
    )
    model_loss, baseline_loss = (
        -np.log(1 - (test_pdf.outcome - p).abs()).mean() for p in probabilities
    )
    assert model_loss < baseline_loss
    metrics = warehouse.table("direction_forecast_evaluation").read().first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_loss, baseline_loss)
    )


def test_forecasts_have_no_lookahead_bias(spark, tiny_dir):
    within_cutoff = F.col("date") <= TRAINING_END + timedelta(10)

    def predict(prices_df):
        returns_df = ranged_returns(staging.current_candles(prices_df))
        volatility = forecasts.forecast_volatility(
            marts.rolling_volatility(returns_df), TRAINING_END
        )
        direction = forecasts.forecast_direction(returns_df, TRAINING_END)
        joined_df = direction.predictions.join(
            volatility.predictions, KEY, "left"
        ).where(within_cutoff)
        return joined_df.drop("next_is_up", "actual_volatility")

    prices_df = read_table(spark, tiny_dir, "historical_prices")
    assert_results_equal(predict(prices_df.where(within_cutoff)), predict(prices_df))


def test_segments_converge_with_inertia_no_worse_than_volatility_quintiles(
    spark, mixed_dir, warehouse
):
    result_df = queries.coin_risk_segments(spark, mixed_dir, warehouse.root)
    features_sql = f"""
        SELECT coin_id, ln(1 + stddev_daily_return_pct) AS log_volatility,
            ln(1 + avg_daily_volume_usd) AS log_volume, up_days / trading_days AS up_share
        FROM ({COIN_SUMMARY_MART})
        WHERE stddev_daily_return_pct IS NOT NULL AND avg_daily_volume_usd >= 0"""
    assert_results_equal(result_df.drop("segment"), run_sql(features_sql, mixed_dir))

    coins_pdf = result_df.toPandas().sort_values(["log_volatility", "coin_id"])
    points = coins_pdf[list(segments.FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(coins_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == coins_pdf.segment).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(coins_pdf.segment) <= compute_inertia(
        5 * np.arange(len(coins_pdf)) // len(coins_pdf)
    )
    assert warehouse.table("risk_segment_model").read().count() == 15


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_each_distinct_profile_gets_own_segment_when_most_are_duplicates(
    spark, distinct
):
    volumes = [0.0] * 200 + [float(value) for value in range(distinct)]
    features = {"log_volatility": 1.0, "log_volume": volumes, "up_share": 0.5}
    profiles_df = spark.createDataFrame(
        pd.DataFrame(features).reset_index(names="coin_id")
    )
    labels_df = profiles_df.select(
        "log_volume", segments.fit_segments(profiles_df).segment()
    ).distinct()
    assert sorted(segment for _, segment in labels_df.collect()) == list(
        range(1, distinct + 1)
    )


def test_factors_match_numpy_svd(spark, mixed_dir, warehouse):
    ids, matrix = compute_unit_return_vectors(mixed_dir)
    loadings = matrix @ np.linalg.svd(matrix).Vh[:3].T
    loadings *= np.sign(loadings.sum(axis=0))
    result_pdf = (
        queries.return_factors(spark, mixed_dir, warehouse.root)
        .toPandas()
        .set_index("coin_id")
    )
    assert sorted(result_pdf.index) == ids
    expected = np.column_stack([loadings, (loadings**2).sum(axis=1)])
    np.testing.assert_allclose(result_pdf.loc[ids], expected, atol=1e-9)
    factors_pdf = (
        warehouse.table("return_factors")
        .read()
        .toPandas()
        .set_index("date")
        .sort_index()
    )
    np.testing.assert_allclose(matrix @ factors_pdf.to_numpy(), loadings, atol=1e-9)


def test_factors_beyond_matrix_rank_have_zero_loadings(spark, tmp_path):
    closes = [10 + n % 3 for n in range(62)]
    identical_series = make_candle_series("a", closes, first=121) + make_candle_series(
        "b", closes, first=121
    )
    result_df = queries.return_factors(
        spark, write_tables(tmp_path, historical_prices=identical_series)
    )
    assert rows(result_df) == [
        (coin_id, pytest.approx(1), 0, 0, pytest.approx(1)) for coin_id in "ab"
    ]


def reference_garch(returns, alpha, beta):
    squared_residuals = (returns - returns.mean()) ** 2
    variance = long_run_variance = squared_residuals.mean()
    log_likelihood = 0
    for squared_residual in squared_residuals:
        log_likelihood = (
            log_likelihood
            - (np.log(2 * np.pi * variance) + squared_residual / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_residual
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance), np.sqrt(long_run_variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, mixed_dir):
    returns_pdf = run_sql(NON_NULL_RETURNS, mixed_dir).to_pandas().sort_values(KEY)
    returns_by_coin = {
        coin_id: values.to_numpy()
        for coin_id, values in returns_pdf.groupby("coin_id").daily_return_pct
        if len(values) >= 50 and values.nunique() > 1
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T * 0.05
    fits = queries.garch_volatility(spark, mixed_dir).collect()
    assert sorted(fit.coin_id for fit in fits) == sorted(returns_by_coin)
    for fit in fits:
        returns = returns_by_coin[fit.coin_id]
        assert fit.n_returns == len(returns)
        assert min(fit.alpha, fit.beta) >= 0
        assert fit.alpha + fit.beta <= 0.999
        actual = (
            fit.log_likelihood,
            fit.next_volatility_pct,
            fit.long_run_volatility_pct,
        )
        assert actual == pytest.approx(
            reference_garch(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.log_likelihood >= reference_garch(returns, *grid)[0].max() - 1e-9


def simulate_candles(rng, coin_id, volatilities):
    """Generate synthetic daily candles from a random walk with 24 steps per day."""
    price, candles = 100.0, []
    for day_number, volatility in enumerate(volatilities, start=1):
        path = price * np.exp(np.cumsum([0, *rng.normal(0, volatility / 24**0.5, 24)]))
        price = path[-1]
        price_fields = {
            "open_usd": path[0],
            "high_usd": path.max(),
            "low_usd": path.min(),
        }
        market_fields = {
            "volume_usd": 1e6 * rng.lognormal(0, 0.3),
            "market_cap_usd": price * 1e6,
        }
        candles.append(
            make_candle(coin_id, day_number, price, **price_fields, **market_fields)
        )
    return candles


def test_recovers_simulated_regimes_across_volatility_scales(
    spark, tmp_path, warehouse
):
    rng = np.random.default_rng(0)
    true_regimes = {
        f"c{n}": np.roll([False] * 90 + [True] * 30, 11 * n) for n in range(12)
    }
    candles = [
        candle
        for scale, (coin_id, is_turbulent) in enumerate(true_regimes.items(), start=1)
        for candle in simulate_candles(
            rng, coin_id, 0.004 * scale * np.where(is_turbulent, 3, 1)
        )
    ]
    data_dir = write_tables(tmp_path / "data", historical_prices=candles)
    labels = queries.market_regimes(spark, data_dir, warehouse.root).collect()
    assert len(labels) == 12 * 119
    expected = [true_regimes[row.coin_id][(row.date - day(1)).days] for row in labels]
    assert (
        np.equal([row.regime == "turbulent" for row in labels], expected).mean() > 0.95
    )
    model = warehouse.table("regime_model").read().collect()
    assert all(regime.stay_probability > 0.9 for regime in model)


def test_slowly_converging_regime_fit_reaches_tolerance(spark):
    candles = simulate_candles(np.random.default_rng(0), "steady", [0.02] * 300)
    returns_df = ranged_returns(table(spark, "historical_prices", candles))
    model = regimes.fit_regimes(
        checkpoint_to_parquet(regimes.build_signal_histories(returns_df)),
        tolerance=1e-8,
    )
    assert model.passes > 30
    assert abs(model.final_gain) < 1e-8


@pytest.mark.parametrize("volumes", [[], [1e9] * 4 + [1e4, 1]])
def test_anomaly_model_handles_small_inputs_and_distinguishes_low_volumes(
    spark, volumes
):
    candles = [
        make_candle("a", n, 1, volume_usd=volume) for n, volume in enumerate(volumes)
    ]
    returns_df = ranged_returns(table(spark, "historical_prices", candles))
    signals_df = checkpoint_to_parquet(
        anomalies.compute_candle_signals(returns_df, table(spark, "coin_metadata", []))
    )
    assert len(set(rows(signals_df, "volume_level"))) == len(set(volumes))
    assert bool(anomalies.fit_anomaly_model(signals_df).ordinary_candles) == bool(
        volumes
    )


def test_flags_only_injected_anomalies_and_reports_main_signal(spark, tmp_path):
    rng = np.random.default_rng(1)
    candles_by_coin = {
        f"c{n}": simulate_candles(rng, f"c{n}", [0.02 + n / 500] * 80)
        for n in range(20)
    }
    injected_anomalies = [
        ("c0", "close_usd", 10, "close_beyond_range"),
        ("c1", "volume_usd", 500, "volume_level"),
        ("c2", "market_cap_usd", 10, "implied_supply"),
        ("c3", "high_usd", 10, "range_width"),
    ]
    for coin_id, column, factor, _ in injected_anomalies:
        candles_by_coin[coin_id][-1][column] *= factor
    candles_by_coin["c4"][9].update(
        volume_usd=None, market_cap_usd=0, open_usd=0, low_usd=0
    )
    data_dir = write_tables(
        tmp_path,
        historical_prices=[
            candle for candles in candles_by_coin.values() for candle in candles
        ],
        coin_metadata=[
            make_coin(coin_id, market_cap_rank=rank)
            for rank, coin_id in enumerate(candles_by_coin)
        ],
    )
    scores_pdf = queries.candle_anomaly_scores(spark, data_dir).toPandas()
    assert len(scores_pdf) == 20 * 80
    assert np.isfinite(scores_pdf.anomaly_score).all()
    flagged_pdf = scores_pdf[scores_pdf.is_anomaly]
    assert set(zip(flagged_pdf.coin_id, flagged_pdf.date, flagged_pdf.main_signal)) == {
        (coin_id, day(80), signal) for coin_id, _, _, signal in injected_anomalies
    }


@pytest.mark.parametrize(
    "query",
    [queries.coin_risk_segments, queries.market_regimes, queries.candle_anomaly_scores],
)
def test_saved_model_is_reused_without_refitting(spark, tiny_dir, tmp_path, query):
    expected_df = query(spark, tiny_dir, str(tmp_path))
    assert_results_equal(
        query(spark, tiny_dir, str(tmp_path), reuse_model=True), expected_df
    )
    assert len(list(tmp_path.glob("tables/*_model/*"))) == 1


MODEL_QUERIES = [
    queries.volatility_forecast,
    queries.direction_forecast,
    queries.market_regimes,
    queries.candle_anomaly_scores,
]


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_estimates_are_finite_with_corrupt_numeric_input(spark, awkward_dir, query):
    estimates_pdf = (
        query(spark, awkward_dir)
        .drop("actual_volatility")
        .toPandas()
        .select_dtypes(float)
    )
    assert estimates_pdf.size > 0
    assert np.isfinite(estimates_pdf.to_numpy()).all()


@pytest.mark.parametrize(
    "query", [*MODEL_QUERIES, queries.coin_risk_segments, queries.return_factors]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
