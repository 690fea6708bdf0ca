"""Tests comparing indicators and portfolios with single-machine reference calculations."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pytest

from tests.support import make_candle, rows, run_sql, make_candle_series, write_tables
from wickline.analytics import queries
from wickline.defaults import LAST_DATE
from wickline.models.sql import DAILY_RETURNS, NON_NULL_RETURNS


def wilder_smoothing(values):
    smoothed = np.full(len(values), np.nan)
    for i in range(14, len(values)):
        weighted_avg = (13 * smoothed[i - 1] + values[i]) / 14
        smoothed[i] = values[1:15].mean() if i == 14 else weighted_avg
    return smoothed


def test_technical_indicators_match_reference_formulas(spark, small_dir):
    actual_pdf = (
        queries.technical_indicators(spark, small_dir).toPandas().sort_values("date")
    )
    candles_pdf = run_sql(DAILY_RETURNS, small_dir).to_pandas().sort_values("date")
    assert len(actual_pdf) == len(candles_pdf)
    for (_, indicators_pdf), (_, coin_pdf) in zip(
        actual_pdf.groupby("coin_id"), candles_pdf.groupby("coin_id")
    ):
        prev_close = coin_pdf.prev_close_usd
        band_window = coin_pdf.close_usd.rolling(20)
        price_changes = (coin_pdf.close_usd - prev_close).to_numpy()
        gain = wilder_smoothing(price_changes.clip(min=0))
        loss = wilder_smoothing((-price_changes).clip(min=0))
        rsi = 100 * gain / np.where(gain + loss > 0, gain + loss, np.nan)
        true_ranges = np.maximum(coin_pdf.high_usd, prev_close) - np.minimum(
            coin_pdf.low_usd, prev_close
        )
        sma = band_window.apply(np.mean, raw=True)
        band_offset = 2 * band_window.apply(np.std, raw=True)
        expected = [
            rsi,
            wilder_smoothing(true_ranges.to_numpy()),
            sma,
            sma + band_offset,
            sma - band_offset,
        ]
        np.testing.assert_allclose(
            indicators_pdf.iloc[:, 3:], np.column_stack(expected), rtol=1e-9
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_minimum_variance_portfolio_is_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    returns_pdf = run_sql(NON_NULL_RETURNS, data_dir).to_pandas()
    dates = [LAST_DATE - timedelta(days_ago) for days_ago in range(60)]
    wide_pdf = returns_pdf.pivot(
        index="date", columns="coin_id", values="daily_return_pct"
    ).reindex(dates)
    wide_pdf = wide_pdf.loc[
        :, (wide_pdf.count() >= 45) & (wide_pdf.fillna(0).nunique() > 1)
    ].fillna(0)
    covariance = 0.9 * wide_pdf.cov() + 0.1 * np.diag(wide_pdf.var())

    actual_pdf = (
        queries.minimum_variance_portfolio(spark, data_dir)
        .toPandas()
        .set_index("coin_id")
    )
    assert sorted(actual_pdf.index) == sorted(wide_pdf.columns) != []
    actual_pdf = actual_pdf.loc[wide_pdf.columns]
    variance = actual_pdf.weight @ covariance @ actual_pdf.weight
    assert actual_pdf.weight.min() >= 0
    assert actual_pdf.weight.sum() == pytest.approx(1, abs=1e-10)
    np.testing.assert_allclose(actual_pdf.volatility_pct, wide_pdf.std())
    np.testing.assert_allclose(actual_pdf.portfolio_volatility_pct, variance**0.5)
    np.testing.assert_allclose(
        actual_pdf.portfolio_beta, covariance @ actual_pdf.weight / variance, 1e-6
    )
    assert actual_pdf.portfolio_beta.min() > 0.9999


def test_simulated_risk_approximates_exact_distribution(spark, tmp_path):
    """Of the 90 days, coin a falls and b rises on 10, the reverse on 15, and c nears zero on one."""
    growth_factors = {"a": (0.8, 1.1, 1), "b": (1.05, 0.9, 1), "c": (1, 1, 1e-9)}
    day_counts = (10, 15, 1)
    market_caps = {"a": 6, "b": 2, "c": 1, "new": 1}
    candles = [
        make_candle("new", 182, 1),
        *make_candle_series("delisted", [1, 9], first=170),
    ]
    for coin_id, coin_factors in growth_factors.items():
        closes = np.cumprod([1, *np.repeat(coin_factors, day_counts)])
        candles += make_candle_series(coin_id, closes, first=150)
        candles.append(
            make_candle(coin_id, 182, closes[-1], market_cap_usd=market_caps[coin_id])
        )
    actual_df = queries.simulated_portfolio_risk(
        spark, write_tables(tmp_path, historical_prices=candles)
    )
    assert set(rows(actual_df, "horizon_days", "tail_pct", "holdings")) == set(
        itertools.product((7, 30), (1, 5), [4])
    )

    for horizon, tail_pct, _, value_at_risk, shortfall in actual_df.collect():
        outcomes = []
        for sample_counts in itertools.product(range(horizon + 1), repeat=3):
            if (flat_days := horizon - sum(sample_counts)) >= 0:
                terms = zip((*day_counts, 64), (*sample_counts, flat_days))
                weight = math.prod(
                    (num_days / 90) ** n / math.factorial(n) for num_days, n in terms
                )
                gains = (
                    market_caps[coin_id]
                    * (np.prod(np.power(growth_factors[coin_id], sample_counts)) - 1)
                    for coin_id in "abc"
                )
                outcomes.append((10 * sum(gains), weight * math.factorial(horizon)))
        returns, probabilities = np.array(sorted(outcomes)).T
        bounds = []
        for quantile in (0.008 * tail_pct, 0.012 * tail_pct):
            tail_weights = np.diff(
                np.minimum(probabilities.cumsum(), quantile), prepend=0
            )
            bounds.append(
                (
                    returns[np.searchsorted(probabilities.cumsum(), quantile)],
                    tail_weights @ returns / quantile,
                )
            )
        for low, estimate, high in zip(
            bounds[0], (value_at_risk, shortfall), bounds[1]
        ):
            assert low - 1e-9 <= estimate <= high + 1e-9


@pytest.mark.parametrize(
    "query",
    [
        queries.technical_indicators,
        queries.minimum_variance_portfolio,
        queries.simulated_portfolio_risk,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
