"""Test sketches and similarity searches against brute-force references."""

from datetime import timedelta

import numpy as np
import pytest

from tests.brute_force import label_connected_components, compute_unit_return_vectors
from tests.support import rows, run_sql
from wickline.analytics import queries
from wickline.analytics.sketches import QUANTILES
from wickline.models.sql import NON_NULL_RETURNS, VALID_CANDLES


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, mixed_dir):
    returns_pdf = run_sql(NON_NULL_RETURNS, mixed_dir).to_pandas()
    returns_by_month = returns_pdf.groupby(
        returns_pdf.date.astype(str).str[:7]
    ).daily_return_pct
    groups = {"all": returns_pdf.daily_return_pct, **dict(list(returns_by_month))}
    estimates = queries.approx_return_quantiles(spark, mixed_dir).collect()
    assert sorted(row.year_month for row in estimates) == sorted(groups)
    for row in estimates:
        values = groups[row.year_month]
        assert row.n_returns == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = (values < row[name]).sum() + 1
            max_rank = (values <= row[name]).sum()
            tolerance = 0.001 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_active_coins_are_close_to_exact_counts(spark, mixed_dir):
    traded_pdf = run_sql(
        f"SELECT * FROM ({VALID_CANDLES}) WHERE volume_usd > 0", mixed_dir
    ).to_pandas()
    estimates = queries.approx_active_coins(spark, mixed_dir).collect()
    assert sorted(row.date for row in estimates) == sorted(set(traded_pdf.date))
    for row in estimates:
        for name, days in {"1d": 1, "7d": 7, "30d": 30, "ever": 10_000}.items():
            in_window = traded_pdf.date.between(
                row.date - timedelta(days - 1), row.date
            )
            exact_count = traded_pdf.coin_id[in_window].nunique()
            assert row[f"active_{name}"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_correlation_groups_match_brute_force(spark, mixed_dir):
    ids, matrix = compute_unit_return_vectors(mixed_dir)
    adjacency = (np.corrcoef(matrix) >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = label_connected_components(adjacency)
    groups = [ids[root] for root in roots]
    expected = zip(ids, groups, np.bincount(roots)[roots], adjacency.sum(axis=1))
    assert adjacency.any()
    assert sorted(rows(queries.correlation_groups(spark, mixed_dir))) == list(expected)


def test_approx_correlated_pairs_have_exact_values_and_high_recall(spark, mixed_dir):
    ids, matrix = compute_unit_return_vectors(mixed_dir)
    correlations = np.corrcoef(matrix)
    expected = {
        (ids[a], ids[b]): correlations[a, b]
        for a, b in np.argwhere(np.triu(correlations >= 0.9, 1))
    }
    actual = rows(queries.approx_correlated_pairs(spark, mixed_dir))
    assert len(actual) >= 0.95 * len(expected) > 0
    assert all(
        value == pytest.approx(expected[coin_a, coin_b])
        for coin_a, coin_b, value in actual
    )
