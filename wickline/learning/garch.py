"""Per-coin GARCH(1,1) (Bollerslev, 1986), with long-run variance fixed to the sample variance."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.returns import drop_null_returns
from wickline.operators.histories import pack_histories

MAX_PERSISTENCE = 0.999

_FIT_SCHEMA = """
    n_returns long, long_run_volatility_pct double, alpha double, beta double,
    log_likelihood double, next_volatility_pct double
"""
_GRID_STEP = 0.05
_REFINEMENTS = 5
_COINS_PER_BATCH = 128


def garch_volatility(returns: DataFrame, min_returns: int = 50) -> DataFrame:
    """Fit a model per coin and forecast the next candle's volatility.

    Coins with constant returns or fewer than ``min_returns`` returns are skipped. The likelihood
    can have several local maxima, so a grid search covers all feasible (alpha, beta) pairs before
    refining around the best one.
    """

    @F.pandas_udf(_FIT_SCHEMA)
    def fit(histories: pd.Series) -> pd.DataFrame:
        # Batch histories of similar length together to minimise padding.
        by_length = histories.iloc[np.argsort(histories.map(len).to_numpy())]
        starts = range(0, len(histories), _COINS_PER_BATCH)
        results = [
            _fit_batch(by_length.iloc[start : start + _COINS_PER_BATCH])
            for start in starts
        ]
        return pd.concat(results).loc[histories.index]

    history = F.col("daily_return_pct")
    eligible = pack_histories(drop_null_returns(returns), "daily_return_pct").where(
        (F.size(history) >= min_returns) & (F.array_min(history) < F.array_max(history))
    )
    return eligible.select("coin_id", fit(history).alias("fit")).select(
        "coin_id", "fit.*"
    )


def _fit_batch(histories: pd.Series) -> pd.DataFrame:
    """Fit a batch of coins by grid search.

    Arrays have one row per coin and one column per candle or candidate (alpha, beta) pair.
    """
    lengths = histories.map(len).to_numpy()
    sq_residuals = np.zeros((len(histories), lengths.max()))
    for row, history in zip(sq_residuals, histories):
        row[: len(history)] = (history - history.mean()) ** 2
    long_run_variance = sq_residuals.sum(axis=1) / lengths

    coin_indices = np.arange(len(histories))
    best_params = np.zeros((len(histories), 2))
    grids = [np.arange(0, 1, _GRID_STEP)]
    grids += [
        np.arange(-2, 3) * _GRID_STEP / 2.5**level
        for level in range(1, _REFINEMENTS + 1)
    ]
    for grid in grids:
        candidates = best_params[:, None] + np.stack(
            np.meshgrid(grid, grid), axis=-1
        ).reshape(-1, 2)
        is_feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible[..., None], candidates, best_params[:, None])
        log_likelihood, next_variance = _evaluate_candidates(
            sq_residuals, lengths, long_run_variance, candidates
        )
        best_indices = coin_indices, log_likelihood.argmax(axis=1)
        best_params = candidates[best_indices]

    results = {
        "n_returns": lengths,
        "long_run_volatility_pct": np.sqrt(long_run_variance),
        "alpha": best_params[:, 0],
        "beta": best_params[:, 1],
        "log_likelihood": log_likelihood[best_indices],
        "next_volatility_pct": np.sqrt(next_variance[best_indices]),
    }
    return pd.DataFrame(results, index=histories.index)


def _evaluate_candidates(
    sq_residuals: np.ndarray,
    lengths: np.ndarray,
    long_run_variance: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's log likelihood and one-step-ahead variance.

    Coins must be sorted by ascending history length.
    """
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = long_run_variance[:, None] * (1 - alpha - beta)
    variance = np.repeat(long_run_variance[:, None], alpha.shape[1], axis=1)
    deviance = np.zeros_like(variance)
    for step in range(lengths.max()):
        active = slice(np.searchsorted(lengths, step, side="right"), None)
        sq_residual = sq_residuals[active, step, None]
        deviance[active] += np.log(variance[active]) + sq_residual / variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * sq_residual
            + beta[active] * variance[active]
        )
    return -(deviance + lengths[:, None] * np.log(2 * np.pi)) / 2, variance
