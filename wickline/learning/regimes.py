"""Detection of calm and turbulent regimes with a hidden Markov model shared by all coins.

Each candle has two signals: its absolute return and its wicks (the part of its range outside open
and close). The full range would double-count the return and turn every large move into a regime
switch. Both signals are normalised by the coin's median, so turbulence is relative to each coin.

Each signal follows a gamma distribution whose rate varies daily around a level set by the regime.
The resulting heavy tail gives an outlier, such as a misplaced decimal point, no more influence than
one large move. The model is fitted with the Baum-Welch algorithm: tasks run each coin's forward and
backward passes, and Spark aggregates the sufficient statistics.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import finite_or_null, percent_change
from wickline.models.returns import drop_null_returns
from wickline.operators.histories import RaggedArray, pack_histories, unpack_histories
from wickline.schemas import CANDLE_KEY
from wickline.session import create_small_dataframe
from wickline.sources.stored import StoredTable

REGIMES = ("calm", "turbulent")
SIGNALS = ("move", "wicks")

# Gamma shape parameters that best approximate a half-normal variable and the sum of two of them.
SHAPES = np.array([1.35, 2.7])

# Gamma shape parameter of the daily rate. Smaller values give the signals heavier tails.
_TAIL_SHAPE = 8.0


class RegimeModel(NamedTuple):
    """Hidden Markov model parameters, with one row per regime.

    Columns index the next regime in ``transitions`` and the signal in ``means``. ``passes`` is the
    number of EM iterations (0 if there were no candles), and ``final_gain`` is the last iteration's
    change in log likelihood per candle.
    """

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    passes: int = 0
    final_gain: float = 0.0

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by :meth:`save`."""
        rows = sorted(table.read().collect(), key=lambda row: REGIMES.index(row.regime))
        stay_calm, stay_turbulent = (row.stay_probability for row in rows)
        return cls(
            start=np.array([row.start_probability for row in rows]),
            transitions=np.array(
                [[stay_calm, 1 - stay_calm], [1 - stay_turbulent, stay_turbulent]]
            ),
            means=np.array([[row[f"mean_{name}"] for name in SIGNALS] for row in rows]),
            passes=rows[0].passes,
            final_gain=rows[0].final_gain,
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite the stored model with one row per regime."""
        rows = [
            {
                "regime": regime,
                "start_probability": self.start[state],
                "stay_probability": self.transitions[state, state],
                **{
                    f"mean_{name}": mean
                    for name, mean in zip(SIGNALS, self.means[state])
                },
                "passes": self.passes,
                "final_gain": self.final_gain,
            }
            for state, regime in enumerate(REGIMES)
        ]
        table.replace(create_small_dataframe(table.spark, rows))


_INITIAL_MODEL = RegimeModel(
    start=np.array([0.75, 0.25]),
    transitions=np.array([[0.97, 0.03], [0.1, 0.9]]),
    means=np.array([[0.9, 0.9], [2.0, 2.0]]),
)


class _Posteriors(NamedTuple):
    """Output of the forward-backward algorithm.

    ``so_far`` and ``overall`` are the filtered and smoothed regime probabilities per candle.
    ``switches`` holds the expected transition counts.
    """

    so_far: np.ndarray
    overall: np.ndarray
    switches: np.ndarray
    log_likelihood: float


def build_signal_histories(returns: DataFrame) -> DataFrame:
    """Build one row per coin with both signals ordered by date; missing observations are null.

    A stale candle, with zero return and zero range, is treated as a feed error, not a calm day.
    """
    sqrt_days = F.sqrt(F.datediff("date", "prev_date"))
    abs_return = F.abs("daily_return_pct")
    range_pct = F.col("intraday_range_pct")
    wicks = F.greatest(
        range_pct - F.abs(percent_change("close_usd", "open_usd")), F.lit(0.0)
    )
    signals = drop_null_returns(returns).select(
        *CANDLE_KEY,
        F.when(
            (abs_return > 0) | (range_pct > 0), finite_or_null(abs_return / sqrt_days)
        ).alias("move"),
        F.when(range_pct > 0, finite_or_null(wicks)).alias("wicks"),
    )
    scaled_cols = {}
    for name in SIGNALS:
        signal = F.col(name)
        ratio = signal / F.median(F.when(signal > 0, signal)).over(
            Window.partitionBy("coin_id")
        )
        scaled_cols[name] = finite_or_null(ratio)
    return pack_histories(signals.withColumns(scaled_cols), *SIGNALS)


def fit_regimes(histories: DataFrame, tolerance: float = 1e-4) -> RegimeModel:
    """Run Baum-Welch until the log likelihood per candle changes by less than ``tolerance``.

    ``histories`` is scanned once per iteration, so it should be checkpointed.
    """
    model, prev_log_likelihood, gain, iterations = _INITIAL_MODEL, -np.inf, np.inf, 0
    while abs(gain) >= tolerance:
        stats = _compute_sufficient_statistics(histories, model)
        if not stats:
            return model
        log_likelihood = stats["log_likelihood"].item() / stats["candles"].item()
        model, iterations = _maximization_step(stats), iterations + 1
        gain = log_likelihood - prev_log_likelihood
        prev_log_likelihood = log_likelihood
    calm_first = np.argsort(model.means.sum(axis=1))
    start, transitions, means = (param[calm_first] for param in model[:3])
    return RegimeModel(start, transitions[:, calm_first], means, iterations, gain)


def label_regimes(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each candle that has a return with its ``regime`` and two turbulence probabilities.

    ``turbulent_probability`` is smoothed over the coin's full history and determines the label.
    ``filtered_probability`` uses only the signals up to that date. Both depend on a model and
    medians estimated from all dates, so they have look-ahead bias and cannot be used directly as
    trading signals.
    """
    prob_cols = ("turbulent_probability", "filtered_probability")

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in prob_cols))
    def infer_probabilities(moves: pd.Series, wicks: pd.Series) -> pd.DataFrame:
        batch, signals = _build_signal_matrix(moves, wicks)
        posteriors = _forward_backward(batch, signals, model)
        turbulent_probs = (
            batch.split(probs[:, 1].clip(0, 1))
            for probs in (posteriors.overall, posteriors.so_far)
        )
        return pd.DataFrame(dict(zip(prob_cols, turbulent_probs)))

    inferred = histories.withColumn("chances", infer_probabilities(*SIGNALS)).select(
        "*", "chances.*"
    )
    regime = F.when(F.col(prob_cols[0]) > 0.5, REGIMES[1]).otherwise(REGIMES[0])
    return unpack_histories(inferred, *prob_cols).select(
        *CANDLE_KEY, regime.alias("regime"), *prob_cols
    )


def _build_signal_matrix(
    moves: pd.Series, wicks: pd.Series
) -> tuple[RaggedArray, np.ndarray]:
    batch = RaggedArray(moves)
    return batch, np.column_stack([batch.values, RaggedArray(wicks).values])


def _forward_backward(
    batch: RaggedArray, signals: np.ndarray, model: RegimeModel
) -> _Posteriors:
    """Run the scaled forward-backward algorithm, vectorised over all coins in a batch.

    Factors of the emission density that are the same in every regime are omitted.
    """
    tail_term = np.log1p(signals[:, None] * (SHAPES / _TAIL_SHAPE / model.means))
    neg_log_density = SHAPES * np.log(model.means) + (SHAPES + _TAIL_SHAPE) * tail_term
    log_density = -np.nansum(neg_log_density, axis=2)
    max_log_density = log_density.max(axis=1, keepdims=True)
    density = np.exp(log_density - max_log_density)

    steps = list(batch.steps())
    forward = np.empty_like(density)
    scale = np.empty_like(max_log_density)
    for step, rows in enumerate([batch.starts, *steps]):
        joint = (
            forward[rows - 1] @ model.transitions if step else model.start
        ) * density[rows]
        scale[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / scale[rows]

    backward = np.ones_like(density)
    transition_counts = np.zeros_like(model.transitions)
    for rows in reversed(steps):
        evidence = density[rows] * backward[rows] / scale[rows]
        backward[rows - 1] = evidence @ model.transitions.T
        transition_counts += model.transitions * (forward[rows - 1].T @ evidence)
    return _Posteriors(
        forward,
        forward * backward,
        transition_counts,
        (np.log(scale) + max_log_density).sum(),
    )


def _compute_sufficient_statistics(
    histories: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    """Aggregate sufficient statistics over all coins, collecting 16 values for any input size."""

    def compute_partial_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            batch, signals = _build_signal_matrix(*(pdf[name] for name in SIGNALS))
            posteriors = _forward_backward(batch, signals, model)
            state_probs = posteriors.overall.T
            observations = np.nan_to_num(signals)
            rates = (SHAPES + _TAIL_SHAPE) / (
                _TAIL_SHAPE + observations * (SHAPES / model.means[:, None])
            )
            stats = {
                "candles": len(signals),
                "log_likelihood": posteriors.log_likelihood,
                "starts": state_probs[:, batch.starts].sum(axis=1),
                "switches": posteriors.switches,
                "weights": state_probs @ ~np.isnan(signals),
                "sums": (state_probs[:, :, None] * rates * observations).sum(axis=1),
            }
            rows = [
                (name, index, float(value))
                for name, values in stats.items()
                for index, value in enumerate(np.ravel(values))
            ]
            yield pd.DataFrame(rows, columns=["name", "cell", "value"])

    partial_stats = histories.select(*SIGNALS).mapInPandas(
        compute_partial_stats, "name string, cell long, value double"
    )
    stats: dict[str, list[float]] = {}
    for name, _, value in sorted(
        partial_stats.groupBy("name", "cell").sum("value").collect()
    ):
        stats.setdefault(name, []).append(value)
    return {name: np.array(values) for name, values in stats.items()}


def _maximization_step(stats: dict[str, np.ndarray]) -> RegimeModel:
    """Re-estimate the model parameters from the sufficient statistics.

    One pseudo-observation from the initial model keeps an unvisited regime well defined.
    """
    transition_counts, weights, sums = (
        stats[name].reshape(len(REGIMES), -1)
        for name in ("switches", "weights", "sums")
    )
    start_counts = stats["starts"] + _INITIAL_MODEL.start
    transition_counts = transition_counts + _INITIAL_MODEL.transitions
    return RegimeModel(
        start=start_counts / start_counts.sum(),
        transitions=transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means=(sums + _INITIAL_MODEL.means) / (weights + 1),
    )
