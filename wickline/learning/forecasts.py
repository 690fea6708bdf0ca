"""Volatility and direction forecasts for upcoming candles.

To avoid look-ahead bias, features use no future data and an example is used for training only if
its *outcome* was known by the training cutoff. Examples dated after the cutoff form the holdout
set used for prediction and evaluation.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName
from wickline.functions.numeric import finite_or_null
from wickline.models.marts import LONG_WINDOW, SHORT_WINDOW
from wickline.models.returns import drop_null_returns
from wickline.operators.matrices import gram_matrix
from wickline.operators.windows import coin_window, rolling_window
from wickline.schemas import CANDLE_KEY
from wickline.session import (
    checkpoint_to_parquet,
    run_concurrently,
    create_small_dataframe,
)
from wickline.sources.stored import StoredTable
from wickline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Log-odds are clamped to this magnitude so that no probability reaches 0 or 1.
_MAX_LOG_ODDS = 6.0

# Total ridge penalty on the direction signals; its effect shrinks as the training set grows.
_SHRINKAGE = 20


class LinearModel(NamedTuple):
    """A linear model over named columns, stored as one row per term.

    With no training examples, the model is a heuristic fallback and ``is_fitted`` is false.
    """

    intercept: float
    weights: dict[str, float]
    is_fitted: bool = True

    @classmethod
    def fit(cls, examples: DataFrame, features: Sequence[str], **options) -> Self:
        """Fit a generalised linear model of ``label``, passing ``options`` to Spark ML."""
        vectors = examples.withColumn("features", array_to_vector(F.array(*features)))
        model = GeneralizedLinearRegression(**options).fit(vectors)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by :meth:`save`."""
        rows = table.read().collect()
        weights = {row.term: row.weight for row in rows}
        return cls(weights.pop("intercept"), weights, rows[0].is_fitted)

    def save(self, table: StoredTable) -> None:
        """Overwrite the stored model."""
        terms = {"intercept": self.intercept, **self.weights}
        rows = [
            {"term": term, "weight": weight, "is_fitted": self.is_fitted}
            for term, weight in terms.items()
        ]
        table.replace(create_small_dataframe(table.spark, rows))

    def column(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


class Forecast(NamedTuple):
    """A model, its holdout predictions, and a single-row evaluation against a baseline."""

    model: LinearModel
    predictions: DataFrame
    evaluation: DataFrame

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Save the model and its evaluation, and return the predictions."""
        _, evaluation = run_concurrently(
            warehouse.spark,
            lambda: self.model.save(warehouse.table(f"{name}_model")),
            lambda: warehouse.table(f"{name}_evaluation")
            .replace(self.evaluation)
            .first(),
        )
        log.info("%s: %s", name, evaluation.asDict())
        return self.predictions


def forecast_volatility(volatility: DataFrame, training_end: date) -> Forecast:
    """Forecast the volatility of each coin's next seven returns using log-scale least squares.

    The baseline uses the two rolling volatilities and the intraday range. The model adds rolling
    means of log ranges and log absolute returns, which are far less sensitive to a single bad
    close than a standard deviation.
    """
    baseline_features = {
        "log_short_volatility": _safe_log1p("rolling_7d_volatility"),
        "log_long_volatility": _safe_log1p("rolling_30d_volatility"),
        "log_range": _safe_log1p("intraday_range_pct"),
    }
    rolling_means = {
        f"{name}_mean_{length}": F.avg(name).over(rolling_window(length))
        for name in ("log_range", "log_move")
        for length in (SHORT_WINDOW, LONG_WINDOW)
    }
    outcome_cols = {
        "actual_volatility": F.lead("rolling_7d_volatility", SHORT_WINDOW).over(
            coin_window()
        ),
        "known_on": F.lead("date", SHORT_WINDOW).over(coin_window()),
    }
    features = [*baseline_features, "log_move", *rolling_means]
    examples = checkpoint_to_parquet(
        volatility.withColumns(
            {**baseline_features, "log_move": _safe_log1p(F.abs("daily_return_pct"))}
        )
        .withColumns({**rolling_means, **outcome_cols})
        .where(F.col("rolling_30d_volatility").isNotNull())
        .select(*CANDLE_KEY, *features, *outcome_cols)
        .withColumn("label", F.log1p(finite_or_null("actual_volatility")))
    )

    training = _filter_training_examples(examples, training_end)
    moments = gram_matrix(
        training, F.array(*features, "label", F.lit(1.0)), len(features) + 2
    )
    count = int(moments[-1, -1])
    model = baseline = LinearModel(0.0, {"log_long_volatility": 1.0}, is_fitted=False)
    if count:
        model = _fit_least_squares(moments, features, penalty=1)
        baseline = _fit_least_squares(
            moments, list(baseline_features), penalty=1e-9 * count
        )

    holdout = examples.where(F.col("date") > training_end)
    predicted = _clamp(model.column(), 0.0, 700.0)
    errors = [
        F.pow(score - F.col("label"), 2) for score in (predicted, baseline.column())
    ]
    predictions = holdout.select(
        *CANDLE_KEY,
        F.expm1(predicted).alias("predicted_volatility"),
        "actual_volatility",
    )
    return Forecast(
        model,
        predictions,
        _evaluate_forecast(holdout, "squared_log_error", count, *errors),
    )


def forecast_direction(returns: DataFrame, training_end: date) -> Forecast:
    """Estimate the probability that each coin's next close is higher using logistic regression.

    The baseline is the smoothed up-day rate conditional on the current candle's direction. The
    model uses its log-odds as an offset and adds two mean-reversion signals: a close outside the
    candle's high-low range, and deviation from a dollar peg. Neither tracks daily market-wide
    movement, which is shared by all coins and cannot be learned from only a year of data.
    """
    close = F.col("close_usd")
    states = {
        "was_up": F.col("is_up_day").eqNullSafe(True).cast("double"),
        "was_down": F.col("is_up_day").eqNullSafe(False).cast("double"),
        "was_flat": F.col("is_up_day").isNull().cast("double"),
    }
    mean, stddev = (
        agg_func(close).over(rolling_window(LONG_WINDOW))
        for agg_func in (F.avg, F.stddev)
    )
    beyond_range = F.when(close > F.col("high_usd"), 1.0).when(
        close < F.col("low_usd"), -1.0
    )
    off_peg = F.when(
        F.abs(mean - 1) + stddev < 0.01, F.tanh(F.try_divide(close - mean, stddev))
    )
    signals = {
        "beyond_range": F.coalesce(beyond_range, F.lit(0.0)),
        "off_peg": F.coalesce(off_peg, F.lit(0.0)),
    }
    outcome_cols = {
        "next_is_up": F.lead("is_up_day").over(coin_window()),
        "known_on": F.lead("date").over(coin_window()),
    }
    examples = checkpoint_to_parquet(
        drop_null_returns(returns.withColumns({**states, **signals, **outcome_cols}))
        .select(*CANDLE_KEY, *states, *signals, *outcome_cols)
        .withColumn("label", F.col("next_is_up").cast("double"))
    )

    training = _filter_training_examples(examples, training_end)
    count_exprs = [
        F.array(F.sum(name), F.sum(F.col(name) * F.col("label"))) for name in states
    ]
    count, *state_counts = training.agg(F.count("*"), *count_exprs).first()
    model = baseline = LinearModel(0.0, {}, is_fitted=False)
    if count:
        odds = [
            (up_count + 1) / (total - up_count + 1) for total, up_count in state_counts
        ]
        baseline = LinearModel(0.0, dict(zip(states, map(math.log, odds))))
        signal_model = LinearModel.fit(
            training.withColumn("baseline", baseline.column()),
            list(signals),
            family="binomial",
            offsetCol="baseline",
            regParam=_SHRINKAGE / count,
            tol=1e-3,
        )
        model = LinearModel(
            signal_model.intercept, baseline.weights | signal_model.weights
        )

    holdout = examples.where(F.col("date") > training_end)
    model_prob, baseline_prob = (
        1 / (1 + F.exp(-_clamp(predictor.column(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        for predictor in (model, baseline)
    )
    losses = [
        -F.log(1 - F.abs(F.col("label") - prob)) for prob in (model_prob, baseline_prob)
    ]
    predictions = holdout.select(
        *CANDLE_KEY, model_prob.alias("up_probability"), "next_is_up"
    )
    return Forecast(
        model, predictions, _evaluate_forecast(holdout, "log_loss", count, *losses)
    )


def _fit_least_squares(
    moments: np.ndarray, features: Sequence[str], penalty: float
) -> LinearModel:
    """Fit ridge regression on the leading features from the Gram matrix of [features, label, 1]."""
    means = moments[-1, :-1] / moments[-1, -1]
    dim = len(features)
    scatter = moments[:-1, :-1] - moments[-1, -1] * np.outer(means, means)
    weights = np.linalg.solve(
        scatter[:dim, :dim] + penalty * np.eye(dim), scatter[:dim, -1]
    )
    intercept = means[-1] - means[:dim] @ weights
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def _safe_log1p(value: ColumnOrName) -> Column:
    return F.log1p(F.greatest(finite_or_null(value), F.lit(0.0)))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _filter_training_examples(examples: DataFrame, training_end: date) -> DataFrame:
    return examples.where(
        (F.col("known_on") <= training_end) & F.col("label").isNotNull()
    )


def _evaluate_forecast(
    holdout: DataFrame,
    metric: str,
    training_count: int,
    model_error: Column,
    baseline_error: Column,
) -> DataFrame:
    return holdout.agg(
        F.lit(metric).alias("metric"),
        F.lit(training_count).cast("long").alias("training_examples"),
        F.count("label").alias("held_out_examples"),
        F.avg(model_error).alias("model_error"),
        F.when(F.lit(training_count > 0), F.avg(baseline_error)).alias(
            "baseline_error"
        ),
    )
