"""Statistical factor model of coin returns."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.correlation import Period
from wickline.functions.vectors import dot
from wickline.operators.matrices import gram_matrix
from wickline.session import create_small_dataframe
from wickline.sources.stored import StoredTable

# Eigenvalues up to this fraction of the largest are floating-point error, not factors.
_RANK_TOLERANCE = 1e-13


def fit_factors(vectors: DataFrame, period: Period, num_factors: int = 3) -> np.ndarray:
    """Return the leading right singular vectors of the coins-by-dates matrix, one per row.

    They are the eigenvectors of its dates-by-dates Gram matrix, whose size does not depend on the
    number of coins. Each vector's sign is chosen so that its loadings have a non-negative sum.
    """
    # Append a 1 to every vector so that the same pass also computes the vectors' sum.
    moments = gram_matrix(vectors, F.array_append("vector", 1.0), period.days + 1)
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1])
    eigenvalues = eigenvalues[::-1][:num_factors]
    factors = eigenvectors.T[::-1][:num_factors]
    signs = np.where(factors @ moments[-1, :-1] < 0, -1.0, 1.0)
    return (
        factors * (signs * (eigenvalues > eigenvalues[0] * _RANK_TOLERANCE))[:, None]
        + 0.0
    )


def save_factors(factors: np.ndarray, period: Period, table: StoredTable) -> None:
    """Overwrite the stored factors with one row per date."""
    rows = [
        {"date": period.first + timedelta(day)}
        | {f"factor_{number}": value for number, value in enumerate(values, start=1)}
        for day, values in enumerate(factors.T.tolist())
    ]
    table.replace(create_small_dataframe(table.spark, rows))


def compute_factor_loadings(vectors: DataFrame, factors: np.ndarray) -> DataFrame:
    """Compute each coin's factor loadings and explained variance ratio."""
    loadings = {
        f"loading_{number}": dot("vector", factor)
        for number, factor in enumerate(factors, start=1)
    }
    explained_share = F.least(sum(F.pow(name, 2) for name in loadings), F.lit(1.0))
    return vectors.withColumns(loadings).select(
        F.col("id").alias("coin_id"),
        *loadings,
        explained_share.alias("explained_share"),
    )
