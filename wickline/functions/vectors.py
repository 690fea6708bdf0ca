"""Column functions for vectors stored as arrays of doubles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(vector: ColumnOrName, weights: Iterable[float]) -> Column:
    """Return the dot product of a vector column and a constant vector."""
    weights_col = F.lit([float(weight) for weight in weights])
    return array_sum(
        F.zip_with(vector, weights_col, lambda value, weight: value * weight)
    )
