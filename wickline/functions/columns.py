"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how often it is referenced.

    Spark inlines an expression into the filters and lambdas that use it, but never inlines
    generator output. Like any generator, this must be a top-level expression in a ``select``.
    """
    return F.explode(F.array(expr))
