"""Operations on tall-and-skinny matrices stored as one vector per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName, as_column


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def gram_matrix(df: DataFrame, vector_col: ColumnOrName, dim: int) -> np.ndarray:
    """Compute the Gram matrix as the sum of each vector's outer product with itself.

    Each task computes a partial sum, so only ``dim * dim`` values are collected to the driver.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = as_matrix(batch.column(0))
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    vectors = df.select(as_column(vector_col).alias("vector"))
    partial_sums = vectors.mapInArrow(compute_partial_sum, "cell long, total double")
    gram = np.zeros(dim * dim)
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        gram[cell] = total
    return gram.reshape(dim, dim)
