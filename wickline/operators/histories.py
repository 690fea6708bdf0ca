"""Helpers for recurrences over each coin's history, which window functions cannot express.

Each coin's rows, at most one per date, are packed into arrays. A task then processes a batch one
time step at a time, looping over steps in Python and vectorising across coins with NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_histories(df: DataFrame, *columns: str) -> DataFrame:
    """Collect ``date`` and each of ``columns`` into date-ordered arrays, one row per coin."""
    history = F.sort_array(F.collect_list(F.struct("date", *columns))).alias("history")
    arrays = (F.col(f"history.{name}").alias(name) for name in ("date", *columns))
    return df.groupBy("coin_id").agg(history).select("coin_id", *arrays)


def unpack_histories(packed: DataFrame, *columns: str) -> DataFrame:
    """Explode packed histories into one row per coin and date."""
    return packed.select("coin_id", F.inline(F.arrays_zip("date", *columns)))


class RaggedArray:
    """A batch of non-empty, variable-length histories concatenated into ``values``."""

    def __init__(self, histories: pd.Series):
        self.lengths = np.fromiter(
            map(len, histories), dtype=np.int64, count=len(histories)
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.values = np.concatenate(histories.to_list()).astype(np.float64)

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the indices of every history's second value, then its third, and so on."""
        for step in range(1, self.lengths.max()):
            yield self.starts[self.lengths > step] + step

    def split(self, values: np.ndarray) -> pd.Series:
        """Split a flat array with the same layout as ``self.values`` into one array per history."""
        return pd.Series(np.split(values, self.starts[1:]))
