"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import csv
import io
import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from tests.support import run_sql
from wickline.defaults import LAST_DATE
from wickline.models.sql import NON_NULL_RETURNS
from wickline.schemas import TABLE_SCHEMAS


def read_csv_with_stdlib(data_dir, table_name):
    def parse_int(text):
        return int(text.removesuffix(".0"))

    def parse_float(text):
        return None if math.isnan(float(text)) else float(text)

    parsers = {
        "string": str,
        "bigint": parse_int,
        "double": parse_float,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        if file["target_table"] == table_name:
            for record in list(csv.reader(io.StringIO(file["csv_text"], newline="")))[
                1:
            ]:
                try:
                    yield {
                        field.name: (
                            parsers[field.dataType.simpleString()](text)
                            if text
                            else None
                        )
                        for field, text in zip(
                            TABLE_SCHEMAS[table_name], record, strict=True
                        )
                    }
                except ValueError:
                    continue


def compute_unit_return_vectors(data_dir):
    """Return the sorted IDs of eligible coins and their centred, unit-norm 60-day return vectors."""
    returns = run_sql(NON_NULL_RETURNS, data_dir).to_pandas()
    dates = [LAST_DATE - timedelta(days_ago) for days_ago in reversed(range(60))]
    wide = returns.pivot(index="coin_id", columns="date", values="daily_return_pct")
    wide = wide.reindex(columns=dates).dropna(thresh=45).fillna(0).sort_index()
    wide = wide[wide.nunique(axis=1) > 1]
    centred = wide.sub(wide.mean(axis=1), axis=0).to_numpy()
    return list(wide.index), centred / np.linalg.norm(centred, axis=1, keepdims=True)


def label_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels
