"""Helpers for comparing results and building small test tables. All generated data is synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from wickline.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 7, 1, 3)


def day(number):
    """Return the date for a day number, where day 1 is Monday 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def hours_after_base(hours):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def make_candle(coin_id, number, close, **values):
    return {
        "coin_id": coin_id,
        "date": None if number is None else day(number),
        "open_usd": close,
        "high_usd": close,
        "low_usd": close,
        "close_usd": close,
        "volume_usd": 1.0,
        "market_cap_usd": 1.0,
        "extracted_at": BASE_TIMESTAMP,
        **values,
    }


def make_candle_series(coin_id, closes, first=1):
    return [
        make_candle(coin_id, day_number, close)
        for day_number, close in enumerate(closes, start=first)
    ]


def make_coin(coin_id, **values):
    return {
        "coin_id": coin_id,
        "symbol": "sym",
        "name": "a coin",
        "extracted_at": BASE_TIMESTAMP,
        **values,
    }


def point(coin_id, ts_ms, price, **values):
    return {
        "coin_id": coin_id,
        "ts_ms": ts_ms,
        "price_usd": price,
        "fetched_at": BASE_TIMESTAMP,
        **values,
    }


def response(response_id, coin_id, endpoint, payload, **values):
    return {
        "response_id": response_id,
        "coin_id": coin_id,
        "endpoint": endpoint,
        "http_status": 200,
        "payload": payload,
        "fetched_at": BASE_TIMESTAMP,
        **values,
    }


def make_arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write every raw table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def rows(result, *columns):
    """Return the result's rows as tuples in a deterministic order."""
    records = _to_arrow(result.select(list(columns)) if columns else result).to_pylist()
    return sorted((tuple(record.values()) for record in records), key=_sort_key)


def assert_results_equal(actual, expected):
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        for name, actual_value, expected_value in zip(
            actual.schema.names, actual_row, expected_row
        ):
            if actual_value != expected_value:
                abs_tol = 0 if name.endswith("_usd") else 1e-10
                both_floats = isinstance(actual_value, float) and isinstance(
                    expected_value, float
                )
                is_close = both_floats and math.isclose(
                    actual_value, expected_value, rel_tol=1e-11, abs_tol=abs_tol
                )
                assert is_close, f"{name}: {actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return nodes


@contextmanager
def metered_writes(metric):
    """Collect the given Spark metric from the plan of every DataFrame written as Parquet."""
    values = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        node_metrics = (
            node.metrics().get(metric) for node in get_executed_plan_nodes(writer._df)
        )
        values.extend(
            option.get().value() for option in node_metrics if option.isDefined()
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield values


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        -math.inf if value is None else value for value in row if _is_number(value)
    ]


def _is_number(value):
    return value is None or isinstance(value, float)
