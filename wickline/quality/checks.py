"""The declared not-null and uniqueness checks, evaluated as aggregates."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wickline.errors import FailedChecks
from wickline.functions.numeric import finite_or_null
from wickline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
UNIQUE = "unique"

REQUIRED_COIN_COLUMNS = ("coin_id", "symbol", "name")
REQUIRED_PRICE_COLUMNS = ("coin_id", "date", "close_usd")


class Check(NamedTuple):
    """A data quality check on a single column."""

    layer: str
    table_name: str
    column_name: str
    check_name: str

    def __str__(self) -> str:
        return f"{self.layer} {self.table_name}.{self.column_name} {self.check_name}"


def declare_checks(
    layer: str, table: str, not_null: Sequence[str], unique: Sequence[str] = ()
) -> Iterator[Check]:
    """Yield the not-null and uniqueness checks for a table."""
    yield from (Check(layer, table, column, NOT_NULL) for column in not_null)
    yield from (Check(layer, table, column, UNIQUE) for column in unique)


DECLARED_CHECKS = (
    *declare_checks("seed", "coin_metadata", REQUIRED_COIN_COLUMNS, unique=["coin_id"]),
    *declare_checks("seed", "historical_prices", REQUIRED_PRICE_COLUMNS),
    *declare_checks("source", "coin_metadata", ["coin_id"], unique=["coin_id"]),
    *declare_checks("source", "historical_prices", REQUIRED_PRICE_COLUMNS),
    *declare_checks("staging", "stg_coins", REQUIRED_COIN_COLUMNS, unique=["coin_id"]),
    *declare_checks("staging", "stg_prices", REQUIRED_PRICE_COLUMNS),
    *declare_checks(
        "mart", "mart_coin_summary", ["coin_id", "trading_days"], unique=["coin_id"]
    ),
    *declare_checks("mart", "mart_price_volatility", ["coin_id", "date"]),
    *declare_checks("mart", "mart_daily_returns", ["coin_id", "date"]),
)


class QualityReport(NamedTuple):
    """Check results (one row per check) and the list of failed checks."""

    rows: DataFrame
    failed: list[Check]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise ``FailedChecks`` if any check failed."""
        if self.failed:
            raise FailedChecks("; ".join(map(str, self.failed)), self.rows)


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate matching null, NaN and infinite values, but not empty strings."""
    is_double = df.schema[column].dataType == DoubleType()
    return F.isnull(finite_or_null(column) if is_double else column)


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per check with ``rows_checked``, ``failures`` and ``status``.

    A not-null check counts failing rows, and a uniqueness check counts distinct duplicated values.
    All not-null checks on a table share a single scan.
    """
    check_groups = defaultdict(list)
    for check in checks:
        if check.check_name not in (NOT_NULL, UNIQUE):
            raise ValueError(f"Unknown check: {check}")
        unique_column = check.column_name if check.check_name == UNIQUE else None
        check_groups[check.table_name, unique_column].append(check)

    results = [
        _evaluate_in_single_pass(tables[table], unique_column, group)
        for (table, unique_column), group in check_groups.items()
    ]
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def run_checks(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> QualityReport:
    """Evaluate the checks, then write and return the report. Failures are logged, not raised."""
    results = warehouse.table("quality_report").replace(
        evaluate_checks(tables, checks).coalesce(1)
    )
    failed_df = results.where(F.col("status") == "fail").select(*Check._fields)
    failed = sorted(Check(*row) for row in failed_df.collect())
    if failed:
        log.warning("%d checks failed: %s", len(failed), "; ".join(map(str, failed)))
    return QualityReport(results, failed)


def _evaluate_in_single_pass(
    df: DataFrame, unique_column: str | None, checks: Sequence[Check]
) -> DataFrame:
    if unique_column is None:
        row_count = F.count("*")
        failure_counts = [
            F.count_if(is_missing(df, check.column_name)) for check in checks
        ]
    else:
        is_duplicate = ~is_missing(df, unique_column) & (F.col("copies") > 1)
        df = df.groupBy(unique_column).agg(F.count("*").alias("copies"))
        row_count = F.coalesce(F.sum("copies"), F.lit(0))
        failure_counts = [F.count_if(is_duplicate)] * len(checks)
    result_structs = [
        F.struct(
            *(F.lit(value).alias(field) for field, value in check._asdict().items()),
            row_count.alias("rows_checked"),
            failure_count.alias("failures"),
        )
        for check, failure_count in zip(checks, failure_counts)
    ]
    return df.agg(F.array(*result_structs).alias("lines")).select(F.inline("lines"))
