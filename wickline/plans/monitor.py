"""Run the daily build unattended, stopping on stale sources and logging runs and alerts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.time import utc_timestamp
from wickline.plans.build import publish
from wickline.quality.checks import Check, run_checks
from wickline.quality.freshness import FreshnessLimits, raise_if_stale, source_freshness
from wickline.session import checkpoint_to_parquet
from wickline.sources.warehouse import Warehouse

_MARTS_BY_COUNT_COLUMN = {
    "daily_rows": "mart_daily_returns",
    "volatility_rows": "mart_price_volatility",
    "summary_rows": "mart_coin_summary",
}


class RunLog:
    """Audit tables for ``runs``, all check ``results``, and non-passing results (``alerts``).

    All three are keyed by run timestamp, so a rerun overwrites the earlier attempt.
    """

    def __init__(self, warehouse: Warehouse):
        self.runs, self.results, self.alerts = (
            warehouse.table(name, ["run_at"])
            for name in ("run_log", "run_results", "run_alerts")
        )

    def record(self, run_df: DataFrame, results_df: DataFrame) -> None:
        """Log one run. The run row is written last so it never exists without its check results."""
        self.results.upsert(results_df)
        self.alerts.upsert(
            results_df.where(F.col("status") != "pass"), withdrawn=run_df
        )
        self.runs.upsert(run_df)


def run_with_monitoring(
    raw_tables: Mapping[str, DataFrame],
    run_at: datetime,
    limits: FreshnessLimits,
    warehouse: Warehouse,
    must_pass: bool = True,
) -> DataFrame:
    """Check freshness, publish and validate the models unless a source is stale, and log the run.

    A freshness warning only logs an alert, and failed checks do not trigger a rollback. With
    ``must_pass``, a stale or failed run raises an error with its report. Returns the run's log row.
    """
    freshness_df = checkpoint_to_parquet(
        source_freshness(raw_tables, run_at, limits).coalesce(1)
    )
    statuses = dict(freshness_df.select("table_name", "status").collect())
    results_df = freshness_df.selectExpr(
        "'source' AS layer",
        "table_name",
        "'extracted_at' AS column_name",
        "'freshness' AS check_name",
        "age_seconds AS observed",
        "status",
    )
    outcome, report = "stale", None
    if "error" not in statuses.values():
        models = publish(raw_tables, warehouse)
        report = run_checks({**raw_tables, **models.views, **models.marts}, warehouse)
        results_df = results_df.union(
            report.rows.select(*Check._fields, "failures", "status")
        )
        outcome = "passed" if report.passed else "checks_failed"

    num_failed_checks = len(report.failed) if report else None
    num_alerts = (num_failed_checks or 0) + sum(
        status != "pass" for status in statuses.values()
    )
    run_at_col = utc_timestamp(run_at).alias("run_at")
    run_df = _count_mart_rows(warehouse).select(
        run_at_col,
        F.lit(statuses["coin_metadata"]).alias("coins_freshness"),
        F.lit(statuses["historical_prices"]).alias("prices_freshness"),
        F.lit(outcome).alias("outcome"),
        F.lit(num_failed_checks).cast("long").alias("failed_checks"),
        F.lit(num_alerts).cast("long").alias("alerts"),
        "*",
    )
    RunLog(warehouse).record(run_df, results_df.select(run_at_col, "*"))
    if must_pass:
        raise_if_stale(freshness_df)
        report.raise_if_failed()
    return run_df


def _count_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Return one row with mart row counts and the latest date, even before the first build."""
    combined_df = warehouse.spark.range(0).selectExpr(
        "'' AS counted", "CAST(NULL AS date) AS date"
    )
    for count_col, name in _MARTS_BY_COUNT_COLUMN.items():
        if (table := warehouse.table(name)).version:
            date_col = "date" if name == "mart_daily_returns" else F.lit(None)
            combined_df = combined_df.union(
                table.read().select(F.lit(count_col), date_col)
            )
    count_exprs = (
        F.count_if(F.col("counted") == name).alias(name)
        for name in _MARTS_BY_COUNT_COLUMN
    )
    return combined_df.agg(*count_exprs, F.max("date").alias("last_date"))
