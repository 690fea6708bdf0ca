"""CLI entry point: ``wickline <query> --data FOLDER``, with query parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wickline.errors import DataError
from wickline.models.market import Market
from wickline.plans.build import register_models
from wickline.plans.monitor import run_with_monitoring
from wickline.quality.freshness import DAILY_LIMITS, FreshnessLimits
from wickline.registry import QUERIES
from wickline.session import build_session
from wickline.sources.warehouse import Warehouse


def monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime | None = None,
    warn_hours: float = DAILY_LIMITS.warn_hours,
    error_hours: float = DAILY_LIMITS.error_hours,
) -> DataFrame:
    """Run the daily build once, by default as of now, and fail on stale data or failed checks."""
    raw_tables = Market(spark, data_dir).raw_tables()
    limits = FreshnessLimits(warn_hours, error_hours)
    return run_with_monitoring(
        raw_tables, run_at or datetime.now(UTC), limits, Warehouse(spark, target)
    )


_COMMANDS = {**QUERIES, "monitor": monitor}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the data is rejected, stale or fails a quality check."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    spark = build_session()

    command = options.pop("command")
    if command == "obsolete":
        for path in Warehouse(spark, options["target"]).obsolete_paths(options["keep"]):
            print(path)
        return 0

    output_path = options.pop("output")
    num_rows = options.pop("show")
    try:
        if command == "sql":
            register_models(Warehouse(spark, options["target"]))
            result = spark.sql(options["statement"])
        else:
            result = _COMMANDS[command](spark, options.pop("data"), **options)
    except DataError as error:
        if error.report is not None:
            error.report.show(num_rows, truncate=40)
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wickline", description="Coin market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in _COMMANDS.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_query_options(
            subparsers.add_parser(name, help=summary, description=description), query
        )

    sql_parser = subparsers.add_parser(
        "sql", help="Run Spark SQL over a warehouse's published tables."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--target", required=True, help="the warehouse folder")
    _add_result_options(sql_parser)

    obsolete_parser = subparsers.add_parser(
        "obsolete", help="List the folders that are safe to expire."
    )
    obsolete_parser.add_argument("--target", required=True, help="the warehouse folder")
    obsolete_parser.add_argument(
        "--keep", type=int, default=2, help="versions to keep of each output"
    )
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--data", required=True, help="the folder of raw tables")
    _add_result_options(parser)
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = (
                param_type.fromisoformat
                if param_type in (date, datetime)
                else param_type
            )
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
