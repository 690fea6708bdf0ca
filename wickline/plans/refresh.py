"""The end-to-end pipeline as a single job that any scheduler can submit.

Every stage replaces its outputs atomically, so an interrupted job is safe to rerun.
"""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from wickline.errors import DataError
from wickline.plans.build import PublishedModels, build
from wickline.plans.extract import extract
from wickline.plans.load import extracted_records, load_raw_tables
from wickline.quality.checks import QualityReport, run_checks
from wickline.quality.freshness import source_freshness
from wickline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class RetryPolicy(NamedTuple):
    """Maximum number of retries for a failed stage and the delay between attempts."""

    times: int = 1
    delay_seconds: float = 0

    def run(self, stage: str, action: Callable[[], Result]) -> Result:
        """Run a stage with retries. A ``DataError`` would recur, so it is raised immediately."""
        for _ in range(self.times):
            try:
                return action()
            except DataError:
                raise
            except Exception:
                log.exception(
                    "Stage %s failed; trying again in %s s", stage, self.delay_seconds
                )
                time.sleep(self.delay_seconds)
        return action()


RETRY_ONCE = RetryPolicy()


class RefreshResult(NamedTuple):
    """The raw tables, models and reports published by a refresh."""

    raw: dict[str, DataFrame]
    models: PublishedModels
    quality: QualityReport
    freshness: DataFrame | None = None


def refresh(
    read_records: Callable[[str], DataFrame],
    warehouse: Warehouse,
    strict: bool = False,
    retry: RetryPolicy = RETRY_ONCE,
) -> RefreshResult:
    """Load the raw tables, rebuild the models, then run quality checks on the published tables.

    ``read_records`` returns the CSV records for a raw table name; see :mod:`wickline.plans.load`.
    Each stage runs only after the previous one succeeds. Failed checks are reported but do not
    trigger a rollback.
    """
    raw = retry.run("load", lambda: load_raw_tables(read_records, warehouse, strict))
    models = retry.run("build", lambda: build(raw, warehouse))
    published = {**raw, **models.views, **models.marts}
    return RefreshResult(
        raw, models, retry.run("test", lambda: run_checks(published, warehouse))
    )


def refresh_from_responses(
    responses: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    strict: bool = False,
    retry: RetryPolicy = RETRY_ONCE,
) -> RefreshResult:
    """Extract stored responses to CSV, refresh from those files, and check source freshness."""
    retry.run("extract", lambda: extract(responses, universe, warehouse, strict))
    result = refresh(partial(extracted_records, warehouse), warehouse, strict, retry)
    freshness = source_freshness(result.raw, as_of)
    stored = retry.run(
        "freshness", lambda: warehouse.table("source_freshness").replace(freshness)
    )
    return result._replace(freshness=stored)
