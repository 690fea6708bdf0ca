"""Non-retryable errors caused by the data rather than the cluster."""

from pyspark.sql import DataFrame


class DataError(Exception):
    """The input does not meet a job's requirements. The optional ``report`` holds the details."""

    def __init__(self, message: str = "", report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


class RejectedInputError(DataError):
    """A job in strict mode found payloads or records that would otherwise be quarantined."""


class FailedChecks(DataError):
    """One or more data quality checks found failing rows."""


class StaleSources(DataError):
    """A raw table is older than its freshness error threshold."""
