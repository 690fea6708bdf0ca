"""UTC date and time arithmetic that is independent of the session time zone.

``date_trunc`` and ``unix_millis`` convert ``timestamp_ntz`` values using the session time zone,
which shifts any time that falls in a daylight-saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1)


def utc_timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def time_bucket(epoch_ms: ColumnOrName, width_ms: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``epoch_ms``."""
    return F.floor(as_column(epoch_ms) / width_ms)


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(time_bucket(epoch_ms, DAY_MS).try_cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(seconds_between(utc_timestamp(_EPOCH), timestamp) * SECOND_MS).cast(
        "long"
    )


def time_bucket_start(epoch_ms: ColumnOrName, width_ms: int) -> Column:
    """Return the start timestamp of the bucket containing ``epoch_ms``."""
    start_ms = time_bucket(epoch_ms, width_ms) * width_ms
    return F.timestamp_add("MILLISECOND", start_ms, utc_timestamp(_EPOCH))


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time_bucket_start(to_epoch_ms(timestamp), SECOND_MS)


def month_number(date: ColumnOrName) -> Column:
    """Return a month index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def year_month(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(as_column(date).cast("string"), 1, 7)
