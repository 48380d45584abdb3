"""Date expressions for Unix epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether the epoch timestamp falls within the years 1970 to 9999."""
    return as_column(seconds).between(0, _MAX_EPOCH_SECONDS)


def to_utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    days = F.floor(as_column(seconds) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(F.when(is_valid_epoch(seconds), days).cast("int"))


def utc_year(seconds: ColumnOrName) -> Column:
    """Return the UTC year as an integer."""
    return F.year(to_utc_date(seconds))


def utc_month_start(seconds: ColumnOrName) -> Column:
    """Truncate the UTC date to the first day of its month."""
    return F.trunc(to_utc_date(seconds), "month")


def utc_week_start(seconds: ColumnOrName) -> Column:
    """Truncate the UTC date to the Monday of its week."""
    return F.trunc(to_utc_date(seconds), "week")


def ceil_to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch seconds, rounding up to a whole second."""
    since_epoch = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.ceil(since_epoch.cast("decimal(20, 6)")).cast("bigint")


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date).cast("string"), 1, len("yyyy-MM"))
