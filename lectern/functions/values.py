"""Parse numbers and dates from raw strings. Unparseable values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_PATTERN = r"\A[0-9]{1,15}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_count(text: Column | str) -> Column:
    """Parse a string of 1 to 15 ASCII digits as a long; return null for anything else."""
    return F.when(
        to_column(text).rlike(COUNT_PATTERN), to_column(text).try_cast("long")
    )


def is_unparseable_count(text: Column | str) -> Column:
    """Return whether the text is non-null but cannot be parsed as a count."""
    return to_column(text).isNotNull() & ~to_column(text).rlike(COUNT_PATTERN)


def as_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date; return null if invalid."""
    return F.when(
        to_column(text).rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def or_zero(number: Column | str) -> Column:
    """Return the number, or zero if it is null."""
    return F.coalesce(number, F.lit(0))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def time_bucket(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / (minutes * 60))
