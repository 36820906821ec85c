"""Strict date and time parsing, independent of the session time zone and parser policy."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import matches_fully

DAY_MONTH_YEAR_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
RFC_3339_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    "(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def parse_day_month_year(text: Column) -> Column:
    """Parse a day-first date such as ``5/3/2020`` or ``05/03/2020``; null if invalid."""
    year_first = F.regexp_replace(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(
        matches_fully(text, DAY_MONTH_YEAR_PATTERN), year_first.try_cast("date")
    )


def parse_rfc3339_timestamp(text: Column) -> Column:
    """The instant of a text like ``2021-05-11T10:11:37.588-03:00``, or null."""
    return F.when(matches_fully(text, RFC_3339_PATTERN), text.try_cast("timestamp"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(date_col, "week")


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. None means now, and a naive datetime is assumed to be UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)
