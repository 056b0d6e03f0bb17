"""Date and time helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for month differences and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_minute_label(instant: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH-mm in UTC."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    hour = F.floor(second_of_day / 3600)
    minute = F.floor(second_of_day / 60) % 60
    return F.format_string(
        "%s-%02d-%02d", utc_day(instant).cast("string"), hour, minute
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
