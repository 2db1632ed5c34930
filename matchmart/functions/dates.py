"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCH_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"


def parse_match_date(text: Column) -> Column:
    """Parse a date such as ``3-Aug-2021`` or ``03-AUG-2021``, returning null if it is invalid."""
    return F.when(text.rlike(_MATCH_DATE_PATTERN), F.try_to_date(text, "d-MMM-yyyy"))


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def previous_day(day: Column) -> Column:
    return F.date_sub(day, 1)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(day, 6 - F.weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def audit_timestamp(timestamp: datetime) -> Column:
    """Convert a datetime to the load log's format: TIMESTAMP_NTZ truncated to whole seconds."""
    return F.lit(timestamp.replace(microsecond=0, tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
