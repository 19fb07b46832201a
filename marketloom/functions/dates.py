"""Date and timestamp expressions. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.market import MARKET_ZONE, in_utc

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"\d{2}:\d{2}:\d{2}"


def instant(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(in_utc(moment).isoformat()).cast("timestamp")


def day(value: date | None) -> Column:
    """Return a date literal, or a date-typed null for None."""
    return F.lit(value.isoformat() if value else None).cast("date")


def month_start(moment: Column) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def date_parts(timestamp: Column) -> Column:
    """Return a struct of the date, month start and year of a `timestamp_ntz`."""
    return F.struct(
        timestamp.cast("date").alias("day"),
        month_start(timestamp).alias("month"),
        F.year(timestamp).alias("year"),
    )


def format_iso_date(value: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return value.cast("string")


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_clock_time(text: Column) -> Column:
    """Parse a `timestamp_ntz` in strict yyyy-MM-dd HH:mm:ss format; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE} {_ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )


def is_weekday(value: Column) -> Column:
    """Check whether a date falls on Monday to Friday. Holidays are not taken into account."""
    return F.weekday(value) < 5


def add_business_days(start: Column, steps: Column) -> Column:
    """Add `steps` business days (Monday to Friday) to `start`. Requires `steps` >= 1."""
    weekday_offset = F.least(F.weekday(start), F.lit(4)) + steps
    return F.date_add(
        start,
        (weekday_offset + 2 * F.floor(weekday_offset / 5) - F.weekday(start)).cast(
            "int"
        ),
    )


def to_utc_timestamp_ntz(moment: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(moment), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def market_clock(moment: Column, zone: str = MARKET_ZONE) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in `zone`, the market time zone by default."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc_timestamp_ntz(moment))
