"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    overlay,
    regexp_substr,
    timestamp_diff,
    timestamp_micros,
    unix_seconds,
    when,
    year,
)

from estate_audit.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date; null if invalid."""
    prefix = regexp_substr(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return prefix.try_cast("date")


def parse_date_or_timestamp(text: Column, data_type: str) -> Column:
    """Parse ISO text as a 'date' or 'timestamp'; null if invalid. The time zone defaults to UTC."""
    if data_type == "date":
        return text.try_cast("date")
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = timestamp_micros(
        timestamp_diff("MICROSECOND", epoch, text.try_cast("timestamp_ntz"))
    )
    has_no_zone = text.rlike(r"\A *[0-9]{4}-[0-9-]+(?:[ T][0-9:.]+)? *\z")
    return when(has_no_zone, utc_timestamp).otherwise(text.try_cast("timestamp"))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month as a YYYYMM integer, which is cheaper to group by than a string."""
    day = utc_day(timestamp)
    return year(day) * 100 + F.month(day)


def format_month(month: ColumnOrName) -> Column:
    """Format a YYYYMM integer as YYYY-MM."""
    return overlay(format_string("%06d", month), lit("-"), 5, 0)


def utc_midnight(day: date) -> Column:
    return lit(datetime.combine(day, time(), timezone.utc))
