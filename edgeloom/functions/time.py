"""Days and hours in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The start of a timestamp's UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3_600) * 3_600)


def parse_utc(text: Column, pattern: str) -> Column:
    """A timestamp written without a zone, read as UTC; null if it does not fit ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
