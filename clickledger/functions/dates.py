"""Date and time helpers that work on wall-clock (time-zone free) timestamps.

All session times are stored without a zone, so every helper here is written
to give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_prefix(ts: Column | str) -> Column:
    """First seven characters of the timestamp's text form (``yyyy-MM``)."""
    return F.substring(_col(ts).cast("string"), 1, 7)


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def epoch_local_date(epoch_seconds: Column | str, zone: Column | str) -> Column:
    """Calendar day of an epoch-seconds instant in the given IANA zone.

    The instant is first written as a UTC wall-clock (a zone-free timestamp),
    then converted to the zone's wall-clock, so the session zone plays no part.
    """
    utc_wall = F.timestamp_add(
        "SECOND", _col(epoch_seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    return F.to_date(F.convert_timezone(F.lit("UTC"), _col(zone), utc_wall))
