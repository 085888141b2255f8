"""Time columns.

Instants (``TIMESTAMP``) are kept in UTC; the rooms' wall clock
(``TIMESTAMP_NTZ``) is derived explicitly with :func:`wall_clock`.  The jobs
pin the session zone to UTC, which makes ``cast(instant as timestamp_ntz)`` the
UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomair.config import LOCAL_ZONE

#: ISO 8601 date-time with seconds optional, any number of fraction digits and
#: a mandatory zone designator (Z or +hh:mm / +hhmm / +hh).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text with a zone offset or Z -> instant; null otherwise."""
    trimmed = F.trim(text)
    with_seconds = F.when(F.substring(trimmed, 17, 1) == ":", trimmed).otherwise(
        F.concat(F.substring(trimmed, 1, 16), F.lit(":00"), F.substring(trimmed, 17, 6)))
    return F.when(trimmed.rlike(ISO_WITH_ZONE), with_seconds.try_cast("timestamp"))


def wall_clock(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Instant -> wall-clock time of ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant.cast("timestamp_ntz"))


def local_minute(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Instant -> wall-clock minute of ``zone``, as the live system stores it."""
    return F.date_trunc("minute", wall_clock(instant, zone)).cast("timestamp_ntz")


def zone_instant(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of ``zone`` -> instant (the inverse of :func:`wall_clock`)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), wall).cast("timestamp")


def written_minute(text: Column) -> Column:
    """ISO text -> the wall-clock minute as written, ignoring any offset or Z."""
    trimmed = F.trim(text)
    ok = trimmed.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    return F.when(ok, F.concat(F.substring(trimmed, 1, 16), F.lit(":00")).try_cast("timestamp_ntz"))


def compact_hour(text: Column) -> Column:
    """``yyyyMMddHH`` text (white space trimmed) -> hour as written (TIMESTAMP_NTZ)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\d{10}$"),
                  F.try_to_timestamp(trimmed, F.lit("yyyyMMddHH")).cast("timestamp_ntz"))


def utc_hour(instant: Column) -> Column:
    """Start of the UTC clock hour holding ``instant``."""
    return F.timestamp_micros(F.floor(F.unix_micros(instant) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def minute_of_hour(instant: Column) -> Column:
    """Minutes (with fraction) since the start of the instant's UTC hour."""
    return (F.unix_micros(instant) - F.unix_micros(utc_hour(instant))) / F.lit(60_000_000)


def epoch_seconds(wall: Column) -> Column:
    """TIMESTAMP_NTZ -> whole seconds since 1970-01-01 00:00 of the same clock."""
    return F.unix_seconds(wall.cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def add_minutes(ts: Column, minutes: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def calendar_columns(ts: Column) -> dict:
    """hour 0-23, day_of_week with Monday = 0, month 1-12."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.weekday(ts).cast("int"),
        "month": F.month(ts).cast("int"),
    }
