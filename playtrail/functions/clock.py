"""Timestamp, time zone and calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.literals import sql_list

# Maps each time-of-day label to its inclusive hour range.
TIMES_OF_DAY = {
    "Late at night": (0, 2),
    "Toward morning": (3, 5),
    "Early morning": (6, 8),
    "Mid-morning": (9, 10),
    "Late morning": (11, 12),
    "Early afternoon": (13, 14),
    "Mid-afternoon": (15, 16),
    "Late afternoon": (17, 18),
    "Early evening": (19, 20),
    "Late evening": (21, 23),
}
HOUR_LABELS = [
    label
    for label, (first, last) in TIMES_OF_DAY.items()
    for _ in range(first, last + 1)
]

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKEND = ("Sat", "Sun")

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_WEEK = 7 * 24

_EPOCH = datetime(1970, 1, 1)

# Spark re-parses the zone ID for every row, and this UTC alias is the fastest to parse.
_UTC = "Z"

# IANA names missing from Java's available zone IDs. Spark resolves all of them except ROC.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")


def wall_time(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` (wall-clock time) literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def current_second() -> Column:
    """Return the query start timestamp, truncated to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(F.current_timestamp()))


def to_utc_wall_time(moment: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A cast would use the session time zone instead."""
    return wall_time(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(moment)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / DAY.total_seconds()).cast("int")
    )


def to_local_time(utc_time: Column, zone: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local time in ``zone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit(_UTC), _to_java_zone_id(zone), utc_time)


def from_local_time(local_time: Column, zone: Column) -> Column:
    """Convert local time in ``zone`` to UTC. Ambiguous times resolve to the earlier instant."""
    return F.convert_timezone(_to_java_zone_id(zone), F.lit(_UTC), local_time)


def is_known_zone(spark: SparkSession, column: str) -> Column:
    """Check whether ``column`` exactly matches an IANA time zone name; false for null.

    Converting to an unknown zone fails the whole job, so zones are validated against the zone IDs of the
    JVM that performs the conversion.
    """
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    known_zones = sorted(
        name
        for name in (*jvm_zones, *_UNLISTED_ZONES)
        if not name.startswith("SystemV/")
    )
    return F.expr(f"coalesce(`{column}` IN ({sql_list(known_zones)}), false)")


def time_of_day(local_time: Column) -> Column:
    """Return the time-of-day label for a local time."""
    return F.get(F.expr(f"array({sql_list(HOUR_LABELS)})"), F.hour(local_time))


def day_name(local_time: Column) -> Column:
    """Return 'Mon' to 'Sun' using an array lookup, which is several times faster than Spark's ``dayname``."""
    return F.get(F.expr(f"array({sql_list(WEEKDAYS)})"), F.weekday(local_time))


def hour_of_week(moment: Column) -> Column:
    """Return the number of hours since Monday 00:00, from 0 to 167."""
    return F.weekday(moment) * 24 + F.hour(moment)


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal to add to ``timestamp_ntz`` values or compare with their differences."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("long")


def time_bucket(moment: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` containing a ``timestamp_ntz``."""
    return F.floor(
        seconds_between(wall_time(_EPOCH), moment) / duration.total_seconds()
    )


def truncate_to_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert via the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + interval_literal(HOUR) * F.hour(moment)


def week_start(moment: Column) -> Column:
    """Return the Monday of the week containing a date or ``timestamp_ntz``."""
    return F.trunc(moment.cast("date"), "week")


def _to_java_zone_id(zone: Column) -> Column:
    return F.when(zone == "ROC", "Asia/Taipei").otherwise(zone)
