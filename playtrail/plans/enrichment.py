"""Enrich events with location, local time, weekday and time of day.

``logs`` is any table with ``ip_address``, ``user_login``, ``user_event`` and ``datetime_iso8601``:
the landing table, a micro-batch of it, or a view over raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    day_name,
    is_known_zone,
    time_of_day,
    to_local_time,
)
from playtrail.operators.joins import lookup_join
from playtrail.operators.keys import find_new_rows
from playtrail.plans.locations import AddressIndex
from playtrail.schemas import ENHANCED, EVENT_KEY, LOG_FIELDS, LOCATION_FIELDS
from playtrail.sources.scratch import spill

_PREVIEW_GROWTH = 100
_MAX_PREVIEW_INPUT_ROWS = 1_000_000

_EVENT_NAMES = {
    "user_login": "gamer_name",
    "user_event": "game_event_name",
    "datetime_iso8601": "game_event_utc",
}


def as_events(logs: DataFrame) -> DataFrame:
    """Drop rows without a timestamp and rename columns to match the enhanced table."""
    return logs.filter(F.col("datetime_iso8601").isNotNull()).withColumnsRenamed(
        _EVENT_NAMES
    )


def gamer_events(logs: DataFrame) -> DataFrame:
    """Return events with a non-null gamer name and timestamp."""
    return as_events(logs).filter(F.col("gamer_name").isNotNull())


def build_timezone_index(ranges: DataFrame) -> AddressIndex:
    """Index the IP ranges with a known time zone. Join events to it before calling ``localize_events``."""
    return AddressIndex(
        ranges.filter(is_known_zone(ranges.sparkSession, "timezone")), *LOCATION_FIELDS
    )


def localize_events(
    geolocated: DataFrame, *extra_columns: str, hours: DataFrame | None = None
) -> DataFrame:
    """Add local time fields to geolocated events and select the enhanced schema plus ``extra_columns``.

    If an ``hours`` lookup (``hour``, ``tod_name``) is given, each event yields one row per label for its
    local hour, and unmatched events are dropped. Otherwise, the default labels apply.
    """
    local_time = F.col("game_event_ltz")
    zone = F.col("timezone")
    localized = geolocated.withColumn(
        "game_event_ltz", to_local_time(F.col("game_event_utc"), zone)
    )
    if hours is None:
        labelled = localized.withColumn("tod_name", time_of_day(local_time))
    else:
        # A nullable join key would make Spark compute every local time twice.
        hour = F.coalesce(F.hour(local_time), F.lit(-1))
        labelled = lookup_join(
            localized.withColumn("hour", hour),
            hours.select("hour", "tod_name"),
            ["hour"],
        )
    enriched = labelled.withColumns(
        {"gamer_ltz_name": zone, "dow_name": day_name(local_time)}
    )
    return enriched.select(*ENHANCED.names, *extra_columns)


def enrich(
    logs: DataFrame,
    ranges: DataFrame,
    *extra_columns: str,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Build rows for the enhanced table. No shuffle is needed if the ranges can be broadcast.

    Events without a timestamp, matching range or known time zone are dropped; ``enrichment_loss`` counts them.
    Ranges too large to broadcast require an extra pass over the addresses in ``logs``, so filter the logs first.
    """
    return localize_events(
        build_timezone_index(ranges).join(as_events(logs)), *extra_columns, hours=hours
    )


def preview(logs: DataFrame, ranges: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary enriched events, growing the input sample until it yields enough."""
    timezone_index = build_timezone_index(ranges)
    events = as_events(logs.select(*LOG_FIELDS))
    sample_size = _PREVIEW_GROWTH * num_rows
    while not timezone_index.small and 0 < sample_size <= _MAX_PREVIEW_INPUT_ROWS:
        sample = spill(events.limit(sample_size))
        enriched = spill(localize_events(timezone_index.join(sample)).limit(num_rows))
        if enriched.count() == num_rows or sample.count() < sample_size:
            return enriched
        sample_size *= _PREVIEW_GROWTH
    # With a broadcast join, Spark already stops scanning once the limit is reached.
    return localize_events(timezone_index.join(events)).limit(num_rows)


def enrich_new(
    logs: DataFrame, timezone_index: AddressIndex, enhanced: DataFrame
) -> DataFrame:
    """Return the rows a merge into ``enhanced`` would insert, using an index from ``build_timezone_index``.

    The event key does not depend on location, so existing events are dropped before geolocation.
    """
    new_events = find_new_rows(as_events(logs.select(*LOG_FIELDS)), enhanced, EVENT_KEY)
    return localize_events(timezone_index.join(new_events, costly=True))
