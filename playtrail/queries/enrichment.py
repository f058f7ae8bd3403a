"""Queries that enrich events, inspect the result, and diagnose rows dropped during enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.jobs.enhancing import build_enhanced, build_from_records
from playtrail.plans import local_time, unlocated
from playtrail.plans.enrichment import preview
from playtrail.plans.search import filter_by_time_slot
from playtrail.queries.common import (
    ENHANCED_COLUMNS_SQL,
    ENRICHED_RAW_SQL,
    ENRICHED_SQL,
    EVENT_KEY_SQL,
    HOURS_SQL,
    KNOWN_ZONE_SQL,
    enriched_logs,
    ip_locations,
    landed_logs,
    numbered_sql,
)
from playtrail.sources.inputs import read_input
from playtrail.sources.warehouse import Warehouse


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich landed events with location, local time, weekday and time of day, and store the result."""
    warehouse = Warehouse.scratch(spark)
    build_enhanced(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir), warehouse
    )
    return warehouse.enhanced.read()


ENRICH_LOGS_SQL = f"SELECT {ENHANCED_COLUMNS_SQL} FROM {ENRICHED_SQL}"


def build_enhanced_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON records into the raw layer and build the enhanced table from them."""
    warehouse = Warehouse.scratch(spark)
    build_from_records(
        read_input(spark, data_dir, "game_logs"),
        ip_locations(spark, data_dir),
        warehouse,
    )
    return warehouse.enhanced.read()


BUILD_ENHANCED_FROM_RAW_SQL = f"SELECT {ENHANCED_COLUMNS_SQL} FROM {ENRICHED_RAW_SQL}"


def preview_enhanced(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return a small, arbitrary sample of enriched events."""
    return preview(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir), num_rows
    )


def filter_gamer_events(
    spark: SparkSession,
    data_dir: str,
    weekday: str = "Sat",
    time_of_day: str = "Early evening",
    name_suffix: str = "wyrm",
) -> DataFrame:
    """Filter enriched events by gamer name suffix, local weekday and time of day."""
    events = enriched_logs(spark, data_dir, F.col("user_login").endswith(name_suffix))
    return filter_by_time_slot(events, weekday, time_of_day)


FILTER_GAMER_EVENTS_SQL = f"""
    {ENRICH_LOGS_SQL} WHERE ends_with(gamer_name, 'wyrm') AND (dow_name, tod_name) = ('Sat', 'Early evening')
"""


def time_of_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the time-of-day lookup table and return each label with its hours and event count."""
    lookup = Warehouse.scratch(spark).time_of_day
    lookup.create(local_time.time_of_day_lookup(spark))
    return local_time.count_events_by_label(
        enriched_logs(spark, data_dir), lookup.read()
    )


TIME_OF_DAY_HOURS_SQL = f"""
    SELECT tod_name, hour_list, coalesce(found, 0) AS events
    FROM (SELECT tod_name, string_agg(hour, ',' ORDER BY hour) AS hour_list FROM {HOURS_SQL} GROUP BY 1)
    LEFT JOIN (SELECT tod_name, count(*) AS found FROM {ENRICHED_SQL} GROUP BY 1) USING (tod_name)
"""


def repeated_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose local time is ambiguous because the clocks went back, as when DST ends."""
    return local_time.ambiguous_local_times(enriched_logs(spark, data_dir))


REPEATED_LOCAL_TIMES_SQL = f"""
    SELECT *, if(game_event_utc < other_utc, 1, 2) AS occurrence
    FROM (
        SELECT {EVENT_KEY_SQL}, gamer_ltz_name, game_event_ltz,
            game_event_utc + to_minutes(unnest([-120, -60, -30, 30, 60, 120])) AS other_utc
        FROM {ENRICHED_SQL}
    )
    WHERE try(timezone(gamer_ltz_name, timezone('UTC', other_utc))) = game_event_ltz
"""


def enrichment_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the landing and enhanced tables by load date and outcome."""
    return unlocated.enrichment_loss(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


ENRICHMENT_LOSS_BY_DAY_SQL = f"""
    WITH cover AS (
        SELECT ip_int, count(*) FILTER ({KNOWN_ZONE_SQL}) AS zoned
        FROM (SELECT DISTINCT ip_int FROM {numbered_sql()})
        JOIN ip_locations ON ip_int BETWEEN start_ip_int AND end_ip_int
        GROUP BY ip_int
    )
    SELECT timezone('UTC', load_ltz)::DATE AS load_date,
        CASE WHEN ip_address IS NULL THEN 'no_address' WHEN ip_int IS NULL THEN 'invalid_address'
            WHEN zoned IS NULL THEN 'no_range' WHEN datetime_iso8601 IS NULL THEN 'no_time'
            WHEN zoned = 0 THEN 'no_zone' ELSE 'enriched' END AS outcome,
        count(*) AS landed_rows,
        coalesce(sum(zoned) FILTER (datetime_iso8601 IS NOT NULL), 0)::BIGINT AS enhanced_rows
    FROM {numbered_sql()} LEFT JOIN cover USING (ip_int)
    GROUP BY 1, 2
"""


def unknown_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location table's unknown time zones and their traffic, for reporting to the vendor."""
    return unlocated.unknown_zone_losses(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


UNKNOWN_ZONE_TRAFFIC_SQL = f"""
    SELECT timezone, count(DISTINCT [start_ip_int, end_ip_int]) AS ranges,
        count(DISTINCT ip_address) AS addresses, count(DISTINCT event) AS events
    FROM (FROM ip_locations WHERE ({KNOWN_ZONE_SQL}) IS NOT TRUE)
    LEFT JOIN (SELECT *, row_number() OVER () AS event FROM {numbered_sql()})
        ON ip_int BETWEEN start_ip_int AND end_ip_int
    GROUP BY timezone
"""


def fill_location_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dropped by the location join, each with its gamer's last known location."""
    return unlocated.fill_last_known_location(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


FILL_LOCATION_FROM_HISTORY_SQL = f"""
    WITH timed AS (FROM {numbered_sql()} WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
    known AS (
        SELECT user_login AS gamer, datetime_iso8601 AS known_at, city, region, country, timezone
        FROM timed JOIN ip_locations ON ip_int BETWEEN start_ip_int AND end_ip_int
        QUALIFY row_number() OVER (PARTITION BY gamer, known_at
            ORDER BY end_ip_int - start_ip_int, start_ip_int, city, region, country, timezone) = 1
    )
    SELECT user_login, user_event, datetime_iso8601, ip_address, known.* EXCLUDE (gamer)
    FROM (FROM timed ANTI JOIN ip_locations ON ip_int BETWEEN start_ip_int AND end_ip_int)
    ASOF LEFT JOIN known ON user_login = gamer AND datetime_iso8601 >= known_at
"""
