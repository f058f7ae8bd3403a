"""Input readers and reference SQL fragments shared across queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.clock import timestamp_literal
from playtrail.plans.enrichment import enrich
from playtrail.sources.inputs import read_input

# Default load-time cutoff for the first of two merges.
EARLIER_MERGE = datetime(2024, 3, 18)


def landed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed landing table."""
    return read_input(spark, data_dir, "landed_logs")


def ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor's IP geolocation ranges."""
    return read_input(spark, data_dir, "ip_locations")


def enriched_logs(
    spark: SparkSession, data_dir: str, predicate: Column | str = "true"
) -> DataFrame:
    """Enrich the landed rows matching ``predicate`` on the fly, so unused columns can be pruned."""
    return enrich(
        landed_logs(spark, data_dir).filter(predicate), ip_locations(spark, data_dir)
    )


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded before ``cutoff``."""
    return F.col("load_ltz") < timestamp_literal(cutoff)


EARLIER_MERGE_SQL = f"TIMESTAMPTZ '{EARLIER_MERGE}+00'"

ENHANCED_COLUMNS_SQL = """ip_address, gamer_name, game_event_name, game_event_utc, city, region,
    country, gamer_ltz_name, game_event_ltz, dow_name, tod_name"""

EVENT_KEY_SQL = "gamer_name, game_event_name, game_event_utc"

HOURS_SQL = """(
    SELECT hour, CASE
        WHEN hour <= 2 THEN 'Late at night' WHEN hour <= 5 THEN 'Toward morning'
        WHEN hour <= 8 THEN 'Early morning' WHEN hour <= 10 THEN 'Mid-morning'
        WHEN hour <= 12 THEN 'Late morning' WHEN hour <= 14 THEN 'Early afternoon'
        WHEN hour <= 16 THEN 'Mid-afternoon' WHEN hour <= 18 THEN 'Late afternoon'
        WHEN hour <= 20 THEN 'Early evening' ELSE 'Late evening' END AS tod_name
    FROM range(24) AS hours(hour)
)"""


def ip_number_sql(address: str = "ip_address") -> str:
    """Build a SQL expression that converts an IPv4 address to an integer, or to null if it is invalid."""
    octets = f"try_cast(string_split({address}, '.') AS BIGINT[])"
    return f"""CASE
        WHEN regexp_full_match({address}, '(0|[1-9][0-9]*)([.](0|[1-9][0-9]*)){{3}}')
            AND list_max({octets}) <= 255
        THEN (({octets}[1] * 256 + {octets}[2]) * 256 + {octets}[3]) * 256 + {octets}[4] END"""


def numbered_sql(logs: str = "landed_logs") -> str:
    """Build a subquery that adds the integer value of ``ip_address`` as ``ip_int``."""
    return f"(SELECT *, {ip_number_sql()} AS ip_int FROM {logs})"


KNOWN_ZONE_SQL = "timezone IN (SELECT name FROM pg_timezone_names())"


def enriched_sql(logs: str = "landed_logs", ranges: str = "ip_locations") -> str:
    """Build a subquery with the enhanced columns plus all source columns of ``logs`` and ``ranges``."""
    return f"""(
        SELECT * EXCLUDE (hour), strftime(game_event_ltz, '%a') AS dow_name
        FROM (
            SELECT *, user_login AS gamer_name, user_event AS game_event_name,
                datetime_iso8601 AS game_event_utc, timezone AS gamer_ltz_name,
                try(timezone(timezone, timezone('UTC', datetime_iso8601))) AS game_event_ltz
            FROM {numbered_sql(logs)}
            JOIN (FROM {ranges} WHERE {KNOWN_ZONE_SQL}) ON ip_int BETWEEN start_ip_int AND end_ip_int
        )
        JOIN {HOURS_SQL} ON hour = hour(game_event_ltz)
    )"""


ENRICHED_SQL = enriched_sql()


def typed_sql(raw: str = "game_logs") -> str:
    """Build a subquery that adds the top-level JSON fields of ``raw_log`` as columns."""
    return rf"""(
        SELECT * EXCLUDE (record),
            record ->> '$.agent' AS agent,
            record ->> '$.ip_address' AS ip_address,
            record ->> '$.user_event' AS user_event,
            record ->> '$.user_login' AS user_login,
            record ->> '$.datetime_iso8601' AS time_text,
            coalesce(json_exists(record, '$.ip_address'), false) AS has_address,
            CASE WHEN regexp_full_match(
                time_text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_extract(time_text, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)
            END AS datetime_iso8601
        FROM (SELECT *, try_cast(raw_log AS JSON) AS record FROM {raw})
    )"""


ENRICHED_RAW_SQL = enriched_sql(typed_sql())

IS_ARRAY_SQL = "coalesce(json_type(try_cast(file_text AS JSON)) = 'ARRAY', false)"

FILE_RECORDS_SQL = f"""(
    SELECT file_name AS log_file_name, last_modified,
        generate_subscripts(elements, 1) AS log_file_row_id,
        coalesce(unnest(elements)::VARCHAR, 'null') AS raw_log
    FROM (SELECT *, json_extract(try_cast(file_text AS JSON), '$[*]') AS elements FROM log_files)
)"""

LINKED_EVENTS_SQL = """(
    SELECT *, lag(name) OVER gamer AS previous_name, lead(name) OVER gamer AS next_name,
        lead(utc) OVER gamer AS next_utc
    FROM (
        SELECT DISTINCT user_login AS gamer_name, user_event AS name, datetime_iso8601 AS utc
        FROM landed_logs
        WHERE name IN ('login', 'logoff') AND gamer_name IS NOT NULL AND utc IS NOT NULL
    )
    WINDOW gamer AS (PARTITION BY gamer_name ORDER BY utc, name = 'login')
)"""

SESSIONS_SQL = f"""(
    SELECT gamer_name, utc AS login_utc, next_utc AS logoff_utc,
        (epoch_us(next_utc) - epoch_us(utc)) // 60000000 AS game_session_length
    FROM {LINKED_EVENTS_SQL}
    WHERE name = 'login' AND next_name = 'logoff'
)"""

UPDATED_RANGES_SQL = """(
    FROM ip_locations ANTI JOIN ip_location_updates USING (start_ip_int, end_ip_int)
    UNION ALL
    SELECT DISTINCT * FROM ip_location_updates
)"""
