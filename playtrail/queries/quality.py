"""Data quality and freshness queries for the landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import local_time, quality
from playtrail.queries.common import landed_logs

# Default time zones for displaying timestamps.
OFFICE_ZONES = ("UTC", "Africa/Nairobi", "Pacific/Funafuti", "Asia/Ho_Chi_Minh")


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that landed more than once and report whether the duplicates conflict."""
    return quality.find_duplicate_events(landed_logs(spark, data_dir))


DUPLICATE_EVENT_KEYS_SQL = """
    SELECT user_login, user_event, datetime_iso8601, count(*) AS copies,
        count(DISTINCT log_file_name) AS files, count(DISTINCT ip_address) AS addresses,
        min(load_ltz) AS first_loaded, max(load_ltz) AS last_loaded
    FROM landed_logs GROUP BY ALL HAVING copies > 1
"""


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded more than once or do not have the expected ten records."""
    return quality.audit_landed_files(landed_logs(spark, data_dir))


LANDED_FILE_AUDIT_SQL = """
    SELECT log_file_name, count(*) AS landed_rows, count(DISTINCT log_file_row_id) AS records,
        count(DISTINCT load_ltz) AS loads, min(load_ltz) AS first_loaded, max(load_ltz) AS last_loaded,
        landed_rows > records AS repeated, records <> 10 AS wrong_size
    FROM landed_logs GROUP BY log_file_name HAVING repeated OR wrong_size
"""


def load_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and load time per load date."""
    return quality.load_lag_percentiles(landed_logs(spark, data_dir))


LOAD_LAG_BY_DAY_SQL = """
    SELECT timezone('UTC', load_ltz)::DATE AS load_date, count(*) AS timed_rows,
        list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
        list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag,
        max(lag) AS max_lag,
        count(*) FILTER (lag > 600) AS late_rows, count(*) FILTER (lag < 0) AS future_rows
    FROM (
        SELECT load_ltz, floor((epoch_us(load_ltz) - epoch_us(datetime_iso8601)) / 1e6)::BIGINT AS lag
        FROM landed_logs WHERE datetime_iso8601 IS NOT NULL
    )
    GROUP BY 1
"""


def load_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes between loads, which may indicate a loader outage."""
    return quality.find_load_gaps(landed_logs(spark, data_dir))


LOAD_SILENCES_SQL = """
    SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM (
        SELECT load_ltz AS silent_from, lead(load_ltz) OVER (ORDER BY load_ltz) AS silent_until
        FROM landed_logs
    )
    WHERE epoch_us(silent_until) - epoch_us(silent_from) > 600000000
"""


def render_in_zones(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = OFFICE_ZONES
) -> DataFrame:
    """Convert each load timestamp to local time in the given time zones."""
    return local_time.localize_load_times(landed_logs(spark, data_dir), zones)


RENDER_IN_ZONES_SQL = f"""
    SELECT load_ltz, zone_name, timezone(zone_name, load_ltz) AS wall_time, count(*) AS landed_rows
    FROM (SELECT load_ltz, unnest({list(OFFICE_ZONES)}) AS zone_name FROM landed_logs)
    GROUP BY load_ltz, zone_name
"""
