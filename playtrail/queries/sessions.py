"""Queries about play sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import sessions
from playtrail.queries.common import (
    ENRICHED_SQL,
    LINKED_EVENTS_SQL,
    SESSIONS_SQL,
    enriched_logs,
    landed_logs,
)
from playtrail.sources.warehouse import Warehouse

_BUCKETS_SQL = """(
    VALUES ('<10', 0, 9), ('10-29', 10, 29), ('30-59', 30, 59), ('60-239', 60, 239), ('240+', 240, 1e18)
) AS buckets(bucket, shortest, longest)"""


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.pair_sessions(landed_logs(spark, data_dir))


def game_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated sessions table. A session is a login directly followed by a logoff."""
    sessions_table = Warehouse.scratch(spark).sessions
    sessions_table.create(_sessions(spark, data_dir))
    return sessions_table.read()


GAME_SESSIONS_SQL = f"FROM {SESSIONS_SQL}"


def unpaired_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login and logoff events that are not part of any session."""
    return sessions.find_unpaired_events(landed_logs(spark, data_dir))


UNPAIRED_SESSION_EVENTS_SQL = f"""
    SELECT gamer_name, name AS game_event_name, utc AS game_event_utc,
        CASE WHEN name = 'logoff' THEN 'missing_login'
            WHEN next_name IS NULL THEN 'still_open' ELSE 'missing_logoff' END AS problem
    FROM {LINKED_EVENTS_SQL}
    WHERE if(name = 'login', next_name IS DISTINCT FROM 'logoff', previous_name IS DISTINCT FROM 'login')
"""


def session_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and distinct gamers per session length bucket, for the dashboard."""
    return sessions.count_by_length(_sessions(spark, data_dir))


SESSION_LENGTH_BUCKETS_SQL = f"""
    SELECT bucket, count(gamer_name) AS sessions, count(DISTINCT gamer_name) AS gamers
    FROM {_BUCKETS_SQL} LEFT JOIN {SESSIONS_SQL} ON game_session_length BETWEEN shortest AND longest
    GROUP BY bucket
"""


def session_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session length by the local time of day at login."""
    logins_df = enriched_logs(spark, data_dir, "user_event = 'login'")
    return sessions.lengths_by_time_of_day(_sessions(spark, data_dir), logins_df)


SESSION_LENGTH_BY_TIME_OF_DAY_SQL = f"""
    SELECT coalesce(label, 'Unknown') AS tod_name, bucket,
        count(*) AS sessions, avg(game_session_length) AS mean_minutes
    FROM {SESSIONS_SQL}
    JOIN {_BUCKETS_SQL} ON game_session_length BETWEEN shortest AND longest
    LEFT JOIN (
        SELECT DISTINCT gamer_name, game_event_utc AS login_utc, tod_name AS label
        FROM {ENRICHED_SQL} WHERE game_event_name = 'login'
    ) USING (gamer_name, login_utc)
    GROUP BY 1, 2
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day, for capacity planning."""
    return sessions.daily_peak_concurrency(_sessions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
    WITH played AS {SESSIONS_SQL},
    moments AS (
        SELECT login_utc AS moment FROM played
        UNION
        SELECT unnest(generate_series(login_utc::DATE, logoff_utc::DATE, INTERVAL 1 DAY)) FROM played
    )
    SELECT moment::DATE AS play_date, count(*) AS peak_sessions, moment AS peak_at
    FROM moments JOIN played ON moment >= login_utc AND moment < logoff_utc
    GROUP BY moment
    QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1
"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate session length quantiles per day."""
    return sessions.length_quantiles(_sessions(spark, data_dir))
