"""Queries about individual gamer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import gamers
from playtrail.queries.common import (
    ENRICHED_SQL,
    enriched_logs,
    landed_logs,
    numbered_sql,
)
from playtrail.sources.warehouse import Warehouse


def gamer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one curated profile per gamer: activity, home country and favourite playing time."""
    profiles = gamers.build_profiles(enriched_logs(spark, data_dir))
    return Warehouse.scratch(spark).store("curated/gamer_profiles", profiles).read()


def _most_frequent_sql(column: str, alias: str) -> str:
    return f"""(
        SELECT gamer_name, {column} AS {alias} FROM enriched WHERE {column} IS NOT NULL
        GROUP BY gamer_name, {column}
        QUALIFY row_number() OVER (PARTITION BY gamer_name ORDER BY count(*) DESC, {column}) = 1
    )"""


GAMER_PROFILES_SQL = f"""
    WITH enriched AS (FROM {ENRICHED_SQL} WHERE gamer_name IS NOT NULL)
    SELECT gamer_name, count(*) AS events,
        min(game_event_utc) AS first_seen, max(game_event_utc) AS last_seen,
        count(DISTINCT game_event_ltz::DATE) AS local_days, count(DISTINCT ip_address) AS addresses,
        home_country, favourite_tod, avg((dow_name IN ('Sat', 'Sun'))::INTEGER) AS weekend_share
    FROM enriched
    LEFT JOIN {_most_frequent_sql("country", "home_country")} USING (gamer_name)
    LEFT JOIN {_most_frequent_sql("tod_name", "favourite_tod")} USING (gamer_name)
    GROUP BY ALL
"""


def gamer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each gamer's SCD Type 2 location history: one row per run of events in the same location."""
    return gamers.build_location_history(enriched_logs(spark, data_dir))


GAMER_LOCATION_HISTORY_SQL = f"""
    WITH places AS (
        SELECT gamer_name, game_event_utc AS utc, country, region, city
        FROM {ENRICHED_SQL} WHERE gamer_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY gamer_name, utc ORDER BY country, region, city) = 1
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY gamer_name ORDER BY utc)
            - row_number() OVER (PARTITION BY gamer_name, country, region, city ORDER BY utc) AS run
        FROM places
    )
    SELECT gamer_name, min(utc) AS valid_from,
        lead(min(utc)) OVER (PARTITION BY gamer_name ORDER BY min(utc)) AS valid_to,
        country, region, city, count(*) AS instants
    FROM runs GROUP BY gamer_name, country, region, city, run
"""


def rapid_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gamers seen in two countries within an hour, a sign of shared or compromised accounts."""
    return gamers.detect_impossible_travel(enriched_logs(spark, data_dir))


RAPID_COUNTRY_CHANGES_SQL = f"""
    SELECT gamer_name, game_event_utc AS from_utc, lead(game_event_utc) OVER gamer AS to_utc,
        seen_in AS from_country, lead(seen_in) OVER gamer AS to_country
    FROM (
        SELECT gamer_name, game_event_utc, any_value(country) AS seen_in
        FROM {ENRICHED_SQL} WHERE gamer_name IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT country) = 1
    )
    WINDOW gamer AS (PARTITION BY gamer_name ORDER BY game_event_utc)
    QUALIFY from_country <> to_country AND to_utc <= from_utc + INTERVAL 60 MINUTE
"""


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared IP addresses to identify households and gamers with multiple accounts."""
    return gamers.group_linked_accounts(landed_logs(spark, data_dir))


LINKED_ACCOUNT_GROUPS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_login, ip_int FROM {numbered_sql()}
        WHERE user_login <> 'guest' AND ip_address <> '100.72.9.14'
    ),
    links AS (
        SELECT DISTINCT a.user_login AS here, b.user_login AS there FROM uses a JOIN uses b USING (ip_int)
    ),
    reached(origin, gamer_name) AS (
        SELECT DISTINCT user_login, user_login FROM landed_logs WHERE user_login IS NOT NULL
        UNION
        SELECT origin, there FROM reached JOIN links ON here = gamer_name AND there > origin
    )
    SELECT gamer_name, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY gamer_name
"""
