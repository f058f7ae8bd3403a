"""Queries for aggregate audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.plans import audience
from playtrail.plans.search import may_match_time_slot
from playtrail.queries.common import ENRICHED_SQL, HOURS_SQL, enriched_logs, landed_logs
from playtrail.sources.warehouse import Warehouse

_ACTIVE_DAYS_SQL = """(
    SELECT *, min(day) OVER (PARTITION BY user_login) AS first_day
    FROM (SELECT DISTINCT user_login, datetime_iso8601::DATE AS day FROM landed_logs)
    WHERE user_login IS NOT NULL AND day IS NOT NULL
)"""


def saturday_evening_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gamers who play early on Saturday evenings in local time, and on how many Saturdays."""
    slot = ("Sat", "Early evening")
    events = enriched_logs(
        spark, data_dir, may_match_time_slot(F.col("datetime_iso8601"), *slot)
    )
    return audience.find_gamers_in_time_slot(events, *slot).withColumnRenamed(
        "days", "saturdays"
    )


SATURDAY_EVENING_GAMERS_SQL = f"""
    SELECT gamer_name, count(*) AS events, count(DISTINCT game_event_ltz::DATE) AS saturdays
    FROM {ENRICHED_SQL}
    WHERE isodow(game_event_ltz) = 6 AND hour(game_event_ltz) IN (19, 20)
    GROUP BY gamer_name
"""


def audience_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct gamers by city, region and country, with subtotals and a grand total."""
    return audience.rollup_by_location(enriched_logs(spark, data_dir))


AUDIENCE_BY_PLACE_SQL = f"""
    SELECT CASE grouping(country, region, city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS place_level,
        country, region, city, count(*) AS events, count(DISTINCT gamer_name) AS gamers
    FROM {ENRICHED_SQL}
    GROUP BY ROLLUP (country, region, city)
"""


def weekday_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct gamers per local weekday and time of day."""
    return audience.build_activity_heatmap(enriched_logs(spark, data_dir))


WEEKDAY_TIME_HEATMAP_SQL = f"""
    SELECT dow_name, tod_name, count(ip_address) AS events, count(DISTINCT gamer_name) AS gamers,
        count(ip_address) / nullif(sum(count(ip_address)) OVER (), 0) AS event_share
    FROM (
        SELECT DISTINCT unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS dow_name, tod_name
        FROM {HOURS_SQL}
    )
    LEFT JOIN {ENRICHED_SQL} USING (dow_name, tod_name)
    GROUP BY dow_name, tod_name
"""


def daily_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and rolling seven-day active gamers per day."""
    return audience.count_daily_active_gamers(landed_logs(spark, data_dir))


DAILY_ACTIVE_GAMERS_SQL = f"""
    SELECT event_date, count(*) FILTER (day = event_date) AS active_gamers,
        count(*) FILTER (first_day = event_date) AS new_gamers, count(DISTINCT user_login) AS active_7d
    FROM (SELECT DISTINCT day AS event_date FROM {_ACTIVE_DAYS_SQL})
    JOIN {_ACTIVE_DAYS_SQL} ON day BETWEEN event_date - 6 AND event_date
    GROUP BY event_date
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new gamers."""
    return audience.retention(landed_logs(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT user_login, date_trunc('week', first_day)::DATE AS cohort_week,
            ((day - cohort_week) // 7)::INTEGER AS week_offset
        FROM {_ACTIVE_DAYS_SQL}
    )
    SELECT cohort_week, week_offset, cohort_size, count(DISTINCT user_login) AS active_gamers,
        active_gamers / cohort_size AS retention
    FROM weeks
    JOIN (SELECT cohort_week, count(DISTINCT user_login) AS cohort_size FROM weeks GROUP BY 1)
        USING (cohort_week)
    GROUP BY 1, 2, 3
"""


def top_gamers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active gamers in each country."""
    return audience.rank_top_gamers(enriched_logs(spark, data_dir))


TOP_GAMERS_PER_COUNTRY_SQL = f"""
    SELECT country,
        (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, gamer_name))::INTEGER
            AS gamer_rank,
        gamer_name, count(*) AS events
    FROM (SELECT DISTINCT country, gamer_name, game_event_name, game_event_utc FROM {ENRICHED_SQL})
    WHERE country IS NOT NULL AND gamer_name IS NOT NULL
    GROUP BY country, gamer_name
    QUALIFY gamer_rank <= 10
"""


def approx_distinct_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct gamers per week and overall from stored daily sketches."""
    sketches = audience.build_daily_sketches(enriched_logs(spark, data_dir))
    sketch_table = Warehouse.scratch(spark).store("curated/audience_sketches", sketches)
    return audience.estimate_audience(sketch_table.read())
