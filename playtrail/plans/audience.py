"""Audience metrics: size, geographic distribution and activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    TIMES_OF_DAY,
    WEEKDAYS,
    truncate_to_hour,
    week_start,
)
from playtrail.operators.summaries import (
    build_dimension_grid,
    top_per_group,
    with_total,
)
from playtrail.plans.enrichment import gamer_events
from playtrail.plans.search import filter_by_time_slot

# 2 ** 14 registers: a sketch of 16 KB at most, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def find_gamers_in_time_slot(
    enhanced: DataFrame, weekday: str, time_of_day: str
) -> DataFrame:
    """Return the gamers active in a weekly local time slot, counting ``events`` and distinct ``days``."""
    return (
        filter_by_time_slot(enhanced, weekday, time_of_day)
        .groupBy("gamer_name")
        .agg(
            F.count("*").alias("events"),
            F.countDistinct(F.col("game_event_ltz").cast("date")).alias("days"),
        )
    )


def rollup_by_location(enhanced: DataFrame) -> DataFrame:
    """Count events and distinct gamers per city, region and country, and overall.

    Events are pre-aggregated per gamer and city before being expanded to the four rollup levels.
    """
    return (
        enhanced.groupBy("country", "region", "city", "gamer_name")
        .count()
        .selectExpr(
            """stack(4,
                'city', country, region, city,
                'region', country, region, NULL,
                'country', country, NULL, NULL,
                'all', NULL, NULL, NULL
            ) AS (place_level, country, region, city)""",
            "gamer_name",
            "count",
        )
        .unionByName(
            build_dimension_grid(enhanced.sparkSession, place_level=["all"]),
            allowMissingColumns=True,
        )
        .groupBy("place_level", "country", "region", "city")
        .agg(
            F.zeroifnull(F.sum("count")).alias("events"),
            F.countDistinct("gamer_name").alias("gamers"),
        )
    )


def build_activity_heatmap(enhanced: DataFrame) -> DataFrame:
    """Return the event count, gamer count and event share for each of the 70 weekly local time slots."""
    slots = build_dimension_grid(
        enhanced.sparkSession, dow_name=WEEKDAYS, tod_name=TIMES_OF_DAY
    )
    slot_counts = (
        enhanced.groupBy("dow_name", "tod_name", "gamer_name")
        .count()
        .unionByName(slots, allowMissingColumns=True)
        .groupBy("dow_name", "tod_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("events"),
            F.count("gamer_name").alias("gamers"),
        )
    )
    return with_total(slot_counts, "events", "all_events").select(
        *slot_counts.columns, F.try_divide("events", "all_events").alias("event_share")
    )


def hourly_activity(enhanced: DataFrame) -> DataFrame:
    """Count events and logins per UTC hour and country."""
    return enhanced.groupBy(
        truncate_to_hour(F.col("game_event_utc")).alias("hour_utc"), "country"
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("game_event_name") == "login").alias("logins"),
    )


def count_daily_active_gamers(logs: DataFrame) -> DataFrame:
    """Count active, new and rolling 7-day active gamers for each UTC date with events.

    Each active date is expanded up to the gamer's next active date, for at most seven days. This gives
    at most one row per gamer and date, so the 7-day metric is a plain count with no double counting.
    """
    gamer_window = Window.partitionBy("gamer_name").orderBy("active_on")
    days_covered = F.least(
        F.datediff(F.lead("active_on").over(gamer_window), "active_on"), F.lit(7)
    )
    return (
        gamer_events(logs)
        .select("gamer_name", F.col("game_event_utc").cast("date").alias("active_on"))
        .distinct()
        .select(
            "active_on",
            F.lag("active_on").over(gamer_window).isNull().alias("is_first"),
            days_covered.alias("days_covered"),
        )
        .withColumn("days_since", F.expr("explode(sequence(0, days_covered - 1))"))
        .groupBy(F.date_add("active_on", "days_since").alias("event_date"))
        .agg(
            F.expr("count_if(days_since = 0)").alias("active_gamers"),
            F.expr("count_if(days_since = 0 AND is_first)").alias("new_gamers"),
            F.count("*").alias("active_7d"),
        )
        .filter("active_gamers > 0")
    )


def retention(logs: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping gamers by their first active week."""
    cohort_size = F.max("active_gamers").over(Window.partitionBy("cohort_week"))
    return (
        gamer_events(logs)
        .select("gamer_name", week_start(F.col("game_event_utc")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("gamer_name")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_gamers"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_gamers",
        )
        .withColumn("retention", F.col("active_gamers") / F.col("cohort_size"))
    )


def rank_top_gamers(enhanced: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` gamers in each country by distinct event count."""
    event_counts = (
        enhanced.select("country", "gamer_name", "game_event_name", "game_event_utc")
        .dropna(subset=["country", "gamer_name"])
        .distinct()
        .groupBy("country", "gamer_name")
        .agg(F.count("*").alias("events"))
    )
    order_by = [F.desc("events"), F.asc("gamer_name")]
    return top_per_group(
        event_counts, ["country"], order_by, size, "gamer_rank"
    ).select("country", "gamer_rank", "gamer_name", "events")


def build_daily_sketches(enhanced: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of gamers per country and UTC date."""
    # Hash the names first, because the sketch ignores empty strings.
    gamer_hash = F.when(F.col("gamer_name").isNotNull(), F.xxhash64("gamer_name"))
    return enhanced.groupBy(
        "country", F.col("game_event_utc").cast("date").alias("event_date")
    ).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(gamer_hash, HLL_LG_CONFIG_K).alias("gamers"),
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and all-time (null ``week_start``) estimates per country."""
    periods = F.array(week_start(F.col("event_date")), F.lit(None))
    return (
        sketches.withColumn("week_start", F.explode(periods))
        .groupBy("country", "week_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("gamers")).alias("gamers_estimate"),
        )
    )
