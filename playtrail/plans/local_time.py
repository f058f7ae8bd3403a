"""Local time analysis: time-of-day labels, ambiguous times and time zone conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    DAY,
    HOUR_LABELS,
    interval_literal,
    to_local_time,
    to_utc_wall_time,
)
from playtrail.functions.literals import sql_list
from playtrail.operators.joins import lookup_join
from playtrail.operators.reuse import with_columns_once
from playtrail.sources.scratch import spill


def time_of_day_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table from ``hour`` to ``tod_name`` for use in SQL joins."""
    return spark.sql("SELECT 1").select(
        F.posexplode(F.lit(HOUR_LABELS)).alias("hour", "tod_name")
    )


def count_events_by_label(enhanced: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the comma-separated hours and the event count for each label in an hour lookup."""
    # A nullable join key would make Spark compute every local time twice.
    hour = F.coalesce(F.hour("game_event_ltz"), F.lit(-1))
    hourly_counts = enhanced.groupBy(hour.alias("hour")).count()
    return (
        lookup.join(hourly_counts, "hour", "left")
        .groupBy("tod_name")
        .agg(
            F.expr("listagg(string(hour), ',') WITHIN GROUP (ORDER BY hour)").alias(
                "hour_list"
            ),
            F.zeroifnull(F.sum("count")).alias("events"),
        )
    )


def ambiguous_local_times(enhanced: DataFrame) -> DataFrame:
    """Find events whose local time occurred twice because of a backward clock shift of any size.

    A first pass finds the few dates near a backward UTC offset transition, and only events on those
    dates are checked. ``occurrence`` is 1 for the earlier of the two instants.
    """
    utc = F.col("game_event_utc")
    local_time = F.col("game_event_ltz")
    zone = F.col("gamer_ltz_name")
    midnight = F.col("day").cast("timestamp_ntz")
    other_utc = F.col("other_utc")
    before = midnight - interval_literal(DAY)
    after = midnight + interval_literal(2 * DAY)
    backward_shift = (to_local_time(before, zone) - before) - (
        to_local_time(after, zone) - after
    )

    events = enhanced.withColumn("day", utc.cast("date"))
    transitions = with_columns_once(
        events.select(zone, "day").distinct(), went_back=backward_shift
    )
    transitions = spill(transitions.filter("went_back > INTERVAL 0 SECONDS"))
    transition_days = transitions.agg(F.collect_set(F.unix_date("day"))).first()[0]
    # Unlike the join, this filter is pushed down to the scan.
    candidates = events.filter(f"unix_date(day) IN ({sql_list(transition_days)})")
    return (
        lookup_join(candidates, transitions, ["gamer_ltz_name", "day"])
        .withColumn(
            "other_utc",
            F.explode(F.array(utc - F.col("went_back"), utc + F.col("went_back"))),
        )
        .filter(to_local_time(other_utc, zone) == local_time)
        .select("gamer_name", "game_event_name", utc, zone, local_time, other_utc)
        .withColumn("occurrence", F.when(utc < other_utc, 1).otherwise(2))
    )


def localize_load_times(landed: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count rows per load timestamp and convert each timestamp to every given time zone."""
    return (
        landed.groupBy("load_ltz")
        .agg(F.count("*").alias("landed_rows"))
        .withColumn("zone_name", F.explode(F.lit(list(zones))))
        .select(
            "load_ltz",
            "zone_name",
            to_local_time(
                to_utc_wall_time(F.col("load_ltz")), F.col("zone_name")
            ).alias("wall_time"),
            "landed_rows",
        )
    )
