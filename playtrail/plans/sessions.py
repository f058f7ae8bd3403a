"""Play sessions: a gamer's login directly followed by a logoff.

A shared account can heavily skew the log, so events are paired in hourly buckets; see
``playtrail.operators.sequences``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    HOUR,
    interval_literal,
    time_bucket,
    seconds_between,
)
from playtrail.operators.intervals import merge_intervals
from playtrail.operators.sequences import with_adjacent_rows, with_running_total
from playtrail.operators.summaries import build_dimension_grid
from playtrail.plans.enrichment import gamer_events
from playtrail.sources.scratch import spill

# Session length bucket boundaries in minutes. Each is an inclusive lower bound.
BUCKET_EDGES = (10, 30, 60, 240)

# Inactivity timeout: a longer gap ends an activity interval.
SPELL_GAP = timedelta(minutes=30)

# Target number of events per task. An account with more is treated as skewed and split across tasks.
EVENTS_PER_TASK = 500_000


def session_events(logs: DataFrame) -> DataFrame:
    """Return distinct logins and logoffs as ``gamer_name``, ``game_event_utc`` and ``is_login``."""
    return logins_and_logoffs(logs).distinct()


def logins_and_logoffs(logs: DataFrame) -> DataFrame:
    """Return login and logoff events without deduplicating them, which avoids a shuffle."""
    return (
        gamer_events(logs)
        .filter("game_event_name IN ('login', 'logoff')")
        .selectExpr(
            "gamer_name", "game_event_utc", "game_event_name = 'login' AS is_login"
        )
    )


def link_events(events: DataFrame) -> DataFrame:
    """Add the gamer's ``previous`` and ``following`` event to each row; logoffs sort first on ties."""
    hour = time_bucket(F.col("game_event_utc"), HOUR)
    return with_adjacent_rows(
        events, ["gamer_name"], ["game_event_utc", "is_login"], hour
    )


def deduplicate_and_link_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and link them as in ``link_events``. An event ``is_new`` if any duplicate is.

    Only the few skewed accounts are bucketed by hour. For all others, a single shuffle by gamer serves
    both the deduplication and the lag/lead window.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("gamer_name", "game_event_utc", "is_login")
        return grouped.agg(F.bool_or("is_new").alias("is_new"))

    counts = events.groupBy("gamer_name").count()
    skewed_gamers_agg = F.collect_list(
        F.when(F.col("count") > EVENTS_PER_TASK, F.col("gamer_name"))
    )
    total_events, skewed_gamers = counts.agg(
        F.zeroifnull(F.sum("count")), skewed_gamers_agg
    ).first()
    is_skewed = F.col("gamer_name").isin(skewed_gamers)
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        total_events // EVENTS_PER_TASK,
    )
    event = F.struct("game_event_utc", "is_login", "is_new")
    gamer_window = Window.partitionBy("gamer_name").orderBy(
        "game_event_utc", "is_login"
    )
    linked = deduplicate(
        events.filter(~is_skewed).repartition(num_partitions, "gamer_name")
    ).withColumns(
        {
            "previous": F.lag(event).over(gamer_window),
            "following": F.lead(event).over(gamer_window),
        }
    )
    return (
        linked.unionByName(link_events(deduplicate(events.filter(is_skewed))))
        if skewed_gamers
        else linked
    )


def build_sessions(linked_events: DataFrame) -> DataFrame:
    """Build the sessions that start at the given linked events, with their length in whole minutes."""
    login = F.col("game_event_utc")
    logoff = F.col("following.game_event_utc")
    return linked_events.filter("is_login AND NOT following.is_login").select(
        "gamer_name",
        login.alias("login_utc"),
        logoff.alias("logoff_utc"),
        F.floor(seconds_between(login, logoff) / 60).alias("game_session_length"),
    )


def pair_sessions(logs: DataFrame) -> DataFrame:
    """Return all sessions in a log. Duplicate events and load order do not affect the result."""
    return build_sessions(link_events(session_events(logs)))


def find_unpaired_events(logs: DataFrame) -> DataFrame:
    """Return the logins and logoffs that belong to no session, with the reason in ``problem``."""
    problem = F.expr("""
        CASE
            WHEN is_login AND following IS NULL THEN 'still_open'
            WHEN is_login AND following.is_login THEN 'missing_logoff'
            WHEN NOT is_login AND previous.is_login IS NOT TRUE THEN 'missing_login'
        END
    """)
    return (
        link_events(session_events(logs))
        .select(
            "gamer_name",
            F.expr("if(is_login, 'login', 'logoff')").alias("game_event_name"),
            "game_event_utc",
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def bucket_names(edges: Sequence[int] = BUCKET_EDGES) -> list[str]:
    """Return bucket labels such as '<10', '10-29' and '240+' for ascending edges."""
    inner_labels = (f"{low}-{high - 1}" for low, high in pairwise(edges))
    return [f"<{edges[0]}", *inner_labels, f"{edges[-1]}+"]


def length_bucket(edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Return a ``bucket`` column that maps a session's length to its bucket label."""
    bucket_index = sum(
        (F.col("game_session_length") >= edge).cast("int") for edge in edges
    )
    return F.get(F.lit(bucket_names(edges)), bucket_index).alias("bucket")


def count_by_length(
    sessions: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Count sessions and distinct gamers per length bucket, including empty buckets."""
    return (
        sessions.select(length_bucket(edges), "gamer_name")
        .unionByName(
            build_dimension_grid(sessions.sparkSession, bucket=bucket_names(edges)),
            allowMissingColumns=True,
        )
        .groupBy("bucket")
        .agg(
            F.count("gamer_name").alias("sessions"),
            F.countDistinct("gamer_name").alias("gamers"),
        )
    )


def lengths_by_time_of_day(sessions: DataFrame, enhanced: DataFrame) -> DataFrame:
    """Compute the session count and mean length per bucket and local time of day of the login.

    A login that was not geolocated counts as 'Unknown'; one with several labels counts under each.
    """
    labels = (
        enhanced.filter(F.col("game_event_name") == "login")
        .groupBy("gamer_name", F.col("game_event_utc").alias("login_utc"))
        .agg(F.collect_set("tod_name").alias("labels"))
    )
    label = F.explode(F.coalesce("labels", F.array(F.lit("Unknown"))))
    return (
        sessions.join(labels, ["gamer_name", "login_utc"], "left")
        .withColumn("tod_name", label)
        .groupBy("tod_name", length_bucket())
        .agg(
            F.count("*").alias("sessions"),
            F.avg("game_session_length").alias("mean_minutes"),
        )
    )


def length_quantiles(sessions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the daily p50, p90 and p99 session length, with a relative rank error of 1 / accuracy."""
    quantiles = F.percentile_approx("game_session_length", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy(F.col("login_utc").cast("date").alias("login_date")).agg(
        F.count("*").alias("sessions"),
        quantiles[0].alias("p50_minutes"),
        quantiles[1].alias("p90_minutes"),
        quantiles[2].alias("p99_minutes"),
    )


def daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC date and when it was first reached.

    Sessions that span midnight are split by date, so the sweep line runs on each date independently.
    """
    deltas = spill(
        sessions.selectExpr(
            "login_utc",
            "logoff_utc",
            "explode(sequence(unix_date(date(login_utc)),"
            " unix_date(date(logoff_utc - INTERVAL 1 MICROSECOND)))) AS day",
        )
        .withColumn("play_date", F.date_from_unix_date("day"))
        .selectExpr(
            "play_date",
            "stack(2, greatest(login_utc, CAST(play_date AS timestamp_ntz)), 1, logoff_utc, -1)"
            " AS (moment, change)",
        )
        .filter("date(moment) = play_date")
        .groupBy("play_date", "moment")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_total(
        deltas, ["play_date"], ["moment"], F.hour("moment"), "change", "open"
    )
    return concurrency.groupBy("play_date").agg(
        F.max("open").alias("peak_sessions"),
        F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("peak_at"),
    )


def to_activity_intervals(logs: DataFrame) -> DataFrame:
    """Convert each event to a zero-length interval, as input for ``merge_activity_intervals``."""
    return gamer_events(logs).selectExpr(
        "gamer_name",
        "game_event_utc AS first_utc",
        "game_event_utc AS last_utc",
        "1L AS events",
    )


def merge_activity_intervals(
    spells: DataFrame, gap: timedelta = SPELL_GAP
) -> DataFrame:
    """Merge each gamer's activity intervals that are at most ``gap`` (whole seconds) apart.

    Intervals that start in the same ``gap``-sized time bucket always merge. Pre-aggregating them
    reduces the shuffle size and leaves at most one row per gamer and bucket.
    """
    pre_aggregated = spells.groupBy(
        "gamer_name", time_bucket(F.col("first_utc"), gap)
    ).agg(
        F.min("first_utc").alias("first_utc"),
        F.max("last_utc").alias("last_utc"),
        F.sum("events").alias("events"),
    )
    return merge_intervals(
        pre_aggregated,
        ["gamer_name"],
        "first_utc",
        "last_utc",
        interval_literal(gap),
        "events",
    )
