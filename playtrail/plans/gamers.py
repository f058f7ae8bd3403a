"""Per-account analytics: activity profiles, location history and linked accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.addresses import is_ipv4
from playtrail.functions.clock import HOUR, WEEKEND, interval_literal, time_bucket
from playtrail.functions.ordering import nulls_last
from playtrail.operators.graphs import connected_components
from playtrail.operators.joins import salted_join
from playtrail.operators.sequences import collapse_runs, with_adjacent_rows
from playtrail.plans.enrichment import gamer_events
from playtrail.sources.scratch import spill

# Logins and gateway addresses known to be shared by many unrelated users.
SHARED_LOGINS = ("guest",)
SHARED_ADDRESSES = ("100.72.9.14",)


def build_profiles(enhanced: DataFrame) -> DataFrame:
    """Build one profile per gamer with activity metrics, home country and most frequent local time of day.

    Grouping sets count each gamer's events separately by date, address, country and time of day in one pass.
    Distinct counts and modes are then derived from those counts.
    """
    dimensions = ("local_date", "ip_address", "country", "tod_name")
    dimension_counts = (
        enhanced.filter(F.col("gamer_name").isNotNull())
        .withColumn("local_date", F.col("game_event_ltz").cast("date"))
        .groupingSets(
            [("gamer_name", dimension) for dimension in dimensions],
            "gamer_name",
            *dimensions,
        )
        .agg(
            F.count("*").alias("tally"),
            F.min("game_event_utc").alias("first_seen"),
            F.max("game_event_utc").alias("last_seen"),
        )
    )

    def most_frequent(dimension: str) -> Column:
        return F.min(
            F.when(F.col(dimension).isNotNull(), F.struct(-F.col("tally"), dimension))
        )[dimension]

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("tally")).otherwise(0))

    event_count = count_events_where(F.col("local_date").isNotNull())
    return dimension_counts.groupBy("gamer_name").agg(
        event_count.alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("local_date").alias("local_days"),
        F.count("ip_address").alias("addresses"),
        most_frequent("country").alias("home_country"),
        most_frequent("tod_name").alias("favourite_tod"),
        (
            count_events_where(F.dayname("local_date").isin(*WEEKEND)) / event_count
        ).alias("weekend_share"),
    )


def build_location_history(enhanced: DataFrame) -> DataFrame:
    """Build each gamer's location history, with one row per run of consecutive timestamps at one location."""
    location_columns = ("country", "region", "city")
    locations = (
        enhanced.filter(F.col("gamer_name").isNotNull())
        .groupBy("gamer_name", "game_event_utc")
        .agg(F.min(F.struct(*nulls_last(*location_columns))).alias("place"))
        .select("gamer_name", "game_event_utc", "place.*")
    )
    return collapse_runs(
        locations, ["gamer_name"], ["game_event_utc"], _event_hour(), location_columns
    ).select(
        "gamer_name",
        F.col("first.game_event_utc").alias("valid_from"),
        F.col("following.game_event_utc").alias("valid_to"),
        *location_columns,
        F.col("length").alias("instants"),
    )


def detect_impossible_travel(
    enhanced: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find a gamer's consecutive events that are in different countries and at most ``max_gap`` apart.

    Timestamps that map to multiple countries because of overlapping ranges are skipped.
    """
    event_countries = (
        enhanced.dropna(subset=["gamer_name", "country"])
        .groupBy("gamer_name", "game_event_utc")
        .agg(F.min("country").alias("country"), F.max("country").alias("last_country"))
        .filter("country = last_country")
        .drop("last_country")
    )
    return (
        with_adjacent_rows(
            event_countries, ["gamer_name"], ["game_event_utc"], _event_hour()
        )
        .selectExpr(
            "gamer_name",
            "game_event_utc AS from_utc",
            "following.game_event_utc AS to_utc",
            "country AS from_country",
            "following.country AS to_country",
        )
        .filter("from_country != to_country")
        .filter(F.col("to_utc") - F.col("from_utc") <= interval_literal(max_gap))
    )


def to_gamer_activity(landed: DataFrame) -> DataFrame:
    """Project landed events to the input schema of ``aggregate_latest_activity``."""
    return gamer_events(landed).selectExpr(
        "gamer_name",
        "1L AS events",
        "game_event_utc AS last_seen_utc",
        "load_ltz",
        "log_file_name",
        "log_file_row_id",
        "game_event_name AS last_event",
        "ip_address AS last_address",
    )


def aggregate_latest_activity(activity: DataFrame) -> DataFrame:
    """Return the total event count and latest event for each gamer.

    Ties go to the row loaded last. Lineage columns are kept so the result can be re-aggregated.
    """
    order_by = ("last_seen_utc", "load_ltz", "log_file_name", "log_file_row_id")
    latest = F.max(F.struct(*order_by, "last_event", "last_address"))
    return (
        activity.groupBy("gamer_name")
        .agg(F.sum("events").alias("events"), latest.alias("latest"))
        .select("gamer_name", "events", "latest.*")
    )


def group_linked_accounts(
    logs: DataFrame,
    shared_logins: Sequence[str] = SHARED_LOGINS,
    shared_addresses: Sequence[str] = SHARED_ADDRESSES,
) -> DataFrame:
    """Group accounts linked by a common IP address, directly or transitively.

    Each user of an address is linked to its lowest login rather than to every other user, so the
    edge count grows linearly with the number of users per address.
    """
    gamer = F.col("node")
    address = F.col("ip_address")
    gamer_ips = spill(
        logs.select(F.col("user_login").alias("node"), address)
        .filter(gamer.isNotNull())
        .distinct()
    )
    linkable = gamer_ips.filter(
        is_ipv4(address)
        & ~gamer.isin(*shared_logins)
        & ~address.isin(*shared_addresses)
    )
    min_login_per_ip = (
        linkable.groupBy(address)
        .agg(F.min(gamer).alias("other"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    components = connected_components(
        salted_join(linkable, min_login_per_ip, ["ip_address"])
    )

    group_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    linked = salted_join(components, group_sizes, ["root"]).unionByName(
        group_sizes.withColumn("node", F.col("root"))
    )
    return (
        gamer_ips.select(gamer)
        .distinct()
        .join(linked, "node", "left")
        .selectExpr(
            "node AS gamer_name",
            "coalesce(root, node) AS group_name",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _event_hour() -> Column:
    return time_bucket(F.col("game_event_utc"), HOUR)
