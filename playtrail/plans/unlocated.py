"""Diagnostics for events dropped during enrichment: counts, causes and inferred locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import HOUR, is_known_zone, time_bucket, utc_date
from playtrail.functions.ordering import nulls_last
from playtrail.operators.joins import lookup_join, salted_join
from playtrail.operators.keys import min_row_per_key
from playtrail.operators.sequences import with_running_max
from playtrail.plans.locations import AddressIndex
from playtrail.schemas import RANGE_BOUNDS, LOCATION_FIELDS
from playtrail.sources.scratch import spill


def enrichment_loss(landed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count landed and enhanced rows per load date and outcome, showing dropped rows and join fan-out.

    Rows are pre-aggregated by IP address, so a high-traffic address is looked up once per day.
    """
    address_counts = landed.groupBy(
        utc_date(F.col("load_ltz")).alias("load_date"),
        "ip_address",
        F.col("datetime_iso8601").isNotNull().alias("timed"),
    ).agg(F.count("*").alias("landed_rows"))
    address_index = AddressIndex(
        ranges, is_known_zone(ranges.sparkSession, "timezone").alias("zoned")
    )
    outcome = (
        F.when(F.col("ip_address").isNull(), "no_address")
        .when(F.col("ip_int").isNull(), "invalid_address")
        .when(F.col("ranges") == 0, "no_range")
        .when(~F.col("timed"), "no_time")
        .when(F.col("zoned_ranges") == 0, "no_zone")
        .otherwise("enriched")
    )
    return (
        address_index.join(address_counts, "left", costly=True)
        .groupBy(*address_counts.columns, "ip_int")
        .agg(
            F.count("zoned").alias("ranges"), F.count_if("zoned").alias("zoned_ranges")
        )
        .groupBy("load_date", outcome.alias("outcome"))
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.expr("sum(if(timed, landed_rows * zoned_ranges, 0))").alias(
                "enhanced_rows"
            ),
        )
    )


def unknown_zone_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that enrichment cannot use because their time zone is null or not an IANA name."""
    return ranges.filter(~is_known_zone(ranges.sparkSession, "timezone"))


def unknown_zone_losses(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the distinct ranges of each unknown time zone, and the events and addresses they match."""
    invalid_ranges = (
        unknown_zone_ranges(ranges).select("timezone", *RANGE_BOUNDS).distinct()
    )
    address_counts = logs.groupBy("ip_address").agg(F.count("*").alias("events"))
    matched = AddressIndex(invalid_ranges, "timezone").join(address_counts, costly=True)
    affected_addresses = matched.select("timezone", "ip_address", "events").distinct()
    return (
        invalid_ranges.unionByName(affected_addresses, allowMissingColumns=True)
        .groupBy("timezone")
        .agg(
            F.count("start_ip_int").alias("ranges"),
            F.count("ip_address").alias("addresses"),
            F.zeroifnull(F.sum("events")).alias("events"),
        )
    )


def fill_last_known_location(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the events that match no IP range, each with its gamer's last known location.

    This is an as-of join that avoids generating candidate pairs: each gamer's distinct timestamps,
    located or not, form one timeline along which the bounds of the latest range are forward-filled.
    """
    join_keys = ["datetime_iso8601", "user_login"]
    columns = ["user_login", "user_event", "datetime_iso8601", "ip_address"]
    start, end = map(F.col, RANGE_BOUNDS)
    joined = AddressIndex(ranges).join(
        logs.select(*columns).dropna(subset=join_keys), "left"
    )
    unlocated = spill(joined.filter(start.isNull()).select(*columns))

    # The max of this struct is the latest match, with ties broken by narrowest range, then lowest start.
    range_match = F.struct(
        F.col("datetime_iso8601").alias("known_at"), start - end, -start, start, end
    )
    timeline = (
        joined.select(*join_keys, *RANGE_BOUNDS)
        .distinct()
        .select(*join_keys, F.when(start.isNotNull(), range_match).alias("sighting"))
    )
    hour = time_bucket(F.col("datetime_iso8601"), HOUR)
    last_known_ranges = (
        with_running_max(
            timeline, ["user_login"], ["datetime_iso8601"], hour, "sighting", "latest"
        )
        .filter(F.col("sighting").isNull())
        .select(
            *join_keys, "latest.known_at", "latest.start_ip_int", "latest.end_ip_int"
        )
    )
    filled = spill(salted_join(unlocated, last_known_ranges, join_keys))
    locations = min_row_per_key(
        ranges, RANGE_BOUNDS, *nulls_last(*LOCATION_FIELDS)
    ).select(*RANGE_BOUNDS, *LOCATION_FIELDS)
    return lookup_join(filled, locations, RANGE_BOUNDS, "left").drop(*RANGE_BOUNDS)
