"""Geolocate IP addresses with the vendor's range table, and audit and clean that table."""

from __future__ import annotations

import ipaddress
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.addresses import (
    BLOCK_BITS,
    MAX_IPV4_ADDRESS,
    ip_block_key,
    ipv4_to_long,
    register_sql_functions,
)
from playtrail.functions.ordering import nulls_last
from playtrail.operators.intervals import (
    merge_adjacent_ranges,
    find_overlapping_ranges,
    resolve_overlaps_by_rank,
)
from playtrail.operators.range_join import RangeIndex
from playtrail.operators.reuse import with_columns_once
from playtrail.schemas import RANGE_BOUNDS, LOCATION_FIELDS
from playtrail.sources.scratch import spill

# The single-element explode stops the join's null checks from being pushed below the aggregation,
# where they would call the address functions once per event instead of once per address.
_RANGE_TRAFFIC_SQL = f"""
    WITH senders AS (
        SELECT explode(array(ip_address)) AS address, events
        FROM (SELECT ip_address, count(*) AS events FROM {{logs}} GROUP BY ip_address)
    ),
    numbered AS (
        SELECT address, ip_to_int(address) AS ip_int, events FROM senders
    ),
    spans AS (
        SELECT DISTINCT start_ip_int, end_ip_int FROM {{ranges}}
        WHERE greatest(start_ip_int, 0) <= least(end_ip_int, {MAX_IPV4_ADDRESS})
    ),
    blocks AS (
        SELECT start_ip_int, end_ip_int, explode(sequence(
            shiftright(greatest(start_ip_int, 0), {BLOCK_BITS}),
            shiftright(least(end_ip_int, {MAX_IPV4_ADDRESS}), {BLOCK_BITS}))) AS block
        FROM spans
    )
    SELECT start_ip_int, end_ip_int, sum(events) AS events, count(*) AS addresses
    FROM numbered
    JOIN blocks ON ip_join_key(address) = block AND ip_int BETWEEN start_ip_int AND end_ip_int
    GROUP BY start_ip_int, end_ip_int
"""


class AddressIndex:
    """A reusable index over a location table for range joins on ``ip_address``.

    Matching uses only the range bounds, since a range may extend beyond the block in its ``join_key``.
    """

    def __init__(self, ranges: DataFrame, *columns: Column | str) -> None:
        """Build the index. Matched rows receive the range bounds and the given ``columns``."""
        self._ranges = RangeIndex(
            ranges.select(*RANGE_BOUNDS, *columns),
            *RANGE_BOUNDS,
            domain=(0, MAX_IPV4_ADDRESS),
        )
        # Whether the ranges are small enough to broadcast.
        self.small = self._ranges.small

    def join(
        self, df: DataFrame, how: str = "inner", *, costly: bool = False
    ) -> DataFrame:
        """Join rows to the ranges containing their IP address, adding its integer value as ``ip_int``.

        Set ``costly`` to materialize an expensive input first if the join would read it twice.
        """
        with_ip_int = with_columns_once(
            df.drop("ip_int"), ip_int=ipv4_to_long(F.col("ip_address"))
        )
        return self.join_numbered(with_ip_int, how, costly=costly)

    def join_numbered(
        self, df: DataFrame, how: str = "inner", *, costly: bool = False
    ) -> DataFrame:
        """Join rows that already have an ``ip_int`` column to their ranges; see ``join``."""
        if costly and not self.small:
            df = spill(df)
        return self._ranges.join(df, "ip_int", how)


def geolocate(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add location and time zone columns, returning each row once per range containing its address."""
    return (
        AddressIndex(ranges, *LOCATION_FIELDS)
        .join(logs)
        .select(*logs.columns, *LOCATION_FIELDS)
    )


def specificity_order() -> list[Column | str]:
    """Return the ascending sort keys that rank overlapping ranges: width, start address, then location."""
    width = (F.col("end_ip_int") - F.col("start_ip_int")).alias("width")
    return [width, "start_ip_int", *nulls_last(*LOCATION_FIELDS)]


def find_containing_ranges(ranges: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """Find the ranges containing each address in a short list. Predicates are pushed down to the scan."""
    ip_ints = {address: int(ipaddress.IPv4Address(address)) for address in addresses}
    start, end = map(F.col, RANGE_BOUNDS)
    predicates = {
        address: (start <= ip_int) & (end >= ip_int)
        for address, ip_int in ip_ints.items()
    }
    matches = F.array(
        *(F.when(predicate, address) for address, predicate in predicates.items())
    ).cast("array<string>")
    return ranges.filter(reduce(or_, predicates.values(), F.lit(False))).select(
        F.explode(F.array_compact(matches)).alias("ip_address"), *ranges.columns
    )


def summarize_addresses(logs: DataFrame) -> DataFrame:
    """Count events per IP address, adding the integer value and block key for valid addresses."""
    return (
        logs.groupBy("ip_address")
        .agg(F.count("*").alias("events"))
        .withColumn("ip_int", ipv4_to_long(F.col("ip_address")))
        .withColumn("join_key", ip_block_key(F.col("ip_int")))
    )


def range_traffic(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count events and addresses per distinct range in SQL, using ``ip_to_int`` and ``ip_join_key``.

    Events are pre-aggregated by address, so each block contributes at most 65,536 rows to the join.
    """
    register_sql_functions(logs.sparkSession)
    return logs.sparkSession.sql(_RANGE_TRAFFIC_SQL, logs=logs, ranges=ranges)


def uncovered_blocks(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Summarize traffic per address block for valid addresses that match no range."""
    return (
        AddressIndex(ranges)
        .join(logs.select("ip_address", "user_login"), "anti")
        .filter(F.col("ip_int").isNotNull())
        .groupBy(ip_block_key(F.col("ip_int")).alias("join_key"))
        .agg(
            F.count("*").alias("events"),
            F.countDistinct("ip_int").alias("addresses"),
            F.countDistinct("user_login").alias("gamers"),
            F.min("ip_int").alias("first_ip_int"),
            F.max("ip_int").alias("last_ip_int"),
        )
    )


def find_overlaps(ranges: DataFrame) -> DataFrame:
    """Find overlapping or duplicate ranges, which cause fan-out in the enrichment join."""
    return find_overlapping_ranges(ranges, *RANGE_BOUNDS).withColumnRenamed(
        "shared", "shared_addresses"
    )


def merge_location_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges into the minimal set that maps every address to the same locations."""
    return merge_adjacent_ranges(ranges, LOCATION_FIELDS, *RANGE_BOUNDS).select(
        *RANGE_BOUNDS, *LOCATION_FIELDS, "source_rows"
    )


def resolve_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Return non-overlapping ranges that map each address to the location of its most specific range."""
    return resolve_overlaps_by_rank(
        ranges, *RANGE_BOUNDS, F.struct(*specificity_order())
    ).select(*RANGE_BOUNDS, *(f"winner.{name}" for name in LOCATION_FIELDS))
