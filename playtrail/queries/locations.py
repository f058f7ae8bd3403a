"""Queries about IP addresses and the location table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtrail.jobs.enhancing import apply_location_updates
from playtrail.plans import locations
from playtrail.plans.quality import find_heavy_hitters
from playtrail.queries.common import (
    UPDATED_RANGES_SQL,
    ip_locations,
    ip_number_sql,
    landed_logs,
    numbered_sql,
)
from playtrail.sources.inputs import read_input
from playtrail.sources.warehouse import Warehouse

# Default IP addresses for ``lookup_ip``.
WATCHED_ADDRESSES = (
    "100.72.9.14",
    "10.0.0.0",
    "240.7.200.31",
    "240.35.0.1",
    "192.0.2.1",
)


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct IP address, with its integer value and /16 join key if it is valid."""
    return locations.summarize_addresses(landed_logs(spark, data_dir))


IP_TO_NUMBER_SQL = f"""
    SELECT ip_address, count(*) AS events, ip_int, ip_int // 65536 AS join_key
    FROM {numbered_sql()} GROUP BY ALL
"""


def lookup_ip(
    spark: SparkSession, data_dir: str, addresses: Sequence[str] = WATCHED_ADDRESSES
) -> DataFrame:
    """Look up the containing ranges for a small list of IP addresses."""
    return locations.find_containing_ranges(ip_locations(spark, data_dir), addresses)


LOOKUP_IP_SQL = f"""
    FROM (SELECT unnest({list(WATCHED_ADDRESSES)}) AS ip_address)
    JOIN ip_locations ON {ip_number_sql()} BETWEEN start_ip_int AND end_ip_int
"""


def locate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed event to the location and time zone of every range containing its IP address."""
    return locations.geolocate(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


LOCATE_EVENTS_SQL = f"""
    SELECT * EXCLUDE (ip_int, start_ip_int, end_ip_int, join_key)
    FROM {numbered_sql()} JOIN ip_locations ON ip_int BETWEEN start_ip_int AND end_ip_int
"""


def sql_range_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per IP range using a SQL statement that calls the address functions by name."""
    return locations.range_traffic(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


SQL_RANGE_TRAFFIC_SQL = f"""
    SELECT start_ip_int, end_ip_int, count(*) AS events, count(DISTINCT ip_address) AS addresses
    FROM {numbered_sql()}
    JOIN (SELECT DISTINCT start_ip_int, end_ip_int FROM ip_locations)
        ON ip_int BETWEEN start_ip_int AND end_ip_int
    GROUP BY ALL
"""


def unlocated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events dropped due to coverage gaps in the location table, per /16 block."""
    return locations.uncovered_blocks(
        landed_logs(spark, data_dir), ip_locations(spark, data_dir)
    )


UNLOCATED_BLOCKS_SQL = f"""
    SELECT ip_int // 65536 AS join_key, count(*) AS events, count(DISTINCT ip_address) AS addresses,
        count(DISTINCT user_login) AS gamers, min(ip_int) AS first_ip_int, max(ip_int) AS last_ip_int
    FROM {numbered_sql()} ANTI JOIN ip_locations ON ip_int BETWEEN start_ip_int AND end_ip_int
    WHERE ip_int IS NOT NULL
    GROUP BY 1
"""


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses that send at least one in 2,000 events, such as gateways and flood sources."""
    return find_heavy_hitters(landed_logs(spark, data_dir))


HEAVY_HITTER_ADDRESSES_SQL = """
    SELECT ip_address, count(*) AS events_estimate, (sum(count(*)) OVER ())::BIGINT AS total_events
    FROM landed_logs WHERE ip_address IS NOT NULL
    GROUP BY ip_address
    QUALIFY events_estimate * 2000 >= total_events
"""


def range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping or duplicate IP ranges and the number of addresses they share."""
    return locations.find_overlaps(ip_locations(spark, data_dir))


RANGE_OVERLAPS_SQL = """
    WITH spans AS (
        SELECT start_ip_int AS low, end_ip_int AS high, count(*) AS copies
        FROM ip_locations WHERE low <= high GROUP BY ALL
    )
    SELECT a.low AS first_start, a.high AS first_end, b.low AS second_start, b.high AS second_end,
        least(a.high, b.high) - greatest(a.low, b.low) + 1 AS shared_addresses
    FROM spans a JOIN spans b ON a.low <= b.high AND b.low <= a.high
    WHERE [a.low, a.high] < [b.low, b.high] OR ([a.low, a.high] = [b.low, b.high] AND a.copies > 1)
"""


def coalesce_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent and overlapping IP ranges that map to the same location."""
    return locations.merge_location_ranges(ip_locations(spark, data_dir))


COALESCE_RANGES_SQL = """
    WITH marked AS (
        SELECT *, [city, region, country, timezone] AS place,
            start_ip_int > 1 + max(end_ip_int) OVER (PARTITION BY place ORDER BY start_ip_int
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
        FROM ip_locations WHERE start_ip_int <= end_ip_int
    )
    SELECT min(start_ip_int) AS start_ip_int, max(end_ip_int) AS end_ip_int,
        city, region, country, timezone, count(*) AS source_rows
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY place ORDER BY start_ip_int) AS run
        FROM marked
    )
    GROUP BY city, region, country, timezone, run
"""


def flatten_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps in the location table by assigning each address to its narrowest range."""
    return locations.resolve_range_overlaps(ip_locations(spark, data_dir))


FLATTEN_RANGES_SQL = """
    WITH pieces AS (
        SELECT low, lead(low) OVER (ORDER BY low) - 1 AS high, row_number() OVER (ORDER BY low) AS piece
        FROM (SELECT start_ip_int AS low FROM ip_locations UNION SELECT end_ip_int + 1 FROM ip_locations)
    ),
    winners AS (
        FROM pieces JOIN ip_locations ON low BETWEEN start_ip_int AND end_ip_int
        QUALIFY row_number() OVER (PARTITION BY piece
            ORDER BY end_ip_int - start_ip_int, start_ip_int, city, region, country, timezone) = 1
    ),
    runs AS (
        SELECT low, high, city, region, country, timezone, [start_ip_int, end_ip_int] AS span,
            piece - row_number() OVER (PARTITION BY span ORDER BY piece) AS run
        FROM winners
    )
    SELECT min(low) AS start_ip_int, max(high) AS end_ip_int, city, region, country, timezone
    FROM runs GROUP BY span, run, city, region, country, timezone
"""


def upsert_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's updates into a scratch copy of the location table and return the result."""
    location_table = Warehouse.scratch(spark).locations
    location_table.create(ip_locations(spark, data_dir))
    apply_location_updates(
        location_table, read_input(spark, data_dir, "ip_location_updates")
    )
    return location_table.read()


UPSERT_IP_LOCATIONS_SQL = f"FROM {UPDATED_RANGES_SQL}"
