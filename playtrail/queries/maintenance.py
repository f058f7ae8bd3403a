"""Queries that run maintenance jobs on a scratch copy of the enhanced table and return the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.jobs import enhancing
from playtrail.jobs.enhancing import EventMerge, DedupStrategy
from playtrail.jobs.erasure import erase_and_count
from playtrail.operators.summaries import count_by_key_per_table
from playtrail.plans.enrichment import (
    as_events,
    enrich,
    enrich_new,
    build_timezone_index,
)
from playtrail.queries.common import (
    EARLIER_MERGE,
    EARLIER_MERGE_SQL,
    ENHANCED_COLUMNS_SQL,
    ENRICHED_RAW_SQL,
    ENRICHED_SQL,
    EVENT_KEY_SQL,
    UPDATED_RANGES_SQL,
    enriched_logs,
    enriched_sql,
    ip_locations,
    landed_before,
    landed_logs,
    typed_sql,
)
from playtrail.queries.locations import upsert_ip_locations
from playtrail.sources.inputs import read_input
from playtrail.sources.warehouse import Warehouse

_EARLIER_SQL = f"(FROM {ENRICHED_SQL} WHERE load_ltz < {EARLIER_MERGE_SQL})"


def new_event_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_MERGE
) -> DataFrame:
    """Dry-run an incremental merge of the rows landed since ``cutoff`` and return what it would insert."""
    landed = landed_logs(spark, data_dir)
    timezone_index = build_timezone_index(ip_locations(spark, data_dir))
    existing = timezone_index.join(as_events(landed.filter(landed_before(cutoff))))
    return enrich_new(landed.filter(~landed_before(cutoff)), timezone_index, existing)


NEW_EVENT_ROWS_SQL = f"""
    SELECT {ENHANCED_COLUMNS_SQL}
    FROM (FROM {ENRICHED_SQL} WHERE load_ltz >= {EARLIER_MERGE_SQL})
    ANTI JOIN {_EARLIER_SQL} USING ({EVENT_KEY_SQL})
"""


def refresh_enhanced(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_MERGE
) -> DataFrame:
    """Return the enhanced table after two full refreshes: one as of ``cutoff`` and one over all rows."""
    landed = landed_logs(spark, data_dir)
    ranges = ip_locations(spark, data_dir)
    enhanced = Warehouse.scratch(spark).enhanced
    merge = EventMerge(enhanced, ranges)
    merge.run(landed.filter(landed_before(cutoff)))
    merge.run(landed)
    return enhanced.read()


REFRESH_ENHANCED_SQL = f"""
    SELECT {ENHANCED_COLUMNS_SQL} FROM {_EARLIER_SQL}
    UNION ALL
    SELECT {ENHANCED_COLUMNS_SQL} FROM {ENRICHED_SQL} ANTI JOIN {_EARLIER_SQL} USING ({EVENT_KEY_SQL})
"""


def merge_deduplicated(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_MERGE
) -> DataFrame:
    """Return the deduplicated enhanced table after a merge as of ``cutoff``, a full merge and a rerun."""
    landed = landed_logs(spark, data_dir)
    ranges = ip_locations(spark, data_dir)
    enhanced = Warehouse.scratch(spark).enhanced
    merge = EventMerge(enhanced, ranges, keep=DedupStrategy.ONE, null_safe=True)
    for logs in (landed.filter(landed_before(cutoff)), landed, landed):
        merge.run(logs)
    return enhanced.read()


MERGE_DEDUPLICATED_SQL = f"""
    SELECT {ENHANCED_COLUMNS_SQL} FROM {ENRICHED_SQL}
    QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL}
        ORDER BY load_ltz, log_file_name, log_file_row_id,
            end_ip_int - start_ip_int, start_ip_int, city, region, country, timezone) = 1
"""


def backup_and_rebuild(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_MERGE
) -> DataFrame:
    """Back up the enhanced table as of ``cutoff``, rebuild it, and return daily row counts for both."""
    landed = landed_logs(spark, data_dir)
    ranges = ip_locations(spark, data_dir)
    enhanced = Warehouse.scratch(spark).enhanced
    enhanced.create(enrich(landed.filter(landed_before(cutoff)), ranges))
    backup = enhancing.rebuild_enhanced(
        landed, ranges, enhanced, f"{enhanced.path}_backup"
    )
    event_date = F.col("game_event_utc").cast("date").alias("event_date")
    return count_by_key_per_table(
        [event_date], backup_rows=backup.read(), rebuilt_rows=enhanced.read()
    )


BACKUP_AND_REBUILD_SQL = f"""
    SELECT game_event_utc::DATE AS event_date,
        count(*) FILTER (load_ltz < {EARLIER_MERGE_SQL}) AS backup_rows, count(*) AS rebuilt_rows
    FROM {ENRICHED_SQL} GROUP BY 1
"""


def backfill_newly_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the events that can only be geolocated after the vendor's updates."""
    enhanced = Warehouse.scratch(spark).enhanced
    enhanced.create(enriched_logs(spark, data_dir))
    return enhancing.backfill(
        landed_logs(spark, data_dir), upsert_ip_locations(spark, data_dir), enhanced
    )


BACKFILL_NEWLY_LOCATED_SQL = f"""
    SELECT {ENHANCED_COLUMNS_SQL}
    FROM {enriched_sql(ranges=UPDATED_RANGES_SQL)} AS fresh
    ANTI JOIN {ENRICHED_SQL} AS kept
        ON fresh.gamer_name IS NOT DISTINCT FROM kept.gamer_name
        AND fresh.game_event_name IS NOT DISTINCT FROM kept.game_event_name
        AND fresh.game_event_utc = kept.game_event_utc
"""


def relocate_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enhanced table with locations and local times corrected by the vendor's updates."""
    enhanced = Warehouse.scratch(spark).enhanced
    enhanced.create(enriched_logs(spark, data_dir))
    updates = read_input(spark, data_dir, "ip_location_updates")
    enhancing.reenrich_locations(
        landed_logs(spark, data_dir),
        upsert_ip_locations(spark, data_dir),
        updates,
        enhanced,
    )
    return enhanced.read()


RELOCATE_ENHANCED_SQL = (
    f"SELECT {ENHANCED_COLUMNS_SQL} FROM {enriched_sql(ranges=UPDATED_RANGES_SQL)}"
)


def erase_gamer(
    spark: SparkSession, data_dir: str, login: str = "fake user"
) -> DataFrame:
    """Delete an account from the raw and enhanced tables; return before and after row counts per gamer."""
    warehouse = Warehouse.scratch(spark)
    records = read_input(spark, data_dir, "game_logs")
    enhancing.build_from_records(records, ip_locations(spark, data_dir), warehouse)
    return erase_and_count(warehouse, login)


ERASE_GAMER_SQL = f"""
    SELECT 'raw' AS layer, user_login AS gamer_name, count(*) AS rows_before,
        count(*) FILTER (NOT contains(raw_log, 'fake user')) AS rows_after
    FROM {typed_sql()} GROUP BY ALL
    UNION ALL
    SELECT 'enhanced', gamer_name, count(*), count(*) FILTER (gamer_name IS DISTINCT FROM 'fake user')
    FROM {ENRICHED_RAW_SQL} GROUP BY ALL
"""
