"""Build the enhanced table, merge new events into it, and propagate location table updates."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.addresses import ipv4_to_long, long_to_ipv4
from playtrail.jobs.changes import backup_table, compute_key_stats, upsert
from playtrail.operators.joins import broadcast_limit, apply_bloom_filter, profile_keys
from playtrail.operators.keys import (
    keep_earliest_rows,
    min_row_per_key,
    find_new_rows,
    rank_new_rows,
)
from playtrail.operators.reuse import cached, with_columns_once
from playtrail.plans.enrichment import (
    as_events,
    enrich,
    localize_events,
    build_timezone_index,
)
from playtrail.plans.files import with_null_lineage
from playtrail.plans.locations import AddressIndex, specificity_order
from playtrail.plans.records import project_logs_with_ip
from playtrail.plans.unlocated import unknown_zone_ranges
from playtrail.schemas import (
    RANGE_BOUNDS,
    EVENT_KEY,
    LANDING,
    LOG_FIELDS,
    LOCATION_FIELDS,
)
from playtrail.sources.scratch import spill
from playtrail.sources.tables import Batch, Table
from playtrail.sources.warehouse import Warehouse

# Approximate number of events or existing keys per task in a large merge.
EVENTS_PER_TASK = 500_000
# A Bloom filter pays off when existing keys outnumber the events by more than this factor.
_PREFILTER_THRESHOLD = 4


class DedupStrategy(Enum):
    """Which rows a merge inserts when several share a new key. The last two require landing table rows."""

    ALL = "all"
    # Keep the rows from the earliest load. The result does not depend on how loads are batched.
    FIRST_LOAD = "first-load"
    # Keep one row: the first record loaded, matched to its most specific IP range.
    ONE = "one"


class EventMerge:
    """Enriches and inserts events whose key (gamer, event name, UTC time) is not in the target table.

    Existing rows are never updated, and late events are always accepted. As in a SQL ``MERGE``, a key
    containing a null never matches and is inserted on every run, unless ``null_safe`` is set.
    """

    def __init__(
        self,
        target: Table,
        ranges: DataFrame,
        *,
        hours: Table | None = None,
        keep: DedupStrategy = DedupStrategy.ALL,
        null_safe: bool = False,
    ) -> None:
        """If the ``hours`` lookup table exists, each run reads its current time-of-day labels."""
        self.target = target
        # Input columns required by ``run``.
        self.reads = LOG_FIELDS if keep is DedupStrategy.ALL else tuple(LANDING.names)
        self._places = build_timezone_index(ranges)
        self._hours = hours
        self._keep = keep
        self._null_safe = null_safe

    def run(self, logs: DataFrame, batch: Batch | None = None) -> list[str]:
        """Merge logs into the target and return the new files. Passing all logs performs a full refresh.

        Only the affected daily partitions are read, and existing events are dropped before enrichment.
        """
        if self.target.holds(batch):
            return []
        events = as_events(logs.select(*self.reads))
        partitions, spans, key_bytes = compute_key_stats(
            self.target, events.select(*EVENT_KEY)
        )
        existing_keys = self.target.read(partitions, spans).select(*EVENT_KEY)
        if key_bytes > broadcast_limit(logs.sparkSession) and not _has_time_skew(
            events, existing_keys
        ):
            to_insert = self._chosen_by_time(
                events, existing_keys, self.target.may_hold(partitions), key_bytes
            )
            return self._insert(to_insert, batch, clustered=True)
        new_events = events
        if self.target.exists():
            new_events = find_new_rows(
                events,
                existing_keys,
                EVENT_KEY,
                null_safe=self._null_safe,
                key_bytes=key_bytes,
            )
        geolocated = self._places.join(new_events, costly=new_events is not events)
        if self._keep is DedupStrategy.ALL:
            return self._insert(geolocated, batch)
        if self._keep is DedupStrategy.ONE:
            order_by = (
                "load_ltz",
                "log_file_name",
                "log_file_row_id",
                *specificity_order(),
            )
            return self._insert(
                min_row_per_key(geolocated, EVENT_KEY, *order_by, "ip_address"), batch
            )
        with cached(
            geolocated.select(*EVENT_KEY, "load_ltz", "ip_address", *LOCATION_FIELDS)
        ) as candidates:
            return self._insert(
                keep_earliest_rows(candidates, EVENT_KEY, "load_ltz"), batch
            )

    def _chosen_by_time(
        self,
        events: DataFrame,
        existing_keys: DataFrame,
        may_exist: Column,
        key_bytes: int,
    ) -> DataFrame:
        """Return geolocated rows to insert, range-partitioned by time, for a batch too large to broadcast.

        IP addresses are shuffled as integers and arrival order as a rank. A single shuffle both
        deduplicates the keys and clusters the rows for the write. Events from days with no partition
        in the target skip the comparison with existing keys.
        """
        event_count = events.count()
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        candidates = events.filter(may_exist)
        candidate_count = candidates.count()
        existing_count = existing_keys.count()
        if existing_count > _PREFILTER_THRESHOLD * candidate_count:
            existing_keys = apply_bloom_filter(
                existing_keys,
                candidates,
                EVENT_KEY,
                key_bytes * candidate_count / event_count,
            )
        if not self._null_safe:
            existing_keys = existing_keys.dropna()
        # A load timestamp can serve directly as a rank, but ranking by full lineage requires a sort.
        needs_rank = F.lit(True) if self._keep is DedupStrategy.ONE else may_exist
        num_tasks = max(parallelism, (event_count + existing_count) // EVENTS_PER_TASK)
        to_rank, passthrough = (
            _with_valid_ip_int(events.filter(condition))
            for condition in (needs_rank, ~needs_rank)
        )
        ranked = rank_new_rows(
            to_rank,
            existing_keys,
            EVENT_KEY,
            self._arrival(),
            _epoch_minute(),
            num_tasks,
        )
        load_rank = (
            F.lit(0) if self._keep is DedupStrategy.ALL else F.unix_micros("load_ltz")
        )
        new_events = spill(ranked.select(*EVENT_KEY, "ip_int", "rank")).union(
            passthrough.select(*EVENT_KEY, "ip_int", load_rank)
        )
        geolocated = self._places.join_numbered(new_events)
        geolocated = geolocated.repartitionByRange(
            max(parallelism, event_count // EVENTS_PER_TASK), "game_event_utc"
        )
        if self._keep is not DedupStrategy.ALL:
            key_window = Window.partitionBy(*EVENT_KEY)
            arrival_order = F.asc_nulls_last("rank")
            if self._keep is DedupStrategy.ONE:
                dedup_rank = F.row_number().over(
                    key_window.orderBy(
                        arrival_order, *specificity_order(), _ip_address()
                    )
                )
            else:
                dedup_rank = F.rank().over(key_window.orderBy(arrival_order))
            geolocated = geolocated.withColumn("_place", dedup_rank).filter(
                "_place = 1"
            )
        return geolocated.withColumn("ip_address", _ip_address())

    def _arrival(self) -> list[Column]:
        if self._keep is DedupStrategy.ONE:
            return [
                F.col(name) for name in ("load_ltz", "log_file_name", "log_file_row_id")
            ]
        return (
            [F.asc_nulls_last("load_ltz")]
            if self._keep is DedupStrategy.FIRST_LOAD
            else []
        )

    def _insert(
        self, geolocated: DataFrame, batch: Batch | None, *, clustered: bool = False
    ) -> list[str]:
        hours = self._hours.read() if self._hours and self._hours.exists() else None
        return self.target.append(
            localize_events(geolocated, hours=hours), batch, clustered=clustered
        )


def _with_valid_ip_int(events: DataFrame) -> DataFrame:
    return with_columns_once(events, ip_int=ipv4_to_long(F.col("ip_address"))).filter(
        "ip_int IS NOT NULL"
    )


def _ip_address() -> Column:
    return long_to_ipv4(F.col("ip_int"))


def _epoch_minute() -> Column:
    return F.expr("bigint(game_event_utc - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV 60")


def _has_time_skew(events: DataFrame, existing_keys: DataFrame) -> bool:
    """Check whether partitioning by event time would cause skew that requires salted joins."""
    minutes = events.select(_epoch_minute().alias("minute")).union(
        existing_keys.select(_epoch_minute())
    )
    return bool(profile_keys(minutes, ["minute"]).hot)


def build_enhanced(
    logs: DataFrame, ranges: DataFrame, warehouse: Warehouse, *, replace: bool = False
) -> None:
    """Create the enhanced table and a report of the IP ranges with unknown time zones.

    Raises ``FileExistsError`` if the table exists, unless ``replace`` is set.
    """
    warehouse.enhanced.create(
        enrich(logs, ranges, hours=warehouse.hours()), replace=replace
    )
    warehouse.unknown_zones.create(unknown_zone_ranges(ranges), replace=True)


def append_enhanced(logs: DataFrame, ranges: DataFrame, warehouse: Warehouse) -> None:
    """Enrich logs using the warehouse's hour lookup and append them without deduplication."""
    warehouse.enhanced.append(enrich(logs, ranges, hours=warehouse.hours()))


def build_from_records(
    records: DataFrame,
    ranges: DataFrame,
    warehouse: Warehouse,
    *,
    replace: bool = False,
) -> None:
    """Create the raw table from JSON strings (``raw_log``), then build the enhanced table from it."""
    warehouse.raw.create(with_null_lineage(records), replace=replace)
    build_enhanced(
        project_logs_with_ip(warehouse.raw.read()), ranges, warehouse, replace=replace
    )


def merge_raw(warehouse: Warehouse, ranges: DataFrame) -> None:
    """Run a full refresh from the raw table, caching the logs so the multi-pass merge parses JSON once."""
    view = project_logs_with_ip(warehouse.raw.read())
    with cached(view.select(*LOG_FIELDS)) as logs:
        EventMerge(warehouse.enhanced, ranges, hours=warehouse.time_of_day).run(logs)


def rebuild_enhanced(
    logs: DataFrame, ranges: DataFrame, enhanced: Table, backup_path: str
) -> Table:
    """Back up, truncate and reload the enhanced table. Return the backup."""
    backup = backup_table(enhanced, backup_path)
    enhanced.truncate()
    EventMerge(enhanced, ranges).run(logs)
    return backup


def apply_location_updates(locations: Table, updates: DataFrame) -> None:
    """Upsert the distinct rows of ``updates`` into the location table, keyed by IP range bounds."""
    upsert(locations, updates.distinct(), RANGE_BOUNDS)


def backfill(logs: DataFrame, ranges: DataFrame, enhanced: Table) -> DataFrame:
    """Insert and return the previously unmatched events that the updated IP ranges can geolocate."""
    return enhanced.read(EventMerge(enhanced, ranges, null_safe=True).run(logs))


def reenrich_locations(
    logs: DataFrame, ranges: DataFrame, updates: DataFrame, enhanced: Table
) -> None:
    """Re-enrich the events whose IP address falls within ``updates`` and replace their rows.

    ``ranges`` is the location table after the updates. Unaffected daily partitions are not rewritten.
    """
    updates_index = AddressIndex(updates)
    affected = updates_index.join(as_events(logs.select(*LOG_FIELDS)), "semi")
    corrected = spill(
        localize_events(build_timezone_index(ranges).join(affected, costly=True))
    )
    enhanced.settle()
    stale = updates_index.join(enhanced.read(), "semi")
    event_times = stale.select("game_event_utc").union(
        corrected.select("game_event_utc")
    )
    partitions = compute_key_stats(enhanced, event_times).partitions
    unaffected = updates_index.join(enhanced.read(partitions), "anti").drop("ip_int")
    enhanced.overwrite(unaffected.unionByName(corrected), partitions)
