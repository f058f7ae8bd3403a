"""Curated tables updated incrementally from the landing table, including late and out-of-order events.

Spark's state store only evicts state older than a watermark, and events here can be arbitrarily late.
The stored table therefore serves as the state: each micro-batch is merged into the affected rows, and
only their partitions are read and rewritten.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from playtrail.functions.clock import DAY, interval_literal
from playtrail.jobs.changes import compute_key_stats, replace_rows
from playtrail.operators.joins import lookup_join
from playtrail.operators.reuse import cached
from playtrail.plans import audience, gamers, sessions
from playtrail.plans.enrichment import as_events, localize_events, build_timezone_index
from playtrail.schemas import (
    EVENT_FIELDS,
    TIMESTAMP,
    LANDING,
    LOG_FIELDS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from playtrail.sources.scratch import ScratchTable
from playtrail.sources.tables import (
    NULL_PARTITION_VALUE,
    Batch,
    Table,
    by_day,
    hash_partitioning,
)
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.changes import ChangeStream
from playtrail.streaming.job import StreamJob

# Number of hash partitions for tables keyed by gamer. It cannot change once those tables exist.
GAMER_BUCKETS = 32

HOURLY_ACTIVITY_SCHEMA = build_schema(
    hour_utc=TIMESTAMP_NTZ, country=STRING, events=LONG, logins=LONG
)
SESSION_EVENTS_SCHEMA = build_schema(
    gamer_name=STRING, game_event_utc=TIMESTAMP_NTZ, is_login=BooleanType()
)
ACTIVITY_SESSIONS_SCHEMA = build_schema(
    gamer_name=STRING, first_utc=TIMESTAMP_NTZ, last_utc=TIMESTAMP_NTZ, events=LONG
)
_PARTITIONED_SESSIONS_SCHEMA = build_schema(
    ACTIVITY_SESSIONS_SCHEMA, filed_under=TIMESTAMP_NTZ
)
LAST_SEEN_SCHEMA = build_schema(
    gamer_name=STRING,
    events=LONG,
    last_seen_utc=TIMESTAMP_NTZ,
    last_event=STRING,
    last_address=STRING,
    load_ltz=TIMESTAMP,
    log_file_name=STRING,
    log_file_row_id=LONG,
)


class LiveTable(ABC):
    """Base class for a stored ``table`` and the ``job`` that keeps it in sync with the landing table.

    Whenever the ``changes`` stream is reset, by a rewind or a reload of the landing table, the table
    is rebuilt from the landing table's current rows.
    """

    # Landing table columns required by ``absorb``.
    reads: Sequence[str] = EVENT_FIELDS

    def __init__(
        self, warehouse: Warehouse, table: Table, *state_tables: Table
    ) -> None:
        self.table = table
        # The target table, plus any auxiliary tables that store state between batches.
        self.tables = (table, *state_tables)
        self.changes = ChangeStream(warehouse.landing, table.name, with_existing=True)

    def job(self) -> StreamJob:
        """Create the streaming job. If the table is missing or empty, the job replays all landed rows."""
        self.table.settle()
        if not self.table.exists() or self.table.read().isEmpty():
            self.changes.rewind()
        return self.changes.consumer(self._on_batch, self.reads)

    @abstractmethod
    def absorb(self, landed_df: DataFrame, batch: Batch | None = None) -> None:
        """Merge newly landed rows into the table."""

    def _on_batch(self, landed_df: DataFrame, batch: Batch) -> None:
        for table in self.tables:
            if not table.holds(batch) and batch.number == 0 and table.exists():
                table.truncate()
        self.absorb(landed_df, batch)


class HourlyActivity(LiveTable):
    """Event and login counts per UTC hour and country.

    Table size depends on the time range rather than the event volume, so each batch rewrites it in full.
    """

    reads = LOG_FIELDS

    def __init__(self, warehouse: Warehouse, ranges: DataFrame) -> None:
        super().__init__(
            warehouse,
            warehouse.table("curated/hourly_activity", HOURLY_ACTIVITY_SCHEMA),
        )
        self._places = build_timezone_index(ranges)

    def absorb(self, landed_df: DataFrame, batch: Batch | None = None) -> None:
        totals_df = (
            audience.hourly_activity(
                localize_events(self._places.join(as_events(landed_df)))
            )
            .unionByName(self.table.read())
            .groupBy("hour_utc", "country")
            .agg(F.sum("events").alias("events"), F.sum("logins").alias("logins"))
        )
        self.table.overwrite(totals_df, batch=batch)


class LastSeen(LiveTable):
    """One row per gamer with their event count and latest event."""

    reads = LANDING.names

    def __init__(self, warehouse: Warehouse, buckets: int = GAMER_BUCKETS) -> None:
        table = warehouse.table(
            "curated/gamer_last_seen",
            LAST_SEEN_SCHEMA,
            hash_partitioning("gamer_name", buckets),
        )
        super().__init__(warehouse, table)

    def absorb(self, landed_df: DataFrame, batch: Batch | None = None) -> None:
        with cached(
            gamers.aggregate_latest_activity(gamers.to_gamer_activity(landed_df))
        ) as incoming_df:
            keys_df = incoming_df.select("gamer_name")
            buckets, _, key_bytes = compute_key_stats(self.table, keys_df)
            matched_df, unmatched_df = (
                lookup_join(
                    self.table.read(buckets),
                    keys_df,
                    ["gamer_name"],
                    how,
                    right_bytes=key_bytes,
                )
                for how in ("semi", "anti")
            )
            merged_df = gamers.aggregate_latest_activity(
                incoming_df.unionByName(matched_df)
            )
            self.table.overwrite(unmatched_df.unionByName(merged_df), buckets, batch)


class ActivitySpells(LiveTable):
    """Per-gamer activity sessions, in which consecutive events are at most ``gap`` apart.

    A batch recomputes only the sessions within ``gap`` of a date with new events for the same gamer.
    Sessions are partitioned by start date (``filed_under``), except the few longer than a day, which go
    in the null partition. A batch therefore reads only the partitions near its dates and the null one.
    """

    def __init__(
        self, warehouse: Warehouse, gap: timedelta = sessions.SPELL_GAP
    ) -> None:
        table = warehouse.table(
            "curated/activity_spells",
            _PARTITIONED_SESSIONS_SCHEMA,
            by_day("filed_under"),
        )
        super().__init__(warehouse, table)
        self._gap = gap

    def absorb(self, landed_df: DataFrame, batch: Batch | None = None) -> None:
        start = F.col("first_utc")
        end = F.col("last_utc")
        gap = interval_literal(self._gap)
        date_range = ((start - gap).cast("date"), (end + gap).cast("date"))
        incoming_df = sessions.to_activity_intervals(landed_df)
        candidates_df = _with_affected_dates(
            self._stored_around(incoming_df), incoming_df, "first_utc"
        )
        with cached(
            candidates_df.filter(
                F.exists("touched_days", lambda day: day.between(*date_range))
            )
        ) as affected_df:
            merged_df = sessions.merge_activity_intervals(
                incoming_df.unionByName(
                    affected_df.select(*ACTIVITY_SESSIONS_SCHEMA.names)
                ),
                self._gap,
            )
            output_df = merged_df.withColumn(
                "filed_under", F.when(end - start <= interval_literal(DAY), start)
            )
            replace_rows(
                self.table,
                affected_df.select("first_utc", "gamer_name", "filed_under"),
                output_df,
                batch,
            )

    def _stored_around(self, incoming_df: DataFrame) -> DataFrame:
        """Read the partitions that could contain a session within ``gap`` of an incoming event."""
        event_time = F.col("first_utc")
        gap = interval_literal(self._gap)
        earliest, latest = (
            F.unix_date(ts.cast("date"))
            for ts in (event_time - gap - interval_literal(DAY), event_time + gap)
        )
        days_df = incoming_df.select(
            F.explode(F.sequence(earliest, latest)).alias("day")
        )
        partition_dates = days_df.agg(
            F.collect_set(F.date_from_unix_date("day")).cast("array<string>")
        ).first()[0]
        return self.table.read(
            [f"day={day}" for day in (*partition_dates, NULL_PARTITION_VALUE)]
        )


class GameSessions(LiveTable):
    """Play sessions. A late event may complete, shorten or split an existing session.

    ``events`` stores all logins and logoffs, paired or not. A login's session can only change if the
    login or the next event is new. To find the events adjacent to new ones, a batch needs all of its
    gamers' events on the affected dates, but only their first and last events on other dates. These
    daily boundary events are stored in ``daily_ends``, partitioned by gamer.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = GAMER_BUCKETS) -> None:
        by_gamer = hash_partitioning("gamer_name", buckets)
        self.events = warehouse.table(
            "curated/session_events", SESSION_EVENTS_SCHEMA, by_day("game_event_utc")
        )
        self.daily_ends = warehouse.table(
            "curated/session_daily_ends", SESSION_EVENTS_SCHEMA, by_gamer
        )
        super().__init__(warehouse, warehouse.sessions, self.events, self.daily_ends)

    def absorb(self, landed_df: DataFrame, batch: Batch | None = None) -> None:
        linked_df = sessions.deduplicate_and_link_events(
            self.with_context(sessions.logins_and_logoffs(landed_df))
        )
        is_changed = F.expr("is_login AND (is_new OR following.is_new)")
        # Materialize only the adjacent-event data that the three tables need.
        projected_df = linked_df.filter(F.col("is_new") | is_changed).select(
            *SESSION_EVENTS_SCHEMA.names,
            "is_new",
            _is_first_or_last_of_day().alias("is_daily_end"),
            F.when(F.col("is_login"), F.col("following")).alias("following"),
        )
        with ScratchTable(projected_df) as changed_df:
            login_keys_df = changed_df.filter("is_login").selectExpr(
                "gamer_name", "game_event_utc AS login_utc"
            )
            replace_rows(
                self.table, login_keys_df, sessions.build_sessions(changed_df), batch
            )
            self.events.append(changed_df.filter("is_new"), batch)
            self.daily_ends.append(changed_df.filter("is_new AND is_daily_end"), batch)

    def with_context(self, incoming_df: DataFrame) -> DataFrame:
        """Union the incoming events, flagged ``is_new``, with all stored events that could be adjacent.

        The result may contain duplicates.
        """
        new_df = incoming_df.withColumn("is_new", F.lit(True))
        if not self.events.exists() or self.events.read().isEmpty():
            return new_df
        keys_df = incoming_df.select("gamer_name").distinct()
        buckets, _, key_bytes = compute_key_stats(self.daily_ends, keys_df)
        daily_ends_df = self.daily_ends.read(buckets)
        boundary_df = lookup_join(
            daily_ends_df,
            keys_df,
            ["gamer_name"],
            "semi",
            right_bytes=key_bytes,
            selective=True,
        )
        existing_df = self.events.read(
            compute_key_stats(self.events, incoming_df).partitions
        )
        same_day_df = _with_affected_dates(existing_df, incoming_df, "game_event_utc")
        same_day_df = same_day_df.filter(
            F.array_contains("touched_days", F.col("game_event_utc").cast("date"))
        )
        context_df = boundary_df.unionByName(
            same_day_df.drop("touched_days")
        ).withColumn("is_new", F.lit(False))
        return new_df.unionByName(context_df)


def _is_first_or_last_of_day() -> Column:
    """Return a predicate for whether a linked event is the gamer's first or last of the day."""
    day = F.col("game_event_utc").cast("date")
    prev_event_day, next_event_day = (
        F.col(f"{side}.game_event_utc").cast("date")
        for side in ("previous", "following")
    )
    return ~(day.eqNullSafe(prev_event_day) & day.eqNullSafe(next_event_day))


def _with_affected_dates(
    existing_df: DataFrame, incoming_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Filter existing rows to the batch's gamers, adding each gamer's batch dates as ``touched_days``."""
    affected_dates = F.collect_set(F.col(timestamp_col).cast("date")).alias(
        "touched_days"
    )
    return lookup_join(
        existing_df,
        incoming_df.groupBy("gamer_name").agg(affected_dates),
        ["gamer_name"],
        selective=True,
    )
