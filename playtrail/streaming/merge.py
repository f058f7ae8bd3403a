"""Incrementally merge newly landed rows into the enhanced table."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from playtrail.functions.clock import current_second
from playtrail.jobs.enhancing import EventMerge, DedupStrategy
from playtrail.jobs.run_log import TaskRun, new_log_entry
from playtrail.plans.operations import (
    CHANGE_MERGE_TASK,
    ON_SCHEDULE,
    PAUSED,
    RUNNING,
    SKIPPED,
)
from playtrail.schemas import LONG, STRING, build_schema
from playtrail.sources.stage import Stage
from playtrail.sources.tables import Batch
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.changes import ChangeStream
from playtrail.streaming.job import DEFAULT_INTERVAL, every
from playtrail.streaming.loaders import create_landing_loader

MERGE_RUNS_SCHEMA = build_schema(
    run_number=IntegerType(),
    run_id=LONG,
    state=STRING,
    pending_rows=LONG,
    inserted_rows=LONG,
    total_rows=LONG,
    target_changed_at=LONG,
)


class ChangeMerge:
    """Enriches pending rows from the landing table and inserts new events into the enhanced table.

    Events are deduplicated against the target's keys with no watermark, so they can be arbitrarily late.
    ``keep`` and ``null_safe`` are passed to ``EventMerge``. Using a new ``name`` or calling
    ``changes.rewind()`` replays the landing table's current rows, which is idempotent with ``null_safe``.
    ``record_files`` writes an audit trail to the warehouse's ``consumed_files``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ranges: DataFrame,
        name: str = "merge_enhanced",
        *,
        keep: DedupStrategy = DedupStrategy.ALL,
        null_safe: bool = False,
        record_files: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._record_files = record_files
        self._added_files: list[str] = []
        self._last_run: dict | None = None
        self.merge = EventMerge(
            warehouse.enhanced,
            ranges,
            hours=warehouse.time_of_day,
            keep=keep,
            null_safe=null_safe,
        )
        self.run_log = warehouse.table(f"operations/{name}_runs", MERGE_RUNS_SCHEMA)
        self.changes = ChangeStream(warehouse.landing, name, with_existing=True)
        self.job = self.changes.consumer(
            self._merge_batch, () if record_files else self.merge.reads
        )

    def run_if_pending(self, trigger: str = ON_SCHEDULE) -> str:
        """Run the merge if any rows are pending and return the run state. Exceptions propagate.

        Each run is logged to the warehouse's ``task_runs``, and its row counts to ``run_log``. The total
        is carried over from the last run and recounted only if another job has modified the target.
        """
        target = self.merge.target
        last_run = self._last_run or self._last_logged()
        target.settle()
        is_unchanged = last_run["target_changed_at"] == target.changed_at()
        existing_count = (
            last_run["total_rows"] if is_unchanged else target.read().count()
        )
        pending_count = self.changes.pending().count()
        run = TaskRun(self._warehouse, CHANGE_MERGE_TASK, trigger)
        self._added_files = []
        try:
            with run:
                if pending_count:
                    self.job.catch_up()
                else:
                    run.state = SKIPPED
        finally:
            inserted_count = (
                target.read(self._added_files).count() if self._added_files else 0
            )
            metrics = (
                pending_count,
                inserted_count,
                existing_count + inserted_count,
                target.changed_at(),
            )
            self._last_run = dict(
                zip(
                    MERGE_RUNS_SCHEMA.names,
                    (last_run["run_number"] + 1, run.id, run.state, *metrics),
                )
            )
            self.run_log.append_row(**self._last_run)
        return run.state

    def run_every(self, interval: timedelta = DEFAULT_INTERVAL) -> Iterator[str]:
        """Return a lazy iterator that calls ``run_if_pending`` once per interval and yields each state.

        ``job.start(interval)`` runs the same merge in the background, but does not log runs.
        """
        return (self.run_if_pending() for _ in every(interval))

    def _last_logged(self) -> dict:
        last_run = (
            self.run_log.read().orderBy(F.desc("run_number")).first()
            if self.run_log.exists()
            else None
        )
        return (
            last_run.asDict() if last_run else dict.fromkeys(MERGE_RUNS_SCHEMA.names, 0)
        )

    def _merge_batch(self, landed_df: DataFrame, batch: Batch) -> None:
        self._added_files += self.merge.run(landed_df, batch)
        if self._record_files:
            files_df = (
                landed_df.select("log_file_name")
                .distinct()
                .withColumn("consumed_at", current_second())
            )
            self._warehouse.consumed_files.append(files_df, batch)


class ContinuousLoad:
    """Ingests staged files into the enhanced table by running the landing loader, then the change merge.

    Status is logged to the warehouse's ``pipe_polls`` and ``task_runs``. Setting ``paused`` stops file
    loading, but status polling and merging continue.
    """

    def __init__(self, stage: Stage, ranges: DataFrame, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.loader = create_landing_loader(stage, warehouse)
        self.merge = ChangeMerge(warehouse, ranges, record_files=True)
        self.paused = False

    def catch_up(self, trigger: str = ON_SCHEDULE) -> str:
        """Load pending files, poll the loader and merge all pending rows. Return the merge run's state."""
        if not self.paused:
            self.loader.job.catch_up()
        self.poll()
        return self.merge.run_if_pending(trigger)

    def poll(self) -> None:
        """Record the loader's execution state and pending file count."""
        state = PAUSED if self.paused else RUNNING
        status_json = json.dumps(
            {"executionState": state, "pendingFileCount": self.loader.waiting().count()}
        )
        poll_id, now = new_log_entry()
        self._warehouse.pipe_polls.append_row(
            poll_id=poll_id,
            pipe_name=f"{self._warehouse.name}.landing",
            polled_at=now,
            pipe_status=status_json,
        )
