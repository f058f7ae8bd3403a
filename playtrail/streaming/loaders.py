"""Continuous loaders that ingest each staged file once, as it arrives.

Files are tracked by name, regardless of age. The load history is stored in a table and anti-joined with
the stage listing on the executors, so it never has to fit on one machine. The history is part of the
target table's state, so truncating the target causes every file to be loaded again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.jobs.loading import load_raw, load_typed
from playtrail.schemas import STRING, build_schema
from playtrail.sources.stage import Stage
from playtrail.sources.tables import Batch, Table
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.job import StreamJob, create_trigger_stream

_FILE_NAMES_SCHEMA = build_schema(file_name=STRING)


def loaded_files_of(target: Table) -> Table:
    """Return the table that tracks which files have been loaded into ``target``."""
    return Table(target.spark, target.state_path("loaded_files"), _FILE_NAMES_SCHEMA)


class FileLoader:
    """Loads new files from a stage into ``target`` on each micro-batch of ``job``.

    Files that already have rows in any of the ``preloaded_tables`` also count as loaded.
    """

    def __init__(
        self,
        stage: Stage,
        target: Table,
        load_fn: Callable[[DataFrame, Batch], None],
        preloaded_tables: Sequence[Table] = (),
    ) -> None:
        target.settle()
        self._stage = stage
        self._load = load_fn
        self._filled_elsewhere = preloaded_tables
        self.loaded_files = loaded_files_of(target)
        self._claimed = Table(
            target.spark, target.state_path("claimed_files"), _FILE_NAMES_SCHEMA
        )
        self.job = StreamJob(
            create_trigger_stream(target.spark),
            self._take_waiting,
            target.state_path("loader"),
        )

    def waiting(self) -> DataFrame:
        """Return the ``file_name`` of each staged file not yet loaded, including empty and malformed ones."""
        preloaded_dfs = (
            table.read().select(F.col("log_file_name").alias("file_name")).distinct()
            for table in self._filled_elsewhere
        )
        loaded_df = reduce(DataFrame.union, preloaded_dfs, self.loaded_files.read())
        return (
            self._stage.list_files()
            .select("file_name")
            .join(loaded_df, "file_name", "anti")
        )

    def _take_waiting(self, _: DataFrame, batch: Batch) -> None:
        """Record the pending files before loading them, so that a retry completes the same files first."""
        for attempt in count():
            attempt_batch = Batch(f"{batch.query_id}-{batch.number}", attempt)
            is_retry = self._claimed.holds(attempt_batch)
            if not self.loaded_files.holds(attempt_batch):
                self._claimed.overwrite(
                    self.waiting().hint("rebalance"), batch=attempt_batch
                )
                files_df = self._claimed.read()
                if is_retry or not files_df.isEmpty():
                    self._load(self._stage.read_listed(files_df), attempt_batch)
                    self.loaded_files.append(files_df, attempt_batch)
            if not is_retry:
                return


def create_raw_loader(stage: Stage, warehouse: Warehouse) -> FileLoader:
    """Create a loader that appends unmodified records from new files to the raw table."""
    return FileLoader(
        stage, warehouse.raw, lambda df, batch: load_raw(df, warehouse, batch)
    )


def create_landing_loader(
    stage: Stage, warehouse: Warehouse, *, skip_landed: bool = False
) -> FileLoader:
    """Create a loader that appends typed records from new files to the landing table.

    Set ``skip_landed`` if another process populated the table. Files already referenced in the landing
    table or its archive are then skipped, at the cost of scanning ``log_file_name`` in each micro-batch.
    """
    preloaded_tables = (warehouse.landing, warehouse.archive) if skip_landed else ()
    return FileLoader(
        stage,
        warehouse.landing,
        lambda df, batch: load_typed(df, warehouse, batch),
        preloaded_tables,
    )
