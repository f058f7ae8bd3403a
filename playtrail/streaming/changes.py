"""Change streams that read a table with Spark's file source and track progress only in its checkpoint."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from playtrail.sources.folders import Folder, escape_glob
from playtrail.sources.tables import Table
from playtrail.streaming.job import BatchHandler, StreamJob

PENDING = "pending"
IN_PROGRESS = "in progress"
CONSUMED = "consumed"

_STREAMS = "streams"


class ChangeStream:
    """Delivers each appended row once to a single consumer. Deletes and compactions are ignored.

    The first use of a ``name`` creates the stream, and later uses resume from its checkpoint. A new
    stream skips the table's existing rows unless ``with_existing`` is set. Truncating or replacing the
    table resets the stream.
    """

    def __init__(self, table: Table, name: str, *, with_existing: bool = False) -> None:
        self.table = table
        self._state = f"{_STREAMS}/{name}"
        self._checkpoint = Folder(table.spark, table.state_path(self._state))
        if not with_existing and not self._checkpoint.exists("metadata"):
            self.consumer(lambda df, batch: None).catch_up()

    @classmethod
    def all_of(cls, table: Table) -> list[ChangeStream]:
        """List the change streams created on a table."""
        names = Folder(table.spark, table.state_path(_STREAMS)).names()
        return [cls(table, name, with_existing=True) for name in names]

    def progress(self, files: Iterable[str]) -> dict[str, str]:
        """Return the processing state of each given data file, according to the checkpoint log."""
        last_committed_id = max(map(int, self._checkpoint.names("commits")), default=-1)
        batch_id_by_file = {}
        for log_file in sorted(
            self._checkpoint.names("sources/0"),
            key=lambda name: -int(name.split(".")[0]),
        ):
            for entry in map(
                json.loads,
                self._checkpoint.read_text(f"sources/0/{log_file}").splitlines()[1:],
            ):
                batch_id_by_file[
                    "/".join(entry["path"].split("/")[-self.table.depth :])
                ] = entry["batchId"]
            if log_file.endswith(".compact"):
                break
        states = {
            file: CONSUMED if batch_id <= last_committed_id else IN_PROGRESS
            for file, batch_id in batch_id_by_file.items()
        }
        return {file: states.get(file, PENDING) for file in files}

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the checkpoint."""
        states = self.progress(self.table.files())
        return self.table.read(
            [file for file, state in states.items() if state != CONSUMED]
        )

    def has_data(self) -> bool:
        """Return whether any rows are pending."""
        return not self.pending().isEmpty()

    def rewind(self) -> None:
        """Reset the checkpoint so that all of the table's current rows are pending again."""
        self.table.reset_state(self._state)

    def consumer(self, handler: BatchHandler, columns: Sequence[str] = ()) -> StreamJob:
        """Create a job that passes pending rows to ``handler`` and advances the checkpoint on success.

        Spark cannot push column pruning into a micro-batch's scan, so pass ``columns`` if few are needed.
        """
        self._checkpoint.make()
        reader = self.table.spark.readStream.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        stream_df = reader.parquet(escape_glob(self.table.path)).select(
            *(columns or self.table.schema.names)
        )
        return StreamJob(stream_df, handler, self._checkpoint.path)
