"""Streaming jobs that pair a streaming DataFrame with a micro-batch handler."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtrail.session import tuned_for_small_files
from playtrail.sources.tables import Batch

DEFAULT_INTERVAL = timedelta(minutes=5)

BatchHandler = Callable[[DataFrame, Batch], object]


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one micro-batch per trigger, for jobs that discover their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def every(interval: timedelta) -> Iterator[None]:
    """Yield immediately, then once per interval. Skip the wait if the caller overruns the interval."""
    while True:
        next_run_at = time.monotonic() + interval.total_seconds()
        yield
        time.sleep(max(0.0, next_run_at - time.monotonic()))


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job that resumes from its checkpoint.

    Spark replays the last micro-batch after a failure. Handlers pass the ``Batch`` to their target
    tables, which skip batches that are already committed. This provides exactly-once semantics.
    """

    rows: DataFrame
    handle: BatchHandler
    checkpoint: str

    def start(self, interval: timedelta = DEFAULT_INTERVAL) -> StreamingQuery:
        """Start a query that polls for input every ``interval`` until stopped, idling if there is none."""
        interval_ms = interval // timedelta(milliseconds=1)
        return (
            self._writer().trigger(processingTime=f"{interval_ms} milliseconds").start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with tuned_for_small_files(self.rows.sparkSession):
            query = self._writer().trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so batches from a new checkpoint are never skipped.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError("streaming jobs need PySpark's pinned thread mode")
            self.handle(batch_df, Batch(query_id, batch_id))

        return self.rows.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
