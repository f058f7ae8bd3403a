"""Stream rows from a Python task back to Spark with bounded memory use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

MAX_BATCH_ROWS = 10_000
MAX_BATCH_BYTES = 16 << 20


def bounded_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. Only the last column is measured, so the others must be small."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[-1]) if isinstance(row[-1], (str, bytes)) else 0
        if len(buffer) >= MAX_BATCH_ROWS or buffer_size >= MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
