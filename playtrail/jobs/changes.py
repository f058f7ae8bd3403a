"""Row-level table operations. Each touches only the affected partitions or files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import (
    broadcast_limit,
    lookup_join,
    estimate_broadcast_bytes,
    row_bytes,
)
from playtrail.operators.keys import find_new_rows
from playtrail.sources.tables import Batch, Span, Table
from playtrail.streaming.changes import ChangeStream

SMALL_FILE_BYTES = 32 << 20

# Target size of a compacted file, as a multiple of the small-file threshold.
_TARGET_SIZE_FACTOR = 4
_MIN_GAP_SECONDS = 3600
_MAX_GAPS = 31


class KeyStats(NamedTuple):
    """Partitions and time ranges that may contain a set of keys (if known), and the keys' size in bytes."""

    partitions: list[str] | None
    spans: list[Span] | None
    size: int


def compute_key_stats(table: Table, keys: DataFrame) -> KeyStats:
    """Compute key statistics in one pass, including each day's min and max time if partitioned by day."""
    if not table.partitioning or table.partitioning.column not in keys.columns:
        return KeyStats(None, None, estimate_broadcast_bytes(keys))
    time_bounds = (
        [F.min(table.second()), F.max(table.second())] if table.is_timed else []
    )
    stats = (
        keys.groupBy(table.partitioning.folder())
        .agg(F.sum(row_bytes(keys)), *time_bounds)
        .collect()
    )
    spans = (
        _merge_spans([row[2:] for row in stats if row[2] is not None])
        if time_bounds
        else None
    )
    return KeyStats([row[0] for row in stats], spans, sum(row[1] for row in stats))


def filter_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is not in the table; see ``playtrail.operators.keys.find_new_rows``."""
    table.settle()
    if not table.exists():
        return df
    partitions, spans, key_bytes = compute_key_stats(table, df.select(*keys))
    return find_new_rows(
        df,
        table.read(partitions, spans),
        keys,
        null_safe=null_safe,
        key_bytes=key_bytes,
    )


def replace_rows(
    table: Table,
    delete_keys: DataFrame,
    to_write: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Delete the rows that match ``delete_keys`` on all of its columns, and insert ``to_write``."""
    table.settle()
    partitions = None
    if table.exists():
        partitions, _, key_bytes = compute_key_stats(
            table, delete_keys.union(to_write.select(*delete_keys.columns))
        )
        if partitions and key_bytes > broadcast_limit(table.spark):
            delete_keys = delete_keys.filter(table.may_hold(partitions))
            key_bytes = estimate_broadcast_bytes(delete_keys)
        if key_bytes > broadcast_limit(table.spark):
            delete_keys = delete_keys.distinct()
        existing = table.read(partitions)
        retained = lookup_join(
            existing,
            delete_keys,
            delete_keys.columns,
            "anti",
            null_safe=True,
            right_bytes=key_bytes,
        )
        to_write = retained.unionByName(to_write)
    table.overwrite(to_write, partitions, batch)


def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``updates``, replacing all existing rows with the same key."""
    replace_rows(table, updates.select(*keys), updates)


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where the condition is true, including pending rows. Rows where it is null are kept."""
    table.settle()
    files = table.files_holding(lambda df: df.filter(condition))
    table.rewrite_files(
        [[file] for file in files], lambda df: df.filter(~condition.eqNullSafe(True))
    )


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact files smaller than ``small_bytes`` until each partition has at most one.

    Compaction is transparent to change streams. Rows that a stream has consumed are never merged into
    the same file as rows it has not, so pending rows may remain in a separate small file.
    """
    table.settle()
    while groups := _group_small_files(table, small_bytes):
        table.rewrite_files(groups)


def backup_table(table: Table, path: str) -> Table:
    """Create a deep copy of a table at ``path`` that shares no files with the original."""
    backup = Table(table.spark, path, table.schema, table.partitioning)
    table.settle()
    backup.create(table.read())
    return backup


def _group_small_files(table: Table, small_bytes: int) -> list[list[str]]:
    file_sizes = {
        file: size
        for file in table.files()
        if (size := table.file_size(file)) < small_bytes
    }
    stream_states = (
        stream.progress(file_sizes).values() for stream in ChangeStream.all_of(table)
    )
    cumulative_bytes = defaultdict(int)
    groups = defaultdict(list)
    for file, *states in zip(file_sizes, *stream_states):
        group_key = (file.rpartition("/")[0], *states)
        groups[
            group_key,
            cumulative_bytes[group_key] // (_TARGET_SIZE_FACTOR * small_bytes),
        ].append(file)
        cumulative_bytes[group_key] += file_sizes[file]
    return [group for group in groups.values() if len(group) > 1]


def _merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort time ranges and merge them across gaps too short or too numerous to be worth filtering on."""
    spans = sorted(spans)
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(spans)
        if start - end >= _MIN_GAP_SECONDS
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS]
    boundaries = (
        sorted([spans[0][0], *chain(*widest_gaps), spans[-1][1]]) if spans else []
    )
    return list(zip(boundaries[0::2], boundaries[1::2]))
