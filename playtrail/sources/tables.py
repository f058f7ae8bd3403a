"""Plain Parquet tables updated through staged writes and renames.

A table directory contains only the current data, so any Parquet reader can read it. Spark cannot
overwrite files that it is reading, and a job that fails during an overwrite loses data. Each write is
therefore staged next to the table, then committed by replacing the files or partitions of the same names::

    enhanced/logs_enhanced/day=2024-03-18/part-00000.parquet
    enhanced/_logs_enhanced/ready/<commit>/      fully staged, commit in progress
    enhanced/_logs_enhanced/retired/<commit>/    data replaced by the commit

The next writer completes any interrupted commit. Files are never deleted, so set a retention policy on
``retired``. Tables support one writer at a time and require a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrail.schemas import LONG, TIMESTAMP_NTZ, build_schema
from playtrail.session import fallback_settings, tuned_for_small_files
from playtrail.sources.folders import Folder, escape_glob

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Write modes: overwrite the table, overwrite specific partitions, replace specific files, or append.
_WHOLE = "whole"
_PARTITIONS = "partitions"
_FILES = "files"
_ADDED = "added"

# Spark's Parquet reader skips row groups using min/max statistics for numbers, but not for TIMESTAMP_NTZ.
# Tables partitioned on a TIMESTAMP_NTZ column therefore also store it as epoch seconds and sort by that.
_EPOCH_SECOND = "epoch_second"

# Without concurrent output writers, Spark sorts each task's rows by output partition before writing.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# By default, a union of single-partition DataFrames has one partition and runs as a single task.
_TASK_PER_BRANCH = {"spark.sql.unionOutputPartitioning": "false"}
# Limit the number of coalesced output files per job to keep the query plan small.
_PIECES_PER_JOB = 128
_COMPACT_FILES = {"spark.sql.parquet.compression.codec": "zstd"}

Span = tuple[int, int]
Filter = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Identifies a streaming micro-batch. Commits are named after it, which makes writes idempotent."""

    query_id: str
    number: int


class Partitioning(NamedTuple):
    """A partition column ``name``, derived by applying ``value`` to the source ``column``."""

    name: str
    column: str
    value: Callable[[Column], Column]

    def folder(self) -> Column:
        """Return an expression for each row's partition directory name."""
        partition_value = self.value(F.col(self.column)).cast("string")
        return F.concat(
            F.lit(f"{self.name}="),
            F.coalesce(partition_value, F.lit(NULL_PARTITION_VALUE)),
        )


def by_day(column: str) -> Partitioning:
    """Partition by the date of a TIMESTAMP_NTZ column."""
    return Partitioning("day", column, lambda ts: ts.cast("date"))


def hash_partitioning(column: str, num_buckets: int) -> Partitioning:
    """Partition into ``num_buckets`` buckets by the hash of a column."""
    return Partitioning(
        "bucket", column, lambda value: F.pmod(F.xxhash64(value), F.lit(num_buckets))
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )


class Table:
    """A Parquet table with a declared schema. Reads return no rows until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        # Depth of the data files below the table directory.
        self.depth = 2 if partitioning else 1
        self.is_timed = (
            bool(partitioning) and schema[partitioning.column].dataType == TIMESTAMP_NTZ
        )
        self.path = Folder(spark, path).path
        parent, _, self.name = self.path.rpartition("/")
        self._parent, self._work = Folder(spark, f"{parent}/"), f"_{self.name}"
        self.retired_path = self._parent.child(f"{self._work}/retired")

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._parent.exists(self.name)

    def changed_at(self) -> int:
        """Return the last modification time in epoch milliseconds, or 0 if the table never changed."""
        retired_dir = f"{self._work}/retired"
        return (
            self._parent.modified(retired_dir)
            if self._parent.exists(retired_dir)
            else 0
        )

    def state_path(self, name: str) -> str:
        """Return a path for job state tied to this table. A full overwrite also resets that state."""
        return f"{self.path}/_state/{name}"

    def reset_state(self, name: str) -> None:
        """Move the state at ``state_path(name)`` to the ``retired`` directory."""
        if self._parent.exists(state_dir := f"{self.name}/_state/{name}"):
            self._parent.move(state_dir, f"{self._work}/retired/{uuid4().hex}")

    def files(self) -> list[str]:
        """List the data files as paths relative to the table directory."""
        return self._parent.names(self.name, self.depth)

    def may_hold(self, partitions: Collection[str] | None) -> Column:
        """Return a predicate for whether a row's partition exists in the table.

        Rows must belong to ``partitions``. The predicate is always true if ``partitions`` is None.
        """
        if partitions is None:
            return F.lit(True)
        existing = [
            partition
            for partition in partitions
            if self._parent.exists(f"{self.name}/{partition}")
        ]
        return (
            F.lit(True)
            if len(existing) == len(partitions)
            else self.partitioning.folder().isin(existing)
        )

    def file_size(self, file: str) -> int:
        """Return the size in bytes of a data file listed by ``files``."""
        return self._parent.size(f"{self.name}/{file}")

    def files_holding(self, row_filter: Filter) -> list[str]:
        """List the files containing at least one row that passes ``row_filter``."""
        return [
            row[0]
            for row in row_filter(self._with_file())
            .select("_file")
            .distinct()
            .collect()
        ]

    def second(self) -> Column:
        """Return the partitioning timestamp as epoch seconds. Requires ``is_timed``."""
        return F.expr(
            f"bigint(`{self.partitioning.column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )

    def read(
        self,
        subpaths: Collection[str] | None = None,
        spans: Sequence[Span] | None = None,
    ) -> DataFrame:
        """Read the table, or the given partitions or files. Consume the result before they are rewritten.

        If the table ``is_timed``, ``spans`` (ascending epoch-second ranges) limits the result to rows
        whose timestamp is within a range or null.
        """
        entries = (
            [self.name]
            if subpaths is None
            else (f"{self.name}/{subpath}" for subpath in subpaths)
        )
        paths = [
            escape_glob(self._parent.child(entry))
            for entry in entries
            if self._parent.exists(entry)
        ]
        schema = (
            self.schema
            if spans is None
            else build_schema(self.schema, **{_EPOCH_SECOND: LONG})
        )
        with tuned_for_small_files(self.spark):
            df = self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return (
            df
            if spans is None
            else df.filter(
                f"{_EPOCH_SECOND} IS NULL OR {_spans_predicate_sql(spans)}"
            ).drop(_EPOCH_SECOND)
        )

    def holds(self, batch: Batch | None) -> bool:
        """Complete any interrupted commit, then return whether ``batch`` is already committed."""
        self.settle()
        return batch is not None and self._parent.exists(
            f"{self._work}/retired/{_batch_commit_name(batch)}"
        )

    def settle(self) -> None:
        """Complete any interrupted commit. Call this before a read-modify-write operation."""
        for commit_name in self._parent.names(f"{self._work}/ready"):
            self._swap_in(commit_name)

    def create(self, df: DataFrame, *, replace: bool = False) -> None:
        """Create the table from ``df``. Raise if it already exists, unless ``replace`` is set."""
        self.settle()
        if self._parent.names(self.name) and not replace:
            raise FileExistsError(
                f"table {self.path} exists; pass replace=True to replace it"
            )
        self.overwrite(df)

    def append(
        self, df: DataFrame, batch: Batch | None = None, *, clustered: bool = False
    ) -> list[str]:
        """Append ``df`` to the table and return the new files.

        Set ``clustered`` to skip the shuffle when each task already has rows for only a few partitions.
        """
        if self.holds(batch):
            return []
        staging_dir = self._draft(df, _ADDED, clustered)
        added_files = self._parent.names(staging_dir, self.depth)
        self._publish(staging_dir, batch)
        return added_files

    def append_row(self, **values: object) -> None:
        """Append a single row, such as a log entry."""
        self.append(_single_row_df(self.spark, values))

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, which must cover every row of ``df``."""
        if self.holds(batch):
            return
        staging_dir = self._draft(df, _WHOLE if partitions is None else _PARTITIONS)
        if partitions is not None:
            if unexpected := set(self._parent.names(staging_dir)) - set(partitions):
                raise ValueError(
                    f"rows lie outside the partitions to overwrite, in {sorted(unexpected)}"
                )
            for partition in partitions:
                self._parent.make(f"{staging_dir}/{partition}")
        self._publish(staging_dir, batch)

    def truncate(self) -> None:
        """Remove all rows, and reset the table's load history and change stream checkpoints."""
        self.overwrite(self.read([]))

    def rewrite_files(
        self, groups: Sequence[Sequence[str]], row_filter: Filter = lambda df: df
    ) -> None:
        """Rewrite each group of files as a single file containing the rows that pass ``row_filter``.

        The output keeps the name and modification time of the group's first file. Spark's file source
        tracks files by these, so streams that already consumed the group do not reprocess it, and other
        streams receive the remaining rows.
        """
        if not groups:
            return
        work_dir = self._new_work()
        if all(len(group) == 1 for group in groups):
            file_mapping = [
                {"_file": file, "piece": group_id}
                for group_id, (file,) in enumerate(groups)
            ]
            # Safe to broadcast: the mapping is already in driver memory.
            mapping_df = F.broadcast(
                self.spark.createDataFrame(pa.Table.from_pylist(file_mapping))
            )
            df = row_filter(
                self._with_file([entry["_file"] for entry in file_mapping]).join(
                    mapping_df, "_file"
                )
            )
            files_by_group = self._write_as_read(
                df.select(*self.schema.names, "piece"), work_dir
            )
        else:
            files_by_group = self._write_gathered(
                [*enumerate(row_filter(self.read(group)) for group in groups)], work_dir
            )
        for group_id, (first_file, *other_files) in enumerate(groups):
            for file in files_by_group.get(group_id, ()):
                self._parent.set_modified(
                    file, self._parent.modified(f"{self.name}/{first_file}")
                )
                self._parent.move(file, f"{work_dir}/{_FILES}/{first_file}")
            for file in (first_file, *other_files):
                if not self._parent.exists(f"{work_dir}/{_FILES}/{file}"):
                    self._parent.touch(f"{work_dir}/{_FILES}/{file}")
        self._publish(f"{work_dir}/{_FILES}")

    def _write_as_read(self, df: DataFrame, work_dir: str) -> dict[int, list[str]]:
        """Write each file group (``piece``) without a shuffle, then coalesce groups split across tasks."""
        output_df = df.withColumn(_EPOCH_SECOND, self.second()) if self.is_timed else df
        files_by_group = self._write_pieces(output_df, f"{work_dir}/_as_read")
        reader = self.spark.read.schema(self.schema)
        split_groups = [
            (
                group_id,
                reader.parquet(
                    *(escape_glob(self._parent.child(file)) for file in files)
                ),
            )
            for group_id, files in files_by_group.items()
            if len(files) > 1
        ]
        return files_by_group | self._write_gathered(split_groups, work_dir)

    def _write_gathered(
        self, groups: Sequence[tuple[int, DataFrame]], work_dir: str
    ) -> dict[int, list[str]]:
        """Write each group in its own task. Rows are buffered for sorting only if the table ``is_timed``."""
        files_by_group: dict[int, list[str]] = {}
        for offset in range(0, len(groups), _PIECES_PER_JOB):
            group_dfs = (
                df.coalesce(1).select(
                    *self.schema.names, F.lit(group_id).alias("piece")
                )
                for group_id, df in groups[offset : offset + _PIECES_PER_JOB]
            )
            combined_df = self._sorted(reduce(DataFrame.union, group_dfs), "piece")
            with fallback_settings(self.spark, _TASK_PER_BRANCH):
                files_by_group |= self._write_pieces(
                    combined_df, f"{work_dir}/_new/{offset}"
                )
        return files_by_group

    def _write_pieces(self, df: DataFrame, output_dir: str) -> dict[int, list[str]]:
        with fallback_settings(self.spark, _UNSORTED_WRITES | _COMPACT_FILES):
            df.write.option("maxRecordsPerFile", 0).partitionBy("piece").parquet(
                self._parent.child(output_dir)
            )
        files_by_group: dict[int, list[str]] = {}
        for file in self._parent.names(output_dir, 2):
            group_id = int(file.partition("/")[0].removeprefix("piece="))
            files_by_group.setdefault(group_id, []).append(f"{output_dir}/{file}")
        return files_by_group

    def _with_file(self, subpaths: Collection[str] | None = None) -> DataFrame:
        relative_path = F.substring_index("_metadata.file_path", "/", -self.depth)
        return self.read(subpaths).withColumn("_file", relative_path)

    def _sorted(self, df: DataFrame, partition_col: str) -> DataFrame:
        if self.is_timed:
            return df.withColumn(_EPOCH_SECOND, self.second()).sortWithinPartitions(
                partition_col, _EPOCH_SECOND
            )
        return df

    def _new_work(self) -> str:
        return f"{self._work}/drafts/{uuid4().hex}"

    def _draft(self, df: DataFrame, mode: str, clustered: bool = False) -> str:
        staging_dir = f"{self._new_work()}/{mode}"
        df = conform_schema(df, self.schema)
        path = self._parent.child(staging_dir)
        if not self.partitioning:
            with fallback_settings(df.sparkSession, _COMPACT_FILES):
                df.write.parquet(path)
            return staging_dir
        partition_col, source_col, transform = self.partitioning
        output_df = df.withColumn(partition_col, transform(F.col(source_col)))
        if not clustered:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", partition_col)
        with tuned_for_small_files(df.sparkSession), fallback_settings(
            df.sparkSession, _COMPACT_FILES
        ):
            self._sorted(output_df, partition_col).write.partitionBy(
                partition_col
            ).parquet(path)
        return staging_dir

    def _publish(self, staging_dir: str, batch: Batch | None = None) -> None:
        commit_name = _batch_commit_name(batch) if batch else uuid4().hex
        self._parent.move(
            staging_dir.rpartition("/")[0], f"{self._work}/ready/{commit_name}"
        )
        self._swap_in(commit_name)

    def _swap_in(self, commit_name: str) -> None:
        """Move each staged entry into the table, first moving out any existing entry of the same name.

        Empty entries act as tombstones: they remove the existing entry without replacing it.
        """
        ready_dir = f"{self._work}/ready/{commit_name}"
        backup_dir = f"{ready_dir}/_replaced-{uuid4().hex}"
        for mode in self._parent.names(ready_dir):
            staging_dir = f"{ready_dir}/{mode}"
            if mode == _ADDED and self.partitioning:
                self._adopt_new_partitions(staging_dir)
            depth = 1 if mode == _PARTITIONS else self.depth
            has_content = self._parent.size if mode == _FILES else self._parent.names
            for entry in (
                [""] if mode == _WHOLE else self._parent.names(staging_dir, depth)
            ):
                source, target = (
                    f"{base_dir}/{entry}".rstrip("/")
                    for base_dir in (staging_dir, self.name)
                )
                if mode != _ADDED and self._parent.exists(target):
                    self._parent.move(target, f"{backup_dir}/{target}")
                is_empty = mode != _ADDED and not has_content(source)
                self._parent.move(
                    source, f"{ready_dir}/_empty/{target}" if is_empty else target
                )
        if not self._parent.names(self.name):
            # Write an empty Parquet file so that other readers can infer the schema.
            placeholder_dir = (
                f"{self.path}/{self.partitioning.name}={NULL_PARTITION_VALUE}"
                if self.partitioning
                else self.path
            )
            self.read([]).write.mode("append").parquet(placeholder_dir)
        self._parent.move(ready_dir, f"{self._work}/retired/{commit_name}")

    def _adopt_new_partitions(self, staging_dir: str) -> None:
        """Move each new partition into the table with a single rename, regardless of its file count."""
        for partition in self._parent.names(staging_dir):
            if not self._parent.exists(target := f"{self.name}/{partition}"):
                self._parent.move(f"{staging_dir}/{partition}", target)


def _spans_predicate_sql(spans: Sequence[Span]) -> str:
    """Build a SQL predicate that binary-searches ascending ranges for a row's epoch second."""
    if len(spans) <= 1:
        return next(
            (f"{_EPOCH_SECOND} BETWEEN {start} AND {end}" for start, end in spans),
            "false",
        )
    earlier = spans[: len(spans) // 2]
    later = spans[len(spans) // 2 :]
    is_earlier = f"{_EPOCH_SECOND} < {later[0][0]}"
    return f"({is_earlier} AND {_spans_predicate_sql(earlier)} OR NOT {is_earlier} AND {_spans_predicate_sql(later)})"


def _batch_commit_name(batch: Batch) -> str:
    return f"{batch.query_id}-{batch.number}"


def _single_row_df(spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
    return spark.sql("SELECT 1").select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
