"""The stage: a directory tree of incoming log files, each containing one JSON array of records."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from urllib.parse import quote

from pyarrow import RecordBatch, compute, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from playtrail.operators.batches import bounded_batches
from playtrail.operators.json_text import array_elements
from playtrail.schemas import RAW
from playtrail.sources.folders import Folder


class Stage:
    """Lists and reads staged files on the executors, with support for arbitrary file names.

    Spark's built-in file sources skip names that start with a dot or underscore and fail on colons, so
    tasks use PyArrow file systems instead. Files must appear atomically and be immutable: upload them
    elsewhere and rename them into the stage.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Folder(spark, path).path

    @property
    def arrow_uri(self) -> str:
        """The stage path as a PyArrow-compatible URI."""
        return quote(self.path.replace("s3a://", "s3://", 1), safe=":/@")

    def list_files(
        self, names: Sequence[str] = ("",), fanout_depth: int = 2
    ) -> DataFrame:
        """List ``file_name``, ``size_bytes`` and ``last_modified`` for ``names`` (by default, all files).

        Directories are expanded recursively, and a missing name raises an error. Directories in the first
        ``fanout_depth`` levels are distributed across tasks, which then list their subtrees.
        """
        entries_df = self.spark.sql("SELECT 1").select(
            F.explode(F.lit(list(dict.fromkeys(names))).cast("array<string>")).alias(
                "name"
            ),
            *(
                F.lit(None).cast("long").alias(col_name)
                for col_name in ("size", "modified")
            ),
        )
        schema = entries_df.schema
        num_partitions = self.spark.sparkContext.defaultParallelism
        for _ in range(fanout_depth):
            entries_df = entries_df.mapInArrow(
                _make_file_lister(self.arrow_uri, recursive=False), schema
            )
            entries_df = entries_df.repartition(num_partitions, "name")
        return entries_df.mapInArrow(
            _make_file_lister(self.arrow_uri, recursive=True), schema
        ).select(
            F.col("name").alias("file_name"),
            F.col("size").alias("size_bytes"),
            F.timestamp_seconds("modified").alias("last_modified"),
        )

    def read(self, names: Sequence[str] = ("",)) -> DataFrame:
        """Read records from ``names`` (by default, all files) using the raw table schema.

        A file that is not exactly one valid JSON array yields one row at position 0 with no ``raw_log``.
        """
        return self.read_listed(self.list_files(names))

    def read_listed(self, files_df: DataFrame) -> DataFrame:
        """Like ``read``, but for a file listing. Files are repartitioned evenly regardless of directory."""
        uri, schema = self.arrow_uri, to_arrow_schema(RAW)

        def read_records(batches: Iterator[RecordBatch]) -> Iterator[tuple]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for name in batch["file_name"].to_pylist():
                    with filesystem.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as stream:
                        text = stream.read().decode(errors="replace")
                    yield from ((name, *element) for element in array_elements(text))

        shuffle_partitions = int(
            self.spark.conf.get("spark.sql.shuffle.partitions", "1")
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, shuffle_partitions
        )
        repartitioned_df = files_df.select("file_name").repartition(
            num_partitions, "file_name"
        )
        return repartitioned_df.mapInArrow(
            lambda batches: bounded_batches(read_records(batches), schema), RAW
        )


def _make_file_lister(uri: str, *, recursive: bool):
    """Return a ``mapInArrow`` function that replaces each entry whose size is null with its listing."""

    def expand_entries(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(compute.is_valid(batch["size"]))
            names = batch["name"].filter(compute.is_null(batch["size"])).to_pylist()
            entries = (
                entry
                for name in names
                for entry in _walk(filesystem, root, name, recursive)
            )
            yield from bounded_batches(entries, batch.schema)

    return expand_entries


def _walk(
    filesystem: fs.FileSystem, root: str, name: str, recursive: bool
) -> Iterator[tuple]:
    path_info = filesystem.get_file_info(f"{root}/{name}".rstrip("/"))
    if path_info.type == fs.FileType.NotFound:
        if name:
            raise FileNotFoundError(f"the stage has no {name}")
        return
    for info in (
        [path_info] if path_info.is_file else _list_children(filesystem, path_info.path)
    ):
        rel_path = info.path[len(root) + 1 :]
        if info.is_file:
            yield rel_path, info.size, info.mtime_ns // 10**9
        elif info.type == fs.FileType.Directory:
            yield from (
                _walk(filesystem, root, rel_path, True)
                if recursive
                else [(rel_path, None, None)]
            )


def _list_children(filesystem: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Only local paths are streamed, as Arrow has no paginated remote listing."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(directory))
