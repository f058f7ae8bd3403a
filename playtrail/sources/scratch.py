"""Scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtrail.session import fallback_settings

# Shuffle files are not reused after materialization, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# By default, Parquet buffers 100 rows before checking the page size, regardless of row size.
_EARLY_PAGE_SIZE_CHECK = {"parquet.page.size.row.check.min": "1"}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"{tempfile.gettempdir()}/playtrail-{sc.applicationId}"
    return f"{base_dir.rstrip('/')}/playtrail-{label}-{uuid4().hex}"


class ScratchTable:
    """A DataFrame eagerly materialized as Parquet in a new shared scratch directory.

    This truncates lineage, and the data survives executor loss. Unlike a checkpoint it is columnar, so
    later reads benefit from column pruning and the optimizer has accurate size statistics. As a context
    manager, it returns the materialized DataFrame and deletes the files on exit.
    """

    def __init__(self, df: DataFrame, *partition_by: str) -> None:
        self._spark = df.sparkSession
        self._folder = scratch_folder(self._spark, "spill")
        with fallback_settings(self._spark, _SHUFFLE_CLEANUP):
            df.write.options(**_EARLY_PAGE_SIZE_CHECK).parquet(
                self._folder, partitionBy=list(partition_by)
            )
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self, partition: str = "") -> None:
        """Delete the table, or one ``column=value`` partition. Call only once the data is no longer needed."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{partition}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def spill(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a ``ScratchTable`` and read it back."""
    return ScratchTable(df).rows
