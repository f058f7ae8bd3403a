"""Deterministic random keys for assigning rows to groups, and bounded samples for model fitting."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANDOM_KEY_RANGE = 1 << 64
_OVERSAMPLING = 4


def with_random_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add a 64-bit random key, ``lot``, that differs per row, even for duplicates and null ``doc_id`` values.

    Keys derive from each row's index in its source file, so they are stable across task retries. Rows not
    read from a file may arrive in a different order on retry, so they are sorted within partitions first.
    """
    try:
        row_index = docs.metadataColumn("_metadata")["row_index"]
        docs.select(row_index)
    except AnalysisException:
        docs, row_index = (
            docs.sortWithinPartitions(*docs.columns),
            F.monotonically_increasing_id(),
        )
    return docs.withColumn(
        "lot", F.xxhash64("doc_id", F.spark_partition_id(), row_index, F.lit(seed))
    )


def sample_bottom_k(
    df: DataFrame, random_key: Column, k: int, total_rows: int
) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``random_key``, a signed 64-bit hash.

    Every partition sends its own bottom ``k`` rows to a single node. To keep that transfer from growing
    with the partition count, rows whose key is far too high to be sampled are filtered out first. The
    threshold is based on ``total_rows``, the approximate input row count.
    """
    threshold = (
        min(
            _RANDOM_KEY_RANGE * _OVERSAMPLING * k // max(total_rows, 1),
            _RANDOM_KEY_RANGE - 1,
        )
        - _RANDOM_KEY_RANGE // 2
    )
    return df.filter(random_key <= threshold).orderBy(random_key).limit(k)
