"""Equi-joins that handle key skew on the left side."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from playtrail.functions.literals import sql_list

BROADCAST_LIMIT_SETTING = "spark.playtrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5
# Only the hottest keys are salted; the rest are left to adaptive query execution.
MAX_HOT_KEYS = 1000

# The number of 64-bit words per Bloom filter block, and the size of a block in a broadcast table.
_FILTER_WORDS = 4
_FILTER_BLOCK_BYTES = 24 + 8 * _FILTER_WORDS
# A build side larger than this multiple of the broadcast limit would saturate the filter.
_FILTER_MAX_SIZE_RATIO = 50

# Per-partition sketches are merged into this many groups, each by its own task.
_SKETCH_GROUPS = 32
_SKETCH_CAPACITY_FACTOR = 10


class KeyProfile(NamedTuple):
    """The estimated broadcast size in bytes of a DataFrame's keys, and the hashes of its hot keys."""

    size: int
    hot: list[int]


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a broadcast table. Supports scalars and arrays of numbers or dates."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += F.coalesce(8 * F.array_size(field.name), F.lit(0))
    return size


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes this library broadcasts for a single join."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df`` in bytes, using a single pass."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def profile_keys(df: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Estimate the size of the key columns and detect hot keys in one pass, using a bounded-size sketch."""
    df, num_salts = df.select(*(F.col(f"`{key}`") for key in keys)), _salts(
        df.sparkSession
    )
    top_k = min(4 * num_salts, MAX_HOT_KEYS)
    size = F.sum(row_bytes(df)).alias("size")
    sketches = sketch_frequent_hashes(df, F.expr(_digest(keys)), top_k, size).collect()
    counts = Counter()
    for sketch in sketches:
        counts.update(dict(sketch.frequent))
    threshold = (
        HOT_PARTITION_SHARE * sum(sketch.rows for sketch in sketches) / num_salts
    )
    hot_hashes = [
        key_hash
        for key_hash, count in counts.most_common(MAX_HOT_KEYS)
        if count > threshold
    ]
    return KeyProfile(sum(sketch.size for sketch in sketches), hot_hashes)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
    right_bytes: float | None = None,
    selective: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Use a broadcast join if ``right`` fits the broadcast limit, otherwise a salted join.

    Pass ``right_bytes`` if an upper bound on its size is already known. Set ``selective`` for an inner or
    semi join that matches few left rows, to drop most unmatched rows with a Bloom filter before the
    shuffle. See ``salted_join`` for the other parameters.
    """
    if right_bytes is None:
        right_bytes = estimate_broadcast_bytes(right)
    if right_bytes <= broadcast_limit(left.sparkSession):
        return _join(left, F.broadcast(right), keys, how, condition, null_safe)
    if selective and how in ("inner", "semi"):
        left = apply_bloom_filter(left, right, keys, right_bytes)
    # Spark estimates from file size, ignoring compression and replicated rows, and might still broadcast.
    right = right.hint("merge")
    return salted_join(
        left, right, keys, how, condition=condition, null_safe=null_safe, hot=hot
    )


def apply_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_bytes: float
) -> DataFrame:
    """Keep the left rows whose key is in ``right``, plus false positives, without shuffling ``left``.

    The Bloom filter is stored as a table with as many blocks as fit the broadcast limit. Each key sets one
    bit in each word of its block. If ``right`` would saturate the filter, ``left`` is returned unchanged.
    """
    limit = broadcast_limit(left.sparkSession)
    if right_bytes > _FILTER_MAX_SIZE_RATIO * limit:
        return left
    key_hash = _digest(keys)
    num_blocks = max(1, limit // _FILTER_BLOCK_BYTES)
    block = F.expr(
        f"shiftrightunsigned({key_hash}, {6 * _FILTER_WORDS}) % {num_blocks}"
    )
    masks = {
        f"_word{n}": F.expr(f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))")
        for n in range(_FILTER_WORDS)
    }
    bloom = right.groupBy(block.alias("_block")).agg(
        *(F.bit_or(masks[word]).alias(word) for word in masks)
    )
    bit_checks = (F.col(word).bitwiseAND(masks[word]) != 0 for word in masks)
    return left.join(
        F.broadcast(bloom), [block == F.col("_block"), *bit_checks], "semi"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` to reduce skew.

    ``hot`` lists the hot key hashes and is computed by ``profile_keys`` if omitted. Left rows with a hot
    key are salted by file position or input partition, which also spreads exact duplicates and is stable
    across task retries. The matching right rows are replicated for every salt. The result equals that of
    a plain join regardless of which keys are treated as hot.

    ``keys`` must have the same names and types on both sides, and appear once in the result.
    ``condition`` is an additional join predicate, and ``null_safe`` lets null keys match each other.
    """
    if hot is None:
        hot = profile_keys(left, keys).hot
    if not hot:
        return _join(left, right, keys, how, condition, null_safe)

    is_hot = F.expr(f"{_digest(keys)} IN ({sql_list(hot)})")
    salt_col = _unique_column_name("_salt", left, right)
    num_salts = _salts(left.sparkSession)
    salted = left.withColumn(
        salt_col,
        F.when(is_hot, F.pmod(_salt_source(left), F.lit(num_salts))).otherwise(0),
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = right.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
    return _join(salted, replicated, [*keys, salt_col], how, condition, null_safe).drop(
        salt_col
    )


def sketch_frequent_hashes(
    df: DataFrame, hash_expr: Column, top_k: int, *extra_aggs: Column
) -> DataFrame:
    """Return ``rows``, the ``top_k`` ``frequent`` hashes and ``extra_aggs`` per group of input partitions."""
    frequent = F.expr(
        f"approx_top_k(_digest, {top_k}, {_SKETCH_CAPACITY_FACTOR * top_k})"
    )
    return (
        df.withColumns(
            {"_digest": hash_expr, "_share": F.spark_partition_id() % _SKETCH_GROUPS}
        )
        .groupBy("_share")
        .agg(F.count("*").alias("rows"), frequent.alias("frequent"), *extra_aggs)
        .drop("_share")
    )


def _salts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_source(df: DataFrame) -> Column:
    """Return a hash of each row's file path and row index, falling back to its partition ID.

    Spark treats the partition ID as nondeterministic, which blocks pushdown of later filters to the scan.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        position_hash = F.hash(metadata["file_path"], metadata["row_index"])
        df.select(position_hash)
    except AnalysisException:
        return F.spark_partition_id()
    return position_hash


def _unique_column_name(name: str, left: DataFrame, right: DataFrame) -> str:
    existing_names = {column.lower() for column in (*left.columns, *right.columns)}
    while name.lower() in existing_names:
        name += "_"
    return name


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    null_safe: bool,
) -> DataFrame:
    """Join on keys with the same names on both sides, preserving the left side's column order."""
    right_keys = {
        key: _unique_column_name(f"_right_{key}", left, right) for key in keys
    }
    predicates = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), predicates, how).drop(
        *right_keys.values()
    )
