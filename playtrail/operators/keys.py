"""Key-based deduplication: select rows with new keys, or the earliest or minimum rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.operators.joins import (
    broadcast_limit,
    lookup_join,
    apply_bloom_filter,
    profile_keys,
    salted_join,
)


def find_new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the source rows, including duplicates, whose key is not in ``target``.

    A key containing a null is always new unless ``null_safe`` is set. An anti join can only broadcast
    its right side, which here is the large one. So if the source keys fit the broadcast limit
    (``key_bytes``, estimated if omitted), a semi join first reduces the target keys to a subset of them,
    and the target is scanned but never shuffled. Otherwise the target is pre-filtered with a Bloom filter.
    """
    source_keys = source.select(*keys)
    target_keys = target.select(*keys)
    key_bytes, hot = (
        profile_keys(source, keys) if key_bytes is None else (key_bytes, None)
    )
    if key_bytes <= broadcast_limit(source.sparkSession):
        target_keys = lookup_join(
            target_keys,
            source_keys,
            keys,
            "semi",
            null_safe=null_safe,
            right_bytes=key_bytes,
        )
    else:
        target_keys = apply_bloom_filter(target_keys, source_keys, keys, key_bytes)
    target_keys = target_keys.distinct()
    return lookup_join(
        source,
        target_keys,
        keys,
        "anti",
        null_safe=null_safe,
        right_bytes=key_bytes,
        hot=hot,
    )


def rank_new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    num_partitions: int,
) -> DataFrame:
    """Return the source rows whose key is not in ``target``, with a dense ``rank`` per key by ``order_by``.

    Null keys compare equal. Both sides share one shuffle on a ``bucket`` derived from the key, such as its
    minute. This keeps neighbouring rows together so they compress well. Buckets must not be skewed.
    """
    combined = source.withColumn("_is_new", F.lit(True)).unionByName(
        target.select(*keys, F.lit(False).alias("_is_new")), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys, "_stretch").orderBy("_is_new", *order_by)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        combined.withColumn("_stretch", bucket)
        .repartition(num_partitions, "_stretch")
        .withColumns(
            {
                "rank": F.dense_rank().over(key_window),
                "_key_is_new": F.first("_is_new").over(running_window),
            }
        )
        .filter("_key_is_new")
        .select(*source.columns, "rank")
    )


def keep_earliest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the rows with the minimum ``order_col`` per key, including ties. Null keys compare equal."""
    earliest = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return salted_join(df, earliest, [*keys, order_col], "semi", null_safe=True)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], *fields: Column | str
) -> DataFrame:
    """Return the ``fields`` of the first row per key when ordered by those fields.

    Uses an aggregate rather than a window, so partial aggregation reduces duplicates before the shuffle.
    """
    min_row = F.min(F.struct(*fields)).alias("_lowest")
    return df.groupBy(*keys).agg(min_row).select(*keys, "_lowest.*")
