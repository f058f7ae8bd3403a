"""Operations on DataFrames of inclusive integer ranges: find, merge and resolve overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.operators.joins import (
    estimate_broadcast_bytes,
    apply_bloom_filter,
    salted_join,
)
from playtrail.operators.range_join import RangeIndex
from playtrail.operators.sequences import collapse_runs
from playtrail.sources.scratch import spill

# Window operations on ranges are partitioned into buckets of 2 ** 16 values.
_BUCKET_BITS = 16
# Each range explodes into dozens of blocks and lookups, so cap the input ranges per task.
_RANGES_PER_TASK = 25_000


def find_overlapping_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Return each pair of distinct overlapping ranges, and each duplicated range paired with itself.

    Two ranges overlap if and only if the later one starts inside the earlier one, so this is a range
    join of start points to ranges, and its cost scales with the number of actual overlaps.
    """
    distinct_ranges = (
        ranges.filter(F.col(start) <= F.col(end))
        .groupBy(F.col(start).alias("first_start"), F.col(end).alias("first_end"))
        .agg(F.count("*").alias("copies"))
    )
    second_ranges = distinct_ranges.selectExpr(
        "first_start AS second_start", "first_end AS second_end"
    )
    first = F.array("first_start", "first_end")
    second = F.array("second_start", "second_end")
    return (
        RangeIndex(distinct_ranges, "first_start", "first_end")
        .join(second_ranges, "second_start")
        .filter((first < second) | ((first == second) & (F.col("copies") > 1)))
        .select(
            "first_start",
            "first_end",
            "second_start",
            "second_end",
            (F.least("first_end", "second_end") - F.col("second_start") + 1).alias(
                "shared"
            ),
        )
    )


def merge_adjacent_ranges(
    ranges: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent ranges per key, counting the merged input rows in ``source_rows``.

    Null keys compare equal. Ranges are split at bucket boundaries and merged within each bucket.
    Only the results that touch a boundary, at most two per bucket, are then merged across buckets.
    """
    bucket_start = F.shiftleft("stretch", _BUCKET_BITS)
    bucket_end = bucket_start + (2**_BUCKET_BITS - 1)
    bucket_ids = F.sequence(
        F.shiftright(start, _BUCKET_BITS), F.shiftright(end, _BUCKET_BITS)
    )
    segments = (
        ranges.filter(F.col(start) <= F.col(end))
        .groupBy(*keys, start, end)
        .count()
        .withColumn("stretch", F.explode(bucket_ids))
        .select(
            *keys,
            "stretch",
            F.greatest(start, bucket_start).alias(start),
            F.least(end, bucket_end).alias(end),
            F.when(F.col(start) >= bucket_start, F.col("count"))
            .otherwise(0)
            .alias("source_rows"),
        )
    )
    max_gap = F.lit(1)
    merged = merge_intervals(
        segments, [*keys, "stretch"], start, end, max_gap, "source_rows"
    )
    interior_bucket = F.when(
        (F.col(start) > bucket_start) & (F.col(end) < bucket_end), F.col("stretch")
    )
    merged = merged.withColumn("lane", interior_bucket)
    return merge_intervals(
        merged, [*keys, "lane"], start, end, max_gap, "source_rows"
    ).drop("lane")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: Column,
    weight: str,
) -> DataFrame:
    """Merge intervals with the same key that start at most ``max_gap`` after an earlier one ends.

    The ``weight`` column is summed. All rows for a key are processed in one task, so callers must
    reduce them to a bounded number first.
    """
    key_window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens_run", F.col(start) - previous_max_end > max_gap)
        .withColumn("_run", F.count_if("_opens_run").over(key_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum(weight).alias(weight),
        )
        .drop("_run")
    )


def resolve_overlaps_by_rank(
    ranges: DataFrame, start: str, end: str, rank: Column
) -> DataFrame:
    """Return disjoint ranges that assign each covered value to the range with the lowest ``rank``.

    Each row is a maximal run with one winning rank: ``start``, ``end`` and the rank as ``winner``. The
    winner can only change where a range starts or just after one ends. Joining those boundaries to every
    range that contains them would be quadratic for deeply nested ranges. Instead, each range is split into
    aligned power-of-two blocks, at most two per size. Each block keeps only its lowest rank, and each
    boundary looks up the one block of each size that contains it. Most lookups have no match and are
    filtered out before the shuffle and sort.
    """
    ranked = ranges.filter(F.col(start) <= F.col(end)).select(
        F.col(start).alias("low"), (F.col(end) + 1).alias("high"), rank.alias("winner")
    )
    count, max_width = ranked.agg(
        F.count("*"), F.max(F.col("high") - F.col("low"))
    ).first()
    num_partitions = max(
        ranges.sparkSession.sparkContext.defaultParallelism,
        -(-count // _RANGES_PER_TASK),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit((max_width or 1).bit_length() - 1)))

    # At each level a range covers the blocks in [first_block, past_block). Sibling pairs are
    # covered by the next level, so only an unpaired block at either end is kept.
    block_ranks = spill(
        ranked.repartition(num_partitions)
        .withColumn("level", levels)
        .selectExpr(
            "winner",
            "level",
            "-shiftright(-low, level) AS first_block",
            "shiftright(high, level) AS past_block",
        )
        .filter("first_block < past_block")
        .selectExpr(
            "winner",
            "level",
            "stack(2, first_block, first_block, past_block - 1, past_block) AS (block, edge)",
        )
        .filter("edge % 2 != 0")
        .groupBy("level", "block")
        .agg(F.min("winner").alias("winner"))
    )
    join_keys = ["level", "block"]
    boundaries = ranked.select(
        F.explode(F.array("low", "high")).alias("border")
    ).distinct()
    probes = (
        boundaries.repartition(num_partitions, "border")
        .withColumn("level", levels)
        .withColumn("block", F.expr("shiftright(border, level)"))
    )
    candidates = spill(
        apply_bloom_filter(
            probes,
            block_ranks,
            join_keys,
            estimate_broadcast_bytes(block_ranks.select(*join_keys)),
        )
    )
    winners = (
        salted_join(candidates, block_ranks.hint("merge"), join_keys)
        .select("border", "winner")
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("border")
        .agg(F.min("winner").alias("winner"))
    )
    runs = collapse_runs(
        winners, [], ["border"], F.shiftright("border", _BUCKET_BITS), ["winner"]
    )
    return runs.filter(F.col("winner").isNotNull()).select(
        F.col("first.border").alias(start),
        (F.col("following.border") - 1).alias(end),
        "winner",
    )
