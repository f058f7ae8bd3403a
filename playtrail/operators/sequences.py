"""Skew-resistant window operations that avoid sending all rows for a key to one task.

A window partitioned only by key stalls on a hot key, such as a shared login with a third of the rows.
Every operator here takes a ``bucket``: a non-null number that is non-decreasing in the sort order, such
as the hour of an event. Rows are first processed per key and bucket. Only the first and last row of each
bucket, or one aggregate per bucket, are then combined across the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_stretch"
# Second-pass partition column: the bucket for interior rows, null for all of a key's boundary rows.
_LANE = "_lane"


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the adjacent rows with the same key, or null.

    ``order_by`` must be unique within a key.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, _LANE).orderBy(*order_by)
    prev_row, next_row = F.lag(row), F.lead(row)
    is_interior = F.col("previous").isNotNull() & F.col("following").isNotNull()
    return (
        df.withColumn(_BUCKET, bucket)
        .withColumns(
            {
                "previous": prev_row.over(bucket_window),
                "following": next_row.over(bucket_window),
            }
        )
        .withColumn(_LANE, F.when(is_interior, F.col(_BUCKET)))
        .select(
            *df.columns,
            F.coalesce("previous", prev_row.over(boundary_window)).alias("previous"),
            F.coalesce("following", next_row.over(boundary_window)).alias("following"),
        )
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with equal ``value_cols`` (null-safe) into one row.

    Returns the keys, the values, the run's ``length``, and two structs of the ``order_by`` columns:
    ``first`` for the run's first row and ``following`` for the next run's first row, or null.
    ``order_by`` must be unique within a key.
    """
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy("first")
    boundary_window = Window.partitionBy(*keys, _LANE).orderBy("first")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.col("value")
    position = F.col("position")

    partial_runs = (
        df.select(
            *keys,
            bucket.alias(_BUCKET),
            F.struct(*order_by).alias("first"),
            F.struct(*value_cols).alias("value"),
        )
        .select(
            "*",
            F.row_number().over(bucket_window).alias("position"),
            (F.count("*").over(full_bucket_window) + 1).alias("past_end"),
            value.eqNullSafe(F.lag(value).over(bucket_window)).alias("repeats"),
        )
        .filter(~F.col("repeats"))
        .select(
            "*",
            (
                F.coalesce(F.lead(position).over(bucket_window), "past_end") - position
            ).alias("length"),
            F.lead("first").over(bucket_window).alias("following"),
        )
        .withColumn(
            _LANE,
            F.when((position > 1) & F.col("following").isNotNull(), F.col(_BUCKET)),
        )
    )
    continues_run = (position == 1) & value.eqNullSafe(
        F.lag(value).over(boundary_window)
    )
    following = F.coalesce("following", F.lead("first").over(boundary_window))
    return (
        partial_runs.withColumns({"opens_run": ~continues_run, "following": following})
        .withColumn("run", F.count_if("opens_run").over(boundary_window))
        .groupBy(*keys, _LANE, "run", "value")
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max_by("following", "first").alias("following"),
        )
        .select(*keys, "value.*", "length", "first", "following")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running ``aggregate(value_col)`` per key, up to and including the current row.

    ``aggregate`` must also be valid on its own partial results, as ``sum`` and ``max`` are. ``combine``
    must merge two partial results the same way, where the first may be null. Keys must not be null.
    """
    bucketed = df.withColumn(_BUCKET, bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed.groupBy(*keys, _BUCKET)
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *keys,
            _BUCKET,
            aggregate(value_col).over(preceding_buckets).alias("_carried"),
        )
    )
    running_agg = aggregate(value_col).over(
        Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
    )
    return bucketed.join(prefix_aggs, [*keys, _BUCKET]).select(
        *df.columns, combine(F.col("_carried"), running_agg).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of the non-null column ``value_col`` per key, including the current row."""

    def add(prefix_sum: Column, running_sum: Column) -> Column:
        return F.coalesce(prefix_sum, F.lit(0)) + running_sum

    return with_running_aggregate(
        df, keys, order_by, bucket, F.sum, add, value_col, output_col
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key, including the current row and ignoring nulls.

    With a struct whose first field is a timestamp, this forward-fills the latest known value.
    """
    return with_running_aggregate(
        df, keys, order_by, bucket, F.max, F.greatest, value_col, output_col
    )
