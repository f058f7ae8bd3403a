"""Aggregation helpers for reports: totals, dimension grids, rankings and frequent values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.operators.joins import sketch_frequent_hashes
from playtrail.sources.scratch import spill


def build_dimension_grid(spark: SparkSession, **dimensions: Sequence[str]) -> DataFrame:
    """Build the Cartesian product of small, fixed lists of dimension values.

    Union it with a report's input before grouping so that empty groups appear in the result.
    """
    grid = spark.sql("SELECT 1")
    for name, labels in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(labels))))
    return grid.select(*dimensions)


def count_by_key_per_table(
    keys: Sequence[Column | str], **tables: DataFrame
) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table.

    The tables are unioned and aggregated together, which takes one shuffle and no join.
    """
    tagged = (
        df.select(*keys, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    combined = reduce(DataFrame.unionByName, tagged)
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return combined.groupBy(*combined.columns[:-1]).agg(*counts)


def count_before_and_after(
    apply_change: Callable[[], None], read: Callable[[], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Run ``apply_change`` and return per-key counts of ``read()`` as ``rows_before`` and ``rows_after``."""
    before = spill(read().groupBy(*keys).agg(F.count("*").alias("rows_before")))
    apply_change()
    after = read().select(*keys, F.lit(1).alias("rows_after"))
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    return before.unionByName(after, allowMissingColumns=True).groupBy(*keys).agg(*sums)


def with_total(summary: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the grand total of ``value_col`` to an aggregated DataFrame. Spark reuses the existing shuffle."""
    return summary.withColumn(output_col, summary.agg(F.sum(value_col)).scalar())


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def frequent_values(df: DataFrame, column: str, one_in_n: int) -> DataFrame:
    """Return the values found in at least ``1 / one_in_n`` of non-null rows, with ``count`` and ``total``.

    Bounded-size sketches first find the heavy hitter candidates. There are no false negatives, since a value
    that meets the threshold overall meets it in at least one group of partitions. A second pass counts the
    candidates exactly and puts all other values in one group, so the distinct values are never shuffled.
    """
    value_hash = F.xxhash64(column)
    values = df.select(column).filter(F.col(column).isNotNull())
    sketches = sketch_frequent_hashes(values, value_hash, 2 * one_in_n)
    candidates = sketches.select(
        F.explode("frequent.item").alias("candidate")
    ).distinct()
    counts = (
        values.join(F.broadcast(candidates), value_hash == F.col("candidate"), "left")
        .groupBy(F.when(F.col("candidate").isNotNull(), F.col(column)).alias(column))
        .count()
    )
    return with_total(counts, "count", "total").filter(
        F.col(column).isNotNull() & (F.col("count") * one_in_n >= F.col("total"))
    )
