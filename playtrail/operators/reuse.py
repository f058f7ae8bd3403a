"""Helpers that avoid recomputing expressions and DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.session import fallback_settings

# Without this, even a tiny cached aggregate keeps the full number of shuffle partitions.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter on it, so JSON
    would be reparsed for each predicate. It cannot inline through a generator, and a single-element
    generator adds no rows and stays within whole-stage code generation.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    if df.is_cached:
        yield df
        return
    with fallback_settings(df.sparkSession, _ADAPTIVE_CACHE):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
