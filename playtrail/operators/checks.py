"""Data quality checks that report their results in a table instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A check that ``actual``, a scalar query returning one integer or no rows, equals ``expected``."""

    step: str
    actual: DataFrame
    expected: int
    description: str


def evaluate_checks(checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in one query and return one row per check. A null or missing value fails its check."""

    def evaluate_check(check: Check) -> DataFrame:
        one_row = check.actual.sparkSession.sql("SELECT 1")
        return one_row.select(
            check.actual.scalar().cast("long").alias("actual")
        ).select(
            F.lit(check.step).alias("step"),
            F.col("actual").eqNullSafe(check.expected).alias("passed"),
            "actual",
            F.lit(check.expected).cast("long").alias("expected"),
            F.lit(check.description).alias("description"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_check, checks))


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("value"))


def count_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row count of ``before`` minus the row count of ``after``."""
    return count_rows(before).select(
        (F.col("value") - count_rows(after).scalar()).alias("value")
    )


def has_rows(df: DataFrame) -> DataFrame:
    """Return 1 if ``df`` has any rows, else 0."""
    return df.agg((F.count("*") > 0).cast("int").alias("value"))


def any_row_matches(df: DataFrame, condition: Column) -> DataFrame:
    """Return 1 if any row matches the condition, 0 if none does, and null if ``df`` is empty."""
    return df.agg(F.bool_or(condition.eqNullSafe(True)).cast("int").alias("value"))
