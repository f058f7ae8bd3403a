"""Sort keys for selecting one row per group with ``min`` instead of a window function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort by ``columns`` with nulls last, keeping each accessible by name."""
    return [
        field
        for column in columns
        for field in (F.col(column).isNull().alias(f"_no_{column}"), F.col(column))
    ]
