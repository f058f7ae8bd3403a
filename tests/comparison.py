"""Compare a query's result with a SQL statement that DuckDB runs over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playtrail.sources.inputs import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each input table."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.execute("SET timezone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that ``result`` has the same schema and rows, including duplicates, as the SQL output.

    Row order is ignored, and doubles are rounded to eight decimal places.
    """
    with connect(data_dir) as connection:
        connection.register(
            "result", result if isinstance(result, pa.Table) else result.toArrow()
        )
        connection.execute("CREATE TABLE actual AS FROM result")
        connection.execute(f"CREATE TABLE expected AS {statement}")

        def get_schema(table: str) -> list[tuple[str, str]]:
            return [
                row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()
            ]

        def diff_rows(table: str, other: str) -> list[tuple]:
            select_list = ", ".join(
                f'round("{name}", 8)' if dtype == "DOUBLE" else f'"{name}"'
                for name, dtype in get_schema(table)
            )
            diff_sql = f"SELECT {select_list} FROM {table} EXCEPT ALL SELECT {select_list} FROM {other}"
            return connection.execute(
                f"FROM ({diff_sql}) ORDER BY ALL LIMIT 5"
            ).fetchall()

        assert get_schema("actual") == get_schema("expected"), (
            get_schema("actual"),
            get_schema("expected"),
        )
        unexpected = diff_rows("actual", "expected")
        missing = diff_rows("expected", "actual")
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"
