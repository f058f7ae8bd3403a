"""Read-only input tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.schemas import (
    CONSUMED_FILES,
    TIMESTAMP,
    LANDING,
    LOCATIONS,
    LONG,
    PIPE_POLLS,
    TASK_RUNS,
    STRING,
    build_schema,
)

INPUT_SCHEMAS = {
    "landed_logs": LANDING,
    "game_logs": build_schema(raw_log=STRING),
    "log_files": build_schema(
        file_name=STRING, last_modified=TIMESTAMP, file_text=STRING
    ),
    "ip_locations": LOCATIONS,
    "ip_location_updates": LOCATIONS,
    "consumed_files": CONSUMED_FILES,
    "task_runs": TASK_RUNS,
    "pipe_polls": PIPE_POLLS,
    "query_log": build_schema(
        query_id=LONG, start_time=TIMESTAMP, user_name=STRING, query_text=STRING
    ),
    "log_repairs": build_schema(
        repair_id=LONG,
        log_file_name=STRING,
        log_file_row_id=LONG,
        repaired_at=TIMESTAMP,
        repaired_text=STRING,
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema to avoid schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
