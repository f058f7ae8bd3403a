"""Typed views over a raw table, whose ``raw_log`` column holds one JSON record per row.

The original feed identifies the device in ``agent``. The updated feed sends ``ip_address`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.records import has_key, json_field, json_kind, parse_event_time
from playtrail.operators.json_text import with_parsed_json
from playtrail.schemas import EVENT_FIELDS, LOG_FIELDS

ALL_FIELDS = ("agent", *LOG_FIELDS)


def record_field(key: str) -> Column:
    """Extract a top-level field from the parsed ``record`` column; null if missing, null or unparseable."""
    text = json_field(F.col("record"), key)
    return (parse_event_time(text) if key == "datetime_iso8601" else text).alias(key)


def typed_records(raw: DataFrame) -> DataFrame:
    """Parse the fields of both feeds and flag records from the updated feed with ``has_address``.

    The flag is set if the ``ip_address`` key exists, even with a null value. Unused fields are pruned.
    """
    has_address = has_key(F.col("record"), "ip_address").alias("has_address")
    return _parse_raw_log(raw).select(
        *map(record_field, ALL_FIELDS), has_address, *raw.columns
    )


def project_logs(raw: DataFrame) -> DataFrame:
    """Project all records to the original feed's schema, followed by the raw table's columns."""
    return typed_records(raw).select("agent", *EVENT_FIELDS, *raw.columns)


def project_logs_with_ip(raw: DataFrame) -> DataFrame:
    """Return only the updated feed's records in that feed's schema, followed by the raw table's columns."""
    return typed_records(raw).filter("has_address").select(*LOG_FIELDS, *raw.columns)


def publish_view(df: DataFrame, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """Create or replace a temporary view, optionally renaming the columns by position."""
    (df.toDF(*columns) if columns else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def event_history(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Union raw records from both feeds with landed rows, recording the source in ``origin``."""
    from_raw = typed_records(raw).select(F.lit("raw").alias("origin"), *ALL_FIELDS)
    from_landing = landed.select(F.lit("landed").alias("origin"), *LOG_FIELDS)
    return from_raw.unionByName(from_landing, allowMissingColumns=True)


def device_usage(raw: DataFrame) -> DataFrame:
    """Events and gamers per device and version, from an ``agent`` such as 'Box/3.1 (console)'."""
    return (
        project_logs(raw)
        .filter(F.col("agent").isNotNull())
        .groupBy(
            F.regexp_extract("agent", r"^[^/ ]*", 0).alias("device"),
            F.nullif(F.regexp_extract("agent", r"^[^/ ]*/([^ ]*)", 1), F.lit("")).alias(
                "version"
            ),
        )
        .agg(
            F.count("*").alias("events"),
            F.countDistinct("user_login").alias("gamers"),
            F.max("datetime_iso8601").alias("last_seen"),
        )
    )


def profile_json_keys(raw: DataFrame) -> DataFrame:
    """Report the record count and time range per top-level key and JSON type to detect schema drift."""
    entries = F.col("record").try_cast("map<string,variant>")
    return (
        _parse_raw_log(raw)
        .select(record_field("datetime_iso8601"), "record")
        .select("datetime_iso8601", F.explode(entries).alias("json_key", "value"))
        .select(
            "datetime_iso8601",
            "json_key",
            F.schema_of_variant("value").alias("sql_type"),
        )
        .groupBy("json_key", json_kind(F.col("sql_type")).alias("json_kind"))
        .agg(
            F.count("*").alias("records"),
            F.min("datetime_iso8601").alias("first_seen"),
            F.max("datetime_iso8601").alias("last_seen"),
        )
    )


def _parse_raw_log(raw: DataFrame) -> DataFrame:
    return with_parsed_json(raw, "raw_log", "record")
