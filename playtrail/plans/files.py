"""Parse whole files (``file_name``, ``file_text``) into validated records with lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.records import json_field, json_kind
from playtrail.operators.joins import salted_join
from playtrail.operators.json_text import split_arrays, with_parsed_json
from playtrail.operators.reuse import with_columns_once
from playtrail.plans.records import record_field
from playtrail.schemas import LANDING_WIDTHS, LOG_FIELDS, RAW
from playtrail.sources.scratch import spill

LINEAGE = ("log_file_name", "log_file_row_id")
# Sentinel row ID that refers to the entire file.
WHOLE_FILE = 0

MALFORMED_FILE = "malformed_file"
UNREADABLE_RECORD = "unreadable_record"
UNREADABLE_TIME = "unreadable_time"
TOO_LONG_REASONS = {
    "user_event": "long_event",
    "user_login": "long_login",
    "ip_address": "long_address",
    "log_file_name": "long_file_name",
}


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into ``raw_log`` strings with the file name and 1-based position.

    A file that is not exactly one valid JSON array yields one row at position ``WHOLE_FILE`` with a null
    ``raw_log``. A zero-byte file yields no rows.
    """
    return split_arrays(files, "file_name", "file_text").toDF(*RAW.names)


def with_null_lineage(records: DataFrame) -> DataFrame:
    """Add null lineage columns so ``raw_log`` records with no staged file match the raw table."""
    return records.withColumns(dict.fromkeys(LINEAGE, F.lit(None)))


def validate_raw_records(records: DataFrame) -> DataFrame:
    """Add rejection ``reasons`` to rows for the raw table. Only malformed files are rejected."""
    return records.withColumn(
        "reasons", _rejection_reasons({MALFORMED_FILE: F.col("raw_log").isNull()})
    )


def validate_typed_files(files: DataFrame) -> DataFrame:
    """Split files into records and validate them for the landing table; see ``validate_records``."""
    return validate_records(split_records(files))


def validate_records(records: DataFrame) -> DataFrame:
    """Parse raw records into typed rows with all rejection ``reasons``. Rejected rows keep their ``raw_log``."""
    has_timestamp = json_field(F.col("record"), "datetime_iso8601").isNotNull()
    is_record = F.col("raw_log").isNotNull()
    rejection_rules = {
        MALFORMED_FILE: ~is_record,
        UNREADABLE_RECORD: is_record & F.col("record").isNull(),
        UNREADABLE_TIME: F.col("datetime_iso8601").isNull() & has_timestamp,
        **{
            reason: is_record & (F.length(name) > LANDING_WIDTHS[name])
            for name, reason in TOO_LONG_REASONS.items()
        },
    }
    parsed = with_parsed_json(records, "raw_log", "record")
    typed = with_columns_once(parsed, **{key: record_field(key) for key in LOG_FIELDS})
    return typed.withColumn("reasons", _rejection_reasons(rejection_rules)).select(
        *LINEAGE,
        *LOG_FIELDS,
        F.when(F.col("reasons") != "", F.col("raw_log")).alias("raw_log"),
        "reasons",
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reasons") == "").drop("reasons")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return one row per rejected record and rejection ``reason``."""
    reason = F.explode(F.split("reasons", ",")).alias("reason")
    return validated.filter(F.col("reasons") != "").select(*LINEAGE, reason, "raw_log")


def describe_records(records: DataFrame) -> DataFrame:
    """Return each raw record from well-formed files with its JSON type and key count."""
    return (
        with_parsed_json(
            records.filter(F.col("raw_log").isNotNull()), "raw_log", "record"
        )
        .withColumn("sql_type", F.schema_of_variant("record"))
        .select(
            *LINEAGE,
            json_kind(F.col("sql_type")).alias("json_kind"),
            F.array_size(
                F.map_keys(F.col("record").try_cast("map<string,variant>"))
            ).alias("key_count"),
            "raw_log",
        )
    )


def load_status(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify each file as 'loaded', 'empty', 'malformed' or 'pending'.

    Files are validated before the join, so their contents are never shuffled.
    """
    content_status = (
        split_records(files)
        .groupBy(F.col("log_file_name").alias("file_name"))
        .agg(
            F.when(F.max("log_file_row_id") == WHOLE_FILE, "malformed")
            .otherwise("pending")
            .alias("content")
        )
    )
    load_stats = landed.groupBy(F.col("log_file_name").alias("file_name")).agg(
        F.count("*").alias("landed_rows"), F.max("load_ltz").alias("last_loaded")
    )
    status = F.coalesce(
        F.when(F.col("landed_rows") > 0, "loaded"), "content", F.lit("empty")
    )
    return (
        files.select("file_name")
        .join(content_status, "file_name", "left")
        .join(load_stats, "file_name", "left")
        .withColumn("landed_rows", F.zeroifnull("landed_rows"))
        .select("file_name", status.alias("status"), "landed_rows", "last_loaded")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same content as an earlier file, ordered by ``last_modified``, then name.

    Each file is read once and then compared by its SHA-256 digest.
    """
    digests = spill(
        files.select(
            "file_name",
            "last_modified",
            F.octet_length("file_text").cast("long").alias("size_bytes"),
            F.unhex(F.sha2("file_text", 256)).alias("content"),
        )
    )
    originals = (
        digests.groupBy("content")
        .agg(
            F.min(F.struct("last_modified", "file_name")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("content", F.col("original.file_name").alias("original_file_name"))
    )
    return (
        salted_join(digests, originals, ["content"])
        .filter("file_name != original_file_name")
        .select("file_name", "last_modified", "original_file_name", "size_bytes")
    )


def _rejection_reasons(rules: dict[str, Column]) -> Column:
    """Return the comma-separated names of the matching rejection rules, or an empty string for a valid row."""
    return F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in rules.items())
    )
