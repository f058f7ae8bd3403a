"""Queries over raw records and staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans import files, records
from playtrail.plans.search import filter_by_login_substring
from playtrail.queries.common import (
    FILE_RECORDS_SQL,
    IS_ARRAY_SQL,
    landed_logs,
    typed_sql,
)
from playtrail.sources.inputs import read_input


def logs_view(spark: SparkSession, data_dir: str, view_name: str = "logs") -> DataFrame:
    """Publish a typed view over the raw records that retains the ``raw_log`` column."""
    return records.publish_view(
        records.project_logs(read_input(spark, data_dir, "game_logs")), view_name
    )


LOGS_VIEW_SQL = f"SELECT agent, datetime_iso8601, user_event, user_login, raw_log FROM {typed_sql()}"


def logs_view_with_ip(
    spark: SparkSession, data_dir: str, view_name: str = "logs"
) -> DataFrame:
    """Replace the typed view with one that includes IP addresses and excludes the original feed."""
    logs_view(spark, data_dir, view_name)
    raw_df = read_input(spark, data_dir, "game_logs")
    return records.publish_view(records.project_logs_with_ip(raw_df), view_name)


LOGS_VIEW_WITH_IP_SQL = f"""
    SELECT ip_address, datetime_iso8601, user_event, user_login, raw_log
    FROM {typed_sql()} WHERE has_address
"""


def search_login(
    spark: SparkSession, data_dir: str, substring: str = "wyrm"
) -> DataFrame:
    """Return records from the updated feed whose login contains ``substring`` (case-insensitive)."""
    raw_df = read_input(spark, data_dir, "game_logs")
    return filter_by_login_substring(records.project_logs_with_ip(raw_df), substring)


SEARCH_LOGIN_SQL = (
    f"FROM ({LOGS_VIEW_WITH_IP_SQL}) WHERE contains(lower(user_login), 'wyrm')"
)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw records of both feeds with the landed rows into a single event history."""
    return records.event_history(
        read_input(spark, data_dir, "game_logs"), landed_logs(spark, data_dir)
    )


UNION_FEEDS_SQL = f"""
    SELECT 'raw' AS origin, agent, ip_address, datetime_iso8601, user_event, user_login
    FROM {typed_sql()}
    UNION ALL
    SELECT 'landed', NULL, ip_address, datetime_iso8601, user_event, user_login FROM landed_logs
"""


def audience_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage by device and version, for records that have a user agent."""
    return records.device_usage(read_input(spark, data_dir, "game_logs"))


AUDIENCE_BY_DEVICE_SQL = f"""
    SELECT device, nullif(product[length(device) + 2:], '') AS version,
        count(*) AS events, count(DISTINCT user_login) AS gamers, max(datetime_iso8601) AS last_seen
    FROM (
        SELECT *, split_part(agent, ' ', 1) AS product, split_part(product, '/', 1) AS device
        FROM {typed_sql()} WHERE agent IS NOT NULL
    )
    GROUP BY 1, 2
"""


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the raw records, with counts and first/last seen times."""
    return records.profile_json_keys(read_input(spark, data_dir, "game_logs"))


FEED_KEY_PROFILE_SQL = f"""
    SELECT entry.key AS json_key,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_kind,
        count(*) AS records, min(datetime_iso8601) AS first_seen, max(datetime_iso8601) AS last_seen
    FROM {typed_sql()}, json_each(try_cast(raw_log AS JSON)) AS entry
    WHERE json_type(try_cast(raw_log AS JSON)) = 'OBJECT'
    GROUP BY ALL
"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records and files that fail schema validation, with one row per reason."""
    return files.get_rejected_rows(
        files.validate_typed_files(read_input(spark, data_dir, "log_files"))
    ).drop("raw_log")


SCHEMA_VIOLATIONS_SQL = f"""
    FROM (
        SELECT log_file_name, log_file_row_id, unnest([
            if(time_text IS NOT NULL AND datetime_iso8601 IS NULL, 'unreadable_time', NULL),
            if(length(user_event) > 25, 'long_event', NULL),
            if(length(user_login) > 200, 'long_login', NULL),
            if(length(ip_address) > 200, 'long_address', NULL),
            if(length(log_file_name) > 200, 'long_file_name', NULL)
        ]) AS reason
        FROM {typed_sql(FILE_RECORDS_SQL)}
    )
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_name, 0, 'malformed_file' FROM log_files WHERE file_text <> '' AND NOT {IS_ARRAY_SQL}
"""


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged file as loaded, pending, empty or malformed."""
    return files.load_status(
        read_input(spark, data_dir, "log_files"), landed_logs(spark, data_dir)
    )


INGEST_STATUS_SQL = f"""
    SELECT file_name,
        CASE WHEN landed > 0 THEN 'loaded'
            WHEN file_text = '' THEN 'empty'
            WHEN NOT {IS_ARRAY_SQL} THEN 'malformed'
            WHEN json_array_length(file_text) = 0 THEN 'empty'
            ELSE 'pending' END AS status,
        coalesce(landed, 0) AS landed_rows, last_loaded
    FROM log_files
    LEFT JOIN (
        SELECT log_file_name, count(*) AS landed, max(load_ltz) AS last_loaded
        FROM landed_logs GROUP BY ALL
    ) ON log_file_name = file_name
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that duplicate an earlier file under another name and would be loaded twice."""
    return files.find_duplicate_files(read_input(spark, data_dir, "log_files"))


REDELIVERED_FILES_SQL = """
    SELECT file_name, last_modified,
        first(file_name) OVER (PARTITION BY file_text ORDER BY last_modified, file_name)
            AS original_file_name,
        strlen(file_text) AS size_bytes
    FROM log_files
    QUALIFY file_name <> original_file_name
"""
