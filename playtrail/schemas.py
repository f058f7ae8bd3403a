"""Table schemas shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if provided."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Fields present in every feed, and fields required for enrichment.
EVENT_FIELDS = ("datetime_iso8601", "user_event", "user_login")
LOG_FIELDS = ("ip_address", *EVENT_FIELDS)

RAW = build_schema(log_file_name=STRING, log_file_row_id=LONG, raw_log=STRING)

LANDING = build_schema(
    log_file_name=STRING,
    log_file_row_id=LONG,
    load_ltz=TIMESTAMP,
    datetime_iso8601=TIMESTAMP_NTZ,
    user_event=STRING,
    user_login=STRING,
    ip_address=STRING,
)

# Maximum length, in characters, of each string column in the landing table.
LANDING_WIDTHS = {
    "log_file_name": 200,
    "user_event": 25,
    "user_login": 200,
    "ip_address": 200,
}

QUARANTINE = build_schema(
    log_file_name=STRING, log_file_row_id=LONG, reason=STRING, raw_log=STRING
)

LOCATIONS = build_schema(
    start_ip_int=LONG,
    end_ip_int=LONG,
    join_key=LONG,
    city=STRING,
    region=STRING,
    country=STRING,
    timezone=STRING,
)
RANGE_BOUNDS = ("start_ip_int", "end_ip_int")
LOCATION_FIELDS = ("city", "region", "country", "timezone")

ENHANCED = build_schema(
    ip_address=STRING,
    gamer_name=STRING,
    game_event_name=STRING,
    game_event_utc=TIMESTAMP_NTZ,
    city=STRING,
    region=STRING,
    country=STRING,
    gamer_ltz_name=STRING,
    game_event_ltz=TIMESTAMP_NTZ,
    dow_name=STRING,
    tod_name=STRING,
)

# Natural key of an event in the enhanced table, independent of its source IP. The timestamp comes
# first because sorts compare the leading column fastest, and timestamps rarely tie.
EVENT_KEY = ("game_event_utc", "gamer_name", "game_event_name")

SESSIONS = build_schema(
    gamer_name=STRING,
    login_utc=TIMESTAMP_NTZ,
    logoff_utc=TIMESTAMP_NTZ,
    game_session_length=LONG,
)

CONSUMED_FILES = build_schema(log_file_name=STRING, consumed_at=TIMESTAMP)

TIME_OF_DAY = build_schema(hour=IntegerType(), tod_name=STRING)

PIPE_POLLS = build_schema(
    poll_id=LONG, pipe_name=STRING, polled_at=TIMESTAMP, pipe_status=STRING
)

TASK_RUNS = build_schema(
    run_id=LONG,
    parent_run_id=LONG,
    database_name=STRING,
    task_name=STRING,
    scheduled_from=STRING,
    state=STRING,
    scheduled_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    error_message=STRING,
)
