"""Extract fields from parsed JSON records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a date and time with optional fractional seconds and UTC offset. Group 1 excludes the offset.
_EVENT_TIME = r"\A((?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}:\d{2})?\z"


def json_field(record: Column, key: str, as_type: str = "string") -> Column:
    """Extract a top-level field. Non-string values extracted as strings are returned as JSON text."""
    return F.try_variant_get(record, f'$["{key}"]', as_type)


def has_key(record: Column, key: str) -> Column:
    """Check whether the record is an object with this top-level key, even if its value is JSON null."""
    return json_field(record, key, "variant").isNotNull()


def typed_field(record: Column, key: str, sql_type: str) -> Column:
    """Extract a top-level field if its type is already ``sql_type``; otherwise return null."""
    value = json_field(record, key, "variant")
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )


def json_kind(sql_type: Column) -> Column:
    """Map a type reported by ``schema_of_variant`` to its JSON type name."""
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.isNotNull(), "number")
    )


def parse_event_time(text: Column) -> Column:
    """Parse an ISO datetime as ``timestamp_ntz`` truncated to microseconds; return null if malformed.

    Devices send UTC, so a trailing offset is ignored rather than applied.
    """
    return F.regexp_extract(text, _EVENT_TIME, 1).try_cast("timestamp_ntz")
