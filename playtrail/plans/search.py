"""Filter rows by text, and enhanced events by local weekday and time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import (
    TIMES_OF_DAY,
    HOURS_PER_WEEK,
    WEEKDAYS,
    hour_of_week,
)
from playtrail.operators.reuse import with_columns_once

# Upper bound on the absolute UTC offset of any time zone.
_MAX_UTC_OFFSET_HOURS = 18


def search_text(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where the entire value of ``column`` matches a case-sensitive SQL ``LIKE`` pattern."""
    return df.filter(F.col(column).like(pattern))


def filter_by_login_substring(logs: DataFrame, substring: str) -> DataFrame:
    """Return rows whose ``user_login`` contains ``substring``, ignoring case.

    In a view over raw records, a substring of ASCII letters must appear literally in the JSON unless it
    uses Unicode escapes. Prefiltering on the raw text avoids parsing most records.
    """

    def contains_substring(column: str) -> Column:
        return F.lower(column).contains(F.lower(F.lit(substring)))

    if "raw_log" in logs.columns and substring.isascii() and substring.isalpha():
        logs = logs.filter(
            contains_substring("raw_log") | F.col("raw_log").contains("\\u")
        )
    return logs.filter(contains_substring("user_login"))


def may_match_time_slot(utc: Column, weekday: str, time_of_day: str) -> Column:
    """Return whether a UTC time could match the local weekday and time of day in some zone; about 25% do."""
    first_hour, last_hour = TIMES_OF_DAY[time_of_day]
    earliest_utc_hour = (
        WEEKDAYS.index(weekday) * 24 + first_hour - _MAX_UTC_OFFSET_HOURS
    )
    hours_after_earliest = F.pmod(
        hour_of_week(utc) - earliest_utc_hour, F.lit(HOURS_PER_WEEK)
    )
    return hours_after_earliest <= last_hour - first_hour + 2 * _MAX_UTC_OFFSET_HOURS


def filter_by_time_slot(
    enhanced: DataFrame, weekday: str, time_of_day: str
) -> DataFrame:
    """Filter enhanced events by local weekday and one of the default time-of-day labels.

    When ``enhanced`` is computed on the fly, the ``may_match_time_slot`` predicate is pushed below the
    range join, so most events are never geolocated.
    """
    candidates = enhanced.filter(
        may_match_time_slot(F.col("game_event_utc"), weekday, time_of_day)
    )
    in_slot = (F.col("dow_name") == weekday) & (F.col("tod_name") == time_of_day)
    return (
        with_columns_once(candidates, _in_slot=in_slot)
        .filter("_in_slot")
        .drop("_in_slot")
    )
