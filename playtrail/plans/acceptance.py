"""Deployment acceptance checks, one for each pipeline stage from raw records to dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.checks import (
    Check,
    any_row_matches,
    count_difference,
    count_rows,
    has_rows,
)
from playtrail.plans import operations
from playtrail.plans.search import filter_by_time_slot, search_text

# LIKE pattern matching SQL statements that bucket session lengths.
BUCKETING_STATEMENT = "%case when game_session_length < 10%"


@dataclass(frozen=True)
class Expectations:
    """Expected values for the dataset used in acceptance checks."""

    first_feed_records: int = 250
    known_gamer_suffix: str = "wyrm"
    saturday_evening_events: int = 2


def acceptance_checks(
    records: DataFrame,
    enhanced: DataFrame,
    task_runs: DataFrame,
    pipe_polls: DataFrame,
    query_log: DataFrame,
    expected: Expectations = Expectations(),
) -> list[Check]:
    """Build the seven checks for ``evaluate_checks``. ``records`` is the raw table's ``typed_records``."""
    saturday_evenings = filter_by_time_slot(enhanced, "Sat", "Early evening")
    is_known_gamer = F.col("gamer_name").endswith(expected.known_gamer_suffix)
    task_name = F.col("task_name")
    polls = operations.parse_polls(pipe_polls)
    return [
        Check(
            "typed_times",
            count_rows(records.filter(F.col("datetime_iso8601").isNotNull())),
            expected.first_feed_records,
            "Raw records have a readable, zone-less time",
        ),
        Check(
            "view_filtered",
            count_difference(records, records.filter("has_address")),
            expected.first_feed_records,
            "The address view hides the records of the first feed",
        ),
        Check(
            "saturday_evening",
            count_rows(saturday_evenings.filter(is_known_gamer)),
            expected.saturday_evening_events,
            "The known gamer's events fall on a Saturday evening in local time",
        ),
        Check(
            "merge_has_run",
            has_rows(task_runs.filter(task_name == operations.MERGE_TASK)),
            1,
            "The run log knows the merge",
        ),
        Check(
            "scheduled_load",
            any_row_matches(
                task_runs.filter(task_name == operations.LOAD_TASK),
                operations.succeeded_on_schedule(),
            ),
            1,
            "A file load has finished without being started by hand",
        ),
        Check(
            "pipe_running",
            polls.agg(F.zeroifnull(operations.at_latest_poll("is_running"))),
            1,
            "The latest poll found its loader at work",
        ),
        Check(
            "buckets_queried",
            has_rows(search_text(query_log, "query_text", BUCKETING_STATEMENT)),
            1,
            "Someone has asked for session lengths in buckets",
        ),
    ]
