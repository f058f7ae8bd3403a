"""Pipeline monitoring queries: tasks, loaders, the merge cursor and acceptance checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators.checks import evaluate_checks
from playtrail.plans import operations
from playtrail.plans.acceptance import BUCKETING_STATEMENT, acceptance_checks
from playtrail.plans.enrichment import enrich
from playtrail.plans.records import typed_records
from playtrail.plans.search import search_text
from playtrail.queries.common import (
    ENRICHED_RAW_SQL,
    ip_locations,
    landed_logs,
    typed_sql,
)
from playtrail.sources.inputs import read_input
from playtrail.sources.scratch import spill

_log = logging.getLogger(__name__)


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows not yet consumed by the incremental merge, and log whether any are pending."""
    landed_df = landed_logs(spark, data_dir)
    backlog_df = spill(
        operations.find_pending_files(
            landed_df, read_input(spark, data_dir, "consumed_files")
        )
    )
    _log.info("no change is pending" if backlog_df.isEmpty() else "changes are pending")
    return operations.get_pending_rows(landed_df, backlog_df)


PENDING_CHANGES_SQL = """
    FROM landed_logs AS landed
    WHERE NOT EXISTS (
        FROM consumed_files AS taken
        WHERE taken.log_file_name = landed.log_file_name AND consumed_at >= load_ltz
    )
"""


def merge_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load-to-merge delay in seconds and the number of unconsumed files per load date."""
    consumed_files_df = read_input(spark, data_dir, "consumed_files")
    return operations.consumption_delays(
        landed_logs(spark, data_dir), consumed_files_df
    )


MERGE_DELAY_BY_DAY_SQL = """
    SELECT timezone('UTC', loaded)::DATE AS load_date, count(*) AS files,
        count(*) - count(delay) AS never_consumed, avg(delay) AS mean_delay, max(delay) AS max_delay
    FROM (
        SELECT min(load_ltz) AS loaded, date_diff('second', min(load_ltz), min(consumed_at)) AS delay
        FROM landed_logs LEFT JOIN consumed_files USING (log_file_name)
        GROUP BY log_file_name
    )
    GROUP BY 1
"""


def pipe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file loader is running, based on its status polls."""
    return operations.loader_health(read_input(spark, data_dir, "pipe_polls"))


_POLLS_SQL = """(
    SELECT *,
        if(json_type(answer, '$.executionState') = 'VARCHAR', answer ->> '$.executionState', NULL)
            AS execution_state,
        if(json_type(answer, '$.pendingFileCount') IN ('BIGINT', 'UBIGINT'),
            try_cast(answer ->> '$.pendingFileCount' AS BIGINT), NULL) AS pending_files,
        if(execution_state = 'RUNNING', 1, 0) AS is_running
    FROM (SELECT *, try_cast(pipe_status AS JSON) AS answer FROM pipe_polls)
)"""

PIPE_HEALTH_SQL = f"""
    SELECT pipe_name, count(*) OVER pipe AS polls, (sum(is_running) OVER pipe)::BIGINT AS running_polls,
        polled_at AS last_polled_at, execution_state, pending_files, is_running
    FROM {_POLLS_SQL}
    WINDOW pipe AS (PARTITION BY pipe_name)
    QUALIFY row_number() OVER (PARTITION BY pipe_name ORDER BY polled_at DESC, poll_id DESC) = 1
"""


def pipe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each file loader was reported paused, stalled or stopped."""
    return operations.find_outages(read_input(spark, data_dir, "pipe_polls"))


PIPE_OUTAGES_SQL = f"""
    SELECT pipe_name, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
        min(polled_at) AS down_since, count(*) FILTER (is_running = 0) AS polls,
        max(polled_at) FILTER (is_running = 1) AS running_again_at
    FROM (
        SELECT *, sum(is_running) OVER (PARTITION BY pipe_name ORDER BY polled_at DESC, poll_id DESC) AS spell
        FROM {_POLLS_SQL} WHERE execution_state IS NOT NULL
    )
    GROUP BY pipe_name, spell HAVING polls > 0
"""


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each task's runs by trigger and state, and flag whether a scheduled run has succeeded."""
    return operations.summarize_runs(read_input(spark, data_dir, "task_runs"))


RUN_HISTORY_SUMMARY_SQL = """
    SELECT database_name, task_name, scheduled_from, state, count(*) AS runs,
        max(scheduled_time) AS last_scheduled,
        avg((epoch_us(completed_time) - epoch_us(scheduled_time)) / 1e6) AS mean_seconds,
        max(((scheduled_from, state) = ('SCHEDULE', 'SUCCEEDED'))::INTEGER)
            OVER (PARTITION BY database_name, task_name) AS succeeded_on_schedule
    FROM task_runs GROUP BY 1, 2, 3, 4
"""


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's streaks of consecutive failures, with their recovery times."""
    return operations.find_failure_streaks(read_input(spark, data_dir, "task_runs"))


TASK_FAILURE_STREAKS_SQL = """
    SELECT first(run_id ORDER BY scheduled_time, run_id) AS first_run_id, database_name, task_name,
        min(scheduled_time) AS failing_since, count(*) FILTER (state = 'FAILED') AS failures,
        max(scheduled_time) FILTER (state = 'SUCCEEDED') AS recovered_at
    FROM (
        SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER (
            PARTITION BY database_name, task_name ORDER BY scheduled_time DESC, run_id DESC) AS spell
        FROM task_runs WHERE state IN ('FAILED', 'SUCCEEDED')
    )
    GROUP BY database_name, task_name, spell HAVING failures > 0
"""


def task_run_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every chained or retried run back to its root run."""
    return operations.trace_run_chains(read_input(spark, data_dir, "task_runs"))


TASK_RUN_CHAINS_SQL = """
    WITH RECURSIVE chains AS (
        SELECT run_id, run_id AS root_run_id, task_name AS root_task, 0 AS depth,
            parent_run_id IS NOT NULL AS orphaned, scheduled_time AS started
        FROM task_runs
        WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM task_runs)
        UNION ALL
        SELECT child.run_id, root_run_id, root_task, depth + 1, orphaned, started
        FROM chains JOIN task_runs AS child ON child.parent_run_id = chains.run_id
    )
    SELECT run_id, root_run_id, root_task, depth, orphaned,
        floor((epoch_us(completed_time) - epoch_us(started)) / 1000)::BIGINT AS elapsed_ms
    FROM task_runs LEFT JOIN chains USING (run_id)
"""


def search_query_log(
    spark: SparkSession, data_dir: str, pattern: str = BUCKETING_STATEMENT
) -> DataFrame:
    """Return logged statements that match a ``LIKE`` pattern (by default, session bucketing queries)."""
    return search_text(read_input(spark, data_dir, "query_log"), "query_text", pattern)


SEARCH_QUERY_LOG_SQL = f"FROM query_log WHERE query_text LIKE '{BUCKETING_STATEMENT}'"


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on all layers and logs, returning actual and expected values."""
    raw_df, task_runs_df, pipe_polls_df, query_log_df = (
        read_input(spark, data_dir, name)
        for name in ("game_logs", "task_runs", "pipe_polls", "query_log")
    )
    typed_df = spill(typed_records(raw_df).drop("raw_log", "agent"))
    enhanced_df = enrich(typed_df, ip_locations(spark, data_dir))
    return evaluate_checks(
        acceptance_checks(
            typed_df, enhanced_df, task_runs_df, pipe_polls_df, query_log_df
        )
    )


CHECK_OUTCOMES_SQL = f"""
    SELECT step, actual IS NOT DISTINCT FROM expected AS passed,
        actual::BIGINT AS actual, expected::BIGINT AS expected
    FROM (
        SELECT 'typed_times' AS step, 250 AS expected, count(datetime_iso8601) AS actual FROM {typed_sql()}
        UNION ALL
        SELECT 'view_filtered', 250, count(*) FILTER (NOT has_address) FROM {typed_sql()}
        UNION ALL
        SELECT 'saturday_evening', 2, count(*) FROM {ENRICHED_RAW_SQL}
        WHERE ends_with(gamer_name, 'wyrm') AND (dow_name, tod_name) = ('Sat', 'Early evening')
        UNION ALL
        SELECT 'merge_has_run', 1, sign(count(*)) FROM task_runs WHERE task_name = 'LOAD_LOGS_ENHANCED'
        UNION ALL
        SELECT 'scheduled_load', 1, bool_or((scheduled_from, state) = ('SCHEDULE', 'SUCCEEDED'))::INTEGER
        FROM task_runs WHERE task_name = 'GET_NEW_FILES'
        UNION ALL
        SELECT 'pipe_running', 1, coalesce(last(is_running ORDER BY polled_at, poll_id), 0) FROM {_POLLS_SQL}
        UNION ALL
        SELECT 'buckets_queried', 1, sign(count(*)) FROM ({SEARCH_QUERY_LOG_SQL})
    )
"""
