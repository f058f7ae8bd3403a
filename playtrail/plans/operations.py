"""Monitor pipeline health using task runs, loader polls and the merge cursor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.clock import HOUR, utc_date
from playtrail.functions.records import typed_field
from playtrail.operators.graphs import trace_roots
from playtrail.operators.joins import lookup_join, salted_join
from playtrail.operators.json_text import with_parsed_json
from playtrail.operators.sequences import collapse_runs

# Task names, trigger types and run states used in the run log.
LOAD_TASK = "GET_NEW_FILES"
MERGE_TASK = "LOAD_LOGS_ENHANCED"
CHANGE_MERGE_TASK = "CDC_LOAD_LOGS_ENHANCED"
ON_SCHEDULE, BY_HAND = "SCHEDULE", "EXECUTE TASK"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
# Loader states reported by status polls.
RUNNING, PAUSED = "RUNNING", "PAUSED"

_TASK = ("database_name", "task_name")
_RUN_ORDER = ("scheduled_time", "run_id")
_IS_PENDING = "consumed_at IS NULL OR consumed_at < load_ltz"


def succeeded_on_schedule() -> Column:
    """Return whether a run was triggered by the schedule and succeeded."""
    return (F.col("scheduled_from") == ON_SCHEDULE) & (F.col("state") == SUCCEEDED)


def summarize_runs(task_runs: DataFrame) -> DataFrame:
    """Summarize runs by task, trigger and state, flagging tasks with any successful scheduled run."""
    duration_micros = F.unix_micros("completed_time") - F.unix_micros("scheduled_time")
    has_scheduled_success = F.bool_or(succeeded_on_schedule()).over(
        Window.partitionBy(*_TASK)
    )
    return (
        task_runs.groupBy(*_TASK, "scheduled_from", "state")
        .agg(
            F.count("*").alias("runs"),
            F.max("scheduled_time").alias("last_scheduled"),
            (F.avg(duration_micros) / 1_000_000).alias("mean_seconds"),
        )
        .withColumn("succeeded_on_schedule", has_scheduled_success.cast("int"))
    )


def find_failure_streaks(task_runs: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failures and their recovery times."""
    completed_runs = task_runs.filter(F.col("state").isin(FAILED, SUCCEEDED))
    return (
        collapse_runs(
            completed_runs, _TASK, _RUN_ORDER, _hour_of("scheduled_time"), ["state"]
        )
        .filter(F.col("state") == FAILED)
        .select(
            F.col("first.run_id").alias("first_run_id"),
            *_TASK,
            F.col("first.scheduled_time").alias("failing_since"),
            F.col("length").alias("failures"),
            F.col("following.scheduled_time").alias("recovered_at"),
        )
    )


def trace_run_chains(task_runs: DataFrame) -> DataFrame:
    """Trace each run to its root run. If its ancestors form a cycle, only ``run_id`` is populated.

    A chain is ``orphaned`` if its first known run references a missing parent.
    """
    traced = trace_roots(
        task_runs.selectExpr("run_id AS node", "parent_run_id AS parent")
    )
    roots = task_runs.selectExpr(
        "run_id AS root",
        "task_name AS root_task",
        "scheduled_time AS started",
        "parent_run_id IS NOT NULL AS orphaned",
    )
    chains = salted_join(traced, roots, ["root"]).withColumnRenamed("node", "run_id")
    elapsed_micros = F.unix_micros("completed_time") - F.unix_micros("started")
    return task_runs.join(chains, "run_id", "left").select(
        "run_id",
        F.col("root").alias("root_run_id"),
        "root_task",
        F.col("depth").cast("int").alias("depth"),
        "orphaned",
        F.floor(elapsed_micros / 1000).alias("elapsed_ms"),
    )


def parse_polls(pipe_polls: DataFrame) -> DataFrame:
    """Parse each poll's status JSON to add ``execution_state``, ``pending_files`` and ``is_running``."""
    status = F.col("answer")
    return (
        with_parsed_json(pipe_polls, "pipe_status", "answer")
        .select(
            *pipe_polls.columns,
            typed_field(status, "executionState", "string").alias("execution_state"),
            typed_field(status, "pendingFileCount", "bigint").alias("pending_files"),
        )
        .withColumn(
            "is_running", F.col("execution_state").eqNullSafe(RUNNING).cast("int")
        )
    )


def at_latest_poll(value: Column | str) -> Column:
    """Aggregate to the value from the latest poll, breaking ties by highest ``poll_id``."""
    return F.max_by(value, F.struct("polled_at", "poll_id"))


def loader_health(pipe_polls: DataFrame) -> DataFrame:
    """Return each file loader's total and running poll counts and its latest status."""
    return (
        parse_polls(pipe_polls)
        .groupBy("pipe_name")
        .agg(
            F.count("*").alias("polls"),
            F.sum("is_running").alias("running_polls"),
            F.max("polled_at").alias("last_polled_at"),
            at_latest_poll(
                F.struct("execution_state", "pending_files", "is_running")
            ).alias("latest"),
        )
        .select("pipe_name", "polls", "running_polls", "last_polled_at", "latest.*")
    )


def find_outages(pipe_polls: DataFrame) -> DataFrame:
    """Find each loader's outages (consecutive non-running polls) and their recovery times.

    Polls without a parseable state neither start nor end an outage.
    """
    valid_polls = parse_polls(pipe_polls).filter(F.col("execution_state").isNotNull())
    order_by = ["polled_at", "poll_id"]
    return (
        collapse_runs(
            valid_polls, ["pipe_name"], order_by, _hour_of("polled_at"), ["is_running"]
        )
        .filter(F.col("is_running") == 0)
        .select(
            "pipe_name",
            F.col("first.poll_id").alias("first_poll_id"),
            F.col("first.polled_at").alias("down_since"),
            F.col("length").alias("polls"),
            F.col("following.polled_at").alias("running_again_at"),
        )
    )


def consumption_delays(landed: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Summarize the delay from each file's first load to its first CDC merge, by date of first load."""
    first_loaded = landed.groupBy("log_file_name").agg(
        F.min("load_ltz").alias("load_ltz")
    )
    first_consumed = consumed_files.groupBy("log_file_name").agg(
        F.min("consumed_at").alias("consumed_at")
    )
    delay = F.unix_seconds("consumed_at") - F.unix_seconds("load_ltz")
    return (
        first_loaded.join(first_consumed, "log_file_name", "left")
        .groupBy(utc_date(F.col("load_ltz")).alias("load_date"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(delay.isNull()).alias("never_consumed"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_pending_files(landed: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Find files not consumed since their latest load, with their last ``consumed_at`` (null if never consumed).

    The result is non-empty if and only if changes are pending.
    """
    last_loaded = landed.groupBy("log_file_name").agg(
        F.max("load_ltz").alias("load_ltz")
    )
    cursor = consumed_files.groupBy("log_file_name").agg(
        F.max("consumed_at").alias("consumed_at")
    )
    return (
        last_loaded.join(cursor, "log_file_name", "left")
        .filter(_IS_PENDING)
        .drop("load_ltz")
    )


def get_pending_rows(landed: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return pending rows for a ``find_pending_files`` backlog. A small backlog avoids shuffling ``landed``."""
    is_pending = F.expr(_IS_PENDING)
    return lookup_join(
        landed, backlog, ["log_file_name"], "semi", condition=is_pending, selective=True
    )


def _hour_of(timestamp_column: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_column) / HOUR.total_seconds())
