"""Tests for data quality checks and for edge cases in load, poll and task run audits."""

from collections import Counter

from pyspark.sql import functions as F

from playtrail.operators import checks
from playtrail.operators.summaries import frequent_values
from playtrail.plans import operations, quality
from playtrail.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    collect_multiset,
    make_event,
    make_df,
    landed,
    collect_tuples,
    utc,
)

SECOND = 1 / 60


def test_all_checks_are_reported_and_null_metric_fails(spark):
    df, empty_df = spark.range(5), spark.range(0)
    cases = {
        "count": (checks.count_rows(df), 4),
        "difference": (checks.count_difference(df, df.filter("id < 2")), 3),
        "has_rows": (checks.has_rows(empty_df), 0),
        "no_match": (checks.any_row_matches(df, F.col("id") == F.lit(None)), 0),
        "no_rows": (checks.any_row_matches(empty_df, F.lit(True)), 0),
    }
    report = checks.evaluate_checks(
        [checks.Check(step, *args, "") for step, args in cases.items()]
    )
    assert {
        step: rest for step, *rest in collect_tuples(report, "step", "passed", "actual")
    } == {
        "count": [False, 5],
        "difference": [True, 3],
        "has_rows": [True, 0],
        "no_match": [True, 0],
        "no_rows": [False, None],
    }


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 50 = 0 THEN 'spread' WHEN id < 409 THEN 'early' ELSE string(id) END"
    df = spark.range(0, 20_000, numPartitions=7).selectExpr(f"{value_expr} AS value")
    assert collect_multiset(frequent_values(df, "value", 50)) == {
        ("spread", 400, 20_000): 1,
        ("early", 400, 20_000): 1,
    }


def test_lag_percentiles_are_exact_and_round_down(spark):
    lags = [-0.5, 0, 600, 601, 10**7]
    logs = landed(
        spark,
        [make_event(time=-lag * SECOND) for lag in lags] + [make_event(time=None)],
    )
    assert collect_tuples(quality.load_lag_percentiles(logs).drop("load_date")) == [
        (5, 600, 10**7, 10**7, 2, 1)
    ]


def test_load_gap_of_exactly_ten_minutes_is_not_reported(spark):
    logs = landed(
        spark, [make_event(loaded=minute) for minute in (5, 15, 25 + SECOND, 100_000)]
    )
    assert collect_multiset(
        quality.find_load_gaps(logs), "silent_from", "silent_seconds"
    ) == Counter([(utc(15), 601), (utc(25 + SECOND), 99_975 * 60 - 1)])


def test_audit_counts_distinct_row_positions_in_large_reloaded_file(spark):
    first_load, second_load = (
        landed(spark, [make_event(loaded=minute)] * size)
        for minute, size in ((0, 200), (5, 70))
    )
    audit = quality.audit_landed_files(
        first_load.union(second_load).union(
            landed(spark, [make_event()] * 10, "sound.json")
        )
    )
    assert collect_tuples(audit) == [
        ("logs.json", 270, 200, 2, utc(0), utc(5), True, True)
    ]


def test_only_loads_after_last_consumption_are_pending(spark):
    logs = landed(spark, [make_event(loaded=minute) for minute in (1, 5, 6)])
    logs = logs.union(landed(spark, [make_event()], "new"))
    consumed_files = [("logs.json", utc(2)), ("logs.json", utc(5)), ("gone", utc(9))]
    backlog = operations.find_pending_files(
        logs, make_df(spark, INPUT_SCHEMAS["consumed_files"], consumed_files)
    )
    assert collect_multiset(
        operations.get_pending_rows(logs, backlog), "log_file_name", "load_ltz"
    ) == Counter([("logs.json", utc(6)), ("new", utc(0))])


def test_loader_health_uses_latest_poll_even_if_malformed(spark):
    # The truncated and wrongly typed responses are synthetic test data.
    running_response = '{"executionState": "RUNNING", "pendingFileCount": 3}'
    polls = [
        (1, "cut", utc(0), running_response),
        (2, "cut", utc(0), running_response[:-4]),
        (3, "mistyped", utc(0), '{"executionState": 1, "pendingFileCount": "3"}'),
        (5, "well", utc(0), None),
        (4, "well", utc(1), running_response),
    ]
    health = operations.loader_health(
        make_df(spark, INPUT_SCHEMAS["pipe_polls"], polls)
    )
    assert sorted(collect_tuples(health.drop("last_polled_at"))) == [
        ("cut", 2, 1, None, None, 0),
        ("mistyped", 1, 0, None, None, 0),
        ("well", 2, 1, "RUNNING", 3, 1),
    ]


def test_skipped_runs_do_not_end_failure_streak_and_cycles_have_no_root(spark):
    states = ["FAILED", "SKIPPED", "FAILED", "SUCCEEDED", "FAILED"]
    parents = [None, 0, 77, 4, 3]
    runs = make_df(
        spark,
        INPUT_SCHEMAS["task_runs"],
        [
            (
                n,
                parents[n],
                "db",
                "task",
                "SCHEDULE",
                state,
                utc(n * 50),
                utc(n * 50 + 1),
                None,
            )
            for n, state in enumerate(states)
        ],
    )
    streaks = collect_tuples(
        operations.find_failure_streaks(runs),
        "first_run_id",
        "failures",
        "recovered_at",
    )
    assert sorted(streaks) == [(0, 2, utc(150)), (4, 1, None)]
    assert sorted(
        collect_tuples(operations.trace_run_chains(runs).drop("root_task"))
    ) == [
        (0, 0, 0, False, 60_000),
        (1, 0, 1, False, 51 * 60_000),
        (2, 2, 0, True, 60_000),
        (3, None, None, None, None),
        (4, None, None, None, None),
    ]
