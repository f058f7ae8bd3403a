"""Tests for change streams and the change merge, including restarts and failure recovery."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playtrail.jobs.changes import compact, delete_where
from playtrail.plans.operations import (
    BY_HAND,
    find_pending_files,
    loader_health,
    summarize_runs,
)
from playtrail.schemas import LANDING
from playtrail.sources.tables import by_day
from playtrail.streaming.changes import ChangeStream
from playtrail.streaming.merge import ChangeMerge, ContinuousLoad
from tests.builders import (
    NOWHERE,
    collect_multiset,
    make_event,
    fail_after,
    landed,
    put_files,
    ranges,
    record,
    collect_tuples,
)


def append_to_landing(warehouse, *logins):
    warehouse.landing.append(
        landed(warehouse.spark, [make_event(login) for login in logins])
    )


def test_change_stream_delivers_new_appends_exactly_once(warehouse):
    def open_stream():
        return ChangeStream(warehouse.landing, "copy")

    sink = warehouse.table("raw/copy", LANDING)
    append_to_landing(warehouse, "before")
    assert not open_stream().has_data()

    append_to_landing(warehouse, "ann", "ann")
    compact(warehouse.landing)
    for _ in range(2):
        assert collect_multiset(open_stream().pending(), "user_login") == {"ann": 2}
    open_stream().consumer(sink.append).catch_up()
    assert not open_stream().has_data()

    append_to_landing(warehouse, "bob")
    open_stream().consumer(sink.append).catch_up()
    assert collect_multiset(sink.read(), "user_login") == {"ann": 2, "bob": 1}


def test_stream_with_existing_rows_excludes_deleted_rows(spark, warehouse):
    source = warehouse.table("raw/by_day", LANDING, by_day("datetime_iso8601"))
    sink = warehouse.landing
    events = [
        make_event("gone"),
        make_event("ann"),
        make_event("bob", time=1440),
        make_event("cy", time=None),
    ]
    source.append(landed(spark, events))
    delete_where(source, F.col("user_login") == "gone")
    stream = ChangeStream(source, "copy", with_existing=True)
    assert stream.pending().count() == 3
    stream.consumer(sink.append).catch_up()
    assert (
        collect_multiset(sink.read(), "user_login") == Counter(["ann", "bob", "cy"])
        and not stream.has_data()
    )


def test_compaction_and_deletes_preserve_stream_offsets(warehouse):
    leading_stream, lagging_stream = (
        ChangeStream(warehouse.landing, name, with_existing=True) for name in "ab"
    )
    sink = warehouse.table("raw/copy", LANDING)
    for login in ("ann", "bob"):
        append_to_landing(warehouse, login, "gone")
    leading_stream.consumer(sink.append).catch_up()
    for login in ("cy", "dee"):
        append_to_landing(warehouse, login, "gone")
    compact(warehouse.landing)
    delete_where(warehouse.landing, F.col("user_login") == "gone")
    assert len(warehouse.landing.files()) == 2
    assert (leading_stream.pending().count(), lagging_stream.pending().count()) == (
        2,
        4,
    )

    leading_stream.consumer(sink.append).catch_up()
    assert collect_multiset(sink.read(), "user_login") == Counter(
        ["ann", "bob", "gone", "gone", "cy", "dee"]
    )
    leading_stream.rewind()
    assert collect_multiset(leading_stream.pending()) == collect_multiset(
        warehouse.landing.read()
    )


def test_retried_batch_excludes_rows_deleted_after_failure(warehouse):
    stream = ChangeStream(warehouse.landing, "copy", with_existing=True)
    sink = warehouse.table("raw/copy", LANDING)
    for login in ("gone", "ann", "bob"):
        append_to_landing(warehouse, login)
    with pytest.raises(StreamingQueryException):
        stream.consumer(fail_after(0, sink.append)).catch_up()
    append_to_landing(warehouse, "cy")
    delete_where(warehouse.landing, F.col("user_login") == "gone")
    compact(warehouse.landing)
    stream.consumer(sink.append).catch_up()
    assert collect_multiset(sink.read(), "user_login") == Counter(["ann", "bob", "cy"])


def test_stream_offset_survives_spark_log_compaction(warehouse):
    stream = ChangeStream(warehouse.landing, "idle", with_existing=True)
    for _ in range(11):
        append_to_landing(warehouse, "ann")
        stream.consumer(lambda df, batch: None).catch_up()
    append_to_landing(warehouse, "bob")
    assert collect_multiset(stream.pending(), "user_login") == {"bob": 1}


def test_crash_after_write_creates_no_duplicates_even_with_null_keys(spark, warehouse):
    change_merge = ChangeMerge(warehouse, ranges(spark))

    def merge_then_crash(df, batch):
        change_merge.merge.run(df, batch)
        raise RuntimeError("power cut")

    append_to_landing(warehouse, "ann", None)
    with pytest.raises(StreamingQueryException, match="power cut"):
        change_merge.changes.consumer(merge_then_crash).catch_up()
    assert change_merge.changes.has_data()

    append_to_landing(warehouse, "ann", "bob")
    ChangeMerge(warehouse, ranges(spark)).job.catch_up()
    ChangeMerge(warehouse, ranges(spark), "replay", null_safe=True).job.catch_up()
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == Counter(
        ["ann", None, "bob"]
    )
    assert not change_merge.changes.has_data()


def test_scheduled_merge_logs_skipped_runs_without_reading_target(
    spark, warehouse, monkeypatch
):
    merge = ChangeMerge(warehouse, ranges(spark))
    schedule = merge.run_every(timedelta(0))
    assert next(schedule) == "SKIPPED"
    warehouse.landing.append(landed(spark, [make_event(), make_event(address=NOWHERE)]))
    assert next(schedule) == "SUCCEEDED"
    restarted_merge = ChangeMerge(warehouse, ranges(spark))
    changed_at = warehouse.enhanced.changed_at()
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.enhanced, "read", None)
        assert (
            restarted_merge.run_if_pending() == "SKIPPED"
            and warehouse.enhanced.changed_at() == changed_at
        )
    warehouse.enhanced.truncate()
    restarted_merge.run_if_pending()
    assert sorted(
        collect_tuples(merge.run_log.read().drop("run_id", "target_changed_at"))
    ) == [
        (1, "SKIPPED", 0, 0, 0),
        (2, "SUCCEEDED", 2, 1, 1),
        (3, "SKIPPED", 0, 0, 1),
        (4, "SKIPPED", 0, 0, 0),
    ]


def test_continuous_load_reports_pauses_and_failures(
    spark, stage, warehouse, monkeypatch
):
    pipeline = ContinuousLoad(stage, ranges(spark), warehouse)
    put_files(stage, {"1.json": [record()]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            warehouse.enhanced, "append", fail_after(0, warehouse.enhanced.append)
        )
        pipeline.catch_up()
    put_files(stage, {"2.json": [record("bob")], "empty.json": ""})
    pipeline.paused = True
    pipeline.catch_up(BY_HAND)

    assert collect_tuples(warehouse.enhanced.read(), "gamer_name") == [("ann",)]
    health = loader_health(warehouse.pipe_polls.read()).first()
    assert (health.polls, health.running_polls) == (2, 1)
    assert (health.execution_state, health.pending_files) == ("PAUSED", 2)
    runs = collect_multiset(
        summarize_runs(warehouse.task_runs.read()),
        "scheduled_from",
        "state",
        "succeeded_on_schedule",
    )
    assert runs == Counter(
        [("SCHEDULE", "FAILED", 0), ("EXECUTE TASK", "SUCCEEDED", 0)]
    )


def test_loads_files_into_enhanced_table_while_running_and_after_restart(
    spark, stage, warehouse
):
    pipeline = ContinuousLoad(stage, ranges(spark), warehouse)
    queries = [
        step.job.start(timedelta(milliseconds=200))
        for step in (pipeline.loader, pipeline.merge)
    ]
    try:
        put_files(stage, {"1.json": [record("ann"), record("unfit", time="soon")]})
        while not warehouse.landing.files():
            assert not queries[0].awaitTermination(0.2)
        queries[1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(warehouse.enhanced.read(), "gamer_name") == [("ann",)]

    put_files(stage, {"2.json": [record("ann"), record("bob")]})
    ContinuousLoad(stage, ranges(spark), warehouse).catch_up()
    assert collect_multiset(warehouse.landing.read(), "user_login") == {
        "ann": 2,
        "bob": 1,
    }
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == {
        "ann": 1,
        "bob": 1,
    }
    assert warehouse.quarantine.read().count() == 1
    assert find_pending_files(
        warehouse.landing.read(), warehouse.consumed_files.read()
    ).isEmpty()
