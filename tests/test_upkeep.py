"""Tests for audits, repairs, archiving and erasure on a populated warehouse. Malformed inputs are synthetic."""

import json
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtrail.jobs.archiving import archive_consumed
from playtrail.jobs.audits import audit_layers, reconcile_stage
from playtrail.jobs.changes import delete_where
from playtrail.jobs.erasure import forget_account
from playtrail.jobs.loading import load_typed
from playtrail.jobs.periodic import load_then_merge
from playtrail.jobs.repairs import replay_quarantine
from playtrail.operators.joins import BROADCAST_LIMIT_SETTING
from playtrail.plans.files import LINEAGE
from playtrail.schemas import CONSUMED_FILES
from playtrail.sources.inputs import INPUT_SCHEMAS
from playtrail.streaming.changes import ChangeStream
from playtrail.streaming.live_tables import GameSessions
from playtrail.streaming.merge import ChangeMerge
from tests.builders import (
    NOWHERE,
    at,
    collect_multiset,
    make_event,
    fail_after,
    snapshot_files,
    make_df,
    landed,
    put_files,
    ranges,
    record,
    collect_task_metrics,
    collect_tuples,
    utc,
)


def test_audits_detect_missing_rows_and_are_read_only(spark, stage, warehouse):
    records = [record("lost"), *[record()] * 8, record(address=NOWHERE)]
    put_files(
        stage, {"a/b/full.json": records, "old.json": [{"agent": "tv"}], "nil.json": ""}
    )
    load_then_merge(stage, ranges(spark), warehouse)
    assert sorted(collect_tuples(reconcile_stage(stage, ranges(spark), warehouse))) == [
        ("", 2, 20, 1, 0, 1, 0, False),
        ("a/b", 1, 10, 10, 10, 0, 9, True),
    ]

    delete_where(warehouse.enhanced, F.col("gamer_name") == "lost")
    delete_where(warehouse.raw, F.col("log_file_row_id") == 2)
    storage_roots = stage, SimpleNamespace(path=warehouse.root)
    files_before = snapshot_files(*storage_roots)
    assert ("a/b", 1, 10, 9, 9, 0, 7, False) in collect_tuples(
        reconcile_stage(stage, ranges(spark), warehouse)
    )
    assert sorted(collect_tuples(audit_layers(stage, ranges(spark), warehouse))) == [
        ("enhanced", 8, 30, 8, 1, 1),
        ("raw", 10, 30, 11, 1, 0),
        ("stage", 11, 30, None, None, None),
        ("view", 9, 30, 9, 0, 0),
    ]
    assert snapshot_files(*storage_roots) == files_before


def test_latest_repairs_apply_exactly_once_after_interrupted_replay(
    spark, stage, warehouse, monkeypatch
):
    bad_record = record(time="soon")
    put_files(
        stage,
        {
            "f.json": [record("sound"), bad_record, bad_record, bad_record],
            "cut.json": "[{",
            "null.json": "[",
        },
    )
    load_typed(stage.read(), warehouse)
    submissions = [
        ("f.json", 1, 0, json.dumps(record("needless"))),
        ("f.json", 2, 5, json.dumps(record("tied"))),
        ("f.json", 2, 5, json.dumps(record("mended"))),
        ("f.json", 3, 9, None),
        ("f.json", 3, 0, json.dumps(record("outdated"))),
        ("f.json", 4, 0, json.dumps(record()) * 2),
        ("cut.json", 0, 0, json.dumps([record("first"), bad_record, bad_record])),
        ("cut.json", 2, 0, json.dumps(record("second"))),
        ("null.json", 0, 0, "null"),
    ]
    rows = [
        (i, file_name, row_id, utc(time), text)
        for i, (file_name, row_id, time, text) in enumerate(submissions)
    ]
    repairs_df = make_df(spark, INPUT_SCHEMAS["log_repairs"], rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            warehouse.quarantine,
            "overwrite",
            fail_after(0, warehouse.quarantine.overwrite),
        )
        replay_quarantine(warehouse, repairs_df)

    assert replay_quarantine(warehouse, repairs_df).isEmpty()
    assert collect_multiset(warehouse.landing.read(), "user_login") == Counter(
        ["sound", "mended", "first", "second"]
    )
    still_quarantined = [
        ("f.json", 3),
        ("f.json", 4),
        ("cut.json", 3),
        ("null.json", 0),
    ]
    assert collect_multiset(warehouse.quarantine.read(), *LINEAGE) == Counter(
        still_quarantined
    )


def test_archives_only_old_consumed_rows_even_after_interruption(
    spark, warehouse, monkeypatch, either_join
):
    events_by_file = {
        "twice.json": [
            make_event("moved", loaded=10),
            make_event("moved", loaded=10),
            make_event("reloaded", loaded=11),
        ],
        "recent.json": [make_event("recent", loaded=100)],
        "pending.json": [make_event("pending")],
    }
    for file_name, events in events_by_file.items():
        warehouse.landing.append(landed(spark, events, file_name))
    stream = ChangeStream(warehouse.landing, "follower")
    warehouse.landing.append(landed(spark, [make_event("awaited")], "recent.json"))
    consumed_files = [
        ("twice.json", utc(10)),
        ("twice.json", utc(0)),
        ("recent.json", utc(200)),
    ]
    warehouse.consumed_files.create(make_df(spark, CONSUMED_FILES, consumed_files))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            warehouse.landing,
            "rewrite_files",
            fail_after(0, warehouse.landing.rewrite_files),
        )
        archive_consumed(warehouse, at(100))
    archive_consumed(warehouse, at(100))
    assert collect_multiset(warehouse.archive.read(), "user_login") == {"moved": 2}
    retained_logins = ["reloaded", "recent", "pending", "awaited"]
    assert collect_multiset(warehouse.landing.read(), "user_login") == Counter(
        retained_logins
    )
    assert collect_multiset(stream.pending(), "user_login") == {"awaited": 1}


def test_archiving_shuffles_only_archived_rows_when_consumed_files_exceed_broadcast_limit(
    spark, warehouse
):
    warehouse.landing.append(
        landed(spark, [make_event(loaded=n % 200) for n in range(2000)], "0.json")
    )
    consumed_files = [(f"{n}.json", utc(200)) for n in range(100)]
    warehouse.consumed_files.create(make_df(spark, CONSUMED_FILES, consumed_files))
    spark.conf.set(BROADCAST_LIMIT_SETTING, 1000)
    try:
        metrics = collect_task_metrics(
            spark, lambda: archive_consumed(warehouse, at(100))
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert metrics["shuffled_rows"] < 1300
    assert warehouse.archive.read().count() == warehouse.landing.read().count() == 1000


def test_erased_account_is_not_restored_by_pending_rows_or_replay(spark, warehouse):
    def append_events(*minutes):
        event_times = zip(("login", "logoff", "login"), minutes)
        events = [
            make_event(login, name, minute)
            for name, minute in event_times
            for login in ("gone", "Gone")
        ]
        warehouse.landing.append(landed(spark, events))

    merge = ChangeMerge(warehouse, ranges(spark), null_safe=True)
    game_sessions = GameSessions(warehouse)
    jobs = merge.job, game_sessions.job()
    append_events(0, 10, 20)
    for job in jobs:
        job.catch_up()
    append_events(50, 30)
    forget_account(warehouse, "gone")
    for job in jobs:
        job.catch_up()
    merge.changes.rewind()
    merge.job.catch_up()
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == {"Gone": 5}
    assert collect_multiset(warehouse.sessions.read(), "gamer_name") == {"Gone": 2}
    assert all(
        set(collect_multiset(table.read(), "gamer_name")) == {"Gone"}
        for table in game_sessions.tables
    )
