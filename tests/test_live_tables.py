"""Test that live tables match a full recomputation after every batch, regardless of arrival order."""

import random

import pytest

from playtrail.jobs.periodic import reload_landing
from playtrail.plans import audience, gamers, sessions
from playtrail.plans.enrichment import enrich
from playtrail.sources.tables import Batch
from playtrail.streaming.live_tables import (
    ActivitySpells,
    GameSessions,
    HourlyActivity,
    LastSeen,
)
from tests.builders import (
    IN_DENVER,
    IN_KATHMANDU,
    NOWHERE,
    at,
    collect_multiset,
    make_event,
    snapshot_files,
    landed,
    put_files,
    ranges,
    record,
    collect_task_metrics,
    collect_tuples,
)

LIVE_TABLES = {
    "hourly": (
        lambda warehouse: HourlyActivity(warehouse, ranges(warehouse.spark)),
        lambda logs: audience.hourly_activity(enrich(logs, ranges(logs.sparkSession))),
    ),
    "sessions": (GameSessions, sessions.pair_sessions),
    "spells": (
        ActivitySpells,
        lambda logs: sessions.merge_activity_intervals(
            sessions.to_activity_intervals(logs)
        ),
    ),
    "last_seen": (
        LastSeen,
        lambda logs: gamers.aggregate_latest_activity(gamers.to_gamer_activity(logs)),
    ),
}


def generate_random_batch(spark, seed):
    """Generate a batch with a hot shared login, sparse gamers with events days apart, and many timestamp ties."""
    rng = random.Random(seed)
    logins = ["guest"] * 120 + [f"rare{n}" for n in range(40)] * 2 + [None, ""]
    events = [
        make_event(
            login,
            rng.choice(["login", "login", "logoff", "logoff", None]),
            rng.randrange(0, 6 * 1440, 15),
            rng.choice([IN_KATHMANDU, IN_DENVER, NOWHERE, None]),
            loaded=rng.randrange(2),
        )
        for login in logins
    ]
    return landed(spark, [*events, *events[:5], make_event(time=None)], f"{seed}.json")


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_incremental_updates_match_full_recompute_and_replay_is_idempotent(
    spark, warehouse, name
):
    factory, recompute = LIVE_TABLES[name]
    live_table = factory(warehouse)
    history = landed(spark, [])
    for batch_id in range(3):
        batch_df = generate_random_batch(spark, batch_id)
        live_table.absorb(batch_df, Batch("query", batch_id))
        history = history.union(batch_df)
        expected = recompute(history)
        assert collect_multiset(
            live_table.table.read(), *expected.columns
        ) == collect_multiset(expected)
    files_before = snapshot_files(*live_table.tables)
    live_table.absorb(batch_df, Batch("query", 2))
    assert snapshot_files(*live_table.tables) == files_before


def test_late_events_complete_shorten_and_split_sessions_across_restarts(
    spark, warehouse
):
    def ingest_and_get_sessions(*events):
        warehouse.landing.append(
            landed(spark, [make_event(name=name, time=time) for name, time in events])
        )
        GameSessions(warehouse).job().catch_up()
        return sorted(
            collect_tuples(warehouse.sessions.read(), "login_utc", "logoff_utc")
        )

    assert ingest_and_get_sessions(("login", 0)) == []
    assert ingest_and_get_sessions(("logoff", 9000)) == [(at(0), at(9000))]
    assert ingest_and_get_sessions(("login", 5000)) == [(at(5000), at(9000))]
    assert ingest_and_get_sessions(("logoff", 2000)) == [
        (at(0), at(2000)),
        (at(5000), at(9000)),
    ]
    warehouse.sessions.truncate()
    assert ingest_and_get_sessions() == [(at(0), at(2000)), (at(5000), at(9000))]


def test_sessions_are_unchanged_when_skewed_login_exceeds_task_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sessions, "EVENTS_PER_TASK", 50)
    live_table = GameSessions(warehouse, buckets=2)
    batches = [generate_random_batch(spark, seed) for seed in range(2)]
    for batch_df in batches:
        live_table.absorb(batch_df)
    assert collect_multiset(live_table.table.read()) == collect_multiset(
        sessions.pair_sessions(batches[0].union(batches[1]))
    )


def test_session_events_are_shuffled_once_for_pairing_and_once_per_table(
    spark, warehouse
):
    logs = landed(
        spark,
        [
            make_event(f"gamer{n // 100}", ("login", "logoff")[n % 2], n)
            for n in range(2000)
        ],
    )
    live_table = GameSessions(warehouse, buckets=2)
    assert (
        collect_task_metrics(spark, lambda: live_table.absorb(logs))["shuffled_rows"]
        < 5500
    )
    assert live_table.table.read().count() == 1000


def test_live_tables_are_rebuilt_after_landing_reload(spark, stage, warehouse):
    cases = [
        (factory(warehouse), recompute) for factory, recompute in LIVE_TABLES.values()
    ]
    jobs = [live_table.job() for live_table, _ in cases]
    warehouse.landing.append(
        landed(
            spark,
            [make_event(), make_event(name="logoff", time=800), make_event("gone")],
        )
    )
    for job in jobs:
        job.catch_up()
    put_files(
        stage, {"f.json": [record(), record(name="logoff", time="2024-01-06 14:00:00")]}
    )
    reload_landing(stage, warehouse)
    for job, (live_table, recompute) in zip(jobs, cases):
        job.catch_up()
        expected = recompute(warehouse.landing.read())
        assert collect_multiset(
            live_table.table.read(), *expected.columns
        ) == collect_multiset(expected)


def test_single_gamer_batch_touches_one_day_partition_and_one_bucket(spark, warehouse):
    game_sessions = GameSessions(warehouse)
    last_seen = LastSeen(warehouse)
    for live_table in (game_sessions, last_seen):
        live_table.absorb(generate_random_batch(spark, 0))
    batch_df = landed(spark, [make_event("guest", time=1441)])
    input_files = game_sessions.with_context(
        sessions.session_events(batch_df)
    ).inputFiles()
    assert sorted(path.split("/")[-2].partition("=")[0] for path in input_files) == [
        "bucket",
        "day",
    ]

    files_before = snapshot_files(last_seen.table)
    last_seen.absorb(batch_df)
    assert (
        len(files_before - snapshot_files(last_seen.table))
        == 1
        < len(last_seen.table.files())
    )


def test_activity_sessions_of_any_length_are_extended_across_day_boundaries(
    spark, warehouse
):
    def make_session_events(login, start, end):
        return [
            make_event(login, time=minute) for minute in (*range(start, end, 30), end)
        ]

    live_table = ActivitySpells(warehouse)
    initial_events = (
        make_session_events("endless", 20_000, 29_000)
        + make_session_events("day", 1430, 2870)
        + make_session_events("early", 7205, 7206)
    )
    late_events = [
        make_event("endless", time=29_030),
        make_event("day", time=2900),
        make_event("early", time=7180),
    ]
    for events in (initial_events, late_events):
        live_table.absorb(landed(spark, events))
    assert sorted(
        collect_tuples(live_table.table.read(), "gamer_name", "first_utc", "last_utc")
    ) == [
        ("day", at(1430), at(2900)),
        ("early", at(7180), at(7206)),
        ("endless", at(20_000), at(29_030)),
    ]
