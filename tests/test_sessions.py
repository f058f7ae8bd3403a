"""Tests for pairing logins with logoffs and for the session reports."""

from collections import Counter
from datetime import date

from playtrail.plans import sessions
from playtrail.schemas import SESSIONS
from tests.builders import (
    at,
    collect_multiset,
    make_event,
    make_df,
    landed,
    collect_tuples,
)

MILLISECOND = 1 / 60_000


def make_session_logs(spark, **minutes_by_gamer):
    """Build logs from each gamer's minute offsets: positive for logins, negative for logoffs."""
    return landed(
        spark,
        [
            make_event(gamer, "login" if minute > 0 else "logoff", abs(minute))
            for gamer, minutes in minutes_by_gamer.items()
            for minute in minutes
        ]
        + [
            make_event("ann", "play", 15),
            make_event("ann", "LOGIN", 16),
            make_event(None),
            make_event("ann", time=None),
        ],
    )


def test_pairs_only_logins_immediately_followed_by_logoff(spark):
    logs_df = make_session_logs(
        spark, ann=[-1, 5, 10, 10, -70, 70, -600_000, -600_001, 600_002], Ann=[20, -20]
    )
    assert collect_multiset(sessions.pair_sessions(logs_df)) == Counter(
        [("ann", at(10), at(70), 60), ("ann", at(70), at(600_000), 599_930)]
    )
    assert collect_multiset(
        sessions.find_unpaired_events(logs_df), "game_event_utc", "problem"
    ) == Counter(
        [(at(minute), "missing_login") for minute in (1, 20, 600_001)]
        + [
            (at(5), "missing_logoff"),
            (at(20), "still_open"),
            (at(600_002), "still_open"),
        ]
    )


def test_length_buckets_include_lower_bound_and_report_zero_counts(spark):
    logs_df = make_session_logs(
        spark, ann=[1, -11, 100, -129], bob=[1, -(11 - MILLISECOND)]
    )
    assert collect_multiset(
        sessions.count_by_length(sessions.pair_sessions(logs_df))
    ) == Counter(
        [
            ("<10", 1, 1),
            ("10-29", 2, 1),
            ("30-59", 0, 0),
            ("60-239", 0, 0),
            ("240+", 0, 0),
        ]
    )


def test_peak_concurrency_carries_over_midnight_and_adjacent_sessions_do_not_overlap(
    spark,
):
    intervals = [
        (600, 3 * 1440),
        (700, 800),
        (800, 900),
        (1430, 1440),
        (2 * 1440 + 5, 2 * 1440 + 6),
    ]
    sessions_df = make_df(
        spark, SESSIONS, [("ann", at(start), at(end), 0) for start, end in intervals]
    )
    assert sorted(collect_tuples(sessions.daily_peak_concurrency(sessions_df))) == [
        (date(2024, 1, 6), 2, at(700)),
        (date(2024, 1, 7), 1, at(1440)),
        (date(2024, 1, 8), 2, at(2 * 1440 + 5)),
    ]


def test_merges_activity_intervals_when_gap_equals_threshold(spark):
    logs_df = landed(
        spark, [make_event(time=minute) for minute in (0, 0, 30, 59, 89 + MILLISECOND)]
    )
    assert sorted(
        collect_tuples(
            sessions.merge_activity_intervals(sessions.to_activity_intervals(logs_df))
        )
    ) == [
        ("ann", at(0), at(59), 4),
        ("ann", at(89 + MILLISECOND), at(89 + MILLISECOND), 1),
    ]
