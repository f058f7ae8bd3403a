"""Tests for audience reports and gamer profiles with edge cases and missing data."""

from collections import Counter
from datetime import date

from playtrail.plans import audience, gamers
from playtrail.plans.enrichment import enrich
from tests.builders import (
    IN_DENVER,
    collect_multiset,
    make_event,
    landed,
    make_ip_range,
    ranges,
    collect_tuples,
)

MINUTES_PER_DAY = 1440
IP_WITHOUT_COUNTRY = "10.0.0.1"


def make_enhanced_df(spark, events):
    return enrich(
        landed(spark, events),
        ranges(
            spark,
            make_ip_range(IP_WITHOUT_COUNTRY, IP_WITHOUT_COUNTRY, None, "UTC", None),
        ),
    )


def test_reports_return_fixed_rows_for_empty_input(spark):
    empty_df = make_enhanced_df(spark, [])
    assert collect_tuples(audience.rollup_by_location(empty_df)) == [
        ("all", None, None, None, 0, 0)
    ]
    assert collect_multiset(
        audience.build_activity_heatmap(empty_df), "events", "gamers", "event_share"
    ) == {(0, 0, None): 70}


def test_null_country_is_not_a_subtotal_and_null_gamer_is_not_counted(spark):
    events = [
        make_event(""),
        make_event("", address=IP_WITHOUT_COUNTRY),
        make_event(None, address=IP_WITHOUT_COUNTRY),
    ]
    enhanced = make_enhanced_df(spark, events)
    rollup = audience.rollup_by_location(enhanced).filter(
        "place_level IN ('country', 'all')"
    )
    assert collect_multiset(
        rollup, "place_level", "country", "events", "gamers"
    ) == Counter(
        [("all", None, 3, 1), ("country", None, 2, 1), ("country", "XA", 1, 1)]
    )
    estimates = audience.estimate_audience(
        audience.build_daily_sketches(enhanced)
    ).filter("week_start IS NULL")
    assert collect_multiset(
        estimates, "country", "events", "gamers_estimate"
    ) == Counter([(None, 2, 1), ("XA", 1, 1)])


def test_gamer_is_active_for_seven_days_and_stays_in_first_cohort(spark):
    visits = [("ann", 0), ("ann", 0), ("bob", 6), ("bob", 7), ("ann", 16), (None, 3)]
    logs = landed(
        spark, [make_event(login, time=day * MINUTES_PER_DAY) for login, day in visits]
    )
    assert [
        row[1:]
        for row in sorted(collect_tuples(audience.count_daily_active_gamers(logs)))
    ] == [
        (1, 1, 1),
        (1, 1, 2),
        (1, 0, 1),
        (1, 0, 1),
    ]
    assert sorted(
        collect_tuples(
            audience.retention(logs), "cohort_week", "week_offset", "retention"
        )
    ) == [
        (date(2024, 1, 1), 0, 1.0),
        (date(2024, 1, 1), 3, 1.0),
        (date(2024, 1, 8), 0, 1.0),
    ]


def test_ranking_breaks_ties_by_code_point_and_ignores_duplicates(spark):
    events = [make_event(login) for login in ("🎲", "￮", "a", "Z", "🎲")]
    ranked = audience.rank_top_gamers(make_enhanced_df(spark, events), size=3)
    assert sorted(collect_tuples(ranked, "gamer_rank", "gamer_name")) == [
        (1, "Z"),
        (2, "a"),
        (3, "￮"),
    ]


def test_home_country_ignores_nulls_and_breaks_ties_by_lowest_code(spark):
    events = [make_event(address=IN_DENVER), make_event()]
    events += [
        make_event(login, address=IP_WITHOUT_COUNTRY) for login in ("ann", "ann", "bob")
    ]
    profiles = gamers.build_profiles(make_enhanced_df(spark, events)).drop(
        "first_seen", "last_seen"
    )
    assert sorted(collect_tuples(profiles)) == [
        ("ann", 4, 2, 3, "XA", "Late at night", 0.75),
        ("bob", 1, 1, 1, None, "Late at night", 1.0),
    ]
