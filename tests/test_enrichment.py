"""Tests for geolocation enrichment and the handling of unlocated events."""

from collections import Counter

from playtrail.functions.clock import TIMES_OF_DAY
from playtrail.plans import enrichment, gamers, local_time, unlocated
from playtrail.plans.locations import AddressIndex
from playtrail.plans.search import filter_by_time_slot
from tests.builders import (
    IN_DENVER,
    IN_KATHMANDU,
    NOWHERE,
    at,
    collect_multiset,
    make_event,
    landed,
    make_ip_range,
    ranges,
    collect_tuples,
)


def test_enrich_adds_location_and_local_time_columns(spark):
    logs = landed(spark, [make_event(time="2024-01-06 13:15:00")])
    assert collect_tuples(enrichment.enrich(logs, ranges(spark))) == [
        (
            IN_KATHMANDU,
            "ann",
            "login",
            at("2024-01-06 13:15:00"),
            "Highpass",
            "Upland",
            "XA",
        )
        + ("Asia/Kathmandu", at("2024-01-06 19:00:00"), "Sat", "Early evening")
    ]


def test_enrichment_loss_accounts_for_dropped_events_and_join_fanout(spark):
    ip_ranges = ranges(
        spark,
        make_ip_range("192.0.2.0", "192.0.2.9", None, "UTC"),
        make_ip_range("192.0.2.0", "192.0.2.8", "Void", None),
        make_ip_range("10.0.0.0", "10.0.0.9", "Atlantis", "Ocean/Deep"),
    )
    addresses = [None, "192.0.2.07", NOWHERE, "10.0.0.1", IN_KATHMANDU]
    logs = landed(
        spark,
        [
            make_event(time=None),
            *(make_event(None, None, address=ip) for ip in addresses),
        ],
    )

    assert collect_multiset(enrichment.enrich(logs, ip_ranges), "city") == Counter(
        ["Highpass", None]
    )
    drop_reasons = ("no_time", "no_address", "invalid_address", "no_range", "no_zone")
    assert collect_multiset(
        unlocated.enrichment_loss(logs, ip_ranges).drop("load_date")
    ) == Counter([("enriched", 1, 2), *((outcome, 1, 0) for outcome in drop_reasons)])


def test_time_slot_filter_handles_extreme_utc_offsets(spark):
    ip_ranges = ranges(
        spark,
        make_ip_range("10.0.0.1", "10.0.0.1", "East", "Pacific/Kiritimati"),
        make_ip_range("10.0.0.1", "10.0.0.1", "West", "Etc/GMT+12"),
    )
    week_logs = landed(
        spark,
        [
            make_event(time=minute, address="10.0.0.1")
            for minute in range(0, 7 * 1440, 30)
        ],
    )
    enhanced = enrichment.enrich(week_logs, ip_ranges)
    for weekday, label in (
        ("Mon", "Late at night"),
        ("Sun", "Late evening"),
        ("Sat", "Early evening"),
    ):
        first_hour, last_hour = TIMES_OF_DAY[label]
        half_hours = 2 * (last_hour - first_hour + 1)
        assert collect_multiset(
            filter_by_time_slot(enhanced, weekday, label), "city"
        ) == {"East": half_hours, "West": half_hours}


def test_local_times_are_ambiguous_only_within_dst_overlap(spark):
    ip_ranges = ranges(
        spark, make_ip_range("10.0.0.1", "10.0.0.1", "Isle", "Australia/Lord_Howe")
    )
    denver_times = ["06:59:59", "07:00:00", "08:59:59", "09:00:00"]
    lord_howe_times = ["14:29:59", "14:45:00", "15:30:00"]
    logs = landed(
        spark,
        [
            make_event(time=f"2024-11-03 {time}", address=IN_DENVER)
            for time in denver_times
        ]
        + [
            make_event(time=f"2024-04-06 {time}", address="10.0.0.1")
            for time in lord_howe_times
        ],
    )
    ambiguous = local_time.ambiguous_local_times(enrichment.enrich(logs, ip_ranges))
    assert sorted(
        collect_tuples(ambiguous, "game_event_utc", "other_utc", "occurrence")
    ) == [
        (at("2024-04-06 14:45:00"), at("2024-04-06 15:15:00"), 1),
        (at("2024-11-03 07:00:00"), at("2024-11-03 08:00:00"), 1),
        (at("2024-11-03 08:59:59"), at("2024-11-03 07:59:59"), 2),
    ]


def test_forward_fill_uses_narrowest_range_of_latest_located_event(spark):
    ip_ranges = ranges(
        spark,
        make_ip_range("198.51.100.0", "198.51.100.9", None, None),
        make_ip_range("198.51.100.0", "198.51.100.9", "Narrow", None),
    )
    located_events = [
        make_event(time=10),
        make_event(time=500),
        make_event(time=500, address=IN_DENVER),
        make_event("bob", time=0),
    ]
    unlocated_events = [
        make_event(time=minute, address=NOWHERE)
        for minute in (5, 10, 300, 300, 600_000)
    ]
    filled = unlocated.fill_last_known_location(
        landed(spark, located_events + unlocated_events), ip_ranges
    )
    assert collect_multiset(filled, "datetime_iso8601", "known_at", "city") == {
        (at(5), None, None): 1,
        (at(10), at(10), "Highpass"): 1,
        (at(300), at(10), "Highpass"): 2,
        (at(600_000), at(500), "Narrow"): 1,
    }


def test_location_history_and_impossible_travel(spark):
    home_ip, away_ip = IN_KATHMANDU, IN_DENVER
    visits = [
        (0, home_ip),
        (59, home_ip),
        (119, away_ip),
        (119, away_ip),
        (179.01, home_ip),
    ]
    logs = landed(
        spark, [make_event(time=minute, address=address) for minute, address in visits]
    )
    enhanced = enrichment.enrich(logs, ranges(spark))
    assert sorted(
        collect_tuples(
            gamers.build_location_history(enhanced),
            "valid_from",
            "valid_to",
            "city",
            "instants",
        )
    ) == [
        (at(0), at(119), "Highpass", 2),
        (at(119), at(179.01), "Milehigh", 1),
        (at(179.01), None, "Highpass", 1),
    ]
    assert collect_tuples(gamers.detect_impossible_travel(enhanced)) == [
        ("ann", at(59), at(119), "XA", "XB")
    ]


def test_preview_increases_input_limit_until_enough_rows_match(
    spark, no_broadcasts, monkeypatch
):
    input_counts = []
    original_join = AddressIndex.join

    def join_spy(index, df):
        input_counts.append(df.count())
        return original_join(index, df)

    monkeypatch.setattr(AddressIndex, "join", join_spy)
    logs = landed(spark, [make_event(address=NOWHERE)] * 150 + [make_event()] * 12_000)
    assert enrichment.preview(logs, ranges(spark), 1).count() == 1 and input_counts == [
        100,
        10_000,
    ]
    assert enrichment.preview(logs.limit(150), ranges(spark), 1).isEmpty()
