"""Test each report's logic on a small synthetic dataset."""

import json
from collections import Counter

from playtrail.plans import (
    local_time,
    locations,
    operations,
    quality,
    records,
    sessions,
    unlocated,
)
from playtrail.plans.enrichment import enrich
from playtrail.schemas import CONSUMED_FILES, PIPE_POLLS, TASK_RUNS
from tests.builders import (
    IN_DENVER,
    IN_KATHMANDU,
    NOWHERE,
    BASE_TIME,
    at,
    collect_multiset,
    make_event,
    make_df,
    landed,
    make_ip_range,
    ranges,
    record,
    collect_tuples,
    utc,
)

SENT_AT = at("2024-01-06 13:15")


def raw(spark, *values):
    return make_df(spark, "raw_log string", [(json.dumps(value),) for value in values])


def test_devices_are_counted_by_name_and_version(spark):
    agents = [
        ("ann", "Box/3.1 (console)"),
        ("ann", "Box/3.1"),
        (None, "Box/3.1"),
        ("bob", "tv a/b"),
    ]
    usage = records.device_usage(
        raw(
            spark,
            record(),
            *({**record(login), "agent": agent} for login, agent in agents),
        )
    )
    assert collect_multiset(usage) == Counter(
        [("Box", "3.1", 3, 1, SENT_AT), ("tv", None, 1, 1, SENT_AT)]
    )


def test_json_key_profile_groups_top_level_keys_by_case_sensitive_name_and_type(spark):
    timestamped_record = {"datetime_iso8601": "2024-01-06 13:15:00", "k": 1}
    profile = records.profile_json_keys(
        raw(spark, timestamped_record, {"k": 2.5, "K": None}, {"k": {"inner": 1}}, [1])
    )
    assert collect_multiset(
        profile.filter("json_key != 'datetime_iso8601'")
    ) == Counter(
        [
            ("k", "number", 2, SENT_AT, SENT_AT),
            ("K", "null", 1, None, None),
            ("k", "object", 1, None, None),
        ]
    )


def test_event_history_includes_both_schemas_and_keeps_duplicates(spark):
    history = records.event_history(
        raw(spark, {"agent": "tv"}, record(), record()), landed(spark, [make_event()])
    )
    assert collect_multiset(history, "origin", "agent", "ip_address") == {
        ("raw", "tv", None): 1,
        ("raw", None, IN_KATHMANDU): 2,
        ("landed", None, IN_KATHMANDU): 1,
    }


def test_unknown_zone_losses_counts_event_in_overlapping_ranges_once(spark):
    nested_ranges = [
        make_ip_range("203.0.113.0", end_ip, "Atlantis", "Ocean/Deep")
        for end_ip in ("203.0.113.9", NOWHERE)
    ]
    ip_ranges = ranges(
        spark, *nested_ranges * 2, make_ip_range("10.0.0.0", "10.0.0.9", "Quiet", None)
    )
    logs = landed(spark, [make_event(address=NOWHERE)] * 3 + [make_event()])
    losses = unlocated.unknown_zone_losses(logs, ip_ranges)
    assert collect_multiset(losses) == Counter(
        [("Ocean/Deep", 2, 1, 3), (None, 1, 0, 0)]
    )


def test_uncovered_blocks_count_only_valid_addresses_outside_all_ranges(spark):
    login_ips = [
        ("ann", "0.1.0.5"),
        ("ann", "0.1.255.255"),
        (None, "0.1.0.5"),
        ("bob", "0.2.0.0"),
    ]
    login_ips.append(("cy", "::1"))
    logs = landed(
        spark,
        [
            make_event(),
            *(make_event(login, address=address) for login, address in login_ips),
        ],
    )
    assert collect_multiset(locations.uncovered_blocks(logs, ranges(spark))) == Counter(
        [(1, 3, 2, 1, 65_541, 131_071), (2, 1, 1, 1, 131_072, 131_072)]
    )


def test_range_traffic_deduplicates_ranges_and_counts_across_block_boundaries(spark):
    ip_ranges = ranges(
        spark, *[make_ip_range("0.0.255.255", "0.1.0.0", "Border", "UTC")] * 2
    )
    logs = landed(
        spark,
        [
            make_event(address=ip)
            for ip in ("0.0.255.255", "0.1.0.0", "0.1.0.0", "0.1.0.1", None)
        ],
    )
    assert collect_tuples(locations.range_traffic(logs, ip_ranges)) == [
        (65_535, 65_536, 3, 2)
    ]


def test_session_is_counted_once_per_login_time_of_day_label_or_as_unknown(spark):
    logins = [
        make_event("ann"),
        make_event("ann"),
        make_event("ann", address=IN_DENVER),
        make_event("bob", address=NOWHERE),
    ]
    logs = landed(
        spark,
        [*logins, make_event("ann", "logoff", 10), make_event("bob", "logoff", 9.9)],
    )
    lengths = sessions.lengths_by_time_of_day(
        sessions.pair_sessions(logs), enrich(logs, ranges(spark))
    )
    assert collect_multiset(lengths) == Counter(
        [
            ("Toward morning", "10-29", 1, 10),
            ("Late afternoon", "10-29", 1, 10),
            ("Unknown", "<10", 1, 9),
        ]
    )


def test_load_times_are_localized_across_dst_transition(spark):
    logs = landed(
        spark,
        [
            make_event(loaded="2024-03-10 08:59"),
            *[make_event(loaded="2024-03-10 09:00")] * 2,
        ],
    )
    localized_df = local_time.localize_load_times(
        logs, ["America/Denver", "Asia/Kathmandu"]
    )
    counts_by_time = {"01:59": 1, "03:00": 2, "14:44": 1, "14:45": 2}
    expected = [
        (at(f"2024-03-10 {time}"), row_count)
        for time, row_count in counts_by_time.items()
    ]
    assert collect_multiset(localized_df, "wall_time", "landed_rows") == Counter(
        expected
    )


def test_find_duplicate_events_counts_rows_files_and_addresses(spark):
    first_load = landed(
        spark, [make_event(), make_event(), make_event("Ann"), make_event(time=1)]
    )
    logs = first_load.union(
        landed(spark, [make_event(address=IN_DENVER, loaded=5)], "again.json")
    )
    assert collect_tuples(quality.find_duplicate_events(logs)) == [
        ("ann", "login", at(0), 3, 2, 2, utc(0), utc(5))
    ]


def test_run_summary_flags_all_task_rows_only_if_scheduled_run_succeeded(spark):
    runs = [
        ("load", "SCHEDULE", "SUCCEEDED", utc(0), utc(1)),
        ("load", "SCHEDULE", "SUCCEEDED", utc(5), utc(8)),
        ("load", "RETRY", "EXECUTING", utc(9), None),
        ("merge", "EXECUTE TASK", "SUCCEEDED", utc(0), utc(1)),
    ]
    task_runs = make_df(
        spark,
        TASK_RUNS,
        [(run_id, None, "db", *run, None) for run_id, run in enumerate(runs)],
    )
    assert collect_multiset(
        operations.summarize_runs(task_runs).drop("database_name", "scheduled_from")
    ) == Counter(
        [
            ("load", "SUCCEEDED", 2, utc(5), 120, 1),
            ("load", "EXECUTING", 1, utc(9), None, 1),
            ("merge", "SUCCEEDED", 1, utc(0), 60, 0),
        ]
    )


def test_poll_with_null_state_does_not_start_or_end_outage(spark):
    states = ["RUNNING", None, "PAUSED", None, "STALLED", "RUNNING", "STOPPED"]
    polls = [
        (n, "pipe", utc(n), json.dumps({"executionState": state}))
        for n, state in enumerate(states)
    ]
    assert collect_multiset(
        operations.find_outages(make_df(spark, PIPE_POLLS, polls))
    ) == Counter([("pipe", 2, utc(2), 2, utc(5)), ("pipe", 6, utc(6), 1, None)])


def test_consumption_delay_is_measured_from_first_load_to_first_consumption(spark):
    reloaded_logs = landed(
        spark, [make_event(loaded=0), make_event(loaded=2000)], "twice.json"
    )
    logs = reloaded_logs.union(landed(spark, [make_event(loaded=3)], "never.json"))
    consumed_files = make_df(
        spark, CONSUMED_FILES, [("twice.json", utc(2005)), ("twice.json", utc(4))]
    )
    assert collect_tuples(operations.consumption_delays(logs, consumed_files)) == [
        (BASE_TIME.date(), 2, 1, 240, 240)
    ]
