"""Test merges and other maintenance jobs for the enhanced table."""

import json
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playtrail.jobs import enhancing
from playtrail.jobs.changes import filter_new_rows, compute_key_stats
from playtrail.jobs.enhancing import EventMerge, DedupStrategy
from playtrail.jobs.erasure import erase_account, smoke_test_merge
from playtrail.operators.joins import BROADCAST_LIMIT_SETTING
from playtrail.plans.enrichment import as_events, enrich
from playtrail.schemas import EVENT_KEY, LOCATIONS, TIME_OF_DAY
from tests.builders import (
    IN_DENVER,
    IN_KATHMANDU,
    NOWHERE,
    at,
    collect_multiset,
    make_event,
    make_df,
    landed,
    make_ip_range,
    ranges,
    record,
    collect_task_metrics,
    collect_tuples,
)

MINUTES_PER_LEAP_YEAR = 366 * 1440


def test_merge_inserts_all_rows_for_new_keys_and_never_updates(
    spark, warehouse, either_join
):
    merge = EventMerge(warehouse.enhanced, ranges(spark))
    merge.run(landed(spark, [make_event("ann"), make_event(None)]))
    second_batch = [
        make_event("ann", address=IN_DENVER),
        make_event(None),
        make_event("Ann"),
        make_event("Ann"),
    ]
    second_batch.append(make_event("old", time=-MINUTES_PER_LEAP_YEAR))
    merge.run(landed(spark, second_batch))
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == {
        "ann": 1,
        None: 2,
        "Ann": 2,
        "old": 1,
    }
    assert set(collect_multiset(warehouse.enhanced.read(), "city")) == {"Highpass"}


@pytest.mark.parametrize(
    ("keep", "cities"),
    [
        (DedupStrategy.FIRST_LOAD, ["Highpass", "Inner", "Milehigh"]),
        (DedupStrategy.ONE, ["Inner"]),
    ],
)
def test_null_safe_merge_deduplicates_and_is_idempotent(spark, warehouse, keep, cities):
    ip_ranges = ranges(spark, make_ip_range("192.0.2.0", "192.0.2.9", "Inner", "UTC"))
    duplicates = [
        make_event(None, address=IN_DENVER, loaded=9),
        make_event(None),
        make_event(None, address=IN_DENVER),
    ]
    for _ in range(2):
        EventMerge(warehouse.enhanced, ip_ranges, keep=keep, null_safe=True).run(
            landed(spark, duplicates)
        )
        assert collect_multiset(warehouse.enhanced.read(), "city") == Counter(cities)


@pytest.mark.parametrize(
    ("keep", "null_safe"),
    [
        (DedupStrategy.ALL, False),
        (DedupStrategy.FIRST_LOAD, True),
        (DedupStrategy.ONE, True),
    ],
)
def test_merge_inserts_same_rows_with_and_without_broadcasts(
    spark, warehouse, request, keep, null_safe
):
    rng = random.Random(5)
    addresses = [
        IN_KATHMANDU,
        "192.0.2.10",
        "192.0.2.99",
        "192.0.2.07",
        IN_DENVER,
        NOWHERE,
        None,
    ]
    choices = (
        ["ann", "Ann", None],
        ["login", None],
        range(0, 3000, 30),
        addresses,
        range(3),
    )
    events = [make_event(*map(rng.choice, choices)) for _ in range(1500)]
    first_logs, tied_logs, later_logs = (
        landed(spark, events[n::3], name) for n, name in enumerate("bba")
    )
    ip_ranges = ranges(spark, make_ip_range("192.0.2.0", "192.0.2.9", None, "UTC"))

    def merge_and_collect(target):
        for logs in (
            first_logs.union(tied_logs),
            later_logs.union(first_logs).union(later_logs),
        ):
            EventMerge(target, ip_ranges, keep=keep, null_safe=null_safe).run(logs)
        return collect_multiset(target.read())

    expected = merge_and_collect(
        warehouse.table("enhanced/small", warehouse.enhanced.schema)
    )
    request.getfixturevalue("no_broadcasts")
    assert merge_and_collect(warehouse.enhanced) == expected


def test_rerun_without_broadcasts_shuffles_each_event_and_existing_key_once(
    spark, warehouse, no_broadcasts
):
    logs = landed(spark, [make_event(time=minute) for minute in range(2000)])
    merge = EventMerge(
        warehouse.enhanced, ranges(spark), keep=DedupStrategy.ONE, null_safe=True
    )
    merge.run(logs)
    assert collect_task_metrics(spark, lambda: merge.run(logs))["shuffled_rows"] < 4400
    assert warehouse.enhanced.read().count() == 2000


def test_large_merge_skips_existing_key_check_for_new_partitions(spark, warehouse):
    merge = EventMerge(
        warehouse.enhanced, ranges(spark), keep=DedupStrategy.FIRST_LOAD, null_safe=True
    )
    merge.run(landed(spark, [make_event(time=minute) for minute in range(1440)]))
    late_events = [
        make_event(time=0),
        make_event(time=1439),
        make_event("late", time=5),
    ]
    next_day_events = [make_event(time=minute) for minute in range(1440, 2880)]
    logs = landed(
        spark,
        [
            make_event(time=2000, address=IN_DENVER, loaded=1),
            *late_events,
            *next_day_events,
        ],
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, 10_000)
    try:
        metrics = collect_task_metrics(spark, lambda: merge.run(logs))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    expected = {("ann", "Highpass"): 2880, ("late", "Highpass"): 1}
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name", "city") == expected
    assert metrics["shuffled_rows"] < 1700


def test_task_retries_do_not_lose_or_duplicate_hot_key_rows(
    spark, warehouse, no_broadcasts
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    logs = landed(
        spark, [make_event("guest")] * 200 + [make_event("known"), make_event("ann")]
    )
    merge = EventMerge(warehouse.enhanced, ranges(spark))
    merge.run(landed(spark, [make_event("known")]))
    merge.run(logs.mapInArrow(fail_on_first_attempt, logs.schema))
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == {
        "guest": 200,
        "known": 1,
        "ann": 1,
    }


def test_merge_prunes_partitions_by_event_date(spark, warehouse):
    logs = landed(spark, [make_event(time=day * 1440) for day in range(5)])
    warehouse.enhanced.create(enrich(logs, ranges(spark)))
    new_rows = filter_new_rows(
        warehouse.enhanced, as_events(landed(spark, [make_event(time=1441)])), EVENT_KEY
    )
    assert [path.split("/")[-2] for path in new_rows.inputFiles()] == ["day=2024-01-07"]


def test_late_event_scans_part_of_its_partition_and_skips_other_partitions(
    spark, warehouse
):
    def append_day(day):
        time = F.expr(
            f"TIMESTAMP_NTZ '{at(day * 1440)}' + make_dt_interval(0, 0, 0, id * 7 % 86400)"
        )
        template = enrich(landed(spark, [make_event()]), ranges(spark))
        events = template.withColumn(
            "id", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
        )
        warehouse.enhanced.append(events.withColumn("game_event_utc", time))

    def count_scanned_rows():
        partitions, bounds, _ = compute_key_stats(
            warehouse.enhanced, as_events(landed(spark, [make_event(time=700)]))
        )
        existing_df = warehouse.enhanced.read(partitions, bounds)
        assert existing_df.collect()
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    append_day(0)
    baseline_count = count_scanned_rows()
    append_day(1)
    assert count_scanned_rows() == baseline_count <= 40_000


def test_each_merge_reads_labels_from_time_of_day_lookup_table(spark, warehouse):
    merge = EventMerge(warehouse.enhanced, ranges(spark), hours=warehouse.time_of_day)
    merge.run(landed(spark, [make_event("usual")]))
    warehouse.time_of_day.create(
        make_df(spark, TIME_OF_DAY, [(5, "Dawn"), (5, "Breakfast"), (None, "Never")])
    )
    merge.run(landed(spark, [make_event("twice"), make_event("unlabelled", time=60)]))
    assert collect_multiset(
        warehouse.enhanced.read(), "gamer_name", "tod_name"
    ) == Counter(
        [("usual", "Toward morning"), ("twice", "Dawn"), ("twice", "Breakfast")]
    )


def test_build_reports_unknown_time_zones_and_raises_if_table_exists(spark, warehouse):
    logs = landed(spark, [make_event()])
    ip_ranges = ranges(
        spark, make_ip_range("10.0.0.0", "10.0.0.9", "Atlantis", "Ocean/Deep")
    )
    enhancing.build_enhanced(logs, ip_ranges, warehouse)
    assert collect_tuples(warehouse.unknown_zones.read(), "city") == [("Atlantis",)]
    with pytest.raises(FileExistsError):
        enhancing.build_enhanced(logs, ip_ranges, warehouse)


def test_backfill_only_inserts_and_reenrichment_also_updates(spark, warehouse):
    logs = landed(
        spark,
        [
            make_event("moved"),
            make_event("found", address=NOWHERE),
            make_event("same", address=IN_DENVER),
        ],
    )
    update_rows = [
        make_ip_range("192.0.2.0", "192.0.2.255", "Vale", "UTC"),
        make_ip_range(NOWHERE, NOWHERE, "New", "UTC"),
    ]
    updates = make_df(spark, LOCATIONS, update_rows * 2)
    warehouse.locations.create(ranges(spark))
    enhancing.build_enhanced(logs, warehouse.locations.read(), warehouse)
    enhancing.apply_location_updates(warehouse.locations, updates)
    updated_ranges = warehouse.locations.read()

    assert collect_tuples(
        enhancing.backfill(logs, updated_ranges, warehouse.enhanced), "gamer_name"
    ) == [("found",)]
    assert enhancing.backfill(logs, updated_ranges, warehouse.enhanced).isEmpty()
    for _ in range(2):
        enhancing.reenrich_locations(logs, updated_ranges, updates, warehouse.enhanced)
        assert collect_multiset(warehouse.enhanced.read()) == collect_multiset(
            enrich(logs, updated_ranges)
        )


def test_smoke_test_merges_test_record_then_deletes_rows_mentioning_its_account(
    spark, warehouse
):
    # The probe account and the record that mentions it are synthetic test data.
    payloads = [record("ann"), record("bob", name="met the probe"), record("Probe")]
    records = make_df(
        spark, "raw_log string", [(json.dumps(payload),) for payload in payloads]
    )
    enhancing.build_from_records(records, ranges(spark), warehouse)
    assert collect_tuples(
        smoke_test_merge(warehouse, ranges(spark), record("probe"))
    ) == [
        ("built", 3, 3, 0),
        ("appended", 4, 3, 0),
        ("merged", 4, 4, 1),
        ("cleaned", 2, 3, 0),
    ]
    with pytest.raises(ValueError):
        erase_account(warehouse, "")
