"""Tests comparing salted joins and range joins with a brute-force reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    estimate_broadcast_bytes,
    apply_bloom_filter,
    profile_keys,
    salted_join,
)
from playtrail.operators.keys import keep_earliest_rows, find_new_rows
from playtrail.operators.range_join import RangeIndex
from playtrail.sources.scratch import spill
from tests.builders import collect_multiset, make_df, get_executed_plan

JOIN_TYPES = ["inner", "left", "semi", "anti"]


def brute_force_join(left, right, condition, how):
    """Return a nested-loop join as a multiset. Inner and left joins append the right row's last value."""
    result = Counter()
    for row in left:
        matched_values = [
            right_row[-1] for right_row in right if condition(row, right_row)
        ]
        if how in ("semi", "anti"):
            result[row] += bool(matched_values) == (how == "semi")
        else:
            result.update(
                (*row, value) for value in matched_values or [None] * (how == "left")
            )
    return +result


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_brute_force(spark, no_broadcasts, how, null_safe):
    left = [("hot", 0)] * 60 + [(None, 1)] * 30 + [(f"k{n}", n) for n in range(40)]
    right = [("hot", "a"), ("hot", "b"), (None, "c"), ("k3", "d"), ("absent", "e")]
    joined = salted_join(
        make_df(spark, "key string, n int", left),
        make_df(spark, "key string, value string", right),
        ["key"],
        how,
        null_safe=null_safe,
    )
    assert collect_multiset(joined) == brute_force_join(
        left, right, lambda a, b: a[0] == b[0] and (null_safe or a[0] is not None), how
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, no_broadcasts, from_files
):
    left = spark.range(0, 30_000, numPartitions=8).select(
        F.expr("if(id % 2 = 0, -1, id)").alias("key")
    )
    left = spill(left.coalesce(1)) if from_files else left
    right = spark.range(-1, 30_000).toDF("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(left, right, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        hot_rows_per_task = collect_multiset(joined.filter("key = -1"), "task")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_rows_per_task.total() == 15_000
    assert max(hot_rows_per_task.values()) <= 15_000 / 2


def test_join_preserves_columns_that_collide_with_internal_names(spark, no_broadcasts):
    left = spark.range(100).selectExpr(
        "0L AS key", "'mine' AS _SALT", "'too' AS _right_key"
    )
    assert collect_multiset(lookup_join(left, spark.range(5).toDF("key"), ["key"])) == {
        (0, "mine", "too"): 100
    }


def test_lookup_join_broadcasts_only_within_size_limit(spark, request):
    left = spark.range(100).toDF("key")
    right = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(left, right, ["key"]))
    request.getfixturevalue("no_broadcasts")
    assert "Broadcast" not in get_executed_plan(lookup_join(left, right, ["key"]))


def test_bloom_filter_prunes_rows_when_lookup_exceeds_broadcast_limit(spark):
    target = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    lookup = spark.range(0, 120_000, 100).selectExpr("nullif(id, 0) AS key")
    size_bytes = estimate_broadcast_bytes(lookup)
    spark.conf.set(BROADCAST_LIMIT_SETTING, size_bytes // 10)
    try:
        candidate_keys = set(
            collect_multiset(apply_bloom_filter(target, lookup, ["key"], size_bytes))
        )
        matched_keys = set(
            collect_multiset(
                lookup_join(
                    target, lookup, ["key"], "semi", null_safe=True, selective=True
                )
            )
        )
        new_keys = set(
            collect_multiset(find_new_rows(lookup, target, ["key"], null_safe=True))
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert matched_keys == {None, *range(100, 100_000, 100)} and new_keys == set(
        range(100_000, 120_000, 100)
    )
    assert matched_keys <= candidate_keys and len(candidate_keys) < 10_000


@pytest.mark.parametrize(
    ("how", "cell_bits"), [*((how, None) for how in JOIN_TYPES), ("inner", 3)]
)
def test_range_join_matches_brute_force(spark, either_join, how, cell_bits):
    rng = random.Random(1)
    starts = (rng.randint(-300, 3000) for _ in range(60))
    spans = [
        (start, start + rng.choice([-5, 0, 1, 7, 40, 900]), n)
        for n, start in enumerate(starts)
    ]
    spans += [spans[0], (None, 50, 98), (50, None, 99)]
    boundary_values = [
        bound + offset
        for *bounds, _ in spans[:60]
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    points = list(
        enumerate([*boundary_values, *[boundary_values[1]] * 200, None, 10**12])
    )

    index = RangeIndex(
        make_df(spark, "low long, high long, n int", spans),
        "low",
        "high",
        cell_bits=cell_bits,
    )
    joined = index.join(make_df(spark, "id int, point long", points), "point", how)
    assert "NestedLoop" not in get_executed_plan(joined)
    assert collect_multiset(joined.drop("low", "high")) == brute_force_join(
        points, spans, lambda p, s: None not in (*p, *s) and s[0] <= p[1] <= s[1], how
    )


def test_range_join_handles_full_int64_range(spark):
    spans = make_df(
        spark, "low long, high long", [(-(2**63), 2**63 - 1), (5, 5), (6, 6)]
    )
    joined = RangeIndex(spans, "low", "high").join(
        make_df(spark, "point long", [(5,), (2**63 - 1,)]), "point"
    )
    assert collect_multiset(joined, "point") == Counter([5, 5, 2**63 - 1])


def test_find_new_rows_keeps_duplicates_and_respects_null_safe(spark, either_join):
    source = make_df(
        spark, "key string", [("old",), ("new",), ("new",), ("Old",), (None,)]
    )
    target = make_df(spark, "key string", [("old",), ("old",), (None,)])
    assert collect_multiset(find_new_rows(source, target, ["key"])) == Counter(
        ["new", "new", "Old", None]
    )
    assert collect_multiset(
        find_new_rows(source, target, ["key"], null_safe=True)
    ) == Counter(["new", "new", "Old"])


def test_find_new_rows_profiles_size_and_hot_keys_in_one_pass(spark, no_broadcasts):
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    keys = spark.range(900).selectExpr("if(id % 3 = 0, 'hot', string(id)) AS key")
    size_bytes, hot_keys = profile_keys(keys, ["key"])
    assert size_bytes == estimate_broadcast_bytes(keys) and len(hot_keys) == 1
    new_rows = find_new_rows(
        keys.mapInArrow(track_rows_read, keys.schema),
        keys.filter("key != 'hot'"),
        ["key"],
    )
    assert rows_read.value == 900
    assert "_salt" in get_executed_plan(new_rows) and collect_multiset(new_rows) == {
        "hot": 300
    }


def test_keep_earliest_rows_preserves_ties(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), (None, 5, "x"), ("a", 2, "z"), (None, 6, "y")]
    earliest = keep_earliest_rows(
        make_df(spark, "key string, arrival int, value string", rows),
        ["key"],
        "arrival",
    )
    assert collect_multiset(earliest) == Counter(rows[:3])
