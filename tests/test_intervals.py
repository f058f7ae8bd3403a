"""Tests for IP location range normalization, checked against per-address brute force."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from playtrail.plans import locations
from playtrail.schemas import LOCATIONS
from tests.builders import (
    collect_multiset,
    make_df,
    collect_task_metrics,
    collect_tuples,
)


def generate_random_ranges():
    """Generate nested, duplicate, adjacent and inverted ranges around two IP block boundaries."""
    rng = random.Random(3)
    starts = (rng.choice([65_536, 131_072]) + rng.randint(-60, 60) for _ in range(70))
    spans = [(start, start + rng.choice([-3, 0, 1, 4, 9, 30])) for start in starts]
    spans += [*spans[:5], (65_500, 131_080), (10, 19), (20, 29), (31, 39)]
    return [
        (*span, 0, rng.choice(["Ash", "Éire", None]), None, "XA", "UTC")
        for span in spans
    ]


RANGES = generate_random_ranges()
VALID_RANGES = [row for row in RANGES if row[0] <= row[1]]


@pytest.fixture
def table(spark):
    return make_df(spark, LOCATIONS, RANGES)


def find_consecutive_runs(numbers):
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1]) for run in runs]


def test_find_overlaps_matches_brute_force(table):
    span_counts = Counter(row[:2] for row in VALID_RANGES)
    pairs = [
        *combinations(sorted(span_counts), 2),
        *((span, span) for span in span_counts if span_counts[span] > 1),
    ]
    overlaps = ((*a, *b, min(a[1], b[1]) - max(a[0], b[0]) + 1) for a, b in pairs)
    assert collect_multiset(locations.find_overlaps(table)) == Counter(
        row for row in overlaps if row[-1] > 0
    )


def test_merge_location_ranges_matches_brute_force(table):
    expected = Counter()
    for location in {row[3:] for row in VALID_RANGES}:
        spans = [row[:2] for row in VALID_RANGES if row[3:] == location]
        for low, high in find_consecutive_runs(
            {n for start, end in spans for n in range(start, end + 1)}
        ):
            expected[
                (low, high, *location, sum(low <= start <= high for start, _ in spans))
            ] += 1
    assert collect_multiset(locations.merge_location_ranges(table)) == expected


def test_resolve_range_overlaps_matches_brute_force(table):
    covered_ips, expected = set(), Counter()
    for start, end, _, *location in sorted(
        VALID_RANGES, key=lambda r: (r[1] - r[0], r[0], r[3] is None, r[3])
    ):
        new_ips = set(range(start, end + 1)) - covered_ips
        covered_ips |= new_ips
        expected.update((*run, *location) for run in find_consecutive_runs(new_ips))
    assert collect_multiset(locations.resolve_range_overlaps(table)) == expected


def test_deeply_nested_ranges_resolve_without_pairwise_join(spark):
    depth = 20_000
    nested = spark.range(depth).selectExpr(
        "id AS start_ip_int",
        f"{2 * depth} - id AS end_ip_int",
        *(
            f"string(id) AS {name}"
            for name in ("city", "region", "country", "timezone")
        ),
    )
    totals = locations.resolve_range_overlaps(nested).selectExpr(
        "count(*)", "sum(end_ip_int - start_ip_int + 1)"
    )
    assert collect_tuples(totals) == [(2 * depth - 1, 2 * depth + 1)]


def test_single_wide_range_does_not_inflate_shuffle(spark):
    spans = [*((2 * n, 2 * n) for n in range(1000)), (2**30, 2**31 - 1)]
    ip_ranges = make_df(
        spark, LOCATIONS, [(*span, 0, "Ash", None, "XA", "UTC") for span in spans]
    )
    results = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        metrics = collect_task_metrics(
            spark,
            lambda: results.extend(
                collect_tuples(locations.resolve_range_overlaps(ip_ranges))
            ),
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(row[:2] for row in results) == spans and metrics[
        "shuffled_rows"
    ] < 25 * len(spans)
