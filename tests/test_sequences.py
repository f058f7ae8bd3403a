"""Ordered operators match a single sequential pass over each key, regardless of chunk boundaries."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from playtrail.operators.sequences import (
    collapse_runs,
    with_adjacent_rows,
    with_running_max,
    with_running_total,
)
from tests.builders import collect_multiset, make_df

pytestmark = pytest.mark.parametrize("width", [1, 16, 10_000])


def generate_random_sequence(seed, length, values):
    rng = random.Random(seed)
    return [
        (time, rng.choice(values)) for time in sorted(rng.sample(range(400), length))
    ]


SEQUENCES = {
    "dense": generate_random_sequence(1, 350, [1, 1, 1, 2, None]),
    "sparse": generate_random_sequence(2, 25, [1, 2, 3, None]),
    "constant": generate_random_sequence(3, 200, [7]),
    "unknown": generate_random_sequence(4, 40, [None]),
    "single": [(5, 1)],
}


@pytest.fixture
def arguments(spark, width):
    rows = [(key, *item) for key, items in SEQUENCES.items() for item in items]
    df = make_df(spark, "key string, time long, value long", rows)
    return df, ["key"], ["time"], F.expr(f"time DIV {width}")


def test_with_adjacent_rows(arguments):
    expected = Counter()
    for key, items in SEQUENCES.items():
        times = [time for time, _ in items]
        expected.update(
            (key, *row) for row in zip([None, *times], times, [*times[1:], None])
        )
    assert (
        collect_multiset(
            with_adjacent_rows(*arguments),
            "key",
            "previous.time",
            "time",
            "following.time",
        )
        == expected
    )


def test_collapse_runs(arguments):
    expected = Counter()
    for key, items in SEQUENCES.items():
        runs = [
            (value, list(run)) for value, run in groupby(items, lambda item: item[1])
        ]
        starts = [run[0][0] for _, run in runs] + [None]
        expected.update(
            (key, value, len(run), *starts[i : i + 2])
            for i, (value, run) in enumerate(runs)
        )
    runs = collapse_runs(*arguments, ["value"])
    assert (
        collect_multiset(runs, "key", "value", "length", "first.time", "following.time")
        == expected
    )


def test_running_total_and_max(arguments):
    def compute_expected(combine):
        expected = Counter()
        for key, items in SEQUENCES.items():
            _, *results = accumulate((value for _, value in items), combine, initial=0)
            expected.update(
                (key, time, result) for (time, _), result in zip(items, results)
            )
        return expected

    df, *window_args = arguments
    total_df = with_running_total(df.fillna(0), *window_args, "value", "result")
    assert collect_multiset(total_df, "key", "time", "result") == compute_expected(
        lambda acc, x: acc + (x or 0)
    )
    max_df = with_running_max(df, *window_args, "value", "result")
    assert collect_multiset(max_df, "key", "time", "result") == compute_expected(
        lambda acc, x: max(acc or 0, x or 0) or None
    )
