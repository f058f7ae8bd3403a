"""Test greedy string tiling against a brute-force reference, and leak detection on a synthetic benchmark."""

from itertools import takewhile
from operator import eq

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.decontamination import Benchmark
from playtrail.llm.tiling import greedy_tiles
from tests.builders import collect_multiset, make_df, get_executed_plan, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words

BENCHMARK_ITEM = words(40, seed=1)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p, t):
        return sum(takewhile(bool, map(eq, pattern[p:], text[t:])))

    while True:
        matches = (
            (p, t, get_match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        )
        p, t, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = ["used"] * length, [
            "taken"
        ] * length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=20),
    st.integers(1, 5),
)
def test_greedy_tiles_match_brute_force(pattern, noise, min_match):
    for text in (noise, pattern[20:] + noise + pattern[:25]):
        assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
            pattern, text, min_match
        )


@pytest.fixture
def items(spark):
    item = " ".join(BENCHMARK_ITEM)
    rows = [
        (1, item),
        (1, item),
        (None, generate_text(20, 2)),
        (3, None),
        (4, ""),
        (5, "the same row"),
    ]
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_detects_full_reordered_and_partial_leaks(spark, items, part_bytes):
    texts = {
        1: f"{generate_text(30, 3)} {' '.join(BENCHMARK_ITEM)} {generate_text(30, 4)}",
        2: " ".join(
            [
                *BENCHMARK_ITEM[30:],
                "and",
                *BENCHMARK_ITEM[10:30],
                "then",
                *BENCHMARK_ITEM[:10],
            ]
        ),
        3: "!! ".join(BENCHMARK_ITEM).title().replace("Ss", "ß"),
        4: f"{LONG_TEXT} {' '.join(BENCHMARK_ITEM[:20])}",
        5: generate_text(20, 2),
        6: " ".join(BENCHMARK_ITEM[:19] * 3),
        7: " ".join(reversed(BENCHMARK_ITEM)),
    }
    docs = documents(spark, [*texts.items(), *EDGE_CASE_ROWS])
    benchmark = Benchmark(items, part_bytes=part_bytes)
    leaks = {
        doc_id: rest for doc_id, *rest in collect_tuples(benchmark.find_leaks(docs))
    }
    actual = {
        doc_id: (item_id, coverage, len(tiles))
        for doc_id, (item_id, coverage, tiles) in leaks.items()
    }
    assert actual == {
        1: (1, 1.0, 1),
        2: (1, 1.0, 3),
        3: (1, 1.0, 1),
        4: (1, 0.5, 1),
        5: (None, 1.0, 1),
    }
    assert " ".join(
        texts[2][tile["start"] : tile["end"]] for tile in leaks[2][2]
    ) == " ".join(BENCHMARK_ITEM)

    clean_df = benchmark.decontaminate(docs)
    assert collect_multiset(clean_df) == collect_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 1 AND 5")
    )


def test_empty_inputs_have_no_leaks_and_corpus_is_not_shuffled(spark, items):
    docs = make_df(spark, "doc_id long, text string", [(1, " ".join(BENCHMARK_ITEM))])
    assert Benchmark(items.limit(0)).decontaminate(docs).count() == 1
    assert Benchmark(items).find_leaks(documents(spark, [])).isEmpty()
    assert "Exchange" not in get_executed_plan(Benchmark(items).find_leaks(docs))
