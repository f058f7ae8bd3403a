"""Test scaled sketches against the shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from playtrail.llm import fingerprints
from playtrail.llm.fingerprints import (
    containment,
    compute_fingerprint,
    estimate_jaccard,
    compute_sketch,
)
from tests.builders import collect_multiset, make_df, get_executed_plan, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def test_estimates_are_exact_at_scale_one(spark):
    pair_df = make_df(
        spark, "a string, b string", [("A b c d e f g h", "c d e\nf g h i j k l")]
    )
    a = compute_sketch("a", scale=1)
    b = compute_sketch("b", scale=1)
    assert collect_tuples(
        pair_df, F.size(a), containment(a, b), containment(b, a), estimate_jaccard(a, b)
    ) == [(4, 2 / 4, 2 / 6, 2 / 8)]


def test_estimates_containment_of_excerpt_in_long_text(spark):
    excerpt = " ".join(LONG_TEXT.split()[-1500:])
    rows = [
        (excerpt, LONG_TEXT),
        (f"{excerpt} {generate_text(1500, 5)}", LONG_TEXT),
        (generate_text(1500, 5), LONG_TEXT),
    ]
    sketches_df = make_df(spark, "part string, whole string", rows).select(
        compute_sketch("part"), compute_sketch("whole")
    )
    estimates = collect_tuples(
        sketches_df.toDF("part", "whole"), containment("part", "whole"), F.size("whole")
    )
    assert [estimate for estimate, _ in estimates] == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
    ]
    assert estimates[0][1] == pytest.approx(60_000 / fingerprints.SCALE, rel=0.05)


def test_merged_and_downsampled_sketches_match_full_text_sketch(spark):
    tokens = generate_text(600).split()
    texts = [(" ".join(tokens[:304]), " ".join(tokens[300:]), " ".join(tokens))]
    halves_df = make_df(spark, "a string, b string, whole string", texts)
    merged = fingerprints.merge(compute_sketch("a"), compute_sketch("b"))
    downsampled = fingerprints.downsample_sketch(merged, 32)
    assert collect_tuples(
        halves_df,
        merged == compute_sketch("whole"),
        downsampled == compute_sketch("whole", 32),
    ) == [(True, True)]


def test_fingerprints_distinguish_short_texts_with_empty_sketches(spark):
    pairs_df = make_df(
        spark, "a string, b string", [(f"note {n}", f"memo {n}") for n in range(40)]
    )
    assert (
        collect_multiset(
            pairs_df, F.size(compute_sketch("a")) + F.size(compute_sketch("b"))
        )[0]
        > 20
    )
    a = compute_fingerprint("a")
    b = compute_fingerprint("b")
    assert collect_multiset(
        pairs_df, estimate_jaccard(a, b), estimate_jaccard(a, a)
    ) == {(0.0, 1.0): 40}


def test_downsampled_fingerprint_matches_sketch(spark):
    docs = documents(
        spark, [*((n, generate_text(n, n)) for n in range(1, 60)), *EDGE_CASE_ROWS]
    )
    downsampled = fingerprints.downsample_sketch(
        compute_fingerprint("text"), fingerprints.SCALE
    )
    assert set(collect_multiset(docs, downsampled == compute_sketch("text"))) == {True}
    assert set(
        collect_multiset(
            docs.filter(F.size(compute_fingerprint("text")) == 0), "doc_id"
        )
    ) == {9001, 9002, 9003}


def test_estimates_document_containment_in_merged_corpus_sketch(spark):
    reference_docs = documents(
        spark, [(n, generate_text(300, n % 3)) for n in range(9)]
    )
    corpus_sketch = fingerprints.merge_sketches_by_group(
        reference_docs, compute_sketch("text")
    )
    docs = documents(
        spark, [(1, generate_text(200, 1)), (2, generate_text(200, 7)), (3, None)]
    )
    assert dict(
        collect_tuples(
            fingerprints.estimate_containment(
                docs, compute_sketch("text"), corpus_sketch
            )
        )
    ) == {1: 1, 2: 0, 3: None}


def test_edge_case_sketches_round_trip_through_hex_without_python_udfs(spark):
    sketches_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", compute_sketch("text").alias("own")
    )
    decoded = fingerprints.from_hex(fingerprints.to_hex("own"))
    result_df = sketches_df.select(
        decoded == F.col("own"), estimate_jaccard("own", "own")
    )
    assert collect_multiset(result_df) == {
        (True, 1.0): len(EDGE_CASE_ROWS)
    } and "Python" not in get_executed_plan(result_df)
    assert collect_multiset(
        sketches_df.filter("doc_id IN (9001, 9002, 9003)"), fingerprints.to_hex("own")
    ) == {"": 3}
    assert not collect_tuples(documents(spark, []), compute_sketch("text"))
