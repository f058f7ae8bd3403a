"""Test the corpus queries on the sample tables against Python reference implementations."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playtrail.llm import queries
from playtrail.llm.tokens import DEFAULT_VOCABULARY
from tests.builders import collect_multiset, collect_tuples
from tests.llm.test_jaccard import brute_force_jaccard


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def test_secret_span_digests_match_regex_reference(spark, data_dir, texts):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    rows = queries.secret_spans(spark, data_dir).collect()
    for row in rows:
        matches = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, (pattern, min_length)) in enumerate(patterns.items())
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts) and sum(row.n_crf for row in rows) < 5


def test_token_counts_and_packed_segments_match_reference_tokenizer(
    spark, data_dir, texts
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert collect_multiset(queries.token_counts(spark, data_dir)) == Counter(counts)
    assert collect_multiset(
        queries.packed_sequences(spark, data_dir), "doc_id", "start", "ids_crc32"
    ) == Counter(
        (doc_id, start, zlib.crc32(np.array([*ids, 1][start : start + 2048], "<u4")))
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids) + 1, 2048)
    )


def test_benchmark_leaks_match_substring_search(spark, data_dir, texts):
    items = read_column_by_id(data_dir, "benchmark", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert expected and collect_multiset(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
    ) == Counter(expected)


def test_reports_all_documents_sharing_a_fifty_word_passage(spark, data_dir, texts):
    tokens_by_doc = {doc_id: text.split(" ") for doc_id, text in texts.items()}
    passages = {
        n: {tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)}
        for n, tokens in tokens_by_doc.items()
    }
    doc_frequency = Counter(
        passage for ngrams in passages.values() for passage in ngrams
    )
    expected = {
        doc_id
        for doc_id, ngrams in passages.items()
        if any(doc_frequency[passage] > 1 for passage in ngrams)
    }
    reported = set(
        collect_multiset(
            queries.repeated_passages(spark, data_dir).filter("has_repeated_passage"),
            "doc_id",
        )
    )
    assert (
        expected
        and expected <= reported
        and len(reported - expected) < 0.05 * len(texts)
    )


def test_detects_held_out_toxic_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    assert (
        collect_multiset(queries.near_duplicate_groups(spark, data_dir))
        == brute_force_jaccard(list(texts.items()))[1]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    ((unigram_score, score),) = collect_tuples(
        held_out_df.groupBy().sum("base_score", "score")
    )
    assert unigram_score < score < 0


def test_license_notices_match_phrase_search(spark, data_dir, texts):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "under the mit license",
    }
    normalized = {
        doc_id: re.sub(r"\W+", " ", text.lower()) for doc_id, text in texts.items()
    }
    expected = {
        n: ",".join(name for name in phrases if phrases[name] in text)
        for n, text in normalized.items()
    }
    assert (
        dict(
            collect_tuples(
                queries.license_notices(spark, data_dir), "doc_id", "licenses"
            )
        )
        == expected
    )
