"""Tests for the CRF (against brute force) and for secret scanning. All credentials here are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm.crf import ChainCrf
from playtrail.llm.queries import secret_spans
from playtrail.llm.secret_examples import ExampleGenerator
from playtrail.llm.secret_scan import SecretScanner, match_patterns
from tests.builders import collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

HEX = "0123456789abcdef" * 2


def score_path(model, features, labels):
    return (
        model.weights[labels, features].sum()
        + model.transitions[[0, *labels[:-1]], labels].sum()
    )


def score_all_paths(model, features):
    return {
        path: score_path(model, features, path)
        for path in product(range(3), repeat=features.shape[1])
    }


@pytest.fixture
def small_field():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 8, 15])
    model = ChainCrf(rng.normal(size=(3, 6)), rng.normal(size=(3, 3)))
    sequences = [
        slice(start, end) for start, end in zip(offsets, offsets[1:]) if end > start
    ]
    return model, rng.integers(0, 6, (2, 15)), offsets, sequences


def test_decode_returns_highest_scoring_path(small_field):
    model, features, offsets, sequences = small_field
    decoded = model.decode(features, offsets)
    for seq in sequences:
        scores = score_all_paths(model, features[:, seq])
        assert tuple(decoded[seq]) == max(scores, key=scores.get)


def test_gradients_match_finite_differences(small_field):
    model, features, offsets, sequences = small_field
    labels = np.arange(15) % 3

    def log_likelihood():
        scores = (
            list(score_all_paths(model, features[:, seq]).values()) for seq in sequences
        )
        gold_scores = (
            score_path(model, features[:, seq], labels[seq]) for seq in sequences
        )
        return sum(gold_scores) - sum(map(np.logaddexp.reduce, scores))

    baseline = log_likelihood()
    for params, gradients in zip(
        (model.weights, model.transitions), model.gradients(features, labels, offsets)
    ):
        for index in ((0, 1), (1, 2), (2, 0)):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            params[index] -= 1e-6


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'é API_key" = "{HEX}"', [("assign", 14, 46), ("hex", 14, 46)]),
        ("token=short password:12345678", [("assign", 21, 29)]),
        ("token=token= longenough", []),
        ("ſecret=12345678 toKen=12345678 token\t=12345678", []),
        (f"xAKIA{'Z' * 12} AKIA{'Z' * 11}", [("access", 1, 17)]),
        (f"{HEX[1:]} {HEX.upper()}", []),
    ],
)
def test_patterns_return_leftmost_matches_meeting_min_length(text, spans):
    assert match_patterns(pa.array([text])) == [spans]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        documents(
            spark, [*((n, generate_text(40, n)) for n in range(300)), *EDGE_CASE_ROWS]
        )
    )


def test_tagger_detects_held_out_secrets(scanner):
    generator = ExampleGenerator(seed=1)
    examples = [
        generator.example(generate_text(20, 500 + n) if n % 2 else None)
        for n in range(600)
    ]
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = set(scanner.tag_batch(pa.array([text for text, _ in examples])))
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_tagger_supplements_patterns_without_false_positives(spark, scanner):
    annotated = [
        "clone it with «ghp_Zx81kQp0LmN4vTy7Wc2RbE9sHd36Aj5UfGoi» today",
        "connect to postgres://app:«Wintermute42»@db.example.com/orders",
        f'{LONG_TEXT} token = "«{HEX}»"',
        "mail jo.81@mail7.example.com or call +1 (168) 555-5254 about the password reset",
        "order 123e4567-e89b-12d3-a456-426614174000 left 192.0.2.7 at 10:30",
    ]
    rows = [
        (n, text.replace("«", "").replace("»", "")) for n, text in enumerate(annotated)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    results = collect_tuples(
        docs, "doc_id", scanner.redact("text"), scanner.spans("text")["kind"]
    )
    redacted = {n: re.sub("«.*»", "[SECRET]", text) for n, text in enumerate(annotated)}
    assert {doc_id: text for doc_id, text, _ in results} == redacted | dict(
        EDGE_CASE_ROWS
    )
    kinds_by_doc = {doc_id: kinds for doc_id, _, kinds in results if kinds}
    assert kinds_by_doc == {0: ["crf"], 1: ["crf"], 2: ["assign", "hex"]}


def test_scanner_fits_on_empty_table_and_handles_empty_texts(spark):
    scanner = SecretScanner.fit(documents(spark, []), sample_size=30)
    assert scanner.scan_batch(pa.array(["", " "])) == [[], []] and scanner.scan_batch(
        pa.array(["a"])
    ) == [[]]
    assert not collect_tuples(documents(spark, []), scanner.spans("text"))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{HEX}"'),
        (2, f"{HEX}apikey:12345678 secret=short"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {1: "assign:2:43,hex:11:43", 2: "hex:0:33,assign:32:47", 3: ""}
    assert dict(
        collect_tuples(secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256")
    ) == {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected.items()
    }
