"""Tests for boosted trees, calibration and toxicity scoring. The insults are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm.arrays import HashIndex
from playtrail.llm.boosting import BoostedTrees, IsotonicCalibrator
from playtrail.llm.texts import hash_words
from playtrail.llm.toxicity import FEATURES, ToxicityModel, dense_features
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, words


def test_trees_learn_feature_interaction_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000] ^ (rng.random(2000) < 0.05))
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


@given(st.lists(st.booleans(), min_size=1, max_size=12))
def test_calibration_matches_optimal_isotonic_fit(labels):
    scores = np.arange(len(labels), dtype=float)
    count = len(labels)
    expected = [
        max(
            min(np.mean(labels[start : end + 1]) for end in range(i, count))
            for start in range(i + 1)
        )
        for i in range(count)
    ]
    assert IsotonicCalibrator.fit(scores, np.array(labels))(scores) == pytest.approx(
        expected
    )


def test_tied_scores_calibrate_to_same_probability():
    assert (
        IsotonicCalibrator.fit(np.zeros(4), np.array([0, 0, 0, 1]))(
            np.array([-1.0, 0, 1])
        ).tolist()
        == [0.25] * 3
    )


def test_features_capture_obfuscation_stems_and_second_person_proximity():
    texts = pa.array(["YOU are an id1ot, grobnik!", "you", "idiot", ""])
    features = dense_features(texts, HashIndex(hash_words(["grob"])))
    first, second, third, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in features
    )
    assert (first["words"], first["insult_density"], first["learnt_density"]) == (
        5,
        0.2,
        0.2,
    )
    assert first["second_person_proximity"] == 1 / 3 and first["capital_rate"] == 3 / 27
    assert (
        first["obfuscation_rate"]
        == first["exclamation_rate"]
        == first["punctuation_rate"] / 2
        == 1 / 27
    )
    assert second["second_person_proximity"] == third["second_person_proximity"] == 0
    assert not any(empty.values())


def test_model_learns_unknown_language_insults_from_labels(spark):
    def make_text(n):
        rng, tokens = Random(n), words(30 + n % 100, n)
        for _ in range(rng.randint(1, 3) * (n % 5 == 0)):
            suffix = rng.choice(SYLLABLES)
            insult = rng.choice(["moron", f"grob{suffix}", f"Šmrk{suffix}"])
            tokens.insert(rng.randrange(len(tokens)), insult)
        return " ".join(tokens)

    docs = documents(spark, [*((n, make_text(n)) for n in range(900)), *EDGE_CASE_ROWS])
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (1, 0),
        (2, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
    ]
    model = ToxicityModel.fit(
        docs, make_df(spark, "doc_id long, toxic int", labels), sample_size=500
    )
    unlabelled = docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 599")
    scores = collect_tuples(unlabelled, "doc_id", model.score("text"))
    assert len(scores) == 300 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(
        range(600, 900, 5)
    )


@pytest.mark.parametrize("labels", [[], [(9004, 0)], [(1, 1)]])
def test_model_with_few_labels_flags_only_seed_insults(spark, labels):
    docs = documents(spark, [(1, "what a stupid idiot"), *EDGE_CASE_ROWS])
    model = ToxicityModel.fit(docs, make_df(spark, "doc_id long, toxic int", labels))
    scores = dict(collect_tuples(docs, "doc_id", model.score("text")))
    assert scores.pop(1) > 0.9 and max(scores.values()) < 0.1
