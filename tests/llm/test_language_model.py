"""Test the Pitman-Yor sampler and the language model's probabilities.

The reference is a per-customer Gibbs sampler for the Chinese restaurant process.
"""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playtrail.llm import parcels
from playtrail.llm.language_model import score_documents
from playtrail.llm.seating import PitmanYor, log_stirling
from tests.builders import collect_multiset, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PRIOR = PitmanYor(discount=0.7, strength=2.0)


def test_table_counts_match_reference_gibbs_sampler():
    customer_counts = [6, 3]
    parent_probs = [0.3, 0.05]
    num_sweeps = 8000
    rng = Random(0)
    tables_by_dish = [[count] for count in customer_counts]
    expected_means = np.zeros(2)
    for _ in range(num_sweeps):
        for dish, tables in enumerate(tables_by_dish):
            for _ in range(customer_counts[dish]):
                tables[rng.choices(range(len(tables)), tables)[0]] -= 1
                tables[:] = filter(None, tables)
                new_table_weight = (
                    PRIOR.strength + PRIOR.discount * sum(map(len, tables_by_dish))
                ) * parent_probs[dish]
                table_weights = [size - PRIOR.discount for size in tables] + [
                    new_table_weight
                ]
                tables.append(0)
                tables[rng.choices(range(len(table_weights)), table_weights)[0]] += 1
                tables[:] = filter(None, tables)
        expected_means += [len(tables) / num_sweeps for tables in tables_by_dish]

    np_rng = np.random.default_rng(0)
    samples = np.ones((num_sweeps, 2))
    for _ in range(10):
        weights = PRIOR.draw_pull(samples.sum(axis=1), np_rng)[:, None] * parent_probs
        samples = PRIOR.draw_tables(
            np.tile(customer_counts, num_sweeps), weights.ravel(), np_rng
        ).reshape(-1, 2)
    assert samples.mean(axis=0) == pytest.approx(expected_means, rel=0.03)


@pytest.mark.parametrize("weight", [0.01, 1, 30, 1000, 100_000])
def test_sampler_approximates_exact_distribution_for_large_counts(weight):
    table_counts = np.arange(401)
    log_weights = log_stirling(PRIOR.discount, 400)[400] + table_counts * math.log(
        weight
    )
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_probs @ table_counts
    samples = PRIOR.draw_tables(
        np.full(20_000, 400), np.full(20_000, weight), np.random.default_rng(0)
    )
    assert (
        samples.mean() == pytest.approx(mean, rel=0.02)
        and 1 <= samples.min()
        and samples.max() <= 400
    )
    assert samples.std() == pytest.approx(
        math.sqrt(exact_probs @ (table_counts - mean) ** 2), rel=0.1
    )


def generate_markov_text(seed):
    """Generate text from a Markov chain over 50 words, each with three possible successors."""
    rng, word_id, tokens = Random(seed), seed % 50, []
    for _ in range(40):
        word_id = (7 * word_id + rng.randrange(3)) % 50
        tokens.append(f"W{word_id}")
    return " ".join(tokens)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(spark):
    scrambled = " ".join(sorted(generate_markov_text(301).split()))
    rows = [
        *((n, generate_markov_text(n)) for n in range(350)),
        (357, scrambled),
        (364, "never seen"),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 7 != 0, 1, 2, block_bytes=150_000
    )

    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None] for doc_id, text in rows
    }
    counts = Counter(
        token for doc_id, _ in rows if doc_id and doc_id % 7 for token in tokens[doc_id]
    )
    result = scored_df.collect()
    assert len(result) == len(rows)
    for row in result:
        token_frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
        )
        assert row.train_tokens == counts.total()
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_frequencies
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )

    perplexity = {row.doc_id: row.perplexity for row in result if not row.is_training}
    assert max(perplexity[n] for n in range(0, 350, 7)) < 10
    assert min(perplexity[357], perplexity[364]) > 10_000


def test_conditional_probabilities_sum_to_one(spark):
    rng = Random(0)
    vocabulary = ["a", "b", "c", "unknown"]
    training_rows = [
        (-n, " ".join(rng.choices("aaabbc", k=n % 9))) for n in range(1, 200)
    ]
    texts = [
        [],
        *([w] for w in vocabulary),
        *([v, w] for v in vocabulary for w in vocabulary),
    ]
    docs = documents(spark, [*training_rows, *enumerate(map(" ".join, texts))])
    scored_df = score_documents(docs, F.col("doc_id") < 0, 1, 2, block_bytes=3000)
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    probs = {tuple(text): 10 ** scores[doc_id] for doc_id, text in enumerate(texts)}

    # P(w) = start(w) end(w) and P(v w) = start(v) next(v, w) end(w). Solve for the end probabilities that
    # make each row of next and end sum to one, then check that the implied start probabilities sum to one.
    ratios = np.array(
        [[probs[v, w] / probs[(v,)] for w in vocabulary] for v in vocabulary]
    )
    inverse_end_probs = np.linalg.solve(
        np.eye(len(vocabulary)) - ratios, np.ones(len(vocabulary))
    )
    assert probs[()] + inverse_end_probs @ [
        probs[(w,)] for w in vocabulary
    ] == pytest.approx(1, abs=1e-4)


def test_scores_are_unchanged_by_relay_routing_and_task_retries(spark, monkeypatch):
    def flaky_pack(planes, original_pack=parcels._pack):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().stageId() % 3 == 0
        ):
            raise OSError("executor lost")
        return original_pack(planes)

    docs = documents(
        spark,
        [
            (n, f"{generate_markov_text(n)} {generate_text(n % 5, n)}")
            for n in range(100)
        ],
    )
    expected = collect_multiset(
        score_documents(docs, F.col("doc_id") > 9, 0, 1, block_bytes=1500)
    )
    monkeypatch.setattr(parcels, "MOST_DIRECT_GROUPS", 10)
    monkeypatch.setattr(parcels, "_pack", flaky_pack)
    assert (
        collect_multiset(
            score_documents(docs, F.col("doc_id") > 9, 0, 1, block_bytes=1500)
        )
        == expected
    )


def test_log_probabilities_are_zero_without_training_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored_df = score_documents(docs, F.lit(None).cast("boolean"), 0, 1)
    assert collect_multiset(
        scored_df, "n_known", "train_tokens", "score", "base_score"
    ) == {(0, 0, 0.0, 0.0): 2}
    assert score_documents(docs.limit(0), F.lit(True), 0, 1).isEmpty()
