"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from playtrail.llm import jaccard
from playtrail.llm.jaccard import JaccardJoin
from tests.builders import collect_multiset, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_jaccard(rows, threshold_percent=75):
    """Return the similarity of each pair meeting the threshold, and each row's shingle count and component ID."""
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in rows
        if doc_id is not None and (shingles := get_shingles(text))
    }
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    edges = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if 100 * intersection_size >= threshold_percent * union_size:
            edges[a, b] = intersection_size / union_size
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return edges, Counter(
        (doc_id, len(get_shingles(text)), min(components[doc_id]))
        for doc_id, text in rows
    )


def apply_random_edits(text, rng, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[], ["the"], [tokens[position], f"new{rng.random()}"]]
        )
    return " ".join(tokens)


def make_mixed_corpus():
    """Build a corpus covering several similarity cases.

    Includes clusters above and below the threshold, a transitive chain, a shared passage,
    and a pair exactly at the threshold.
    """
    rng, chain_words = Random(0), words(200, 99)
    texts = [
        apply_random_edits(
            generate_text(40 + 20 * (n % 8), n % 8), rng, rng.randrange(5)
        )
        for n in range(240)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        f"{generate_text(50, 77)} {generate_text(n, 1000 + n)}" for n in range(0, 60, 2)
    ]
    texts += [
        generate_text(16, 55),
        generate_text(13, 55),
        "Two WORDS",
        "two\twords ",
        "ÄB",
        "äb",
        f"{LONG_TEXT} more",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("percent", "orders", "block_bytes"), [(75, 3, 100_000), (50, 1, 1 << 23)]
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, percent, orders, block_bytes
):
    monkeypatch.setattr(jaccard, "_LINKS_PER_SHARE", 50)
    rows = make_mixed_corpus()
    edges, components = brute_force_jaccard(rows, percent)
    join = JaccardJoin(
        documents(spark, rows), percent / 100, orders=orders, block_bytes=block_bytes
    )
    assert collect_multiset(join.components()) == components

    representative_by_id = dict(
        collect_tuples(join.members(), "doc_id", "representative_id")
    )
    expected_edges = {
        (*sorted(map(representative_by_id.get, pair)), score)
        for pair, score in edges.items()
        if score < 1
    }
    assert collect_multiset(join.links()) == Counter(expected_edges)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(1)
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    rows = [
        (n, apply_random_edits(generate_text(150), rng, n % 4)) for n in range(1, 1001)
    ]
    assert set(
        collect_multiset(
            JaccardJoin(documents(spark, rows)).components(), "component_id"
        )
    ) == {1}
    assert sum(pair_counts) < 10 * len(rows)


def test_templated_documents_are_pruned_before_candidate_join(spark, monkeypatch):
    posting_counts = []
    original_candidates = JaccardJoin._candidates

    def spy_candidates(self, postings, others):
        posting_counts.append(others.count())
        return original_candidates(self, postings, others)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_candidates)
    rows = [
        (
            n,
            f"{generate_text(104)} {' '.join(f'own{n}-{k}' for k in range(18 + n % 12))}",
        )
        for n in range(1000)
    ]
    assert len(
        collect_multiset(
            JaccardJoin(documents(spark, rows)).components(), "component_id"
        )
    ) == len(rows)
    assert sum(posting_counts) < 100


def test_empty_input_has_no_components_and_zero_threshold_is_rejected(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), threshold=0)
