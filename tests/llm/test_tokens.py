"""Tests comparing token IDs and counts with the tokenizers library, and packing with naive first-fit."""

import json
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtrail.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from playtrail.llm.tokens import DEFAULT_VOCABULARY, ByteBpe
from tests.builders import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"'stdl  \n\t  \x1c\x85aé1²!\0😀",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
    "aaaa",
    "=" * 70,
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    reference_tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_tokens_do_not_cross_text_boundaries(tokenizer, library_ids):
    texts = [
        "it'",
        "s",
        "we'l",
        "l",
        "a ",
        "b",
        "<|endof",
        "text|>",
        "<|endoftext|",
        ">",
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges(vocabulary, tmp_path):
    config = json.loads(vocabulary.read_text())
    config["model"]["merges"].remove(["Ġt", "he"])
    path = tmp_path / "pruned.json"
    path.write_text(json.dumps(config))
    pruned = ByteBpe(path)
    assert b" the" not in pruned.whole_tokens and b" and" in pruned.whole_tokens
    expected = Tokenizer.from_file(str(path)).encode(" the and").ids
    assert (
        pruned.encode_batch(pa.array([" the and"])).to_pylist() == [expected]
        and len(expected) == 3
    )


def test_rejects_non_byte_level_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(vocabulary.with_name("word_bpe_49k.json"))


def test_count_and_encode_handle_edge_case_rows(spark, tokenizer, library_ids):
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = collect_tuples(
        docs, "text", tokenizer.count("text").alias("count"), tokenizer.encode("text")
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        ids == library_ids(text) and count == len(ids) for text, count, ids in rows
    )
    assert not collect_tuples(docs.limit(0), tokenizer.count("text"))


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            bin_id for bin_id, load in enumerate(loads) if load + sizes[item] <= 20
        )
        expected[item] = first_bin, loads[first_bin]
        loads[first_bin] += sizes[item]
    assert dict(enumerate(zip(*first_fit_decreasing(sizes, 20)))) == expected


def test_packing_is_lossless_with_high_fill_rate(spark, tokenizer, library_ids):
    rows = [(n, generate_text(n % 90, n)) for n in range(600)] + [
        (600, " a" * 255),
        *EDGE_CASE_ROWS,
    ]
    chunks = pack_documents(
        documents(spark, rows), tokenizer, end_id=1, capacity=256, group_bytes=200_000
    )
    sequences = {
        seq_id: rest
        for seq_id, *rest in collect_tuples(assemble_sequences(chunks, 7, 256))
    }

    actual, token_counts = Counter(), defaultdict(int)
    for doc_id, start, length, _, total, seq_id, offset in sorted(
        collect_tuples(chunks), key=lambda row: row[-2:]
    ):
        assert offset == token_counts[seq_id]
        token_counts[seq_id] += length
        actual[
            doc_id,
            start,
            total,
            *np.frombuffer(sequences[seq_id][0], "<u4")[offset:][:length],
        ] += 1
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, chunk_start, len(ids), *ids[chunk_start : chunk_start + 256])
        for doc_id, ids in encoded
        for chunk_start in range(0, len(ids), 256)
    )
    for seq_id, (ids, lengths) in sequences.items():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            256 - token_counts[seq_id]
        )
    assert len({seq_id >> 32 for seq_id in token_counts}) > 1 and sum(
        token_counts.values()
    ) > 0.98 * 256 * len(token_counts)


def test_packing_empty_table_returns_no_rows(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, end_id=1).isEmpty()
