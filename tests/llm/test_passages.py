"""Tests for content-defined chunking and passage deduplication."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm.passages import (
    GEAR_TABLE,
    GEAR_BITS,
    split_into_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.builders import collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def get_chunks(*column):
    texts, starts, ends = split_into_chunks(pa.chunked_array([column]), 64)
    return [
        texts.data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ]


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_text(50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**GEAR_BITS
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_and_insertion_affects_only_nearby_chunks():
    text = generate_text(2000)
    chunks = get_chunks(text)
    assert (
        "".join(chunks) == text and max(len(chunk.encode()) for chunk in chunks) <= 64
    )
    assert len(set(chunks) - set(get_chunks(f"{text[:777]}!{text[777:]}"))) <= 6
    column = (generate_text(9, 1), "", text, "日本語" * 50)
    assert get_chunks(*column) == [
        chunk for value in column for chunk in get_chunks(value)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 23, 50_000])
def test_detects_long_common_substrings_and_keeps_first_occurrence(spark, block_bytes):
    rng, rows, passages = Random(0), [], {}
    for n in range(100):
        passages[n] = "".join(rng.choices("abcdefghij  ", k=184 + 2 * 32 + 16))
        rows += [
            (
                id_,
                generate_text(id_ % 30, id_)
                + passages[n]
                + generate_text(id_ % 20, -id_),
            )
            for id_ in (n, n + 100)
        ]
    rows += [
        (n, f"a short line that many documents share {generate_text(60, n)}")
        for n in range(200, 260)
    ]
    rows += [(300, generate_text(80, 300) * 3), (9900, LONG_TEXT[-1000:])]

    texts = dict(rows + EDGE_CASE_ROWS)
    result = collect_tuples(
        remove_repeated_passages(
            documents(spark, rows + EDGE_CASE_ROWS), block_bytes=block_bytes
        )
    )
    assert len(result) == len(rows + EDGE_CASE_ROWS)
    assert {row[0] for row in result if row[3]} == {*range(200), 9006, 9900}
    assert {row[0] for row in result if row[4]} == {*range(100, 200), 9900}
    for doc_id, deduplicated_text, num_chunks, _, removed_spans in result:
        text = texts[doc_id] or ""
        start, end = removed_spans[0].values() if removed_spans else (0, 0)
        assert deduplicated_text == text[:start] + text[end:] and (
            num_chunks > 0
        ) == bool(text)
        if doc_id in range(100, 200):
            assert (
                text[start + 10 : end - 10] in passages[doc_id - 100]
                and end - start > 70
            )


def test_overlapping_short_excerpts_do_not_form_a_repeated_passage(spark):
    text = generate_text(200)
    excerpts = [
        (n, text[start : start + 150])
        for n, start in enumerate(range(0, len(text), 20))
    ]
    result_df = remove_repeated_passages(documents(spark, [*excerpts, (999, text)]))
    assert result_df.filter("size(shared) > 0").isEmpty()


def test_deduplication_keeps_one_copy_and_orders_null_ids_last(spark):
    docs = documents(
        spark, [(doc_id, generate_text(60)) for doc_id in (None, *range(5, 500))]
    )
    result_df = remove_repeated_passages(docs, block_bytes=20_000)
    assert collect_tuples(result_df.filter("text != ''"), "doc_id", "text") == [
        (5, generate_text(60))
    ]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
    assert collect_tuples(remove_repeated_passages(documents(spark, [(1, None)]))) == [
        (1, "", 0, [], [])
    ]
