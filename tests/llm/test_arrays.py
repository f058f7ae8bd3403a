"""Tests for the low-level helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.llm.arrays import HashIndex
from playtrail.llm.parcels import Topic
from playtrail.llm.sampling import sample_bottom_k
from playtrail.llm.texts import Texts, iter_batch_slices, hash_words, map_texts
from tests.builders import collect_tuples


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab \n")))
def test_word_spans_match_regex_and_hashes_are_consistent(column):
    texts = Texts.of(column)
    for tokens, pattern in (
        (texts.spaced_words(), r"[^\x20\x09-\x0D]+"),
        (texts.plain_words(), r"[^\W_]+"),
    ):
        expected = [
            (row, *m.span())
            for row, text in enumerate(column)
            for m in re.finditer(pattern, text)
        ]
        assert list(texts.code_point_spans(tokens.starts, tokens.ends)) == expected
        expected_words = [column[row][start:end] for row, start, end in expected]
        assert tokens.hashes.tolist() == hash_words(expected_words).tolist()
        assert len(set(tokens.hashes.tolist())) == len(set(expected_words))


def test_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    variants += ["\0" * n for n in range(20)]
    assert len(set(hash_words(variants).tolist())) == len(variants)


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = hash_words([str(number) for number in range(5000)])
    index = HashIndex(hashes[::7])
    positions, slots = index.find(hashes)
    assert (
        positions.tolist() == list(range(0, 5000, 7))
        and (index.hashes[slots] == hashes[::7]).all()
    )
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])


def test_batching_does_not_split_texts():
    column = pa.array(["x" * size for size in (4, 4, 50, 0, 1)])
    assert list(iter_batch_slices(column, 10)) == [slice(0, 3), slice(3, 5)]
    assert not list(iter_batch_slices(column[:0]))


def test_replies_preserve_request_order():
    topic = Topic.of("numbers", value=np.int64, is_odd=bool)
    values = np.arange(-50, 50)
    requests = topic.send(7, values % 3, topic.records(values, values % 2))
    replies = []
    for group in (2, 0, 1):
        records, senders = topic.receive(requests.slice(group, 1))
        replies.append(topic.send(group, senders, records))
    assert (
        topic.replies(pa.concat_tables(replies), values % 3)["value"].tolist()
        == values.tolist()
    )


def test_high_fanout_records_are_batched_by_relay():
    topic = Topic.of("numbers", value=np.int64)
    destinations = np.arange(1 << 20)
    batches = topic.send(5, destinations, topic.records(destinations))
    assert len(batches) == len(batches["relay"].drop_null().unique()) == 1 << 10


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The text is corrupted on purpose.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_tuples(
        invalid_df, map_texts("text", lambda column: column, pa.string())
    ) == [("a�b",)]


def test_bottom_k_sample_returns_rows_with_smallest_keys(spark):
    df = spark.range(100_000)
    sort_key = F.xxhash64("id")
    assert collect_tuples(sample_bottom_k(df, sort_key, 50, 100_000)) == collect_tuples(
        df.orderBy(sort_key).limit(50)
    )
    assert sample_bottom_k(df.limit(7), sort_key, 50, 7).count() == 7
