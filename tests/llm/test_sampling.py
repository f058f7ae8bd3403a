"""Test that partitioning is balanced on skewed data and independent of input order."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playtrail.llm.blocks import BlockOperator, run_block_operator
from playtrail.llm.packing import pack_documents
from playtrail.llm.parcels import Topic
from playtrail.llm.sampling import with_random_key
from playtrail.llm.tokens import ByteBpe
from playtrail.sources.scratch import spill
from tests.builders import collect_multiset, make_df, get_executed_plan

SCHEMA = "doc_id long, text string"
DUPLICATE_ROWS = [(7, "the same row")] * 600
NULL_ID_ROWS = [(None, f"text {n}") for n in range(600)]
SKEWED_ROWS = DUPLICATE_ROWS + NULL_ID_ROWS


class DocumentCountBlock(BlockOperator):
    """Block operator that sends a placeholder request and returns the block's document count."""

    question = reply = Topic.of("nothing", value=np.int64)
    result = pa.schema({"size": pa.int64()})

    def __init__(self, docs):
        self.size = len(docs)
        self.keys = np.zeros(1, np.uint64)
        self.questions = self.question.records(self.keys)

    @classmethod
    def answer(cls, requests):
        return requests

    def finish(self, replies):
        return pa.table([[self.size]], schema=self.result)


@pytest.fixture(params=["computed", "stored"])
def crowd(spark, request):
    """Return a skewed DataFrame with duplicate rows in one partition and null-ID rows in another."""
    docs = make_df(spark, SCHEMA, SKEWED_ROWS).coalesce(2)
    return spill(docs) if request.param == "stored" else docs


def test_duplicates_and_null_ids_do_not_skew_blocks_and_shuffle_is_reused(crowd):
    blocks_df = run_block_operator(crowd, 12, DocumentCountBlock)
    sizes = [row.size for row in blocks_df.collect()]
    assert sum(sizes) == len(SKEWED_ROWS) and max(sizes) < 1.5 * len(SKEWED_ROWS) / 12
    assert "ReusedExchange" in get_executed_plan(blocks_df)


def test_duplicates_and_null_ids_do_not_skew_packing_groups(crowd):
    packed_df = pack_documents(crowd, ByteBpe(), end_id=1, group_bytes=14_000)
    group_sizes = collect_multiset(packed_df, F.shiftright("sequence_id", 32))
    assert (
        group_sizes.total() == len(SKEWED_ROWS)
        and max(group_sizes.values()) < 1.5 * len(SKEWED_ROWS) / 12
    )


def test_random_keys_are_independent_of_input_order(spark):
    first, retried = (
        collect_multiset(with_random_key(make_df(spark, SCHEMA, rows).coalesce(1)))
        for rows in (SKEWED_ROWS, SKEWED_ROWS[::-1])
    )
    assert first == retried and len(first) == len(SKEWED_ROWS)
