"""Join corpus-wide aggregates of words, shingles or chunks back to each document.

Documents are partitioned into blocks of bounded size. Each block sends one request per distinct key,
the requests are partitioned by key into as many shards as there are blocks, and the replies are
cogrouped with the block. This limits skew: a hot key found in a third of all documents costs no more
than a key that occurs once in every block.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.llm.parcels import PARCELS, Topic, process_messages, route_messages
from playtrail.llm.sampling import with_random_key
from playtrail.llm.texts import sanitise_text

BLOCK_BYTES = 8 << 20

# Minimum block size when splitting a small corpus across the available cores.
_MIN_BLOCK_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 32


class BlockOperator(ABC):
    """Base class for per-block operators. Instantiated twice per block: to send requests and to apply replies."""

    question: ClassVar[Topic]
    reply: ClassVar[Topic]
    result: ClassVar[pa.Schema]

    # The block's distinct 64-bit keys in ascending order, and the request for each key.
    keys: np.ndarray
    questions: np.ndarray

    @classmethod
    @abstractmethod
    def answer(cls, requests: np.ndarray) -> np.ndarray:
        """Return one reply per request in a shard. A shard holds all the requests for its keys."""

    @abstractmethod
    def finish(self, replies: np.ndarray) -> pa.Table:
        """Build the block's output rows from the reply for each key."""


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Compute the number of blocks needed for the documents, in one pass over their texts."""
    total_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / block_bytes),
        min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each hash to a shard using its upper 32 bits."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def run_block_operator(
    docs: DataFrame, num_blocks: int, kind: type[BlockOperator], **options: Any
) -> DataFrame:
    """Run ``kind(documents, **options)`` on each of ``num_blocks`` blocks and return the combined results.

    Rows are assigned to blocks at random, so repeated ids, texts or rows cannot skew a block.
    """
    block_id = F.pmod("lot", F.lit(num_blocks))
    blocked_docs = (
        with_random_key(docs)
        .withColumns({"text": sanitise_text("text"), "block": block_id})
        .drop("lot")
    )

    def send_requests(key, documents):
        operator = kind(documents, **options)
        return kind.question.send(
            key[0].as_py(), assign_shards(operator.keys, num_blocks), operator.questions
        )

    def handle_requests(shard, messages):
        requests, senders = kind.question.receive(messages)
        yield kind.reply.send(shard, senders, kind.answer(requests))

    def apply_replies(documents, messages):
        operator = kind(documents, **options)
        return operator.finish(
            kind.reply.replies(messages, assign_shards(operator.keys, num_blocks))
        )

    requests_df = route_messages(
        blocked_docs.groupBy("block").applyInArrow(
            send_requests, from_arrow_schema(PARCELS)
        ),
        num_blocks,
    )
    replies_df = route_messages(
        process_messages(requests_df, handle_requests), num_blocks
    )
    cogrouped = blocked_docs.groupBy("block").cogroup(replies_df.groupBy("to"))
    return cogrouped.applyInArrow(apply_replies, from_arrow_schema(kind.result))
