"""Pack tokenized documents into training sequences with little padding.

Each document is split into as few pieces as possible: full-length sequences plus a remainder. Pieces
are randomly assigned to groups of bounded size, and each group is packed independently with first-fit
decreasing. A random group has the same length distribution as the corpus, so the result is almost as
tight as packing globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from playtrail.llm.sampling import with_random_key
from playtrail.llm.texts import iter_batch_slices, sanitise_text
from playtrail.llm.tokens import ByteBpe

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
        "doc_tokens": "int64",
    }
)
_KEYED_PIECE_SCHEMA = pa.schema([*_PIECE_SCHEMA, ("lot", pa.int64())])
_PACKED_PIECE_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 2 << 20
# Per-piece overhead counted toward a group's size, in addition to the text.
_PIECE_BYTES = 128
_SEQUENCES_PER_GROUP = 1 << 32


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    Each group covers about ``group_bytes`` of text. Returns one row per piece:

    - ``doc_id`` and ``doc_tokens``: the document and its token count, including ``end_id``;
    - ``start`` and ``length``: the piece's token range in the document;
    - ``ids``: its token ids as little-endian unsigned 32-bit integers;
    - ``sequence_id`` and ``offset``: its position in a sequence, which is filled contiguously from 0.

    A null or empty text produces one piece containing only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Pieces of equal length are placed in a random order determined
    by ``seed``. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _PIECE_BYTES)).first()[0]
        or 1
    )
    num_groups = math.ceil(total_bytes / group_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                token_ids = tokenizer.encode_batch(batch["text"][batch_slice])
                yield _split_documents(batch[batch_slice], token_ids, end_id, capacity)

    def pack_group(key, group):
        group = group.sort_by([("lot", "ascending"), ("ids", "ascending")])
        bin_indices, offsets = first_fit_decreasing(
            group["length"].to_pylist(), capacity
        )
        sequence_ids = key[0].as_py() * _SEQUENCES_PER_GROUP + np.array(bin_indices)
        return pa.table(
            [*group.select(_PIECE_SCHEMA.names).columns, sequence_ids, offsets],
            schema=_PACKED_PIECE_SCHEMA,
        )

    return (
        with_random_key(docs, seed)
        .withColumn("text", sanitise_text("text"))
        .mapInArrow(tokenize_and_split, from_arrow_schema(_KEYED_PIECE_SCHEMA))
        .withColumn("lot", F.xxhash64("lot", "start"))
        .withColumn("group", F.pmod("lot", F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, from_arrow_schema(_PACKED_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and the piece ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each node stores the maximum over its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (num_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def put(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in, and return the bin index and the item's offset."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return the bin index and offset of each item. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bin_indices = [0] * len(sizes)
    offsets = [0] * len(sizes)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_indices[index], offsets[index] = tree.put(sizes[index])
    return bin_indices, offsets


def _split_documents(
    docs: pa.RecordBatch, tokens: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(
        tokens.values.to_numpy().astype(_TOKEN_ID_DTYPE), doc_offsets[1:], end_id
    )
    doc_tokens = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    rows = lengths_to_parent_indices(piece_counts)
    starts = capacity * ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_tokens[rows] - starts)
    buffers = [
        None,
        pa.py_buffer(
            lengths_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ),
        pa.py_buffer(ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
    doc_ids, random_keys = (docs[name].take(rows) for name in ("doc_id", "lot"))
    return pa.record_batch(
        [doc_ids, starts, lengths, token_bytes, doc_tokens[rows], random_keys],
        schema=_KEYED_PIECE_SCHEMA,
    )
