"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed wherever the hash is the
minimum of some window of ``max_chunk`` bytes. A boundary depends only on nearby bytes, so an insertion
does not shift other chunks. Unlike testing the hash's top bits, this also bounds the distance between
boundaries, which guarantees that a long passage is chunked the same way wherever it appears.

Chunks are then compared by digest across the corpus. In a large corpus nearly every short chunk recurs
by chance, so the digests of consecutive chunks are chained until they span the minimum passage length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import changes, hash_spans, mix64
from playtrail.llm.blocks import (
    BLOCK_BYTES,
    BlockOperator,
    run_block_operator,
    count_blocks,
)
from playtrail.llm.parcels import Topic
from playtrail.llm.texts import Texts

# Hash width in bits. A byte stops affecting the hash after this many steps.
GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MAX_DOC_ID = np.iinfo(np.int64).max
_MAX_WORD_LENGTH = 24


def remove_repeated_passages(
    docs: DataFrame,
    max_chunk: int = 32,
    min_passage: int = 184,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep each repeated passage in the document with the lowest id, and remove it from the others.

    A repeated passage is a run of chunks, at least ``min_passage`` bytes long, that also occurs in another
    document. Any common substring of ``min_passage + 2 * max_chunk + 16`` bytes contains one; with the
    defaults that is about 45 words. Returns one row per input row:

    - ``doc_id`` and ``text``: the document with duplicate passages removed;
    - ``n_chunks``: its chunk count;
    - ``shared``: the spans (``start``, ``end``, in code points) of passages also found in other documents;
    - ``removed``: the removed spans, trimmed to word boundaries.

    A null or empty text has no chunks and is returned as an empty string. Passages repeated only within
    one id are kept, so duplicate rows get identical results. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    if max_chunk < 8 or max_chunk & (max_chunk - 1):
        raise ValueError("max_chunk must be a power of two, 8 at least")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    num_blocks = count_blocks(docs, block_bytes)
    return run_block_operator(
        docs, num_blocks, _ChunkBlock, max_chunk=max_chunk, min_passage=min_passage
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window on each pass."""
    hashes, shift = GEAR_TABLE[data], 1
    while shift < GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def split_into_chunks(
    column: pa.ChunkedArray, max_chunk: int
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the texts, padded so that each is chunked independently, and the byte spans of their chunks."""
    padding = max_chunk + GEAR_BITS
    texts = Texts.of(column, "\0" * padding)
    data = np.concatenate([np.zeros(padding, np.uint8), texts.data])
    hashes = gear_hashes(data)
    is_continuation_byte = (data & 0xC0) == 0x80
    hashes[is_continuation_byte] = np.iinfo(hashes.dtype).max

    # Take the minimum hash of each window, then for each byte the largest minimum of any window covering it.
    minima = hashes.copy()
    shifts = [1 << power for power in range(max_chunk.bit_length() - 1)]
    for shift in shifts:
        minima[:-shift] = np.minimum(minima[:-shift], minima[shift:])
    for shift in shifts:
        minima[shift:] = np.maximum(minima[shift:], minima[:-shift])
    is_boundary = np.append(
        ((hashes == minima) & changes(hashes) & ~is_continuation_byte)[padding:], True
    )

    text_ends = texts.offsets[1:] - padding
    is_boundary[texts.offsets] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_text = boundaries[:-1] < text_ends[texts.text_at(boundaries[:-1])]
    return texts, boundaries[:-1][in_text], boundaries[1:][in_text]


class _ChunkBlock(BlockOperator):
    question = Topic.of("chunks", digest=np.uint64, lowest_id=np.int64, is_shared=bool)
    reply = Topic.of("holders", held_earlier=bool, is_shared=bool)
    result = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "n_chunks": "int64",
            "shared": _SPANS_TYPE,
            "removed": _SPANS_TYPE,
        }
    )

    def __init__(self, docs: pa.Table, max_chunk: int, min_passage: int) -> None:
        self._docs = docs
        self._texts, self._starts, self._ends = split_into_chunks(
            docs["text"], max_chunk
        )
        self._rows = self._texts.text_at(self._starts)
        self._firsts, self._lasts, digests = self._chains(min_passage)
        doc_ids = (
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[self._rows[self._firsts]]
        )
        self.keys, self._slots, min_ids = _min_id_per_digest(digests, doc_ids)
        self._is_later = doc_ids > min_ids[self._slots]
        is_shared = np.bincount(self._slots, self._is_later, len(self.keys)) > 0
        self.questions = self.question.records(self.keys, min_ids, is_shared)

    @classmethod
    def answer(cls, requests: np.ndarray) -> np.ndarray:
        _, inverse, min_ids = _min_id_per_digest(
            requests["digest"], requests["lowest_id"]
        )
        has_earlier_copy = requests["lowest_id"] > min_ids[inverse]
        is_shared = np.bincount(inverse, has_earlier_copy | requests["is_shared"]) > 0
        return cls.reply.records(has_earlier_copy, is_shared[inverse])

    def finish(self, replies: np.ndarray) -> pa.Table:
        texts = self._docs["text"].to_pylist()
        shared_spans = self._passages(replies["is_shared"][self._slots])
        duplicate_spans = self._passages(
            replies["held_earlier"][self._slots] | self._is_later
        )
        removed_spans = [
            [_trim_to_word_boundaries(text, *span) for span in spans]
            for text, spans in zip(texts, duplicate_spans)
        ]
        deduped_texts = [
            _remove_spans(text, spans) for text, spans in zip(texts, removed_spans)
        ]
        chunk_counts = np.bincount(self._rows, minlength=len(texts))
        return pa.table(
            [
                self._docs["doc_id"],
                deduped_texts,
                chunk_counts,
                shared_spans,
                removed_spans,
            ],
            schema=self.result,
        )

    def _chains(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first chunk, last chunk and digest of each shortest chain spanning at least ``min_bytes``.

        A chain starts at every chunk, and one more ends at the end of each text, so that an exact duplicate
        is fully covered.
        """
        final_chunks = np.flatnonzero(np.roll(changes(self._rows), -1))
        tail_starts = (
            np.searchsorted(self._starts, self._ends[final_chunks] - min_bytes, "right")
            - 1
        )
        first_chunks = np.concatenate([np.arange(len(self._starts)), tail_starts])
        last_chunks = np.concatenate(
            [np.searchsorted(self._ends, self._starts + min_bytes), final_chunks]
        )
        rows = np.append(self._rows, -1)
        in_same_text = rows[first_chunks] == rows[last_chunks]
        first_chunks = np.sort(first_chunks[in_same_text])
        last_chunks = np.sort(last_chunks[in_same_text])
        digests = hash_spans(self._texts.data, self._starts, self._ends)
        pair_prefix_sums = np.cumsum(mix64(3 * np.roll(digests, 1) + digests))
        return (
            first_chunks,
            last_chunks,
            digests[first_chunks]
            + pair_prefix_sums[last_chunks]
            - pair_prefix_sums[first_chunks],
        )

    def _passages(self, chain_mask: np.ndarray) -> list[list[tuple[int, int]]]:
        """Merge the chains selected by ``chain_mask`` into code point spans for each text."""
        starts = self._starts[self._firsts[chain_mask]]
        ends = self._ends[self._lasts[chain_mask]]
        is_span_start = starts > np.append(-1, ends)[:-1]
        passages: list[list[tuple[int, int]]] = [[] for _ in range(len(self._texts))]
        for row, start, end in self._texts.code_point_spans(
            starts[is_span_start], ends[np.roll(is_span_start, -1)]
        ):
            passages[row].append((start, end))
        return passages


def _min_id_per_digest(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique digests, each input's index into them, and the minimum document id per digest."""
    unique_digests, inverse = np.unique(digests, return_inverse=True)
    min_ids = np.full(len(unique_digests), _MAX_DOC_ID)
    np.minimum.at(min_ids, inverse, np.ascontiguousarray(doc_ids))
    return unique_digests, inverse, min_ids


def _trim_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim a span to whole words. An endpoint with no nearby boundary, as in unspaced scripts, is unchanged."""

    def find_boundary(positions: range) -> int:
        boundaries = (
            pos for pos in positions if pos in (0, len(text)) or text[pos - 1].isspace()
        )
        return next(boundaries, positions.start)

    search_limit = min(_MAX_WORD_LENGTH, (end - start) // 2)
    return find_boundary(range(start, start + search_limit)), find_boundary(
        range(end, end - search_limit, -1)
    )


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
