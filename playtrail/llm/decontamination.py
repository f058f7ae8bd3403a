"""Detect documents that contain benchmark test items, even if fragmented or reordered.

Texts are compared word by word, ignoring case and punctuation. A seed is a shingle of ``min_match`` words.
Each document's seeds are joined with the items' seeds to find candidates that could reach the coverage
threshold, then greedy string tiling measures the actual coverage. Only the benchmark is shipped to the
executors, in parts sized by bytes, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import HashIndex, changes, lengths_to_offsets, ranges
from playtrail.llm.texts import Texts, Words, map_texts, sanitise_text
from playtrail.llm.tiling import greedy_tiles
from playtrail.sources.scratch import ScratchTable, spill

_TILE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "item_word": pa.int64(),
        "words": pa.int64(),
    }
)
_LEAKS = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE)}
    )
)

_ITEM_OVERHEAD_BYTES = 16
# Sentinel for the words skipped between two runs of seeds. It never equals a word hash.
_GAP = -1


class Benchmark:
    """A set of test ``items`` (``item_id``, ``text``) to exclude from a corpus.

    An item has leaked into a document if tiles of at least ``min_match`` words cover ``min_coverage`` of
    its words. Texts that are null, empty or shorter than ``min_match`` words never match. Items are
    deduplicated, and duplicate documents get the same result. Ids may be null. An empty benchmark yields no
    leaks. A benchmark larger than ``part_bytes`` is split into parts, each needing a pass over the corpus.
    """

    def __init__(
        self,
        items: DataFrame,
        min_match: int = 4,
        min_coverage: float = 0.5,
        part_bytes: int = 8 << 20,
    ) -> None:
        self._items = items.select(
            F.col("item_id").cast("long"), sanitise_text("text").alias("text")
        ).distinct()
        self._min_match = min_match
        self._min_coverage = min_coverage
        total_bytes = (
            self._items.agg(
                F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
            ).first()[0]
            or 1
        )
        self._parts = math.ceil(total_bytes / part_bytes)

    def find_leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

        Each tile has its ``start`` and ``end`` code point offsets in the document, the index of its first word
        in the item (``item_word``) and its length in ``words``. Other columns of ``docs`` are ignored.
        """
        leak_dfs = []
        for part in range(self._parts):
            leaks = docs.select("doc_id", F.inline(self._leaks_of_part(part)))
            leak_dfs.append(leaks if self._parts == 1 else spill(leaks))
        return reduce(DataFrame.unionByName, leak_dfs)

    def decontaminate(self, docs: DataFrame) -> DataFrame:
        """Drop the rows of ``docs`` whose ``text`` contains a leaked item, preserving all columns."""
        checkpoint = None
        for part in range(1, self._parts):
            prev_checkpoint = checkpoint
            checkpoint = ScratchTable(
                docs.filter(F.size(self._leaks_of_part(part)) == 0)
            )
            docs = checkpoint.rows
            if prev_checkpoint:
                prev_checkpoint.remove()
        return docs.filter(F.size(self._leaks_of_part(0)) == 0)

    def _leaks_of_part(self, part: int) -> Column:
        items = self._items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(self._parts)) == part
        )
        index = _SeedIndex(
            items.toArrow().sort_by("item_id"), self._min_match, self._min_coverage
        )
        return map_texts("text", index.find_leaks, _LEAKS)


class _SeedIndex:
    """An inverted index from seeds to the items that contain them, along with the items' word hashes."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float) -> None:
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._ids = items["item_id"].to_pylist()
        words = Texts.of(pc.utf8_lower(items["text"])).plain_words()
        self._words = words.hashes
        self._first_words = words.offsets
        self._lengths = words.counts
        item_indices, _, seeds = words.shingles(min_match)
        self._seeds = HashIndex(seeds)
        _, slots = self._seeds.find(seeds)
        self._holders = item_indices[np.argsort(slots, kind="stable")].astype(np.int32)
        self._first_holders = lengths_to_offsets(np.bincount(slots))

    def find_leaks(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(pc.utf8_lower(column))
        words = texts.plain_words()
        doc_indices, seed_starts, seeds = words.shingles(self._min_match)
        hits, slots = self._seeds.find(seeds)
        doc_indices = doc_indices[hits]
        seed_starts = seed_starts[hits]
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc_hits in np.split(
            np.arange(len(hits)), np.flatnonzero(changes(doc_indices))
        )[1:]:
            for item, item_slots in self._candidates(np.unique(slots[doc_hits])):
                leak = self._tile(
                    item,
                    seed_starts[doc_hits][np.isin(slots[doc_hits], item_slots)],
                    texts,
                    words,
                )
                if leak[1] >= self._min_coverage:
                    leaks[doc_indices[doc_hits[0]]].append(leak)
        return pa.array(leaks, _LEAKS)

    def _candidates(self, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that could reach the coverage threshold, with the slots of its matching seeds."""
        posting_counts = self._first_holders[slots + 1] - self._first_holders[slots]
        postings = self._holders[ranges(self._first_holders[slots], posting_counts)]
        items, seed_counts = np.unique(postings, return_counts=True)
        for item in items[
            seed_counts * self._min_match / self._lengths[items] >= self._min_coverage
        ]:
            yield item, np.repeat(slots, posting_counts)[postings == item]

    def _tile(
        self, item: int, seed_starts: np.ndarray, texts: Texts, words: Words
    ) -> tuple:
        """Run greedy string tiling on an item and a document. Tiles consist of seeds, so other words are skipped."""
        positions = np.unique(seed_starts[:, None] + np.arange(self._min_match))
        positions = np.insert(
            positions, np.flatnonzero(np.diff(positions) > 1) + 1, _GAP
        )
        text = [
            _GAP if pos == _GAP else word
            for pos, word in zip(positions, words.hashes[positions].tolist())
        ]
        pattern = self._words[
            self._first_words[item] : self._first_words[item + 1]
        ].tolist()
        matches = sorted(greedy_tiles(pattern, text, self._min_match))
        item_starts, starts, lengths = np.array(matches, int).reshape(-1, 3).T
        spans = texts.code_point_spans(
            words.starts[positions[starts]], words.ends[positions[starts + lengths - 1]]
        )
        tiles = [
            (start, end, *tile)
            for (_, start, end), *tile in zip(spans, item_starts, lengths)
        ]
        return self._ids[item], lengths.sum() / len(pattern), tiles
