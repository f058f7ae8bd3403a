"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

If two sets meet the similarity threshold, their prefixes overlap under any global ordering of shingles.
The first ordering sorts by ascending document frequency, and its prefixes generate the candidate pairs.
A pair is only verified if its prefixes also overlap under additional random orderings (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013). Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import changes, mix64, lengths_to_offsets
from playtrail.llm.blocks import (
    BLOCK_BYTES,
    BlockOperator,
    run_block_operator,
    count_blocks,
)
from playtrail.llm.parcels import Topic
from playtrail.llm.texts import Texts, iter_batch_slices
from playtrail.operators.graphs import connected_components
from playtrail.operators.joins import salted_join
from playtrail.operators.reuse import with_columns_once
from playtrail.sources.scratch import spill

# Keep running pivot rounds while comparing all remaining pairs would exceed this many tests per posting.
_TESTS_PER_POSTING = 32
_LINKS_PER_SHARE = 500_000
_UNCONNECTED = "component != other_component"


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    yields one shingle. Null or empty texts yield none and are never linked, nor are rows with a null id.
    Duplicate rows get identical results. Extra columns are ignored, and empty input returns no rows.
    Documents with identical sets are deduplicated to the one with the lowest id, their representative.
    An id that maps to several sets gets the links of all of them.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        orders: int = 3,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        options = {
            "threshold": self._threshold,
            "shingle_words": shingle_words,
            "orders": orders,
        }
        self._docs = spill(
            run_block_operator(
                docs, count_blocks(docs, block_bytes), _ShingleBlock, **options
            )
        )
        set_aggs = (
            F.first(name).alias(name)
            for name in ("n_shingles", "shared", "prefix_length", "prefixes")
        )
        linkable = self._docs.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        self._sets = spill(
            linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` for each input row."""
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative_id")
        )
        docs = self._docs.select("doc_id", "n_shingles", "digest")
        is_linkable = F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
        singletons = docs.filter(~is_linkable).withColumn(
            "representative_id", F.col("doc_id")
        )
        matched = salted_join(docs.filter(is_linkable), representatives, ["digest"])
        return matched.unionByName(singletons).drop("digest")

    def links(self) -> DataFrame:
        """Return all linked pairs of representatives (``doc_id`` < ``other_id``) with their ``similarity``.

        The pair count is quadratic in the size of a near-duplicate cluster. ``components`` needs only a subset.
        """
        postings = self._postings()
        return self._verified(
            self._candidates(postings, postings, "doc_id < other_doc_id")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its component.

        Documents are bucketed by the shingles in their prefix. Each is first compared only with the
        bucket's pivot, which connects most of a near-duplicate cluster in linear time. Postings that the
        length or positional filter leaves with no possible match are then pruned, and among the rest only
        pairs from different components need to be compared.
        """
        roots, postings = None, self._postings()
        while True:
            buckets = spill(_build_buckets(postings))
            links = spill(
                self._verified(
                    self._candidates(postings, buckets.select("shingle", "pivot.*"))
                )
            )
            roots = _merge_components(roots, links)
            is_remaining = F.expr(
                "doc_id != pivot.doc_id AND reach >= shortest AND n_shingles <= widest_reach"
            )
            remaining = salted_join(
                postings, buckets, ["shingle"], "semi", condition=is_remaining
            )
            postings = _filter_multi_component_buckets(
                _with_component(remaining, roots)
            )
            n_postings, n_comparisons = postings.agg(
                F.count("*"), F.sum("outsiders")
            ).first()
            if (
                not n_postings
                or n_comparisons <= _TESTS_PER_POSTING * n_postings
                or links.isEmpty()
            ):
                break
        if n_postings:
            remaining_pairs = self._candidates(postings, postings.filter("is_outsider"))
            roots = _merge_components(roots, spill(self._verified(remaining_pairs)))
        members = self.members().withColumnRenamed("representative_id", "node")
        joined = salted_join(members, roots, ["node"], "left")
        return joined.select(
            "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per set and ``shingle`` in its first prefix.

        If that shingle is the first one shared with another set, only shingles from its position onwards
        can overlap. This bounds the size of the other set by ``reach`` (the positional filter).
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix = F.posexplode(F.slice("shared", 1, F.col("prefix_length"))).alias(
            "position", "shingle"
        )
        reach_expr = f"{numerator + denominator}L * (size - position) DIV {numerator} - n_shingles AS reach"
        return self._sets.select(
            "doc_id", "n_shingles", F.size("shared").alias("size"), prefix
        ).selectExpr(
            "shingle", "doc_id", "n_shingles", reach_expr, "doc_id AS component"
        )

    def _candidates(
        self,
        postings: DataFrame,
        other_postings: DataFrame,
        predicate: str = _UNCONNECTED,
    ) -> DataFrame:
        """Return distinct pairs that share a bucket, satisfy ``predicate`` and pass the positional filter."""
        condition = F.expr(
            f"{predicate} AND n_shingles <= other_reach AND other_n_shingles <= reach"
        )
        joined = salted_join(
            postings,
            _prefix_non_key_columns(other_postings, "shingle"),
            ["shingle"],
            condition=condition,
        )
        id_cols = ("doc_id", "other_doc_id")
        return spill(
            joined.select(F.least(*id_cols), F.greatest(*id_cols))
            .toDF(*id_cols)
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.select("doc_id", "n_shingles", "prefixes", "shared")
        joined = salted_join(
            salted_join(pairs, sets, ["doc_id"]),
            _prefix_non_key_columns(sets),
            ["other_doc_id"],
        )
        prefix_overlaps = F.zip_with("prefixes", "other_prefixes", F.arrays_overlap)
        all_prefixes_overlap = F.forall(prefix_overlaps, lambda overlaps: overlaps)
        overlap = F.when(
            all_prefixes_overlap, F.size(F.array_intersect("shared", "other_shared"))
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            with_columns_once(joined, overlap=overlap)
            .withColumn("in_either", F.expr("n_shingles + other_n_shingles - overlap"))
            .filter(f"{denominator}L * overlap >= {numerator}L * in_either")
            .selectExpr(
                "doc_id",
                "other_doc_id AS other_id",
                "overlap / in_either AS similarity",
            )
        )


def _prefix_non_key_columns(df: DataFrame, *keys: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def _build_buckets(postings: DataFrame) -> DataFrame:
    """Summarise buckets with multiple postings. The ``pivot`` has the most size slack, so is the least edited."""
    shortfall = (F.col("n_shingles") - F.col("reach")).alias("shortfall")
    return (
        postings.groupBy("shingle")
        .agg(
            F.min(
                F.struct(shortfall, "doc_id", "n_shingles", "reach", "component")
            ).alias("pivot"),
            F.min("n_shingles").alias("shortest"),
            F.max("reach").alias("widest_reach"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )


def _with_component(postings: DataFrame, roots: DataFrame) -> DataFrame:
    joined = postings.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    component = F.coalesce("root", "doc_id").alias("component")
    return joined.select("shingle", "doc_id", "n_shingles", "reach", component)


def _filter_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings whose bucket spans multiple components. ``outsiders`` counts those outside the largest."""
    postings = spill(postings)
    largest = F.max(F.struct("count", "component")).alias("largest")
    buckets = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(largest, F.sum("count").alias("size"))
        .selectExpr(
            "shingle",
            "largest.component AS largest",
            "size - largest.count AS outsiders",
        )
        .filter("outsiders > 0")
    )
    joined = salted_join(postings, buckets, ["shingle"])
    return spill(
        joined.withColumn("is_outsider", F.expr("component != largest")).drop("largest")
    )


def _merge_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """Merge ``links`` into the existing components and return the ``root`` of each linked ``node``."""
    if roots is not None and links.isEmpty():
        return roots
    edges = links.select("doc_id", "other_id")
    edges = edges if roots is None else edges.union(roots)
    coalesced_edges = edges.coalesce(edges.count() // _LINKS_PER_SHARE + 1)
    return connected_components(
        coalesced_edges.mapInArrow(_contract_edge_batches, "node long, other long")
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to its component's lowest id within bounded chunks, to reduce passes over all edges."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= _LINKS_PER_SHARE:
            yield _to_star_edges(np.concatenate(buffer, axis=1))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer, axis=1))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch([nodes, nodes[roots]], names=["node", "other"])


class _ShingleBlock(BlockOperator):
    """Computes shingle document frequencies and keeps the sets that could meet the similarity threshold.

    Shingles are counted by the low 32 bits of their hash. Collisions can inflate a count, but equally for
    every document, so the global ordering stays consistent. A count of one guarantees a shingle is unique.
    """

    question = Topic.of("shingles", half_hash=np.uint32, documents=np.uint32)
    reply = Topic.of("frequencies", documents=np.int64)
    result = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "shared": pa.list_(pa.int64()),
            "prefix_length": pa.int32(),
            "prefixes": pa.list_(pa.list_(pa.int32())),
        }
    )

    def __init__(
        self, docs: pa.Table, threshold: Fraction, shingle_words: int, orders: int
    ) -> None:
        self._ids = docs["doc_id"]
        self._threshold = threshold
        self._orders = orders
        row_indices, shingles = [], []
        for batch_slice in iter_batch_slices(docs["text"]):
            words = Texts.of(docs["text"][batch_slice]).ascii_lower().spaced_words()
            text_indices, _, hashes = words.shingles(shingle_words, keep_short=True)
            row_indices.append(batch_slice.start + text_indices)
            shingles.append(hashes)
        self.keys, key_indices = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        packed_pairs = np.sort(np.concatenate(row_indices) << 32 | key_indices)
        packed_pairs = packed_pairs[changes(packed_pairs)]
        self._rows = packed_pairs >> 32
        self._slots = packed_pairs & 0xFFFFFFFF
        self.questions = self.question.records(
            self.keys.astype(np.uint32), np.bincount(self._slots)
        )

    @classmethod
    def answer(cls, requests: np.ndarray) -> np.ndarray:
        _, key_indices = np.unique(requests["half_hash"], return_inverse=True)
        return cls.reply.records(
            np.bincount(key_indices, requests["documents"])[key_indices]
        )

    def finish(self, replies: np.ndarray) -> pa.Table:
        frequencies = replies["documents"][self._slots]
        n_docs = len(self._ids)
        sizes = np.bincount(self._rows, minlength=n_docs)
        shared_counts = np.bincount(self._rows[frequencies > 1], minlength=n_docs)
        offsets = lengths_to_offsets(sizes)
        numerator, denominator = self._threshold.as_integer_ratio()
        signatures = [(None,) * 4] * n_docs
        for row in np.flatnonzero(
            (sizes > 0) & (denominator * shared_counts >= numerator * sizes)
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            signatures[row] = self._describe(
                self.keys[self._slots[row_slice]], frequencies[row_slice]
            )
        return pa.table(
            [self._ids, sizes, *map(list, zip(*signatures))], schema=self.result
        )

    def _describe(self, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        """Compute a set's digest and prefixes. Shingles unique to it count towards prefix length but are omitted."""
        prefix_length = len(shingles) - math.ceil(self._threshold * len(shingles)) + 1
        is_shared = frequencies > 1
        n_unshared = len(shingles) - int(is_shared.sum())
        rarest_first = shingles[np.argsort(frequencies, kind="stable")]
        prefixes = []
        for order in range(1, self._orders):
            prefix_indices = np.argsort(mix64(shingles + np.uint64(order)))[
                :prefix_length
            ]
            prefixes.append(
                shingles[prefix_indices[is_shared[prefix_indices]]].astype(np.int32)
            )
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return (
            digest,
            rarest_first[n_unshared:].view(np.int64),
            prefix_length - n_unshared,
            prefixes,
        )
