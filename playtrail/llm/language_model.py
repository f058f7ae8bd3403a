"""Score documents with a hierarchical Pitman-Yor bigram language model trained on the whole corpus.

In Chinese restaurant process terms, each context word has its own restaurant, whose customers are the
words that follow it. These restaurants share one parent, the root, which gets a customer for each of their
tables. The root's base distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep
resamples the context seatings given the root, then the root seating given the contexts.

Neither the vocabulary nor the counts need to fit on one machine. Cells, the (context, word) bigrams, are
hash-partitioned into tiles, so even the most frequent context is spread across all of them. Words are
hash-partitioned into shards. During a sweep, tiles and shards exchange only per-word totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from playtrail.llm.blocks import (
    BLOCK_BYTES,
    BlockOperator,
    run_block_operator,
    count_blocks,
    assign_shards,
)
from playtrail.llm.parcels import (
    PARCELS,
    Topic,
    filter_by_topic,
    process_messages,
    route_messages,
    tally,
    sum_counters,
)
from playtrail.llm.seating import PitmanYor
from playtrail.llm.texts import Texts, hash_words
from playtrail.sources.scratch import ScratchTable, spill

# The contexts' strength parameter is sampled from this grid under a uniform prior.
STRENGTHS = tuple(2 ** (step / 2) for step in range(-4, 21))
ROOT_STRENGTH = 1.0

# Block state: its documents and the bigram index of each token.
_DOCUMENTS = Topic.of(
    "documents",
    id=np.int64,
    has_id=bool,
    trains=bool,
    tokens=np.int64,
    known=np.int64,
    log_counts=float,
)
_TOKENS = Topic.of("tokens", pair=np.uint32)
# Tile state. Only free cells (those with multiple customers) have more than one possible seating.
_CELL_COUNTS = Topic.of("cells", context=np.uint32, word=np.uint32, eaters=np.int64)
_FREE_CELLS = Topic("free_cells", _CELL_COUNTS.dtype)
_FREE_WORDS = Topic.of("free_words", id=np.int64)
_PAIR_REQUESTS = Topic.of("asked", block=np.uint32, cell_step=np.int32)
_TABLES = Topic.of("tables", tables=np.int64)
# Shard state, indexed by word rank. ``opened`` counts the tables in the word's own restaurant.
# ``served`` counts the tables serving the word in any context, which is its customer count in the root.
_WORDS = Topic.of("words", count=np.int64, opened=np.int64, served=np.int64)
_SEATING = Topic.of(
    "seating", more_opened=np.int64, more_served=np.int64, root_tables=np.int64
)
# Messages exchanged between blocks, tiles and shards.
_PAIRS = Topic.of("pairs", context=np.int64, word=np.int64, count=np.uint32)
_INITIAL_TABLES = Topic.of(
    "first_tables", rank=np.uint32, count=np.int64, opened=np.uint32, served=np.uint32
)
_EXTRA_TABLES = Topic.of(
    "more_tables", rank=np.uint32, opened=np.int64, served=np.int64
)
_WEIGHTS = Topic.of("weights", pull=np.float32, root_probability=np.float32)
_RANK_REQUESTS = Topic.of("asked_ranks", rank=np.uint32)
_SCORES = Topic.of("scores", log_probability=np.float32)

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "is_training": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "score": pa.float64(),
    }
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. After
    ``burn_in`` sweeps, each token's predictive probability is averaged over ``samples`` further sweeps.
    Discounts are estimated from counts of counts, as in Kneser-Ney smoothing. Returns per input row:

    - ``doc_id``, ``is_training``, ``n_tokens``, and ``n_known``, the number of in-vocabulary tokens;
    - ``train_tokens``, the total token count of the training rows;
    - ``score``, the log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under a unigram baseline with add-one smoothing.

    A null or empty text has only the end-of-text token. Duplicate rows are each counted, ids may be null,
    and a null ``is_training`` is treated as false. With no training rows, every token is unknown and scores 0.
    Extra columns are ignored, and empty input returns no rows.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        is_training.eqNullSafe(True).alias("trains"),
    )
    groups = count_blocks(docs, block_bytes)
    blocks = ScratchTable(
        run_block_operator(docs, groups, _TokenBlock, groups=groups), "topic"
    )
    tiles = _step(
        partial(_build_tile, groups),
        route_messages(filter_by_topic(blocks.rows, _PAIRS), groups),
    )
    _delete_topic(blocks, _PAIRS)
    initial_tables = route_messages(
        filter_by_topic(tiles.rows, _INITIAL_TABLES), groups
    )
    shards = _step(_build_shard, initial_tables)

    n_cells, *rare_cell_counts = sum_counters(tiles.rows, 3)
    n_train_tokens, vocab_size, *rare_word_counts = sum_counters(shards.rows, 4)
    priors = PitmanYor(_estimate_discount(*rare_cell_counts), 1.0), PitmanYor(
        _estimate_discount(*rare_word_counts), ROOT_STRENGTH
    )
    initial_sweep = _Sweep(
        seed,
        0,
        groups,
        vocab_size,
        *priors,
        root_customers=n_cells,
        root_tables=vocab_size,
    )
    sampled_sweeps, sample_outputs = _run_gibbs_sampler(
        initial_sweep, tiles, shards, burn_in, samples
    )

    def get_sample_messages(topic: Topic) -> list[DataFrame]:
        return [
            filter_by_topic(
                output.rows, *(topic.numbered(sweep.number) for sweep in sampled_sweeps)
            )
            for output in sample_outputs
        ]

    word_messages = _union_messages(
        initial_tables,
        filter_by_topic(shards.rows, _WORDS),
        *get_sample_messages(_SEATING),
    )
    word_stats = route_messages(
        process_messages(
            word_messages, partial(_send_word_stats_to_tiles, sampled_sweeps)
        ),
        groups,
    )
    predictions = _step(
        partial(_predict, sampled_sweeps),
        filter_by_topic(tiles.rows, _CELL_COUNTS, _PAIR_REQUESTS),
        word_stats,
        *get_sample_messages(_TABLES),
    )
    for output in (tiles, shards, *sample_outputs):
        output.remove()

    block_messages = _union_messages(
        filter_by_topic(blocks.rows, _DOCUMENTS, _TOKENS),
        route_messages(predictions.rows, groups),
    )
    scored = spill(
        block_messages.groupBy("to").applyInArrow(
            _aggregate_document_scores, from_arrow_schema(_RESULT_SCHEMA)
        )
    )
    for output in (blocks, predictions):
        output.remove()
    return scored.withColumns(
        {
            "train_tokens": F.lit(int(n_train_tokens)).cast("long"),
            "base_score": F.col("log_counts")
            - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    ).drop("log_counts")


def _run_gibbs_sampler(
    initial_sweep: _Sweep,
    tiles: ScratchTable,
    shards: ScratchTable,
    burn_in: int,
    samples: int,
) -> tuple[list[_Sweep], list[ScratchTable]]:
    """Run the chain from one table per cell. Return the post-burn-in sweeps and their seating messages."""
    free_cells = filter_by_topic(tiles.rows, _FREE_CELLS, _FREE_WORDS)
    words = filter_by_topic(shards.rows, _WORDS)

    def resample_root(
        sweep: _Sweep, contexts: ScratchTable
    ) -> tuple[_Sweep, ScratchTable]:
        root = _step(
            sweep.seat_root,
            words,
            route_messages(
                filter_by_topic(contexts.rows, _EXTRA_TABLES), initial_sweep.groups
            ),
        )
        _delete_topic(contexts, _EXTRA_TABLES)
        root_tables, *log_evidence = sum_counters(root.rows, 1 + len(STRENGTHS))
        strength = STRENGTHS[
            np.argmax(
                log_evidence + sweep.random("strength").gumbel(size=len(STRENGTHS))
            )
        ]
        prior = replace(sweep.contexts, strength=strength)
        return replace(sweep, root_tables=root_tables, contexts=prior), root

    sweep, root = resample_root(initial_sweep, tiles)
    sweeps, outputs = [], [root]
    for iteration in range(1, burn_in + samples + 1):
        sweep = replace(sweep, number=iteration)
        contexts = _step(
            sweep.seat_contexts,
            free_cells,
            route_messages(filter_by_topic(root.rows, _WEIGHTS), initial_sweep.groups),
        )
        _delete_topic(root, _WEIGHTS)
        (extra_tables,) = sum_counters(contexts.rows, 1)
        sweep, root = resample_root(
            replace(sweep, root_customers=initial_sweep.root_customers + extra_tables),
            contexts,
        )
        sweeps.append(sweep)
        outputs += [contexts, root]
    for output in outputs[: -2 * samples]:
        output.remove()
    return sweeps[burn_in:], outputs[-2 * samples :]


def _delete_topic(scratch_table: ScratchTable, topic: Topic) -> None:
    scratch_table.remove(f"topic={topic.name}")


def _union_messages(*message_dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, message_dfs)


def _step(handler, *message_dfs: DataFrame) -> ScratchTable:
    return ScratchTable(
        process_messages(_union_messages(*message_dfs), handler), "topic"
    )


def _estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    return min(max(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1), 0.95)


class _TokenBlock(BlockOperator):
    """Computes each word's count and frequency rank within its shard, so frequent words get small ids."""

    question = Topic.of("hashes", hash=np.uint64, count=np.uint32)
    reply = Topic.of("ranks", rank=np.uint32, count=np.int64)
    result = PARCELS

    def __init__(self, docs: pa.Table, groups: int) -> None:
        self._docs, self._groups = docs, groups
        words = Texts.of(docs["text"]).ascii_lower().spaced_words()
        self._lengths = words.counts + 1
        token_hashes = np.insert(words.hashes, words.offsets[1:], hash_words([""]))
        self.keys, self._tokens = np.unique(token_hashes, return_inverse=True)
        self._trains = np.repeat(docs["trains"].to_numpy(), self._lengths)
        self.questions = self.question.records(
            self.keys, np.bincount(self._tokens, self._trains)
        )

    @classmethod
    def answer(cls, requests: np.ndarray) -> np.ndarray:
        _, key_indices = np.unique(requests["hash"], return_inverse=True)
        counts = np.bincount(key_indices, requests["count"])
        return cls.reply.records(
            _places(np.argsort(-counts, kind="stable"))[key_indices],
            counts[key_indices],
        )

    def finish(self, replies: np.ndarray) -> pa.Table:
        block = self._docs["block"][0].as_py()
        doc_ids = self._docs["doc_id"]
        counts = replies["count"]
        doc_starts = lengths_to_offsets(self._lengths)[:-1]
        n_known = np.add.reduceat(
            (counts > 0)[self._tokens], doc_starts, dtype=np.int64
        )
        log_counts = np.add.reduceat(np.log10(counts + 1)[self._tokens], doc_starts)
        doc_columns = (
            column.to_numpy()
            for column in (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
                self._docs["trains"],
            )
        )

        word_ids = replies["rank"].astype(np.int64) * self._groups + assign_shards(
            self.keys, self._groups
        )
        id_order = np.argsort(word_ids)
        tokens = _places(id_order)[self._tokens]
        # Each end-of-text token is the context for the first word of the next text.
        pairs, pair_indices = np.unique(
            np.roll(tokens, 1) << 32 | tokens, return_inverse=True
        )
        contexts = id_order[pairs >> 32]
        words = id_order[pairs & 0xFFFFFFFF]
        tiles = assign_shards(3 * self.keys[contexts] + self.keys[words], self._groups)
        pair_records = _PAIRS.records(
            word_ids[contexts], word_ids[words], np.bincount(pair_indices, self._trains)
        )
        return pa.concat_tables(
            [
                _DOCUMENTS.keep(
                    block, *doc_columns, self._lengths, n_known, log_counts
                ),
                _TOKENS.keep(
                    block, _places(np.argsort(tiles, kind="stable"))[pair_indices]
                ),
                _PAIRS.send(block, tiles, pair_records),
            ]
        )


def _places(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each item to its position in ``order``."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _build_tile(groups: int, tile: int, messages: pa.Table) -> Iterator[pa.Table]:
    """Aggregate the blocks' bigrams into cells and send initial counts (one table per cell) to the shards."""
    pairs, blocks = _PAIRS.receive(messages)
    encoded = pa.array(
        np.concatenate([pairs["context"], pairs["word"]])
    ).dictionary_encode()
    word_ids, indices = (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().reshape(2, -1),
    )
    positions = _places(np.argsort(word_ids))
    cells, cell_indices = np.unique(
        positions[indices[0]] << 32 | positions[indices[1]], return_inverse=True
    )
    contexts = cells >> 32
    words = cells & 0xFFFFFFFF
    customers = np.bincount(cell_indices, pairs["count"])
    yield _CELL_COUNTS.keep(tile, contexts, words, customers)
    # Delta-encode the cell indices. Each block's bigrams are in cell order, so the deltas are small.
    yield _PAIR_REQUESTS.keep(tile, blocks, np.diff(cell_indices, prepend=0))

    word_ids = np.sort(word_ids)
    aggregations = (
        (words, customers),
        (contexts, customers > 0),
        (words, customers > 0),
    )
    word_totals = (
        np.bincount(keys, values, len(word_ids)) for keys, values in aggregations
    )
    yield _INITIAL_TABLES.send(
        tile,
        word_ids % groups,
        _INITIAL_TABLES.records(word_ids // groups, *word_totals),
    )
    yield tally(
        tile, [(customers > 0).sum(), (customers == 1).sum(), (customers == 2).sum()]
    )

    is_free = customers > 1
    free_words, indices = np.unique(
        [contexts[is_free], words[is_free]], return_inverse=True
    )
    yield _FREE_CELLS.keep(tile, *indices.reshape(2, -1), customers[is_free])
    yield _FREE_WORDS.keep(tile, word_ids[free_words])
    zeros = np.zeros_like(free_words)
    yield _EXTRA_TABLES.send(
        tile,
        word_ids[free_words] % groups,
        _EXTRA_TABLES.records(word_ids[free_words] // groups, zeros, zeros),
    )


def _build_shard(shard: int, messages: pa.Table) -> Iterator[pa.Table]:
    initial_tables = _INITIAL_TABLES.read(messages)
    counts, opened, served = (
        np.bincount(initial_tables["rank"], initial_tables[name])
        for name in _WORDS.dtype.names
    )
    yield _WORDS.keep(shard, counts, opened, served)
    yield tally(
        shard,
        [counts.sum(), (counts > 0).sum(), (served == 1).sum(), (served == 2).sum()],
    )


@dataclass(frozen=True)
class _Sweep:
    """Global state of one Gibbs sweep. Sampling is seeded, so task retries are deterministic."""

    seed: int
    number: int
    groups: int
    vocabulary: float
    contexts: PitmanYor
    root: PitmanYor
    root_customers: float
    root_tables: float

    def random(self, purpose: str, group: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, group, *purpose.encode()])

    def seat_contexts(self, tile: int, messages: pa.Table) -> Iterator[pa.Table]:
        """Sample table counts for a tile's free cells and send the excess over one per cell to the shards."""
        cells = _FREE_CELLS.read(messages)
        word_ids = _FREE_WORDS.read(messages)["id"]
        ranks, shards = np.divmod(word_ids, self.groups)
        weights = _WEIGHTS.replies(messages, shards)
        cell_weights = (
            weights["pull"][cells["context"]].astype(float)
            * weights["root_probability"][cells["word"]]
        )
        tables = self.contexts.draw_tables(
            cells["eaters"], cell_weights, self.random("contexts", tile)
        )
        opened, served = (
            np.bincount(cells[field], tables - 1, len(word_ids))
            for field in ("context", "word")
        )
        yield _TABLES.numbered(self.number).keep(tile, tables)
        yield _EXTRA_TABLES.send(
            tile, shards, _EXTRA_TABLES.records(ranks, opened, served)
        )
        yield tally(tile, [served.sum()])

    def seat_root(self, shard: int, messages: pa.Table) -> Iterator[pa.Table]:
        """Sample root table counts for a shard's words, then use them to sample the next sweep's weights."""
        words, (extra_tables, tiles) = _WORDS.read(messages), _EXTRA_TABLES.receive(
            messages
        )
        ranks = extra_tables["rank"]
        extra_totals = [
            np.bincount(ranks, extra_tables[name], len(words)).astype(np.int64)
            for name in ("opened", "served")
        ]
        opened = words["opened"] + extra_totals[0]
        served = words["served"] + extra_totals[1]
        rng = self.random("root", shard)
        uniform_prob = 1 / (self.vocabulary + 1)
        new_table_weight = self.root.draw_pull(self.root_tables, self.random("pull"))
        root_tables = self.root.draw_tables(
            served, np.full(len(words), new_table_weight * uniform_prob), rng
        )
        yield _SEATING.numbered(self.number).keep(shard, *extra_totals, root_tables)

        # The mass on the root's occupied tables is Dirichlet distributed. Its total and the backoff mass barely vary.
        occupied_mass = rng.gamma(served - self.root.discount * root_tables)
        context_weights = self.contexts.draw_pull(opened, rng)
        weights = _WEIGHTS.records(
            context_weights, self._root_probabilities(occupied_mass, 0)
        )
        yield _WEIGHTS.send(shard, tiles, weights[ranks])
        is_repeated = words["count"] > 1
        priors = (replace(self.contexts, strength=strength) for strength in STRENGTHS)
        log_evidence = (
            prior.log_evidence(words["count"][is_repeated], opened[is_repeated])
            for prior in priors
        )
        yield tally(shard, [root_tables.sum(), *log_evidence])

    def predict(
        self,
        cells: np.ndarray,
        free_tables: np.ndarray,
        words: np.ndarray,
        seating: np.ndarray,
    ) -> np.ndarray:
        """Return P(word | context) for each cell under this sweep's seating."""
        served = words["served"] + seating["more_served"]
        opened = words["opened"] + seating["more_opened"]
        root_probs = self._root_probabilities(served, seating["root_tables"])[
            cells["word"]
        ]
        customers = cells["eaters"]
        contexts = cells["context"]
        tables = np.minimum(customers, 1)
        tables[customers > 1] = free_tables
        return self.contexts.predict(
            customers, tables, words["count"][contexts], opened[contexts], root_probs
        )

    def _root_probabilities(
        self, customers: np.ndarray, tables: np.ndarray | int
    ) -> np.ndarray:
        uniform_prob = 1 / (self.vocabulary + 1)
        return self.root.predict(
            customers, tables, self.root_customers, self.root_tables, uniform_prob
        )


def _send_word_stats_to_tiles(
    sweeps: list[_Sweep], shard: int, messages: pa.Table
) -> Iterator[pa.Table]:
    """Send each tile the counts and the sampled seatings of its words."""
    initial_tables, tiles = _INITIAL_TABLES.receive(messages)
    yield _RANK_REQUESTS.send(
        shard, tiles, _RANK_REQUESTS.records(initial_tables["rank"])
    )
    for topic in (_WORDS, *(_SEATING.numbered(sweep.number) for sweep in sweeps)):
        yield topic.send(shard, tiles, topic.read(messages)[initial_tables["rank"]])


def _predict(sweeps: list[_Sweep], tile: int, messages: pa.Table) -> Iterator[pa.Table]:
    """Average bigram probabilities over the sweeps and send each block the log10 scores it requested."""
    cells = _CELL_COUNTS.read(messages)
    requests = _PAIR_REQUESTS.read(messages)
    id_order = np.argsort(_RANK_REQUESTS.read(messages)["rank"], kind="stable")
    words = _WORDS.read(messages)[id_order]
    prob_sum = 0
    for sweep in sweeps:
        tables, seating = (
            topic.numbered(sweep.number).read(messages) for topic in (_TABLES, _SEATING)
        )
        prob_sum += sweep.predict(cells, tables["tables"], words, seating[id_order])
    scores = np.log10(prob_sum / len(sweeps))[np.cumsum(requests["cell_step"])]
    yield _SCORES.send(
        tile, requests["block"].astype(np.int64), _SCORES.records(scores)
    )


def _aggregate_document_scores(messages: pa.Table) -> pa.Table:
    docs = _DOCUMENTS.read(messages)
    token_scores = _SCORES.read(messages)["log_probability"][
        _TOKENS.read(messages)["pair"]
    ]
    scores = np.bincount(lengths_to_parent_indices(docs["tokens"]), token_scores)
    doc_ids = pa.array(docs["id"].copy(), mask=~docs["has_id"])
    columns = (
        docs[name].copy() for name in ("trains", "tokens", "known", "log_counts")
    )
    return pa.table([doc_ids, *columns, scores], schema=_RESULT_SCHEMA)
