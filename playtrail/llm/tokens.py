"""Count and list the tokens of a byte-level BPE vocabulary, merging as little as possible.

Before any text is read, every vocabulary string is encoded on its own. Those that come out as one
token are proven whole: a pre-token that equals one of them is that token, and needs no merging. Being
in the vocabulary is not enough, since the merges need not lead to a string. Only the distinct other
pre-tokens of a batch are merged. The ids are those that the ``tokenizers`` library gives.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer, pre_tokenizers

from playtrail.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from playtrail.llm.texts import Texts, map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger batches repeat more of their pre-tokens.
_BATCH_BYTES = 4 << 20
# Merging in step takes a pass per merge, so longer pre-tokens go to the library's heap instead.
_MAX_VECTORISED_MERGE_LENGTH = 64
_NO_MERGE = np.iinfo(np.int32).max

_LETTER, _NUMBER, _SYMBOL, _WHITE = range(4)
# The endings that the byte-level split pattern takes off as pre-tokens of their own.
_CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class ByteBpe:
    """The vocabulary of a ``tokenizers`` JSON file; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read once and its tables travel with the tasks. Raises ``ValueError`` unless it holds a
    plain byte-level BPE. As in the library, a special token's string inside a text is that token.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._json = Tokenizer.from_file(str(path)).to_str()
        self._library: Tokenizer | None = None
        description = json.loads(self._json)
        _require_plain_byte_bpe(description)

        ids = description["model"]["vocab"]
        letters = _bytes_to_unicode()
        self._letters = dict(enumerate(letters))
        self._byte_ids = np.array([ids[letter] for letter in letters], np.int32)
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in description["model"]["merges"]],
            np.int64,
        )
        self._pairs = merges[:, 0] << 32 | merges[:, 1]
        self._merged_ids = merges[:, 2].astype(np.int32)

        byte_of = {letter: byte for byte, letter in self._letters.items()}
        strings = [
            bytes(map(byte_of.get, string))
            for string in ids
            if byte_of.keys() >= set(string)
        ]
        alone, lengths = self._merge(pa.array(strings, pa.binary()))
        firsts = alone[lengths_to_offsets(lengths)[:-1]].tolist()
        self.whole_tokens = {
            string: id_ for string, id_, n in zip(strings, firsts, lengths) if n == 1
        }

        specials = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        self._specials = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len)[::-1])) or b"(?!)"
        )
        direct = self.whole_tokens | specials
        self._direct_strings = pa.array(direct.keys(), pa.binary())
        self._direct_ids = np.array(list(direct.values()), np.int32)

    def count(self, text: Column | str) -> Column:
        """The number of tokens of a whole text, with none added. Null and empty texts have 0."""
        return map_texts(text, self._count, pa.int64(), _BATCH_BYTES)

    def encode(self, text: Column | str) -> Column:
        """The token ids of a whole text as an array, which is empty for null and empty texts."""
        return map_texts(text, self.encode_batch, pa.list_(pa.int32()), _BATCH_BYTES)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each of some texts, for use inside a task."""
        distinct, which, offsets = self._pre_tokenize(texts)
        ids, starts, lengths = self._encode_distinct(distinct)
        lengths = lengths[which]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[offsets], ids[ranges(starts[which], lengths)]
        )

    def _count(self, texts: pa.Array) -> pa.Array:
        distinct, which, offsets = self._pre_tokenize(texts)
        _, _, lengths = self._encode_distinct(distinct)
        return pa.array(np.diff(lengths_to_offsets(lengths[which])[offsets]))

    def _pre_tokenize(
        self, column: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct pre-tokens, which of them stands at each place, and each text's first place."""
        texts = Texts.of(column, separator="")
        data = texts.data
        classes = texts.classes(_character_class)
        specials = _find_match_spans(self._specials, texts)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[texts.offsets] = is_edge[specials] = True
        begins = np.append(changes(classes), True) | is_edge

        # The last white character before anything else leaves its run, and a space joins what follows.
        is_white = classes == _WHITE
        last = np.flatnonzero(is_white[:-1] & ~is_white[1:] & ~is_edge[1:-1])
        begins[last[data[last] == 0x20] + 1] = False
        for _ in range(3):
            last -= (data[last] & 0xC0) == 0x80
        begins[last] = True

        contractions = _find_match_spans(_CONTRACTIONS, texts)
        for starts, ends in (contractions[begins[contractions[:, 0]]].T, specials.T):
            begins[ranges(starts + 1, ends - starts - 1)] = False
            begins[ends] = True

        bounds = np.flatnonzero(begins).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, texts.offsets),
        )

    def _encode_distinct(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and the start and length of each pre-token's ids in it."""
        starts = (
            pc.index_in(pre_tokens, self._direct_strings)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = np.ones_like(starts)
        rest = np.flatnonzero(starts < 0)
        merged, lengths[rest] = self._merge(pre_tokens.take(rest))
        starts[rest] = len(self._direct_ids) + lengths_to_offsets(lengths[rest])[:-1]
        return np.concatenate([self._direct_ids, merged]), starts, lengths

    def _merge(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in a row, and how many each has."""
        sizes = pc.binary_length(strings).to_numpy()
        short = np.flatnonzero(sizes <= _MAX_VECTORISED_MERGE_LENGTH)
        data = np.frombuffer(
            strings.take(short).buffers()[2] or b"", np.uint8, sizes[short].sum()
        )
        parts = self._merge_in_step(
            self._byte_ids[data], np.repeat(short.astype(np.int32), sizes[short])
        )
        for number in np.flatnonzero(sizes > _MAX_VECTORISED_MERGE_LENGTH):
            self._library = self._library or Tokenizer.from_str(self._json)
            spelled = strings[number].as_py().decode("latin-1").translate(self._letters)
            ids = np.array(
                [token.id for token in self._library.model.tokenize(spelled)], np.int32
            )
            parts.append((ids, np.full(len(ids), number, np.int32)))
        ids, owners = map(np.concatenate, zip(*parts))
        return ids[np.argsort(owners, kind="stable")], np.bincount(
            owners, minlength=len(strings)
        )

    def _merge_in_step(
        self, ids: np.ndarray, owners: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Let every string make its best merge, until none is left. Gives (ids, owners) as they finish."""
        finished = [(ids[:0], owners[:0])]
        ranks = np.empty_like(ids)
        self._rank(ranks, ids, owners, np.arange(len(ids)))
        while len(ids):
            firsts = np.flatnonzero(changes(owners))
            best = np.repeat(
                np.minimum.reduceat(ranks, firsts), np.diff(firsts, append=len(ids))
            )
            stays = best != _NO_MERGE
            finished.append((ids[~stays], owners[~stays]))

            # Where the best pair overlaps itself, as in "aaa", every other one from the left merges.
            starts, ends = runs((ranks == best) & stays)
            counts = (ends - starts + 1) // 2
            left = starts[lengths_to_parent_indices(counts)] + 2 * ranges(
                np.zeros_like(counts), counts
            )
            ids[left] = self._merged_ids[ranks[left]]
            stays[left + 1] = False
            kept = np.flatnonzero(stays)
            ids = ids[kept]
            owners = owners[kept]
            ranks = ranks[kept]
            left = np.searchsorted(kept, left)
            self._rank(ranks, ids, owners, np.concatenate([left[left > 0] - 1, left]))
        return finished

    def _rank(
        self, ranks: np.ndarray, ids: np.ndarray, owners: np.ndarray, places: np.ndarray
    ) -> None:
        """At ``places``, set the rank of merging an id with the next one of its string."""
        following = np.minimum(places + 1, len(ids) - 1)
        pairs = ids[places].astype(np.int64) << 32 | ids[following]
        found = (
            pc.index_in(pairs, pa.array(self._pairs)).fill_null(_NO_MERGE).to_numpy()
        )
        has_next = (following > places) & (owners[following] == owners[places])
        ranks[places] = np.where(has_next, found, _NO_MERGE)


def _require_plain_byte_bpe(description: dict) -> None:
    model = description["model"]
    splitter = description["pre_tokenizer"] or {}
    options = [
        description["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added["lstrip"] | added["rstrip"] | added["single_word"]
            for added in description["added_tokens"]
        ),
    ]
    kind = model["type"], splitter.get("type"), splitter.get("use_regex")
    if kind != ("BPE", "ByteLevel", True) or any(options):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves texts as they are"
        )


def _bytes_to_unicode() -> list[str]:
    """The letter for each byte in a byte-level vocabulary: itself if printable, else the next free one."""
    free = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(free))
        for byte in range(256)
    ]


def _character_class(character: str) -> int:
    """Asks the library, whose Unicode tables may be newer or older than Python's."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
    return next(
        (
            kind
            for kind, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        _WHITE,
    )


def _find_match_spans(pattern: re.Pattern, texts: Texts) -> np.ndarray:
    searches = (
        pattern.finditer(texts.data, *bounds)
        for bounds in pairwise(texts.offsets.tolist())
    )
    return np.array(
        [match.span() for search in searches for match in search], np.int64
    ).reshape(-1, 2)
