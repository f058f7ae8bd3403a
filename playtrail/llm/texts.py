"""A batch of texts as one array of bytes, so that tasks can scan it without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playtrail.llm.arrays import (
    changes,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)

# The arrays that a task derives from a batch take some tens of times the bytes of its texts.
BATCH_BYTES = 1 << 20


def sanitise_text(text: Column | str) -> Column:
    """A text as the operators see it: null is empty, and broken UTF-8 gets replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``batch_bytes`` each."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [*np.flatnonzero(changes(starts // batch_bytes)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def map_texts(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    returns: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """A column that ``compute`` fills, one bounded batch of whole texts at a time."""

    @F.arrow_udf(from_arrow_type(returns))
    def over_texts(texts: pa.Array) -> pa.Array:
        parts = [
            compute(texts[batch]) for batch in iter_batch_slices(texts, batch_bytes)
        ]
        return pa.chunked_array(parts, returns).combine_chunks()

    return over_texts(sanitise_text(text))


@dataclass(frozen=True)
class Words:
    """The words of a batch: their byte spans, their hashes, and each text's first word in ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the first word and the hash of every run of ``size`` words.

        With ``keep_short``, a text of fewer words, but not of none, is one shingle.
        """
        counts = self.counts
        shingles = np.maximum(counts - size + 1, (counts > 0) & keep_short)
        texts = lengths_to_parent_indices(shingles)
        firsts = ranges(self.offsets[:-1], shingles)
        return (
            texts,
            firsts,
            hash_windows(self.hashes, firsts, np.minimum(counts, size)[texts]),
        )


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts end to end in ``data``. Each lies, with its separator, between two ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray | Sequence[str], separator: str = "\n"
    ) -> Texts:
        """Lay out texts, none of them null, with ``separator`` after each."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        joined = pc.binary_join_element_wise(
            pa.array(texts, pa.string()), "", separator
        )
        offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
        return cls(
            np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes) -> Texts:
        """The texts with each byte replaced as by ``bytes.translate``."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def ascii_lower(self) -> Texts:
        """The texts with A to Z in lower case."""
        return self.translated(bytes(range(256)).lower())

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """For each byte the class of its character. ``classify`` is asked once per distinct character."""
        classes = self.translated(
            bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        ).data.copy()
        wide = np.flatnonzero(self.data >= 0x80)
        wide_bytes = self.data[wide]
        code_points = np.frombuffer(
            wide_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, which = np.unique(code_points, return_inverse=True)
        known = np.array([classify(chr(code)) for code in distinct.tolist()], np.uint8)
        classes[wide] = known[which][np.cumsum(wide_bytes >= 0xC0) - 1]
        return classes

    def words(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        """The words with the given byte spans, which must be in order."""
        return Words(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def spaced_words(self) -> Words:
        """The runs of anything but ASCII white space."""
        return self.words(
            *runs((self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D)))
        )

    def plain_words(self) -> Words:
        """The runs of letters and digits of any script."""
        return self.words(*runs(self.classes(str.isalnum).view(bool)))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_point_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Byte spans as (text, start, end), counted in code points from the start of that text."""
        texts = self.text_at(starts)
        positions = np.stack([self.offsets[texts], starts, ends])
        origins, starts, ends = positions - np.searchsorted(
            self._continuation_bytes, positions
        )
        return zip(
            texts.tolist(), (starts - origins).tolist(), (ends - origins).tolist()
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


def hash_words(words: Sequence[str]) -> np.ndarray:
    """The hashes that these words have in ``Words``."""
    texts = Texts.of(words, separator="")
    return hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:])
