"""Find license texts and notices anywhere in a document, with MinHash bands over sliding windows.

Texts are compared by their shingles of three words, without case or punctuation. Templates are grouped
by length. For each group a window slides over the document in steps of the longest template, and is
three steps wide, so a passage of up to twice that length lies wholly in some window. A window's bands
retrieve templates, and the exact share of a template's shingles in the window then decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from playtrail.llm.arrays import GOLDEN_RATIO_64, HashIndex, mix64
from playtrail.llm.license_templates import TEMPLATES
from playtrail.llm.texts import Texts, map_texts

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

_STEPS_PER_WINDOW = 3
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray


class _Match(NamedTuple):
    """A template that was found between two shingles of a batch. Better matches compare higher."""

    containment: float
    shared: int
    license: str
    first: int
    last: int


class LicenseScanner:
    """Finds the ``templates``, given per license, of which a passage holds ``min_containment``.

    The bands are set so that such a passage is retrieved with a probability of at least ``recall``.
    Raises ``ValueError`` for a template of fewer than three words.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_containment: float = 0.8,
        recall: float = 0.9999,
    ) -> None:
        by_step = defaultdict(list)
        for name, wordings in templates.items():
            for wording in wordings:
                _, _, shingles = (
                    Texts.of(pc.utf8_lower([wording]))
                    .plain_words()
                    .shingles(SHINGLE_WORDS)
                )
                if not len(shingles):
                    raise ValueError(
                        f"a template of {name} has fewer than {SHINGLE_WORDS} words"
                    )
                by_step[1 << (len(shingles) - 1).bit_length()].append(
                    _Template(name, np.unique(shingles))
                )
        self._groups = [
            _TemplateLshIndex(step, group, min_containment, recall)
            for step, group in by_step.items()
        ]

    def matches(self, text: Column | str) -> Column:
        """The licenses in a whole text, in order: ``license``, ``containment``, ``start`` and ``end``.

        Spans count code points. Where matches overlap, as those of two versions of a license do, the one
        with the highest containment stays; ties go to the longer one, then to the later name. Null and
        empty texts give an empty array.
        """
        return map_texts(text, self.scan_batch, _MATCHES_TYPE)

    def scan_batch(self, column: pa.Array) -> pa.Array:
        """The matches of each of some texts, for use inside a task."""
        texts = Texts.of(pc.utf8_lower(column))
        words = texts.plain_words()
        rows, first_words, shingles = words.shingles(SHINGLE_WORDS)
        positions = first_words - words.offsets[rows]
        by_row = defaultdict(set)
        for group in self._groups:
            for match in group.matches(rows, positions, shingles):
                by_row[rows[match.first]].add(match)

        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        best = [
            match for matches in by_row.values() for match in _resolve_overlaps(matches)
        ]
        starts = words.starts[first_words[[match.first for match in best]]]
        ends = words.ends[
            first_words[[match.last for match in best]] + SHINGLE_WORDS - 1
        ]
        for match, (row, start, end) in zip(best, texts.code_point_spans(starts, ends)):
            found[row].append((match.license, match.containment, start, end))
        return pa.array(found, _MATCHES_TYPE)


def compute_band_count(similarity: float, recall: float) -> int:
    """The bands after which sets of this Jaccard similarity have collided with probability ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**ROWS_PER_BAND)))


class _TemplateLshIndex:
    """Templates of at most ``step`` shingles, indexed by their bands."""

    def __init__(
        self,
        step: int,
        templates: list[_Template],
        min_containment: float,
        recall: float,
    ) -> None:
        self._step = step
        self._templates = templates
        self._min_containment = min_containment
        self._shingles = HashIndex(
            np.concatenate([template.shingles for template in templates])
        )
        smallest = min(len(template.shingles) for template in templates)
        self._least_shared = next(
            n for n in range(1, smallest + 1) if n / smallest >= min_containment
        )
        shared = min_containment * smallest
        bands = compute_band_count(
            shared / (_STEPS_PER_WINDOW * step + smallest - shared), recall
        )
        self._salts = mix64(
            np.arange(1, bands * ROWS_PER_BAND + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        self._by_band = defaultdict(list)
        for number, template in enumerate(templates):
            for band in self._bands(template.shingles):
                self._by_band[band].append(number)

    def matches(
        self, rows: np.ndarray, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[_Match]:
        """The verified matches among a batch's shingles, which have a text and a position in it."""
        retrieved: dict[bytes, set[int]] = {}
        for window in self._windows(rows, positions, shingles):
            present = np.unique(shingles[window])
            if (key := present.tobytes()) not in retrieved:
                bands = self._by_band.keys() & self._bands(present)
                retrieved[key] = {
                    number for band in bands for number in self._by_band[band]
                }
            for number in retrieved[key]:
                name, wanted = self._templates[number]
                shared = len(np.intersect1d(present, wanted, assume_unique=True))
                if (containment := shared / len(wanted)) >= self._min_containment:
                    places = window[np.isin(shingles[window], wanted)]
                    first, last = _min_covering_window(
                        shingles[places].tolist(), shared
                    )
                    yield _Match(
                        containment, shared, name, int(places[first]), int(places[last])
                    )

    def _windows(
        self, rows: np.ndarray, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """The places, window by window, of the shingles that are in any template.

        Leaving out the others only raises a window's similarity to every template, so the guarantee
        holds, and a window with too few left to match anything needs no signature.
        """
        known, _ = self._shingles.find(shingles)
        steps = rows[known] << 32 | positions[known] // self._step
        occupied, firsts = np.unique(steps, return_index=True)
        stops = np.searchsorted(steps, occupied + _STEPS_PER_WINDOW)
        promising = stops - firsts >= self._least_shared
        return (
            known[first:stop]
            for first, stop in zip(firsts[promising], stops[promising])
        )

    def _bands(self, shingles: np.ndarray) -> list[int]:
        minima = mix64(self._salts[:, None] ^ shingles).min(axis=1)
        return minima.reshape(-1, ROWS_PER_BAND).sum(axis=1).tolist()


def _min_covering_window(values: list[int], distinct: int) -> tuple[int, int]:
    """The first and last place of the shortest stretch that holds all ``distinct`` values."""
    last_seen: dict[int, int] = {}
    covers = []
    for place, value in enumerate(values):
        last_seen.pop(value, None)
        last_seen[value] = place
        if len(last_seen) == distinct:
            covers.append((next(iter(last_seen.values())), place))
    return min(covers, key=lambda cover: cover[1] - cover[0])


def _resolve_overlaps(matches: set[_Match]) -> list[_Match]:
    taken: set[int] = set()
    best = []
    for match in sorted(matches, reverse=True):
        if taken.isdisjoint(places := range(match.first, match.last + 1)):
            taken.update(places)
            best.append(match)
    return sorted(best, key=lambda match: match.first)
