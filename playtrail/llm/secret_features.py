"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtrail.llm.arrays import HashIndex, lengths_to_offsets
from playtrail.llm.texts import Texts, hash_words

# These words (case-insensitive) and ASCII punctuation get lexical features. Other tokens use shape only.
CUE_WORDS = (
    "password passwd pwd pass passphrase secret token key apikey api credential credentials auth access"
    " authorization bearer basic private begin end is none null true false your"
    " ghp gho glpat sk live xoxb npm hf http https postgres mysql com id version"
).split()
_PUNCTUATION_CHARS = [
    chr(code) for code in range(0x21, 0x7F) if not chr(code).isalnum()
]

_LOWER, _UPPER, _DIGIT, _PAST_HEX, _FOREIGN, _SIGN = (1 << bit for bit in range(6))
_LENGTH_STEPS = (2, 3, 5, 8, 12, 16, 20, 32)
_SWITCH_STEPS = (1, 2, 4, 7)
_NUM_CLASS_MASKS = 2 * _FOREIGN

_NUM_SHAPES = _NUM_CLASS_MASKS * (len(_LENGTH_STEPS) + 1)
_NUM_SWITCH_PATTERNS = _NUM_CLASS_MASKS * (len(_SWITCH_STEPS) + 1)
_NUM_CUES = len(CUE_WORDS) + len(_PUNCTUATION_CHARS) + 1
_NUM_GAP_TYPES = 3
_PROSE, _SETTINGS, _KEY_FILE = _FILE_KINDS = range(3)
_CUE_WINDOW = 4

# Cardinality of each feature template, in the order that ``Tokens.features`` yields them.
_TEMPLATE_SIZES = (
    *(
        _NUM_SHAPES,
        _NUM_SWITCH_PATTERNS,
        _NUM_SWITCH_PATTERNS * len(_FILE_KINDS),
        _NUM_SHAPES,
        _NUM_SWITCH_PATTERNS,
    ),
    *(
        _NUM_SWITCH_PATTERNS * _NUM_GAP_TYPES,
        _NUM_SWITCH_PATTERNS * _NUM_GAP_TYPES,
        _NUM_CUES * _NUM_GAP_TYPES * _NUM_GAP_TYPES,
        _NUM_CUES * _NUM_GAP_TYPES,
        _NUM_CUES * _NUM_GAP_TYPES,
    ),
    *(_NUM_CUES, _NUM_CUES * (_CUE_WINDOW + 1)),
)
FEATURE_COUNT = sum(_TEMPLATE_SIZES)


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation or symbol characters."""

    def __init__(self, column: pa.Array) -> None:
        self._column = column
        self.texts = Texts.of(column)
        self._classes = self.texts.classes(_character_class)
        is_word = (self._classes != 0) & (self._classes != _SIGN)
        # Whether a byte belongs to the same token or whitespace character as the previous byte.
        is_continuation = (self.texts.data & 0xC0) == 0x80
        is_continuation[1:] |= is_word[1:] & is_word[:-1]
        is_token = self._classes != 0
        starts = np.flatnonzero(is_token & ~is_continuation)
        ends = np.flatnonzero(is_token[:-1] & ~is_continuation[1:]) + 1
        self.words = self.texts.ascii_lower().words(starts, ends)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per template with each token's feature index, below ``FEATURE_COUNT``."""
        offsets = lengths_to_offsets(_TEMPLATE_SIZES)[:-1].tolist()
        if len(self.words.starts):
            yield from (
                offset + values
                for offset, values in zip(offsets, self._templates(), strict=True)
            )

    def _templates(self) -> Iterator[np.ndarray]:
        starts, ends = self.words.starts, self.words.ends
        lengths = ends - starts
        class_masks = (
            np.bitwise_or.reduceat(self._classes, starts) & (_NUM_CLASS_MASKS - 1)
        ).astype(np.int16)
        # A switch is a letter/digit or lower-to-upper transition. These are frequent in random strings.
        char_types = self._classes & (_LOWER | _UPPER | _DIGIT)
        prev_types = char_types[:-1]
        next_types = char_types[1:]
        is_transition = (
            (prev_types != next_types) & (prev_types != 0) & (next_types != 0)
        )
        switch_positions = np.flatnonzero(
            is_transition & ((prev_types != _UPPER) | (next_types != _LOWER))
        )
        switch_counts = np.bincount(
            np.searchsorted(starts, switch_positions, "right") - 1,
            minlength=len(starts),
        )
        switch_patterns = _encode_binned_feature(
            class_masks, switch_counts, _SWITCH_STEPS
        )
        yield _encode_binned_feature(class_masks, lengths, _LENGTH_STEPS)
        yield switch_patterns
        yield switch_patterns * len(_FILE_KINDS) + np.repeat(
            self._file_kinds(), self.words.counts
        )

        # Gap type before each token: none, whitespace or line start. Tokens with no gap form a run.
        gaps = (starts != np.roll(ends, 1)).astype(np.int16) + (
            self.texts.data[starts - 1] == 0x0A
        )
        gaps_after = self._shifted(gaps, -1, _NUM_GAP_TYPES - 1)
        run_starts = np.flatnonzero(gaps)
        run_masks = np.bitwise_or.reduceat(class_masks, run_starts)
        run_sizes = np.diff(run_starts, append=len(starts))
        for counts, bin_edges in (
            (lengths, _LENGTH_STEPS),
            (switch_counts, _SWITCH_STEPS),
        ):
            yield np.repeat(
                _encode_binned_feature(
                    run_masks, np.add.reduceat(counts, run_starts), bin_edges
                ),
                run_sizes,
            )

        cues = np.zeros(len(starts), np.int16)
        token_indices, cue_indices = HashIndex(
            hash_words(CUE_WORDS + _PUNCTUATION_CHARS)
        ).find(self.words.hashes)
        cues[token_indices] = cue_indices + 1
        yield self._shifted(switch_patterns, 1) * _NUM_GAP_TYPES + gaps
        yield self._shifted(switch_patterns, -1) * _NUM_GAP_TYPES + gaps_after
        yield (cues * _NUM_GAP_TYPES + gaps) * _NUM_GAP_TYPES + gaps_after
        yield self._shifted(cues, 1) * _NUM_GAP_TYPES + gaps
        yield self._shifted(cues, -1) * _NUM_GAP_TYPES + gaps_after
        yield self._shifted(cues, 2)

        # Encode the nearest preceding word in the window and its distance, skipping punctuation.
        prev_word = np.zeros_like(cues)
        for lag in range(_CUE_WINDOW, 0, -1):
            is_word = self._shifted(class_masks, lag) != 0
            prev_word = np.where(
                is_word, self._shifted(cues, lag) * (_CUE_WINDOW + 1) + lag, prev_word
            )
        yield prev_word

    def _shifted(self, values: np.ndarray, lag: int, fill_value: int = 0) -> np.ndarray:
        """Shift values by ``lag`` tokens within each text, padding with ``fill_value``."""
        shifted = np.roll(values, lag)
        offsets = self.words.offsets
        for step in range(abs(lag)):
            shifted[
                (offsets[:-1] + step if lag > 0 else offsets[1:] - step - 1)
                % len(values)
            ] = fill_value
        return shifted

    def _file_kinds(self) -> np.ndarray:
        setting = r'[ \t]*"?[\w.-]+"? ?[:=][^\n]*'
        patterns = {
            _KEY_FILE: "PRIVATE KEY-----",
            _SETTINGS: rf"(?m)^{setting}\n{setting}\n{setting}",
        }
        matches = [
            np.asarray(pc.match_substring_regex(self._column, pattern))
            for pattern in patterns.values()
        ]
        return np.select(matches, list(patterns), _PROSE)


def _encode_binned_feature(
    class_masks: np.ndarray, counts: np.ndarray, bin_edges: tuple[int, ...]
) -> np.ndarray:
    """Encode each character class mask and binned count as a single feature value."""
    bin_indices = np.searchsorted(
        bin_edges, np.arange(bin_edges[-1] + 1), "right"
    ).astype(np.int16)
    return class_masks * (len(bin_edges) + 1) + bin_indices.take(counts, mode="clip")


def _character_class(character: str) -> int:
    if not character.isalnum():
        return 0 if character.isspace() else _SIGN
    if not character.isascii():
        return _FOREIGN
    if character.isdigit():
        return _DIGIT
    return (_UPPER if character.isupper() else _LOWER) | (
        _PAST_HEX if character.lower() > "f" else 0
    )
