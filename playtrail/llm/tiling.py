"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A run of tokens that the pattern and the text have in common."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` tokens, longest first.

    Matches may occur in any order in the inputs. Ties are broken by earliest position in the pattern,
    then in the text. The search length is halved whenever no matches of that length remain.
    """
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))
    tiles: list[Tile] = []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        matches = _maximal_matches(
            pattern, pattern_marks, text, text_marks, search_length
        )
        longest_occluded = 0
        for match in sorted(matches, key=lambda match: (-match.length, match)):
            p, t, length = match
            # The unmarked part of an occluded match may be longer than the remaining matches, so rescan first.
            if length < longest_occluded:
                break
            if any(pattern_marks[p : p + length]) or any(text_marks[t : t + length]):
                longest_occluded = length
            else:
                pattern_marks[p : p + length] = text_marks[t : t + length] = (
                    b"\1" * length
                )
                tiles.append(match)
        if all(pattern_marks) or (not longest_occluded and search_length == min_match):
            return tiles
        if not longest_occluded:
            search_length = max(search_length // 2, min_match)


def _maximal_matches(
    pattern: Sequence[int],
    pattern_marks: bytearray,
    text: Sequence[int],
    text_marks: bytearray,
    min_len: int,
) -> Iterator[Tile]:
    """Yield matches of at least ``min_len`` unmarked tokens that cannot be extended in either direction."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and not (pattern_marks[p] or text_marks[t])
        )

    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, pattern_marks, min_len):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, text_marks, min_len):
        for p in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= min_len:
                    yield Tile(p, t, length)


def _rolling_hashes(
    tokens: Sequence[int], marks: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = unmarked_count = 0
    for position, token in enumerate(tokens):
        if marks[position]:
            window_hash = unmarked_count = 0
            continue
        unmarked_count += 1
        outgoing_token = tokens[position - length] if unmarked_count > length else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if unmarked_count >= length:
            yield position - length + 1, window_hash
