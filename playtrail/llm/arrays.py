"""NumPy helpers for ragged arrays and 64-bit hashes."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_lanes)
    lane_offsets = 8 * ranges(np.ones_like(extra_lanes), extra_lanes)
    lanes = (
        uint64_view[starts[span_ids] + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - lane_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(lanes + lane_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_lanes)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Combine each short window of ``hashes`` into a single order-sensitive hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(lengths, initial=0)):
        next_hashes = hashes.take(starts + offset, mode="clip")
        combined = np.where(
            offset < lengths, combined * GOLDEN_RATIO_64 + next_hashes, combined
        )
    return mix64(combined)


class HashIndex:
    """A static set of hashes. A bitmap of their leading bits rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._shift = 64 - min(len(self.hashes).bit_length() + 6, 25)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and their slots in ``self.hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        slots = np.searchsorted(self.hashes, hashes[candidates])
        is_match = self.hashes.take(slots, mode="clip") == hashes[candidates]
        return candidates[is_match], slots[is_match]
