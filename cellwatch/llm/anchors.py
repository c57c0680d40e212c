"""Content-defined anchors: equal windows of text get equal anchors, wherever they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 32
CHUNK = 1 << 16
PLACE_BITS = 17  # a place in a chunk and its window


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of the GRAM bytes at every place, doubling the length each step."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < GRAM:
        factor = factor * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D & (1 << 64) - 1 | 1
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def anchored_runs(data: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(start, count, lead, anchor)`` arrays that cover every window of ``width`` bytes once.

    A window's anchor is the smallest hash of its GRAM-byte pieces, the first
    of them on a tie; ``count`` windows in a row share that piece, which lies
    ``lead`` bytes after the first one's start.  Equal windows have equal
    anchors, at equal distances.  Works in chunks, so memory does not grow with
    the text.
    """
    pieces = width - GRAM + 1
    for first in range(0, len(data) - width + 1, CHUNK):
        part = data[first:first + CHUNK + width - 1]
        hashes = _gram_hashes(part)
        keys = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= pieces:
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        if span < pieces:
            keys = np.minimum(keys[:len(keys) - (pieces - span)], keys[pieces - span:])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        places = (keys[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        yield (first + starts, np.diff(np.append(starts, len(keys))), places - starts,
               (keys[starts] >> np.uint64(PLACE_BITS)).astype(np.int64))
