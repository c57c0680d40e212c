"""Bit-sliced comparison of 64-bit fingerprints.

Bit ``b`` of 64 consecutive fingerprints forms one machine word of plane ``b``.
Comparing the planes with a shifted copy of themselves updates 64 distances
with each word operation.
"""

from __future__ import annotations

import numpy as np

BITS = 64
STEP = 8


def planes_of(prints: np.ndarray) -> np.ndarray:
    """The 64 planes of unsigned 64-bit fingerprints, with one spare word of zeros."""
    words = -(-len(prints) // 64) + 1
    padded = np.zeros(words * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _shifted(planes: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """The chosen words of the planes as seen ``shift`` fingerprints further on."""
    skip, rest = divmod(shift, 64)
    last = planes.shape[1] - 1
    low = planes[:, np.minimum(words + skip, last)]
    if not rest:
        return low
    high = planes[:, np.minimum(words + skip + 1, last)]
    return (low >> np.uint64(rest)) | (high << np.uint64(64 - rest))


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter is over ``radius``."""
    over = np.zeros_like(counters[0])
    equal = ~over
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            equal &= counters[place]
        else:
            over |= equal & counters[place]
            equal &= ~counters[place]
    return over


def near_at(planes: np.ndarray, lanes: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Positions ``i`` set in ``lanes`` with at most ``radius`` bits between ``i`` and ``i + shift``.

    Each plane's difference is added to binary counters held as words, with the
    carry passed on.  Words in which every lane is past the radius are left out
    of the remaining planes.
    """
    words = np.flatnonzero(lanes)
    alive = lanes[words]
    places = max(1, int(radius + 1).bit_length())
    counters = [np.zeros(len(words), np.uint64) for _ in range(places)]
    past = np.zeros(len(words), np.uint64)
    for first in range(0, BITS, STEP):
        here = planes[first:first + STEP]
        for carry in here[:, words] ^ _shifted(here, words, shift):
            for place in range(places):
                counters[place], carry = counters[place] ^ carry, counters[place] & carry
            past |= carry
        alive = alive & ~(past | _above(counters, radius))
        keep = np.flatnonzero(alive)
        if not len(keep):
            return keep
        if len(keep) < len(words):
            words, alive, past = words[keep], alive[keep], past[keep]
            counters = [counter[keep] for counter in counters]
    bits = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(bits)
    return words[word] * 64 + lane


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` and ``b``; a label is the smallest position reached."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return labels
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def group_near(runs: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the smallest position it is linked to within its run.

    ``runs`` holds equal values for neighbours that are to be compared with
    each other.  Links within ``radius`` bits are followed through others.
    """
    n = len(prints)
    labels = np.arange(n)
    ends = np.searchsorted(runs, runs, side="right")
    room = ends - labels
    planes = planes_of(prints)
    for shift in range(1, int(room.max(initial=1))):
        lanes = np.zeros((planes.shape[1]) * 64, np.uint8)
        lanes[:n] = room > shift
        found = near_at(planes, np.packbits(lanes, bitorder="little").view(np.uint64), shift, radius)
        if len(found):
            labels = _join(labels, found, found + shift)
    return labels
