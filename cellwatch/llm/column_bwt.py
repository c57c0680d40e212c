"""Column-wise Burrows-Wheeler transform of many aligned strings, with common prefixes.

Strings are lined up at one place each.  From the last column to the first, a
round puts one more byte of every string in front of its suffix.  The bytes of
a column, taken in the order of the suffixes behind them, are that column of
the collection's transform; sorting them, ties in order, is the order for the
next round.  Only the sequences of the round before are read.
"""

from __future__ import annotations

import numpy as np

OUTSIDE = 255  # stands where a string has no byte; UTF-8 never holds it


def _columns(strings: list[bytes], places: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by column and string, and each string's first and last column plus one."""
    lead = max(places)
    first = lead - np.array(places, np.int64)
    ends = first + np.array([len(s) for s in strings], np.int64)
    table = np.full((int(ends.max()), len(strings)), OUTSIDE, np.uint8)
    for i, (string, at) in enumerate(zip(strings, first.tolist())):
        table[at:at + len(string), i] = np.frombuffer(string, np.uint8)
    return table, first, ends


def repeated_starts(strings: list[bytes], places: list[int], width: int, keep_first: bool = False) -> list[np.ndarray]:
    """For each string the offsets where ``width`` bytes start that another string has in the same columns.

    ``places`` are the offsets at which the strings are lined up.  With
    ``keep_first`` only those that an earlier string has.
    """
    if not strings:
        return []
    table, first, ends = _columns(strings, places)
    order = np.empty(0, np.int64)     # strings by the suffix that starts in the last column done
    shared = np.empty(0, np.int16)    # common prefix with the suffix before
    waiting = np.argsort(-ends, kind="stable")
    joined = np.searchsorted(-ends[waiting], -np.arange(len(table)), side="left")
    entered, found = 0, []
    for column in reversed(range(len(table))):
        if joined[column] > entered:
            # Strings that end here have an empty suffix, which sorts first.
            fresh = waiting[entered:joined[column]]
            order = np.concatenate([fresh, order])
            shared = np.concatenate([np.zeros(len(fresh), np.int16), shared])
            entered = joined[column]
        if not len(order):
            continue
        transform = table[column, order]
        ranks = np.argsort(transform, kind="stable")
        same = transform[ranks[1:]] == transform[ranks[:-1]]
        ranges = np.empty(2 * len(ranks) - 2, np.int64)
        ranges[0::2], ranges[1::2] = ranks[:-1] + 1, ranks[1:] + 1
        # Suffixes led by the same byte share one more than all that lay between them.
        longest = np.zeros(len(ranks), np.int16)
        if len(ranks) > 1:
            between = np.minimum.reduceat(np.append(shared, shared[:1]), ranges)[0::2]
            longest[1:] = np.where(same, np.minimum(between + 1, width), 0)
        order, shared = order[ranks], longest
        repeated = shared >= width
        if repeated.any():
            opens = np.flatnonzero(~repeated)  # where the suffixes begin to differ within the width
            repeated[:-1] |= repeated[1:].copy()
            if keep_first:
                earliest = np.minimum.reduceat(order, opens)
                repeated &= order != np.repeat(earliest, np.diff(np.append(opens, len(order))))
            owners = order[repeated]
            owners = owners[(first[owners] <= column) & (ends[owners] >= column + width)]
            found.append(np.stack([owners, column - first[owners]]))
    owner, start = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    by_string = np.lexsort((start, owner))
    owner, start = owner[by_string], start[by_string]
    cuts = np.searchsorted(owner, np.arange(len(strings) + 1))
    return [start[a:b] for a, b in zip(cuts, cuts[1:])]
