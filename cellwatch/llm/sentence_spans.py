"""Removal of passages that repeat earlier ones, found by runs of consecutive sentences and of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.storage import row_key, text_of

SPAN_SENTENCES = 2
LEAST_WORDS = 20
PASSAGE_WORDS = 51
ANCHOR_GAP = 16
# Steps that widen a window of one place to ANCHOR_GAP places.
_STEPS = (1, 2, 4, 8)
# Odd factors of the two polynomial hashes of a run.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_WORD = re.compile(r"\S+")


def sentence_ends(text: str) -> tuple[list[str], np.ndarray]:
    """The text's words, and the number of words before each sentence and in all.

    A sentence ends with a word that ends in a full stop, question or
    exclamation mark, or with its line.
    """
    lines = [line.split() for line in text.split("\n")]
    words = list(chain.from_iterable(lines))
    last = np.frombuffer("".join([word[-1] for word in words]).encode("utf-32-le"), np.uint32)
    ends = np.zeros(len(words) + 1, bool)
    ends[1:] = (last == ord(".")) | (last == ord("?")) | (last == ord("!"))
    ends[np.cumsum([0, *map(len, lines)])] = True
    return words, np.flatnonzero(ends)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def _anchors(words: np.ndarray) -> np.ndarray:
    """Places chosen by the words around them, one at least in any ANCHOR_GAP neighbouring ones.

    Each is where the hash of two neighbouring words is the lowest of a window,
    so texts that share a passage choose the same places in it.
    """
    pairs = words[:-1] * np.uint64(_BASES[0]) + words[1:]
    lowest = pairs
    for step in _STEPS:
        lowest = np.minimum(lowest[:-step], lowest[step:])
    # A place is chosen if it equals the highest of the lowest hashes of the windows around it.
    highest = np.zeros(len(lowest) + 2 * (ANCHOR_GAP - 1), np.uint64)
    highest[ANCHOR_GAP - 1:1 - ANCHOR_GAP] = lowest
    for step in _STEPS:
        highest = np.maximum(highest[:-step], highest[step:])
    return np.flatnonzero(pairs == highest)


def runs(words: np.ndarray, ends: np.ndarray, length: int, least_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word behind the last, of every run that is compared."""
    last = len(ends) - 1
    # The shortest long enough run of sentences from each sentence on, and up to each.
    sentence = np.arange(last + 1)
    to = np.maximum(sentence + length, np.searchsorted(ends, ends + least_words))
    since = np.minimum(sentence - length, np.searchsorted(ends, ends - least_words, "right") - 1)
    firsts = np.concatenate([sentence[to <= last], since[since >= 0]])
    if not len(firsts):
        firsts, lasts = np.array([0] if last else [], np.int64), np.array([last] if last else [], np.int64)
    else:
        lasts = np.concatenate([to[to <= last], sentence[since >= 0]])
    starts, stops = ends[firsts], ends[lasts]
    if len(words) >= passage_words:
        # Wherever a shared passage starts, a run from the first anchor in it ends in it.
        size = passage_words - ANCHOR_GAP + 1
        places = _anchors(words)
        places = places[places + size <= len(words)]
        starts, stops = np.concatenate([starts, places]), np.concatenate([stops, places + size])
    both = np.unique(starts * (len(words) + 1) + stops)
    return both // (len(words) + 1), both % (len(words) + 1)


@lru_cache(64)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of ``base``, modulo 2 ** 64."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def run_hashes(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Two hashes of the words of every run, each from one running sum over the whole text."""
    bits, found = len(words).bit_length(), []
    for base in _BASES:
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(base, bits)[:len(words)], out=sums[1:])
        # Shifts the run to the start of the text, so that its place does not matter.
        found.append(((sums[stops] - sums[starts]) * _powers(pow(base, -1, 1 << 64), bits)[starts]).view(np.int64))
        words = words ^ (words >> np.uint64(29))
    return found


def _known_repeats(owner: np.ndarray, at: np.ndarray, to: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which runs go whatever other texts hold, given runs in the order of their places.

    These follow an equal run, and do not overlap it within one text.
    """
    order = np.argsort(one, kind="stable")
    opens = np.ones(len(order), bool)
    opens[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = ~opens & ((owner[order] != owner[first]) | (at[order] >= to[first]))
    return known


def _spans(rows: DataFrame, length: int, least_words: int, passage_words: int) -> DataFrame:
    """Place and 96 bits of hash of every run, as narrow as can be: there is a row for every few words.

    Runs that repeat one in the same batch need no comparison.  They have no
    ``more``, and their text's key as ``hash``, so that the copies of a very
    common passage do not meet under one hash.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 1024):
                some = pa.table(batch.slice(part, 1024).columns, names=batch.schema.names)
                some = some.take(pc.sort_indices(some, [("id", "ascending"), ("text_key", "ascending")], null_placement="at_start"))
                keys = some.column("text_key").to_numpy()
                some = some.filter(pa.array(np.append(True, keys[1:] != keys[:-1])))  # repeated rows share their runs
                found = []
                for body in some.column("body").to_pylist():
                    words, ends = sentence_ends(body.lower())
                    words = word_hashes(words)
                    starts, stops = runs(words, ends, length, least_words, passage_words)
                    found.append((starts, stops, *run_hashes(words, starts, stops)))
                owner = np.repeat(np.arange(len(found)), [len(starts) for starts, *_ in found])
                at, to, one, two = map(np.concatenate, zip(*found))
                two = (two >> 32).astype(np.int32)
                known = _known_repeats(owner, at, to, one, two)
                ids, keys = (some.column(k).combine_chunks().take(pa.array(owner)) for k in ("id", "text_key"))
                yield pa.RecordBatch.from_arrays(
                    [ids, keys, pa.array(at.astype(np.int32)), pa.array(to.astype(np.int32)),
                     pa.array(np.where(known, keys.to_numpy(), one)), pa.array(two, mask=known)],
                    names=["id", "text_key", "at", "to", "hash", "more"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, text_key long, at int, to int, hash long, more int")


def without_repeated_sentences(docs: DataFrame, key: str = "doc_id", text: str = "text",
                               length: int = SPAN_SENTENCES, least_words: int = LEAST_WORDS,
                               passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Per row: key, ``text`` without repeated passages, ``n_sentences`` and ``n_removed``.

    The shortest runs of ``length`` consecutive sentences or more that have
    ``least_words`` words are hashed, and a text with less as a whole.  Of
    runs with the same words, that in the smallest key, and first in its text,
    stays; the words of all others go.

    Passages that begin and end inside sentences are found by runs of words
    from places that the words themselves choose.  So no passage of
    ``passage_words`` words or more stays that an earlier text holds; under
    ``ANCHOR_GAP`` words may stay at either end of it.  ``n_removed`` counts the
    sentences that lost words.  A null text stays null; of repeated rows with
    one key and text, all are treated alike.

    Each text is hashed once, and its runs are dealt out once, by their hash.
    Of equal runs in one batch of texts only the first is compared with
    others, so a passage that most documents share is split over many tasks.
    Keys are numbers other than NaN, texts or times, which Arrow orders as Spark does.
    """
    rows = docs.select(docs[key].alias("id"), row_key(docs[key], docs[text])[0].alias("text_key"), docs[text].alias("body"))
    spans = _spans(rows.withColumn("body", text_of(F.col("body"))), length, least_words, passage_words)
    equal = Window.partitionBy("hash", "more").orderBy("id", "text_key", "at", "to").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # In the text that holds the first, a run that overlaps it is part of what stays.
    # Plain columns: Spark would shuffle a struct of them beside the columns themselves.
    overlaps = (F.col("text_key") == F.first("text_key").over(equal)) & (F.col("at") < F.first("to").over(equal))
    later = (spans.withColumn("overlaps", overlaps).where(F.col("more").isNull() | ~F.col("overlaps"))
             .groupBy(F.col("id").alias("later_id"), F.col("text_key").alias("later_key"))
             .agg(F.collect_set(F.shiftleft(F.col("at").cast("long"), 32) + F.col("to")).alias("later")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 1024):
                some = batch.slice(part, 1024)
                texts, counts, removed = [], [], []
                for body, later in zip(some.column("body").to_pylist(), some.column("later").to_pylist()):
                    words, ends = sentence_ends(body or "")
                    counts.append(len(ends) - 1)
                    if not later:
                        texts.append(body)
                        removed.append(0)
                        continue
                    gone = np.zeros(len(words), bool)
                    for run in later:
                        gone[run >> 32:run & 0xFFFFFFFF] = True
                    places = [m.start() for m in _WORD.finditer(body)] + [len(body)]
                    texts.append(body[:places[0]] + "".join(body[places[k]:places[k + 1]] for k in np.flatnonzero(~gone)))
                    removed.append(int(np.logical_or.reduceat(gone, ends[:-1]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64())], names=["id", "text", "n_sentences", "n_removed"])

    kind = rows.schema["id"].dataType.simpleString()
    same = (F.col("text_key") == F.col("later_key")) & F.col("id").eqNullSafe(F.col("later_id"))
    left = rows.join(later, same, "left").select("id", "body", "later").mapInArrow(
        cut, f"id {kind}, text string, n_sentences long, n_removed long")
    return left.withColumnRenamed("id", key)
