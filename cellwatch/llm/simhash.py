"""SimHash near-duplicate detection with bit-sliced distance tests."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.bit_planes import group_near
from cellwatch.llm.components import connected_components
from cellwatch.llm.storage import KEY, kept_rows, row_key, stored, text_of

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
HEAVY_BUCKET = 4096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased; words are split at ASCII white space.  Texts with
    fewer words than a shingle hash as a whole, texts without words give 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[part:part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    body = text_of(docs[text])
    rows = docs.select(docs[key].alias("key"), *row_key(docs[key], body), body.alias("body"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("body")),
                                 np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(prints.view(np.int64))],
                                             names=["key", *KEY, "print"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, key_a long, key_b long, print long")


def _bits(value: Column, blocks: tuple[tuple[int, int], ...]) -> Column:
    """The given (first bit, width) blocks of a long, joined into one long."""
    joined = F.lit(0).cast("long")
    for first, width in blocks:
        part = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        joined = F.shiftleft(joined, width).bitwiseOR(part)
    return joined


def _cut(first: int, width: int, parts: int) -> list[tuple[int, int]]:
    """(first bit, width) of so many neighbouring blocks of a range of bits."""
    cuts = [first + width * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _buckets(prints: DataFrame, max_bits: int, heavy: int) -> DataFrame:
    """(table, bucket, print) rows in which any two prints within ``max_bits`` bits meet.

    The 64 bits are cut into ``max_bits + 2`` blocks, of which two at least
    must agree; there is one table for each pair of blocks.  A bucket with more
    than ``heavy`` prints is dealt out again by two of as many blocks at least
    of the bits it does not fix yet, where the same argument holds.
    """
    n = max_bits + 2
    blocks = _cut(0, 64, n)
    tables = []
    for chosen in combinations(range(n), 2):
        free = [blocks[i] for i in range(n) if i not in chosen]
        parts = [part for block in free for part in _cut(*block, -(-n // len(free)))]
        finer = [_bits(F.col("print"), pair) for pair in combinations(parts, 2)] or [F.lit(0).cast("long")]
        tables.append(F.struct(_bits(F.col("print"), tuple(blocks[i] for i in chosen)).alias("bucket"),
                               F.array(*finer).alias("finer")))
    coarse = prints.select("print", F.posexplode(F.array(*[t["bucket"] for t in tables])).alias("table", "bucket"))
    crowded = coarse.groupBy("table", "bucket").count().where(F.col("count") > heavy).select(
        "table", "bucket", F.lit(True).alias("crowded"))
    dealt = coarse.join(crowded, ["table", "bucket"], "left")
    finer = F.element_at(F.array(*[t["finer"] for t in tables]), F.col("table") + 1)
    again = dealt.where("crowded").select("print", "table", "bucket", F.posexplode(finer).alias("part", "rest"))
    return (dealt.where("crowded is null").select("print", "table", "bucket", F.lit(-1).alias("part"),
                                                  F.lit(0).cast("long").alias("rest")).unionByName(again))


def _near_links(prints: DataFrame, max_bits: int, heavy: int) -> DataFrame:
    """Links (a, b) that join every two distinct prints within ``max_bits`` bits, directly or through others."""
    where = ["table", "bucket", "part", "rest"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            changes = (rows[1:, 1:] != rows[:-1, 1:]).any(axis=1)
            runs = np.concatenate([[0], np.cumsum(changes)])
            labels = group_near(runs, np.ascontiguousarray(rows[:, 0]).view(np.uint64), max_bits)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays([pa.array(rows[moved, 0]), pa.array(rows[labels[moved], 0])],
                                              names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            # The last bucket may go on in the next batch.
            changes = np.flatnonzero((rows[:, 1:] != rows[-1, 1:]).any(axis=1))
            cut = changes[-1] + 1 if len(changes) else 0
            if held and (cut or (held[-1][-1, 1:] != rows[0, 1:]).any()):
                yield compare(np.concatenate([*held, rows[:cut]]))
                held = []
            elif cut:
                yield compare(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield compare(np.concatenate(held))

    return (_buckets(prints, max_bits, heavy).select("print", *where).repartition(*where)
            .sortWithinPartitions(*where, "print").mapInArrow(linked, "a long, b long"))


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
             heavy: int = HEAVY_BUCKET) -> DataFrame:
    """Per row: ``key``, KEY, ``print`` and ``first``, the same of the smallest row reachable."""
    hashed = stored(_fingerprints(docs, key, text, shingle_words), "fingerprints")
    prints = stored(hashed.groupBy("print").agg(F.min(F.struct("key", *KEY)).alias("first")), "distinct-fingerprints")
    found = connected_components(_near_links(prints.select("print"), max_bits, heavy))
    placed = prints.join(found, prints["print"] == found["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("first"))
    return hashed.join(placed.select("print", "group").join(smallest, "group").select("print", "first"), "print")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS, heavy: int = HEAVY_BUCKET) -> DataFrame:
    """One row per document: key, ``fingerprint`` and ``component`` (the smallest key reachable).

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and
    links are followed through other documents.  Null and empty texts have the
    fingerprint 0 and are linked like any other.  Null keys count as smallest.

    Equal fingerprints are collapsed before anything is compared, so copies
    cost one row.  Only links between distinct fingerprints leave a task, one
    at most for each fingerprint and bucket.
    """
    return _grouped(docs, key, text, shingle_words, max_bits, heavy).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the smallest key; columns unchanged.

    Of rows that repeat one key and text, one stays.  Different texts may share
    a key, or have none; each is judged by itself.
    """
    stays = (F.col("key_a") == F.col("first.key_a")) & (F.col("key_b") == F.col("first.key_b"))
    return kept_rows(docs, key, text, _grouped(docs, key, text).withColumn("stays", stays))


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint and the smallest document of its near-duplicate group."""
    return near_copies(docs).select("doc_id", "fingerprint", F.col("component").alias("component_id"))
