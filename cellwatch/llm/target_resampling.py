"""Drawing documents that resemble a target collection, by importance weights over hashed word runs."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import KEY, row_key, stored, text_of

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
WORDS_AT_ONCE = 100_000

# Lower-cases A-Z and puts a space for every ASCII character that is no digit or letter.
_PLAIN = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
               for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text."""
    return text.translate(_PLAIN).split()


def features(found: list[bytes]) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words, joined by spaces, in parts of bounded size."""
    for part in range(0, len(found), WORDS_AT_ONCE):
        some = found[part:part + WORDS_AT_ONCE + 2]
        spaced = [b" " + word for word in some]
        # A checksum goes on from that of the words before.
        ones = list(map(crc32, some))
        twos = list(map(crc32, spaced[1:], ones))
        threes = list(map(crc32, spaced[2:], twos))
        own = len(found) - part
        runs = ones[:WORDS_AT_ONCE] + twos[:WORDS_AT_ONCE] + threes[:WORDS_AT_ONCE] if own > WORDS_AT_ONCE else ones + twos + threes
        yield np.array(runs, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs over all texts; one row per bucket reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch.column("body"):
                for runs in features(words(body.as_py())):
                    counts += np.bincount(runs, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    found = (texts.select(text_of(texts[text]).cast("binary").alias("body")).mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS, np.int64)
    for row in found:
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of how much more frequent it is in the target, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([int(np.floor(1000 * log((t + 1.0) * all_source / ((s + 1.0) * all_target))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, key: str, text: str) -> DataFrame:
    rows = docs.select(docs[key].alias("id"), F.monotonically_increasing_id().alias("row"), *row_key(docs[key], docs[text]),
                       text_of(docs[text]).cast("binary").alias("body"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for body in batch.column("body"):
                found = words(body.as_py())
                n, weight = 0, 0
                for runs in features(found):
                    n += len(runs)
                    weight += int(gains[runs].sum())
                sums.append((len(found), n, weight))
            columns = list(zip(*sums)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["id", "row", *KEY, "n_words", "n_features", "weight"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weighed, f"id {kind}, row long, key_a long, key_b long, n_words long, n_features long, weight long")


def _middle(values: np.ndarray) -> int | None:
    return int(np.partition(values, len(values) // 2)[len(values) // 2]) if len(values) else None


def cutoff(rows: DataFrame, column: str, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest value of a long column, how many rows with it belong to the first ``k``, and how many have it.

    Every round splits what remains at the median of the partitions' medians,
    each weighted by the partition's remaining rows.  At least a quarter of them
    lies on either side, so the rounds grow with the logarithm of the table.
    The driver sees one row per partition.
    """
    low = high = pivot = None

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy() for batch in batches]
        values = np.concatenate([np.empty(0, np.int64), *parts])
        if low is not None:
            values = values[values > low]
        if high is not None:
            values = values[values < high]
        below = values if pivot is None else values[values < pivot]
        above = values[:0] if pivot is None else values[values > pivot]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], pa.int64()) for v in (len(below), _middle(below), len(values) - len(below) - len(above),
                                                 len(above), _middle(above))],
            names=["n_below", "below", "n_equal", "n_above", "above"])

    while True:
        found = rows.select(column).mapInArrow(split, "n_below long, below long, n_equal long, n_above long, above long").collect()
        n_below, n_equal = sum(r.n_below for r in found), sum(r.n_equal for r in found)
        if pivot is None or k <= n_below:
            high, medians = pivot, [(r.below, r.n_below) for r in found if r.n_below]
        elif k <= n_below + n_equal:
            return pivot, k - n_below, n_equal
        else:
            k -= n_below + n_equal
            low, medians = pivot, [(r.above, r.n_above) for r in found if r.n_above]
        medians.sort()
        half, passed = sum(n for _, n in medians) / 2, 0
        for pivot, n in medians:
            passed += n
            if passed >= half:
                break


def first_rows(rows: DataFrame, order: list[str], k: int) -> Column:
    """A condition that holds for the first ``k`` rows by the given long columns, which together are unique."""
    chosen, tied, left = F.lit(False), F.lit(True), k
    for column in order if k > 0 else []:
        value, left, equal = cutoff(rows.where(tied), column, left)
        chosen = chosen | (tied & (F.col(column) < value))
        tied = tied & (F.col(column) == value)
        if left == equal:
            return chosen | tied
    return chosen


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3 ...) by the given columns, from a distributed sort."""
    placed = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33)  # the upper bits number the partition, the lower ones its rows
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, before = [], 0
    for row in sizes:
        starts.append((row.part, before))
        before += row["count"]
    offsets = placed.sparkSession.createDataFrame(starts, "part long, before long")
    return placed.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "before", "place")


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
              percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per row: key, KEY, ``n_features``, ``weight``, ``score`` and ``rank``, null unless drawn.

    A text's features are its runs of one to three words, hashed into BUCKETS
    buckets.  Its weight sums, over its features, how much more frequent their
    buckets are in ``target`` than in ``docs``.  The score adds Gumbel noise
    that depends on ``seed`` and key only, so that the highest scores are a
    sample without replacement by weight.  Of the rows with ``least_words``
    words, the given percentage is drawn, rounded down; ties go to the smaller key.

    ``key`` is an integral column.  Null keys count as smallest and share one noise.  Null and
    empty texts have no features and a weight of 0.  Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.left(F.sha2(name.cast("binary"), 256), F.lit(8)), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    rows = stored(_weighed(docs, gains, key, text).withColumn("score", score).withColumns({
        "worst": -F.col("score"), "order": F.coalesce(F.col("id").cast("long"), F.lit(-1 << 63))}), "scored")
    able = rows.where(F.col("n_words") >= least_words)
    order = ["worst", "order", "row"]
    chosen = (F.col("n_words") >= least_words) & first_rows(able, order, percent * able.count() // 100)
    columns = [F.col("id").alias(key), *KEY, "n_features", "weight", "score"]
    return _ranked(rows.where(chosen), order).select(*columns, "rank").unionByName(
        rows.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, columns unchanged; options as in ``resampled``.

    Repeated rows with one key and text stay together if any of them is drawn.
    """
    drawn = resampled(docs, target, key, text, **options).where("rank is not null").select(
        F.col("key_a").alias("drawn_a"), F.col("key_b").alias("drawn_b"))
    own = row_key(docs[key], docs[text])
    return docs.join(drawn, (own[0] == F.col("drawn_a")) & (own[1] == F.col("drawn_b")), "left_semi")


def resampling_report(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per document: features, weight, score and its rank among the drawn ones."""
    return resampled(docs, target).drop(*KEY)
