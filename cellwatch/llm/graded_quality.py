"""Ordinal quality grades from hashed text, by cumulative-link regression."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import text_of

BUCKETS = 1 << 18
MOST_LABELS = 10_000

_UPPER, _LOWER, _OTHER = re.compile("[^\\W\\d_a-zß-öø-ÿ]+"), re.compile("[^\\W\\d_A-Z]+"), re.compile("[0-9]+")


def _word_buckets(word: str) -> tuple[int, int]:
    """Buckets of a word's letters in lower case and of its shape, such as ``Aa.`` or ``a$``."""
    shape = "".join(dict.fromkeys(_OTHER.sub("0", _LOWER.sub("a", _UPPER.sub("A", word)))))
    return zlib.crc32(word.lower().strip(".,;:!?\"'()").encode()) % BUCKETS, zlib.crc32(b"\n" + shape.encode()) % BUCKETS


def _share_bucket(words: list[str], distinct: int) -> int:
    """Bucket of the share of words that repeat others, in tenths; it depends on length too."""
    share = 10 * (len(words) - distinct) // max(1, len(words))
    return zlib.crc32(f"\n{share} {len(words).bit_length()}".encode()) % BUCKETS


class Buckets(dict):
    """Buckets of words, kept for the most part."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = _word_buckets(word)
        return found


def features(text: str, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: each distinct word counts once, shapes in all with length one."""
    words = text.split()
    distinct = set(words)
    if not distinct:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    places = np.fromiter((b for word in distinct for b in buckets[word]), np.int64, 2 * len(distinct))
    values = np.ones(len(places) + 1, np.float32)
    values[1:-1:2] = len(distinct) ** -0.5
    return np.append(places, _share_bucket(words, len(distinct))), values


@dataclass
class GradeModel:
    """Shared weights, and ascending thresholds between successive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade over each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(places: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, n_grades: int,
        steps: int = 300, rate: float = 0.3, penalty: float = 3e-4) -> GradeModel:
    """The model of highest penalised likelihood, by full-batch steps scaled to each weight's past gradients.

    ``penalty`` on absolute weights leaves only words that tell grades apart.
    P(grade > k) is a logistic function of score minus threshold k.  Thresholds
    are kept in order by learning the logarithms of their gaps.
    """
    at, value = np.concatenate(places), np.concatenate(values).astype(np.float64)
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    used, at = np.unique(at, return_inverse=True)
    weights, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    shares = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    first = np.log(1 / shares - 1)
    free = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    seen_free = np.full(len(free), 1e-8)
    for _ in range(steps):
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, value * weights[at], len(places))
        above = GradeModel(weights, thresholds).above(scores)
        # P(grade = k) is the difference of neighbouring columns.
        edges = np.column_stack([np.ones(len(places)), above, np.zeros(len(places))])
        likely = np.take_along_axis(edges, grades[:, None], 1) - np.take_along_axis(edges, grades[:, None] + 1, 1)
        slope = np.column_stack([np.zeros(len(places)), above * (1 - above), np.zeros(len(places))])
        low, high = (np.take_along_axis(slope, grades[:, None] + k, 1)[:, 0] for k in (0, 1))
        likely = np.maximum(likely[:, 0], 1e-12)
        push = (low - high) / likely / len(places)
        gradient = np.bincount(at, value * push[row], len(used))
        seen += gradient ** 2
        pace = rate / np.sqrt(seen)
        weights += pace * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * penalty, 0)
        by_threshold = np.array([(np.where(grades == k, high, 0) - np.where(grades == k + 1, low, 0)) @ (1 / likely)
                                 for k in range(n_grades - 1)]) / len(places)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([tail[:1], tail[1:] * gaps])
        seen_free += gradient ** 2
        free += 0.1 * gradient / np.sqrt(seen_free)
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights
    return GradeModel(full, free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))]))


def fit_grades(docs: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text",
               most_labels: int = MOST_LABELS) -> GradeModel:
    """Fit on at most ``most_labels`` rows of ``grades`` (key and ``grade`` from 0 up), picked by a hash of the key.

    Their texts are hashed on the executors; the driver gets bucket numbers
    only.  Rows without a key, grade or text teach nothing.  Needs two grades.
    """
    picked = (grades.select(F.col(key).alias("label_key"), F.col("grade").cast("int").alias("grade"))
              .where("label_key is not null and grade is not null")
              .orderBy(F.xxhash64("label_key"), "label_key", "grade").limit(most_labels))
    rows = docs.join(F.broadcast(picked), docs[key] == picked["label_key"]).where(docs[text].isNotNull()).select(
        docs[text].alias("body"), "grade")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            found = [features(body, buckets) for body in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([v for _, v in found], pa.list_(pa.float32())),
                 batch.column("grade")], names=["places", "values", "grade"])

    table = rows.mapInArrow(hashed, "places array<long>, values array<float>, grade int").toArrow()
    known = table.column("grade").to_numpy().astype(np.int64)
    if len(np.unique(known)) < 2:
        raise ValueError("fitting needs labelled texts of at least two grades")
    places, values = ([np.asarray(x.values) for x in table.column(name)] for name in ("places", "values"))
    return fit(places, values, known, int(known.max()) + 1)


def graded(docs: DataFrame, model: GradeModel, key: str = "doc_id", text: str = "text",
           least: float = 0.5) -> DataFrame:
    """Per row: key, ``expected_grade``, ``top_probability`` of the highest grade, and ``selected``.

    A row is selected if that probability reaches ``least``.  Null and empty
    texts have no features; they get the lowest grade and are not selected.
    """
    rows = docs.select(docs[key].alias("key"), text_of(docs[text]).alias("body"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights.tolist()

        class Scores(dict):
            def __missing__(self, word: str) -> tuple[float, float]:
                if len(self) > 400_000:
                    self.clear()
                letters, shape = _word_buckets(word)
                found = self[word] = weights[letters], weights[shape]
                return found

        known = Scores()
        for batch in batches:
            scores = np.full(len(batch), -np.inf)
            for i, body in enumerate(batch.column("body")):
                words = body.as_py().split()
                distinct = set(words)
                if distinct:
                    letters, shapes = map(sum, zip(*map(known.__getitem__, distinct)))
                    scores[i] = letters + shapes * len(distinct) ** -0.5 + weights[_share_bucket(words, len(distinct))]
            above = model.above(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.where(np.isinf(scores), 0, above.sum(axis=1))),
                 pa.array(np.where(np.isinf(scores), 0, above[:, -1]))], names=["key", "expected_grade", "top_probability"])

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(scored, f"key {kind}, expected_grade double, top_probability double")
            .withColumn("selected", F.col("top_probability") >= least).withColumnRenamed("key", key))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity marks: 0 poor text, 1 well-formed but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
