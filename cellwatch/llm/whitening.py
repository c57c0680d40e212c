"""Whitening of embeddings, with an exact covariance from bit-sliced counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024         # whole numbers between 0 and 1
OFFSET = 100_000     # keeps usual entries positive
LARGEST = 1 << 30    # entries beyond are no embedding's
COMPONENTS = 8
WORDS_AT_ONCE = 1 << 20


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, x)``: whole-number entries of the vectors that are neither null nor hold null, NaN or over-large entries."""
    whole = F.transform(vectors[vector], lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    sound = F.forall(vectors[vector], lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False)))
    return vectors.where(sound).select(vectors[key].alias("key"), whole.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def plane_products(values: np.ndarray, bits: int) -> np.ndarray:
    """For each w the matrix of how often 2**w occurs in the products of two columns, summed over the rows.

    ``values`` are whole numbers from 0 to 2**bits - 1.  Bit b of a column is
    packed over the rows into 64-bit words; ANDing the words of two planes and
    counting ones multiplies 64 rows at once.
    """
    rows, size = values.shape
    counts = np.zeros((2 * bits - 1, size, size), np.int64)
    step = 64 * max(1, WORDS_AT_ONCE // size ** 2)
    for part in range(0, rows, step):
        some = np.zeros((-(-min(step, rows - part) // 64) * 64, size), np.int64)
        some[:min(step, rows - part)] = values[part:part + step]
        columns = np.ascontiguousarray(some.T)
        planes = [np.packbits((columns >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
        for a in range(bits):
            for b in range(a, bits):
                both = np.bitwise_count(planes[a][:, None] & planes[b][None]).sum(axis=2, dtype=np.int64)
                counts[a + b] += both if a == b else both + both.T
    return counts


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number of vectors, sums by dimension, and directions, strongest first."""

    n: int
    sums: list[int]
    directions: np.ndarray   # one column per component, scaled to unit variance; NaN where nothing varies
    explained: list[float | None]
    identity_error: float | None


def _exact_moments(rows: DataFrame, size: int, low: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and cross-products of ``x - low`` over all rows, as Python integers."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((2 * bits - 1, size, size), np.int64), np.zeros(size, np.int64)
        for batch in batches:
            values = _matrix(batch.column("x")) - low
            products += plane_products(values, bits)
            sums += values.sum(axis=0)
        i, j = np.triu_indices(size)
        total = sum(products[w].astype(object) << w for w in range(2 * bits - 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*i, *range(size)], pa.int32()), pa.array([*j, *[-1] * size], pa.int32()),
             pa.array([*map(Decimal, total[i, j]), *map(Decimal, sums.tolist())], pa.decimal128(38, 0))], names=["i", "j", "value"])

    found = rows.select("x").mapInArrow(counted, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    sums, products = np.zeros(size, object), np.zeros((size, size), object)
    for row in found.collect():  # one per pair of dimensions
        if row.j < 0:
            sums[row.i] = int(row.value)
        else:
            products[row.i, row.j] = products[row.j, row.i] = int(row.value)
    return sums, products


def fit_whitening(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors; None if there are none.

    Vectors must have one length; those that differ from the most frequent one
    (the shorter on a tie) are left out.  The covariance is centred in whole
    numbers, so no rounding happens before its eigenvectors are computed.
    """
    rows = usable(vectors, key, vector)
    shapes = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).agg(
        F.count("*").alias("n"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
    shape = shapes.orderBy(F.desc("n"), "size").first()
    if shape is None:
        return None
    n, size = shape.n, shape.size
    bits = max(1, (shape.high - shape.low).bit_length())
    sums, products = _exact_moments(rows.where(F.size("x") == size), size, shape.low, bits)
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[value / n ** 2 for value in row] for row in centred.tolist()])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varies = values > trace * 1e-12
    directions = np.where(varies, axes / np.sqrt(np.where(varies, values, 1.0)), np.nan)
    own = directions[:, varies]
    error = np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max() if varies.any() else None
    return Whitening(n, [int(s) + n * shape.low for s in sums], directions,
                     [float(v) / trace if trace else None for v in values], None if error is None else float(error))


def whitened(vectors: DataFrame, fitted: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector: key, ``deviation`` and ``whitened``, one value per component.

    ``deviation`` is the sum over dimensions of (n * x - sum)**2, exact.  A
    component along which nothing varies is null.  Without a fitted whitening
    there are no rows; repeated rows give theirs each.
    """
    rows = usable(vectors, key, vector)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _matrix(batch.column("x")) * fitted.n - np.array(fitted.sums, np.int64)
            # Squares of the upper and lower bits stay below 64 bits.
            high, low = away >> 24, away & (1 << 24) - 1
            squares = zip(*((a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low))))
            deviation = [Decimal((hh << 48) + (hl << 25) + ll) for hh, hl, ll in squares]
            placed = (away / fitted.n) @ fitted.directions
            flat = pa.array(placed.ravel(), mask=np.isnan(placed.ravel()))
            edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * placed.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviation, pa.decimal128(38, 0)),
                                              pa.ListArray.from_arrays(edges, flat)], names=["key", "deviation", "whitened"])

    return rows.where(F.size("x") == len(fitted.sums)).mapInArrow(applied, schema).withColumnRenamed("key", key)


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Per usable vector and component: its whitened value, and how well the whitening fits.

    ``deviation`` is null where it exceeds a long.
    """
    fitted = fit_whitening(vectors)
    explained = F.array(*[F.lit(v).cast("double") for v in (fitted.explained if fitted else [])])
    return whitened(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n if fitted else None).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error"))
