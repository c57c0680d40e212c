"""Two-level aggregation: combine per entity first, finish per report group.

Reports by site, region or city need the cell's dimension row.  Joining raw
samples to the dimension moves every sample; joining per-cell partial sums
moves one row per cell and period instead.  Means and rates are re-aggregated
from their sums and counts, never from already computed ratios, so the result
equals a single-level aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import finite, percent


@dataclass(frozen=True)
class Mean:
    """Mean of a gauge, skipping nulls and NaN."""
    name: str
    column: str

    def partial(self) -> list[Column]:
        v = finite(self.column)
        return [F.sum(v).alias(f"{self.name}__s"), F.count(v).alias(f"{self.name}__n")]

    def final(self) -> Column:
        return F.try_divide(F.sum(f"{self.name}__s"), F.sum(f"{self.name}__n")).alias(self.name)


@dataclass(frozen=True)
class Rate:
    """Success rate, ``100 * sum(successes) / sum(attempts)``."""
    name: str
    successes: str
    attempts: str

    def partial(self) -> list[Column]:
        return [F.sum(self.successes).alias(f"{self.name}__s"),
                F.sum(self.attempts).alias(f"{self.name}__a")]

    def final(self) -> Column:
        return percent(F.sum(f"{self.name}__s"), F.sum(f"{self.name}__a")).alias(self.name)


@dataclass(frozen=True)
class Largest:
    """Largest value of a gauge, skipping nulls and NaN."""
    name: str
    column: str

    def partial(self) -> list[Column]:
        return [F.max(finite(self.column)).alias(f"{self.name}__m")]

    def final(self) -> Column:
        return F.max(f"{self.name}__m").alias(self.name)


@dataclass(frozen=True)
class Rows:
    """Number of samples."""
    name: str

    def partial(self) -> list[Column]:
        return [F.count(F.lit(1)).alias(f"{self.name}__c")]

    def final(self) -> Column:
        return F.sum(f"{self.name}__c").alias(self.name)


@dataclass(frozen=True)
class Entities:
    """Distinct entities of the first level (each partial row is one)."""
    name: str

    def partial(self) -> list[Column]:
        return []

    def final(self) -> Column:
        return F.count(F.lit(1)).alias(self.name)


Metric = Mean | Rate | Largest | Rows | Entities


def combine(df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[Metric]) -> DataFrame:
    """First level: partial sums per ``keys``."""
    cols: list[Column] = []
    for m in metrics:
        cols.extend(m.partial())
    if not cols:
        cols = [F.count(F.lit(1)).alias("__rows")]
    return df.groupBy(*keys).agg(*cols)


def finish(partials: DataFrame, keys: Sequence[str | Column], metrics: Sequence[Metric]) -> DataFrame:
    """Second level: metrics per report ``keys`` from the partial sums."""
    return partials.groupBy(*keys).agg(*[m.final() for m in metrics])


def single_level(df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[Metric]) -> DataFrame:
    """Both levels at once, when no dimension join sits between them."""
    cols: list[Column] = []
    for m in metrics:
        if isinstance(m, Mean):
            cols.append(F.avg(finite(m.column)).alias(m.name))
        elif isinstance(m, Rate):
            cols.append(percent(F.sum(m.successes), F.sum(m.attempts)).alias(m.name))
        elif isinstance(m, Largest):
            cols.append(F.max(finite(m.column)).alias(m.name))
        elif isinstance(m, Rows):
            cols.append(F.count(F.lit(1)).alias(m.name))
        else:
            raise ValueError(f"{m!r} needs two levels")
    return df.groupBy(*keys).agg(*cols)
