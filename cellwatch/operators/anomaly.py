"""Scoring samples against their entity's own trailing baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import epoch_micros

_US_PER_HOUR = 3_600_000_000


def trailing_zscores(samples: DataFrame, keys: Sequence[str], ts: str, value: Column,
                     hours: int = 168, min_points: int = 24) -> DataFrame:
    """Each finite ``value`` scored against the entity's values in ``[t - hours, t)``.

    The work is split in two so that no task ever holds raw samples of one
    entity in a window: first each (entity, timestamp) is reduced to count,
    sum, sum of squares, min and max of its values (copies collapse
    map-side); a range window over those per-timestamp aggregates gives every
    timestamp its baseline, so a window partition holds at most one row per
    distinct timestamp of the entity.  The baseline is then joined back to
    the samples on (entity, timestamp).

    The sample itself is left out of its baseline.  A baseline with fewer
    than ``min_points`` values, or whose min equals its max (flat), gives a
    null mean, deviation and score.

    Returns ``keys, ts, value, baseline_mean, baseline_sd, z_score``.
    """
    keys = list(keys)
    valid = (samples.select(*keys, ts, value.cast("double").alias("value"))
             .where(F.col("value").isNotNull() & ~F.isnan("value")
                    & (F.abs("value") != F.lit(float("inf")))))
    per_ts = valid.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s1"),
        F.sum(F.col("value") * F.col("value")).alias("s2"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (Window.partitionBy(*keys).orderBy(epoch_micros(ts))
         .rangeBetween(-hours * _US_PER_HOUR, -1))
    base = per_ts.select(
        *keys, ts, F.sum("n").over(w).alias("bn"), F.sum("s1").over(w).alias("bs1"),
        F.sum("s2").over(w).alias("bs2"), F.min("lo").over(w).alias("blo"),
        F.max("hi").over(w).alias("bhi"))
    mean = F.col("bs1") / F.col("bn")
    var = F.greatest((F.col("bs2") - F.col("bs1") * F.col("bs1") / F.col("bn"))
                     / (F.col("bn") - 1), F.lit(0.0))
    usable = (F.col("bn") >= min_points) & (F.col("bhi") > F.col("blo"))
    base = base.select(*keys, ts, F.when(usable, mean).alias("baseline_mean"),
                       F.when(usable, F.sqrt(var)).alias("baseline_sd"))
    return (valid.join(base, [*keys, ts], "inner")
            .withColumn("z_score", F.try_divide(F.col("value") - F.col("baseline_mean"),
                                                F.col("baseline_sd"))))


def trailing_outliers(samples: DataFrame, keys: Sequence[str], ts: str, value: Column,
                      hours: int = 168, z: float = 3.0, min_points: int = 24) -> DataFrame:
    """The samples of :func:`trailing_zscores` more than ``z`` deviations off."""
    scored = trailing_zscores(samples, keys, ts, value, hours, min_points)
    return scored.where((F.col("baseline_sd") > 0) & (F.abs("z_score") > z))
