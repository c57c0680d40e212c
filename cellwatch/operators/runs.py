"""Merging consecutive breaching samples into incidents (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import epoch_micros


def merge_runs(samples: DataFrame, keys: Sequence[str], ts: str, value: str,
               breach: Column, step_minutes: int, *, peak: str = "min") -> DataFrame:
    """Maximal runs of breaching samples at consecutive time steps.

    ``samples`` holds one row per entity (``keys``) and timestamp with a
    non-null ``value``; ``breach`` is a boolean Column over it.  A healthy
    sample or a missing step ends a run.

    Each breaching row gets ``epoch - step * (breaches so far)``, which is
    constant along a run of consecutive steps and jumps at any gap.  One
    window pass per entity computes that and the entity's last timestamp;
    the following aggregate reuses the window's partitioning, so the only
    shuffles are the one into the window and none after it.

    Returns ``keys, start_time, end_time, samples, peak_value, is_open`` where
    ``end_time`` is the last breaching step plus one step and ``is_open`` tells
    whether the run reaches the entity's last sample.
    """
    step_us = step_minutes * 60 * 1_000_000
    w_run = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    w_all = (Window.partitionBy(*keys).orderBy(ts)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    flagged = (samples
               .withColumn("_breach", breach)
               .withColumn("_last_ts", F.max(ts).over(w_all))
               .withColumn("_n", F.sum(F.col("_breach").cast("long")).over(w_run))
               .where(F.col("_breach"))
               .withColumn("_grp", epoch_micros(ts) - F.col("_n") * F.lit(step_us)))
    peak_fn = F.min if peak == "min" else F.max
    runs = flagged.groupBy(*keys, "_grp").agg(
        F.min(ts).alias("start_time"),
        F.max(ts).alias("_last_breach"),
        F.count(F.lit(1)).alias("samples"),
        peak_fn(value).alias("peak_value"),
        F.max("_last_ts").alias("_last_ts"))
    return runs.select(
        *keys, "start_time",
        F.timestamp_add("MINUTE", F.lit(step_minutes), F.col("_last_breach")).alias("end_time"),
        "samples", "peak_value",
        (F.col("_last_breach") == F.col("_last_ts")).alias("is_open"))
