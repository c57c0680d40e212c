"""Learned models recover structure planted in made-up radio series."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cellwatch.plans.models import cell_prb_forecast, cell_profile_clusters, kpi_anomaly_model
from cellwatch.schemas import schema_of

T0 = dt.datetime(2025, 9, 1)


def _series(spark, cells, days, prb_of, avail_of=lambda c, t: 100.0):
    """Made-up hourly samples: PRB from ``prb_of(cell, hour_index)``."""
    rows = []
    for c in cells:
        for i in range(days * 24):
            ts = T0 + dt.timedelta(hours=i)
            rows.append((ts, c, "4G", 100 + (i % 24) * 5, 98 + (i % 24) * 5, float(prb_of(c, i)), 10.0,
                         float(avail_of(c, i)), 50.0, 5.0, 10, 9, 99.0, None))
    return spark.createDataFrame(rows, schema_of("ran_performance"))


def test_profiles_separate_day_and_night_cells(spark):
    day = [f"day{i}" for i in range(6)]
    night = [f"night{i}" for i in range(6)]

    def prb(c, i):
        h = i % 24
        peak = 14 if c.startswith("day") else 2
        return 20 + 60 * math.exp(-((h - peak) ** 2) / 8) + (i * 7919 + len(c)) % 5

    ran = _series(spark, day + night, 7, prb)
    got = {r.cell_id: r.profile for r in cell_profile_clusters(ran, k=2).collect()}
    assert len({got[c] for c in day}) == 1 and len({got[c] for c in night}) == 1
    assert got[day[0]] != got[night[0]]


def test_forecast_beats_flat_mean_on_held_out_week(spark):
    def prb(c, i):
        h, d = i % 24, (i // 24) % 7
        return 30 + 0.05 * i / 24 + 20 * math.sin(2 * math.pi * h / 24) + (8 if d in (5, 6) else 0) \
            + ((i * 7919) % 11 - 5) * 0.3

    full = _series(spark, ["a", "b"], 28, prb)
    train = full.where(F.col("timestamp") < T0 + dt.timedelta(days=21))
    test = full.where(F.col("timestamp") >= T0 + dt.timedelta(days=21))
    fc = cell_prb_forecast(train, horizon_hours=168)
    joined = fc.join(test.select("cell_id", "timestamp", "dl_prb_utilization"), ["cell_id", "timestamp"])
    assert joined.count() == 2 * 168
    mae = joined.agg(F.avg(F.abs(F.col("predicted_dl_prb") - F.col("dl_prb_utilization")))).first()[0]
    flat = train.groupBy("cell_id").agg(F.avg("dl_prb_utilization").alias("m"))
    naive = (test.join(flat, "cell_id")
             .agg(F.avg(F.abs(F.col("m") - F.col("dl_prb_utilization")))).first()[0])
    assert mae < 0.25 * naive


def test_anomaly_model_flags_planted_hours_only(spark):
    planted = {("c1", 100), ("c2", 250)}

    def prb(c, i):
        return 95.0 if (c, i) in planted else 40 + (i % 24) + ((i * 31) % 7)

    def avail(c, i):
        return 60.0 if (c, i) in planted else 100.0 - ((i * 13) % 3) * 0.1

    ran = _series(spark, ["c1", "c2", "c3"], 14, prb, avail)
    flagged = {(r.cell_id, int((r.timestamp - T0).total_seconds() // 3600))
               for r in kpi_anomaly_model(ran).where("is_anomaly").collect()}
    assert planted <= flagged
    assert len(flagged - planted) <= 0.01 * 3 * 14 * 24
