"""Trailing z-scores and linear projections against brute-force Python."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from cellwatch.operators.anomaly import trailing_zscores
from cellwatch.plans.trends import linear_projection

T0 = dt.datetime(2025, 9, 1)


def _brute_zscores(rows, hours, min_points):
    """Score every finite value against its key's finite values in [t - hours, t)."""
    good = [(k, t, v) for k, t, v in rows
            if v is not None and not math.isnan(v) and not math.isinf(v)]
    out = {}
    for k, t, v in good:
        base = [x for k2, t2, x in good if k2 == k and t - dt.timedelta(hours=hours) <= t2 < t]
        mean = sd = z = None
        if len(base) >= min_points and max(base) > min(base):
            mean = statistics.fmean(base)
            sd = statistics.stdev(base)
            z = (v - mean) / sd if sd > 0 else None
        out.setdefault((k, t), []).append((v, mean, sd, z))
    return out


def test_trailing_zscores_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ["a", "b", "flat"]:
        for h in range(60):
            if h % 11 == 5:
                continue  # a missing hour
            t = T0 + dt.timedelta(hours=h)
            v = 3.0 if key == "flat" else rng.gauss(50, 5)
            rows.append((key, t, v))
            if h % 13 == 0:
                rows.append((key, t, v))  # an exact copy
            if h % 17 == 0 and key != "flat":
                rows.append((key, t, v + 1.0))  # a conflicting re-send
    rows += [("a", T0 + dt.timedelta(hours=70), float("nan")),
             ("a", T0 + dt.timedelta(hours=71), None),
             ("b", T0 + dt.timedelta(hours=72), float("inf")),
             ("b", T0 + dt.timedelta(hours=73), 500.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = trailing_zscores(df, ["k"], "ts", F.col("v"), hours=24, min_points=10).collect()
    expected = _brute_zscores(rows, 24, 10)
    assert sum(len(v) for v in expected.values()) == len(got)
    for r in got:
        candidates = expected[(r.k, r.ts)]
        assert any(
            math.isclose(v, r.value)
            and all((a is None and b is None) or (a is not None and b is not None
                                                  and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
                    for a, b in [(m, r.baseline_mean), (s, r.baseline_sd), (z, r.z_score)])
            for v, m, s, z in candidates), (r, candidates)
    flat = [r for r in got if r.k == "flat"]
    assert flat and all(r.z_score is None for r in flat)
    spike = [r for r in got if r.k == "b" and r.value == 500.0]
    assert spike and spike[0].z_score > 3


def test_linear_projection_by_hand(spark):
    rows = [("up", dt.date(2025, 9, d), 50.0 + 2.0 * d) for d in (1, 2, 4)]
    rows += [("down", dt.date(2025, 9, d), 70.0 - d) for d in (1, 2, 3)]
    rows += [("over", dt.date(2025, 9, d), 85.0 + d) for d in (1, 2)]
    rows += [("single", dt.date(2025, 9, 1), 10.0)]
    df = spark.createDataFrame(rows, "g string, day date, y double")
    out = {r.g: r for r in linear_projection(df, ["g"], "y", 30, {"days_to_80": 80.0}).collect()}
    up = out["up"]
    assert math.isclose(up.slope_per_day, 2.0)
    assert math.isclose(up.projected, 58.0 + 60.0)
    assert math.isclose(up.days_to_80, (80.0 - 58.0) / 2.0)
    assert out["down"].days_to_80 is None
    assert out["over"].days_to_80 == 0.0
    single = out["single"]
    assert (single.days, single.slope_per_day, single.projected, single.days_to_80) == (1, None, None, None)
