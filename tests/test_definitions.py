"""Hand-computed cases for the KPI definitions and boundaries."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from cellwatch.functions import percent, prb_severity, target_flags
from cellwatch.operators.windowing import trailing_window
from cellwatch.plans import reports as R
from cellwatch.plans.assurance import availability_incidents
from cellwatch.schemas import schema_of

from tests.conftest import data_dir

T0 = dt.datetime(2025, 9, 1)


def _ran(spark, rows):
    """Made-up radio rows: (hour offset or timestamp, cell, attempts, successes, prb, availability)."""
    out = []
    for t, cell, att, succ, prb, avail in rows:
        ts = t if isinstance(t, dt.datetime) else T0 + dt.timedelta(hours=t)
        out.append((ts, cell, "4G", att, succ, prb, None, avail, 20.0, 5.0, None, None, None, None))
    return spark.createDataFrame(out, schema_of("ran_performance"))


def _sites(spark, rows):
    full = [(c, s, "N", "4G", None, None, None, None, reg, city, None, "Active") for c, s, reg, city in rows]
    return spark.createDataFrame(full, schema_of("cell_site"))


def test_target_boundaries(spark):
    df = spark.createDataFrame([(95.0, 70.0, 99.0, 10.0)], "r double, p double, a double, t double")
    flags = target_flags(F.col("r"), F.col("p"), F.col("a"), F.col("t"))
    row = df.select(*[c.alias(n) for n, c in flags.items()]).first()
    assert (row.rrc_ok, row.prb_ok, row.availability_ok, row.throughput_ok) == (True, False, True, True)


def test_prb_severity_edges(spark):
    df = spark.createDataFrame([(70.0,), (70.5,), (85.0,), (85.5,), (None,), (float("nan"),)], "p double")
    got = [r.s for r in df.select(prb_severity("p").alias("s")).collect()]
    assert got == ["normal", "warning", "warning", "critical", None, None]


def test_rate_is_null_on_zero_attempts(spark):
    df = spark.createDataFrame([(0, 0), (None, 5), (10, 5)], "a long, s long")
    got = [r.x for r in df.select(percent("s", "a").alias("x")).collect()]
    assert got == [None, None, 50.0]


def test_trailing_window_is_inclusive_and_anchored_on_data(spark):
    t_max = T0 + dt.timedelta(days=2)
    ran = _ran(spark, [(t_max, "a", 1, 1, 1.0, 100.0),
                       (t_max - dt.timedelta(hours=24), "b", 1, 1, 1.0, 100.0),
                       (t_max - dt.timedelta(hours=24, seconds=1), "c", 1, 1, 1.0, 100.0)])
    assert sorted(r.cell_id for r in trailing_window(ran, 24).collect()) == ["a", "b"]


def test_stale_city_gives_no_rows(spark):
    ran = _ran(spark, [(48, "a", 10, 10, 1.0, 100.0), (0, "b", 10, 10, 1.0, 100.0)])
    sites = _sites(spark, [("a", "s1", "R", "Porto"), ("b", "s2", "R", " lisboa ")])
    assert R.city_hourly_performance(ran, sites, city="Lisboa").count() == 0
    assert R.city_hourly_performance(ran, sites, city="porto").count() == 1


def test_top_sites_tie_keeps_lower_site_id(spark):
    cells = [(0, f"c{i}", 1, 1, 50.0 + i, 100.0) for i in range(11)] + [(0, "c11", 1, 1, 50.0, 100.0)]
    ran = _ran(spark, cells)
    sites = _sites(spark, [(f"c{i}", f"s{i:02d}", "R", "C") for i in range(12)])
    top = [r.site_id for r in R.top_congested_sites(ran, sites).orderBy("rank").collect()]
    assert len(top) == 10 and "s00" not in top and "s11" not in top
    ran2 = _ran(spark, [(0, "c0", 1, 1, 50.0, 100.0), (0, "c1", 1, 1, 50.0, 100.0)])
    sites2 = _sites(spark, [("c0", "s9", "R", "C"), ("c1", "s1", "R", "C")])
    first = R.top_congested_sites(ran2, sites2, k=1).first()
    assert (first.rank, first.site_id) == (1, "s1")


def test_incidents_split_by_missing_and_healthy_hours(spark):
    ran = _ran(spark, [(1, "a", 1, 1, 1.0, 90.0), (2, "a", 1, 1, 1.0, 95.0), (4, "a", 1, 1, 1.0, 97.0),
                       (5, "a", 1, 1, 1.0, 99.5), (4, "a", 1, 1, 1.0, None)])

    def h(n):
        return T0 + dt.timedelta(hours=n)

    got = sorted((r.start_time, r.end_time, r.hours, r.min_availability, r.is_open)
                 for r in availability_incidents(ran).collect())
    assert got == [(h(1), h(3), 2, 90.0, False), (h(4), h(5), 1, 97.0, False)]


def test_open_incident_reaches_last_sample(spark):
    ran = _ran(spark, [(1, "a", 1, 1, 1.0, 100.0), (2, "a", 1, 1, 1.0, 50.0), (3, "a", 1, 1, 1.0, None)])
    (row,) = availability_incidents(ran).collect()
    assert row.is_open and row.hours == 1


def test_approx_reporting_cells_within_tolerance(spark):
    root = data_dir("sf0.1")
    ran = spark.read.parquet(os.path.join(root, "ran_performance.parquet"))
    sites = spark.read.parquet(os.path.join(root, "cell_site.parquet"))
    approx = R.approx_reporting_cells(ran, sites)
    exact = (ran.join(sites.select("cell_id", "region"), "cell_id", "left")
             .groupBy("region", F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("cell_id").alias("exact")))
    rows = approx.join(exact, [approx.region.eqNullSafe(exact.region), approx.day == exact.day]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        if r.exact < 100:
            assert r.reporting_cells == r.exact
        else:
            assert abs(r.reporting_cells - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    ran = spark.read.parquet(os.path.join(root, "ran_performance.parquet"))
    got = {r.technology: r for r in R.approx_throughput_quantiles(ran).collect()}
    x = F.col("dl_throughput_mbps")
    vals = (ran.where(x.isNotNull() & ~F.isnan(x))
            .select(F.upper(F.trim("technology")).alias("t"), x.alias("x")).collect())
    by_tech = {}
    for r in vals:
        if not math.isinf(r.x):
            by_tech.setdefault(r.t, []).append(r.x)
    for tech, xs in by_tech.items():
        xs.sort()
        n = len(xs)
        row = got[tech]
        assert row.samples == n and row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for y in xs if y < v)
            hi = sum(1 for y in xs if y <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_qoe_weights_and_grouping(spark):
    from cellwatch.plans.reports import qoe_score
    # Two sites of one city; every cell has full RRC success, 20 Mbps and no handover counters.
    ran = _ran(spark, [(0, "a", 10, 10, 50.0, 90.0), (0, "b", 10, 10, 50.0, 90.0)])
    sites = _sites(spark, [("a", "s1", "R", "Metro"), ("b", "s2", "R", "Metro")])
    (equal,) = qoe_score(ran, sites, by=["city"]).collect()
    assert equal.city == "Metro" and equal.ho_success_rate is None
    assert math.isclose(equal.qoe_score, (100.0 + 90.0 + 100.0) / 3)
    (heavy,) = qoe_score(ran, sites, by=["city"], weights={"avg_availability": 2.0}).collect()
    assert math.isclose(heavy.qoe_score, (100.0 + 2 * 90.0 + 100.0) / 4)
    import pytest
    with pytest.raises(ValueError):
        qoe_score(ran, sites, weights={"availability": 2.0})


def test_sla_targets_and_grouping(spark):
    from cellwatch.plans.reports import sla_compliance
    ran = _ran(spark, [(0, "a", 10, 10, 50.0, 97.0), (1, "a", 10, 10, 50.0, 99.5),
                       (0, "x", 10, 10, 50.0, 90.0)])
    sites = _sites(spark, [("a", "s1", "R", "Metro")])
    got = {r.city: r for r in sla_compliance(ran, sites, by=["city"]).collect()}
    assert got["Metro"].samples == 2 and got["Metro"].availability_pct == 50.0
    assert got[None].samples == 1 and got[None].all_targets_pct == 0.0
    relaxed = {r.city: r for r in sla_compliance(ran, sites, by=["city"],
                                                 targets={"availability_target": 95.0}).collect()}
    assert relaxed["Metro"].availability_pct == 100.0 and relaxed["Metro"].all_targets_pct == 100.0


def test_capacity_forecast_by_region(spark):
    from cellwatch.plans.trends import capacity_forecast
    rows = []
    for d in range(3):
        rows += [(24 * d, "a", 1, 1, 40.0 + 2 * d, 100.0), (24 * d, "b", 1, 1, 60.0 + 2 * d, 100.0)]
    sites = _sites(spark, [("a", "s1", "R", "X"), ("b", "s2", "R", "Y")])
    (r,) = capacity_forecast(_ran(spark, rows), sites, by=["region"], levels=(50.0, 72.5)).collect()
    assert r.region == "R" and r.days == 3
    assert math.isclose(r.slope_per_day, 2.0)
    assert math.isclose(r.projected_prb_30d, 54.0 + 60.0)
    assert r.days_to_50 == 0.0 and math.isclose(r.days_to_72_5, (72.5 - 54.0) / 2.0)


def test_kpi_trend_hourly_moving_mean_and_gap(spark):
    from cellwatch.plans.trends import kpi_trend
    # Hours 0, 1, 2 and 4 of one cell; hour 3 is missing.  Made-up PRB values.
    ran = _ran(spark, [(0, "a", 10, 9, 10.0, 100.0), (1, "a", 10, 9, 20.0, 100.0),
                       (2, "a", 10, 9, 30.0, 100.0), (4, "a", 10, 9, 50.0, 100.0),
                       (4, "a", 10, 10, 70.0, 100.0)])
    sites = _sites(spark, [("a", "s1", "R", "X")])
    got = {r.hour.hour: r for r in kpi_trend(ran, sites, "avg_dl_prb", ["site_id"], "hour", 3).collect()}
    assert [got[h].avg_dl_prb for h in (0, 1, 2, 4)] == [10.0, 20.0, 30.0, 60.0]
    assert [got[h].moving_avg for h in (0, 1, 2, 4)] == [10.0, 15.0, 20.0, 45.0]
    assert [got[h].change for h in (0, 1, 2, 4)] == [None, 10.0, 10.0, None]
    rrc = {r.hour.hour: r for r in kpi_trend(ran, sites, "rrc_success_rate", [], "hour", 2).collect()}
    assert math.isclose(rrc[4].rrc_success_rate, 95.0) and math.isclose(rrc[4].moving_avg, 95.0)


def test_repair_times_by_site(spark):
    from cellwatch.plans.assurance import incident_repair_times
    from cellwatch.schemas import schema_of as _schema
    # Made-up incidents and tickets: cell a has a closed 2-hour incident with a
    # ticket 30 minutes in; cell b an open incident and no ticket.
    inc = spark.createDataFrame(
        [("a", T0, T0 + dt.timedelta(hours=2), 2, 90.0, False),
         ("b", T0, T0 + dt.timedelta(hours=1), 1, 95.0, True)],
        "cell_id string, start_time timestamp_ntz, end_time timestamp_ntz, hours long, "
        "min_availability double, is_open boolean")
    fields = _schema("trouble_tickets").fieldNames()
    row = {f: None for f in fields}
    row.update(ticket_id=1, cell_id="a", opened_at=T0 + dt.timedelta(minutes=30))
    tickets = spark.createDataFrame([tuple(row[f] for f in fields)], _schema("trouble_tickets"))
    sites = _sites(spark, [("a", "s1", "R", "X"), ("b", "s2", "R", "Y")])
    got = {r.site_id: r for r in incident_repair_times(inc, sites, tickets, by=["site_id"]).collect()}
    assert (got["s1"].incidents, got["s1"].closed_incidents, got["s1"].mttr_hours) == (1, 1, 2.0)
    assert got["s1"].mttd_minutes == 30.0 and got["s1"].detected_incidents == 1
    assert (got["s2"].closed_incidents, got["s2"].mttr_hours, got["s2"].detected_incidents) == (0, None, 0)
