"""The semantic layer against hand-computed cases and the plain reports."""

import datetime as dt

from pyspark.sql import functions as F

from cellwatch.plans import reports as R
from cellwatch.plans.semantic import query_metrics
from cellwatch.schemas import schema_of

T0 = dt.datetime(2025, 9, 1, 0, 0)


def _ran(spark, rows):
    full = []
    for ts, cell, tech, att, succ, prb in rows:
        full.append((ts, cell, tech, att, succ, prb, None, 100.0, 20.0, 5.0, None, None, None, None))
    return spark.createDataFrame(full, schema_of("ran_performance"))


def _sites(spark, rows):
    full = [(c, s, "N", "4G", None, None, None, None, reg, city, None, "Active") for c, s, reg, city in rows]
    return spark.createDataFrame(full, schema_of("cell_site"))


def test_ratio_of_sums_not_mean_of_ratios(spark):
    ran = _ran(spark, [(T0, "c1", "4G", 10, 5, 40.0), (T0, "c1", "4G", 990, 990, None),
                       (T0, "c2", "4G", 0, 0, 60.0)])
    sites = _sites(spark, [("c1", "s1", "R1", "A"), ("c2", "s1", "R1", "A")])
    row = query_metrics(ran, sites, ["rrc_success_rate", "avg_dl_prb"]).first()
    assert row.rrc_success_rate == 99.5
    assert row.avg_dl_prb == 50.0


def test_total_sites_counts_silent_inventory_cells(spark):
    ran = _ran(spark, [(T0, "c1", "4G", 10, 9, 40.0), (T0, "c2", "4G", 10, 9, 40.0)])
    sites = _sites(spark, [("c1", "s1", "R1", "A"), ("c2", "s1", "R1", "A"), ("c3", "s1", "R1", "A")])
    by_site = query_metrics(ran, sites, ["total_sites", "avg_dl_prb"], by=["site_id"]).first()
    assert by_site.total_sites == 3 and by_site.avg_dl_prb == 40.0
    overall = query_metrics(ran, sites, ["total_sites"]).first()
    assert overall.total_sites == 3
    by_tech = query_metrics(ran, sites, ["total_sites"], by=["tech"]).first()
    assert by_tech.total_sites == 2


def test_unmatched_cells_keep_their_facts(spark):
    ran = _ran(spark, [(T0, "c1", "4G", 10, 9, 40.0), (T0, "cx", "4G", 10, 1, 40.0)])
    sites = _sites(spark, [("c1", "s1", "R1", "A")])
    rows = {r.region: r.rrc_success_rate for r in
            query_metrics(ran, sites, ["rrc_success_rate"], by=["region"]).collect()}
    assert rows == {"R1": 90.0, None: 10.0}


def test_filters_and_window_agree_with_report(spark):
    import os
    from tests.conftest import data_dir
    root = data_dir("sf0.01")
    ran = spark.read.parquet(os.path.join(root, "ran_performance.parquet"))
    sites = spark.read.parquet(os.path.join(root, "cell_site.parquet"))
    model = {r.region: (r.avg_dl_prb, r.avg_ul_prb) for r in
             query_metrics(ran, sites, ["avg_dl_prb", "avg_ul_prb"], by=["region"], hours=24).collect()}
    report = {r.region: (r.avg_dl_prb, r.avg_ul_prb) for r in R.prb_by_region(ran, sites).collect()}
    assert model.keys() == report.keys()
    for k in model:
        assert abs(model[k][0] - report[k][0]) < 1e-9
    one = query_metrics(ran, sites, ["avg_dl_prb"], where={"region": sorted(k for k in model if k)[0]},
                        hours=24).first()
    assert abs(one.avg_dl_prb - model[sorted(k for k in model if k)[0]][0]) < 1e-9
    high = query_metrics(ran, sites, ["avg_dl_prb"], by=["site_id"], hours=24,
                         having=F.col("avg_dl_prb") > 50).collect()
    assert all(r.avg_dl_prb > 50 for r in high)


def test_select_dimensions_keeps_every_fact_row(spark):
    from cellwatch.plans.semantic import select_dimensions
    ran = _ran(spark, [(T0, "c1", "4G", 1, 1, 1.0), (T0, "c1", "4G", 1, 1, 1.0),
                       (T0, "lost", "5G", 1, 1, 1.0)])
    sites = _sites(spark, [("c1", "s1", "North", "Alba")])
    got = sorted(select_dimensions(ran, sites, ["measurement_time", "tech", "cell_id", "city"]).collect(),
                 key=lambda r: r.cell_id)
    assert [tuple(r) for r in got] == [(T0, "4G", "c1", "Alba"), (T0, "4G", "c1", "Alba"),
                                       (T0, "5G", "lost", None)]
    assert select_dimensions(ran, sites, ["tech"]).columns == ["tech"]


def test_caller_aggregates_beside_named_metrics(spark):
    ran = _ran(spark, [(T0, "c1", "4G", 10, 9, 40.0), (T0, "c2", "4G", 10, 10, 80.0),
                       (T0, "c3", "5G", 10, 5, 60.0), (T0, "lost", "5G", 10, 5, 99.0)])
    sites = _sites(spark, [("c1", "s1", "North", "Alba"), ("c2", "s2", "North", "Alba"),
                           ("c3", "s3", "South", "Brea")])
    peak = F.max("dl_prb_utilization").alias("peak_dl_prb")
    got = {r.region: r for r in query_metrics(ran, sites, ["avg_dl_prb", peak], by=["region"]).collect()}
    assert (got["North"].avg_dl_prb, got["North"].peak_dl_prb) == (60.0, 80.0)
    assert (got["South"].avg_dl_prb, got["South"].peak_dl_prb) == (60.0, 60.0)
    assert (got[None].avg_dl_prb, got[None].peak_dl_prb) == (99.0, 99.0)
    (only,) = query_metrics(ran, sites, [peak], where={"region": "North"}).collect()
    assert only.peak_dl_prb == 80.0
    (both,) = query_metrics(ran, sites, ["rrc_success_rate", peak], where={"tech": "5G"}).collect()
    assert (both.rrc_success_rate, both.peak_dl_prb) == (50.0, 99.0)
    high = query_metrics(ran, sites, ["avg_dl_prb", peak], by=["region"],
                         having=F.col("peak_dl_prb") > 70).collect()
    assert sorted(r.region or "" for r in high) == ["", "North"]
