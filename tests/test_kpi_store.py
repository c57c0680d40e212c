"""The stored KPI table follows its deliveries, and sketches tell who stopped reporting."""

import glob
import os

from pyspark.sql import functions as F

from cellwatch.plans import kpi_store
from cellwatch.plans.reports import reporting_changes, reporting_sketches
from cellwatch.plans.semantic import query_metrics
from cellwatch.sources.tables import Tables

from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_a_late_delivery_rewrites_its_own_days_only(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    late = (F.dayofmonth("timestamp") == 3) & (F.hour("timestamp") > 8)
    files = lambda: {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/kpis/day=*/*.parquet")}
    kpi_store.add_delivery(t.ran.where(~late), t.sites, scratch, "01")
    before = files()
    kpi_store.add_delivery(t.ran.where(late), t.sites, scratch, "1")
    after = files()
    assert {path.split("day=")[1][:10] for path in before.keys() ^ after.keys()} == {"2025-09-03"}
    assert {path: time for path, time in after.items() if path in before}.items() <= before.items()
    kpi_store.add_delivery(t.ran, t.sites, scratch, "01")
    assert files() == after and kpi_store.deliveries(spark, scratch) == {"1", "01"}
    once = f"{scratch}/once"
    kpi_store.add_delivery(t.ran, t.sites, once, "all")
    got, whole = (kpi_store.read_kpis(spark, store).drop("deliveries") for store in (scratch, once))
    assert_same_rows(got.columns, got.collect(), whole.columns, whole.collect())


def test_every_level_equals_the_metrics_of_that_level(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    day = t.ran.where(F.dayofmonth("timestamp") == 5)
    kpi_store.add_delivery(day, t.sites, scratch, "d")
    names = [m.name for m in kpi_store.METRICS[1:]]
    for n, level in enumerate(("network", "region", "city", "site")):
        got = kpi_store.read_kpis(spark, scratch).where(F.col("level") == level).select(*kpi_store.PLACE[:n], *names)
        want = query_metrics(day, t.sites, names, by=kpi_store.PLACE[:n])
        assert_same_rows(got.columns, got.collect(), want.columns, want.collect())


def test_changes_from_sketches(spark):
    """Exact for few cells, and within 5 percent of those that reported in either hour for many."""
    cells = spark.range(60_000).select(F.concat(F.lit("c"), "id").alias("cell_id"), "id",
                                       F.when(F.col("id") < 50, "small").otherwise("large").alias("region"))
    hour = lambda h: F.lit(f"2025-09-01 {h:02}:10:00").cast("timestamp_ntz").alias("timestamp")
    ran = (cells.where("id % 3 > 0").select("cell_id", hour(0)).unionByName(cells.where("id % 5 > 0").select("cell_id", hour(1)))
           .unionByName(cells.where("region = 'large'").select("cell_id", hour(3))))
    ran = ran.unionByName(ran.where("cell_id < 'c3'"))
    got = {(r.region, r.hour.hour): tuple(r)[2:] for r in reporting_changes(reporting_sketches(ran, cells, 12)).collect()}
    ids = {region: span for region, span in (("small", range(50)), ("large", range(50, 60_000)))}
    for region, span in ids.items():
        hours = [{i for i in span if i % 3}, {i for i in span if i % 5}, set(), set(span) if region == "large" else set()]
        for h, now in enumerate(hours):
            before = hours[h - 1] if h else set()
            if not now | before:
                assert (region, h) not in got
                continue
            allowed = 0.05 * len(now | before) if len(now | before) >= 100 else 0
            for value, exact in zip(got[region, h], (len(now), len(before - now), len(now - before))):
                assert abs(value - exact) <= allowed
