"""Properties that hold for any input: joins keep fact rows, incidents are disjoint,
results do not depend on row order or partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellwatch.operators.joins import with_sites
from cellwatch.plans import reports as R
from cellwatch.plans.assurance import availability_incidents
from cellwatch.schemas import schema_of
from cellwatch.sources.tables import Tables

from tests.conftest import data_dir

T0 = dt.datetime(2025, 9, 1)
CELLS = ["c1", "c2", "c3", "c4"]


def _ran(spark, rows):
    """Made-up radio rows: (hour offset, cell, attempts, availability)."""
    out = [(T0 + dt.timedelta(hours=h), cell, "4G", att, att, 50.0, None, avail, 20.0, 5.0,
            None, None, None, None) for h, cell, att, avail in rows]
    return spark.createDataFrame(out, schema_of("ran_performance"))


def _sites(spark, cells):
    rows = [(c, f"s-{c}", "N", "4G", None, None, None, None, "R", "X", None, "Active") for c in cells]
    return spark.createDataFrame(rows, schema_of("cell_site"))


sample = st.tuples(st.integers(0, 36), st.sampled_from(CELLS), st.integers(0, 50),
                   st.one_of(st.none(), st.sampled_from([50.0, 98.0, 99.0, 100.0, float("nan")])))


@settings(max_examples=10, deadline=None)
@given(st.lists(sample, min_size=1, max_size=60), st.sets(st.sampled_from(CELLS)))
def test_site_join_keeps_fact_rows_and_totals(spark, rows, known):
    ran = _ran(spark, rows)
    joined = with_sites(ran, _sites(spark, sorted(known)))
    got = joined.agg(F.count(F.lit(1)), F.sum("rrc_connestabatt"),
                     F.count_if(F.col("site_id").isNull())).first()
    assert got[0] == len(rows)
    assert got[1] == sum(r[2] for r in rows)
    assert got[2] == sum(1 for r in rows if r[1] not in known)


@settings(max_examples=10, deadline=None)
@given(st.lists(sample, min_size=1, max_size=80))
def test_incidents_of_a_cell_never_overlap(spark, rows):
    got = availability_incidents(_ran(spark, rows)).collect()
    by_cell = {}
    for r in got:
        assert r.start_time < r.end_time
        assert r.hours == (r.end_time - r.start_time) // dt.timedelta(hours=1)
        by_cell.setdefault(r.cell_id, []).append((r.start_time, r.end_time))
    for spans in by_cell.values():
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert end < start


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else float(f"{v:.9g}")
    return v


def _rows(df):
    """Rows as a sorted list; floats to nine significant digits, as sums may
    differ in the last bits when rows arrive in another order."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_reports_ignore_row_order_and_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    ran, sites = t.ran, t.sites
    shuffled = ran.repartition(5, F.rand(3)).sortWithinPartitions(F.desc("timestamp"))
    single = ran.coalesce(1)
    for report in (lambda r: R.low_rrc_cells(r, sites),
                   lambda r: R.prb_by_region(r, sites),
                   lambda r: R.kpis_by_region_technology(r, sites),
                   lambda r: R.cell_busy_hour(r),
                   availability_incidents):
        expected = _rows(report(ran))
        assert _rows(report(shuffled)) == expected
        assert _rows(report(single)) == expected
