"""Every report with a reference SQL statement returns the same rows as it."""

import pytest

from cellwatch import jobs
from cellwatch.plans import reference_sql, reference_sql_names

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    rows = df.collect()
    cols, expected = duckdb_rows(root, reference_sql(name))
    assert_same_rows(df.columns, [tuple(r) for r in rows], cols, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_fault_correlation_of_other_kpis(spark, scale):
    from cellwatch.plans.assurance import fault_correlation
    from cellwatch.sources.tables import Tables

    root = data_dir(scale)
    t = Tables(spark, root)
    df = fault_correlation(t.ran, t.sites, t.transport, x="dl_prb_utilization", y="latency_ms")
    sql = (reference_sql("fault_correlation").replace("cell_availability", "dl_prb_utilization")
           .replace("packet_loss_percent", "latency_ms"))
    cols, expected = duckdb_rows(root, sql)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, expected)
