"""Physical plans stay inside the JVM, prune columns and push filters to the scan."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch import jobs
from cellwatch.operators.runs import merge_runs

from tests.conftest import data_dir

HOUR_US = 3_600_000_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["low_rrc_cells", "top_congested_sites", "throughput_by_technology",
                                  "prb_by_region", "kpis_by_region_technology", "availability_incidents",
                                  "throughput_anomalies", "link_degradation_periods", "fault_correlation",
                                  "core_node_anomalies", "link_capacity_forecast", "daily_prb_trend",
                                  "capacity_forecast", "qoe_score", "sla_compliance"])
def test_reports_use_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_throughput_by_technology_has_no_join(spark):
    plan = _plan(jobs.throughput_by_technology(spark, data_dir("sf0.001")))
    assert "Join" not in plan


def test_window_bound_and_columns_reach_the_scan(spark):
    df = jobs.low_rrc_cells(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,ScalarSubquery" in plan.replace(" ", "")
    assert "dl_prb_utilization" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_forecast_reads_the_history_once(spark):
    plan = _plan(jobs.cell_prb_forecast(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_link_forecast_names_its_level_and_horizon(spark):
    from cellwatch.plans.transport import link_capacity_forecast
    from cellwatch.sources.tables import Tables

    transport = Tables(spark, data_dir("sf0.001")).transport
    assert link_capacity_forecast(transport, 70, 14).columns[-2:] == ["projected_p95_14d", "days_to_70"]


def test_newest_samples_are_filtered_before_the_shuffle(spark):
    plan = _plan(jobs.latest_cell_status(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repair_times_compute_incidents_once(spark):
    plan = _plan(jobs.incident_repair_times(spark, data_dir("sf0.001")))
    assert sum("FileScan parquet" in line and "cell_availability" in line for line in plan.split("\n")) == 1


def _brute_runs(points, step):
    """Reference: walk each entity's samples in time order."""
    out = set()
    for key in {k for k, _, _ in points}:
        series = sorted((t, v) for k, t, v in points if k == key)
        last_ts = series[-1][0]
        run = []
        for t, v in series + [(None, None)]:
            if v is not None and v < 99 and (not run or t == run[-1][0] + step):
                run.append((t, v))
                continue
            if run:
                out.add((key, run[0][0], run[-1][0] + step, len(run), min(x for _, x in run),
                         run[-1][0] == last_ts))
            run = [(t, v)] if v is not None and v < 99 else []
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
                          st.sampled_from([90.0, 98.9, 99.0, 100.0])), min_size=1, max_size=40,
                unique_by=lambda p: (p[0], p[1])))
def test_merge_runs_matches_brute_force(spark, points):
    from pyspark.sql import functions as F
    rows = [(k, h * HOUR_US, v) for k, h, v in points]
    df = spark.createDataFrame(rows, "k string, us long, v double").select(
        "k", F.timestamp_add("MICROSECOND", F.col("us"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .alias("ts"), "v")
    got = {(r.k, r.start_time, r.end_time, r.samples, r.peak_value, r.is_open)
           for r in merge_runs(df, ["k"], "ts", "v", F.col("v") < 99, 60).collect()}
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1)
    want = {(k, epoch + dt.timedelta(microseconds=s), epoch + dt.timedelta(microseconds=e), n, m, o)
            for k, s, e, n, m, o in _brute_runs(rows, HOUR_US)}
    assert got == want


def test_scan_reads_only_needed_columns(spark):
    root = data_dir("sf0.001")
    plan = _plan(jobs.prb_by_region(spark, root))
    scan = [line for line in plan.split("\n") if "ran_performance" in line and "ReadSchema" in line]
    assert scan and "rrc_connestabatt" not in scan[0]
    assert os.path.exists(root)


def _scan_rows(plan) -> list[tuple[int, list[str]]]:
    """Rows produced and columns read by each Parquet scan of an executed plan,
    subqueries included."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _scan_rows(plan.executedPlan())
    if "QueryStage" in name:
        return _scan_rows(plan.plan())
    out = []
    if name.startswith("Scan parquet"):
        it = plan.output().iterator()
        cols = []
        while it.hasNext():
            cols.append(it.next().name())
        out.append((int(plan.metrics().apply("numOutputRows").value()), cols))
    for group in (plan.children(), plan.subqueries()):
        it = group.iterator()
        while it.hasNext():
            out += _scan_rows(it.next())
    return out


def test_window_on_date_partitions_reads_only_the_newest_day(spark, scratch):
    from pyspark.sql import functions as F
    from cellwatch.plans import reports as R
    from cellwatch.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    path = os.path.join(scratch, "ran_by_date")
    t.ran.withColumn("event_date", F.to_date("timestamp")).write.partitionBy("event_date").parquet(path)
    by_date = spark.read.parquet(path)
    df = R.low_rrc_cells(by_date, t.sites)
    got = sorted(df.collect())
    assert got == sorted(R.low_rrc_cells(t.ran, t.sites).collect())
    newest_day = t.ran.select(F.to_date(F.max("timestamp"))).first()[0]
    newest_rows = t.ran.where(F.to_date("timestamp") == newest_day).count()
    # Scans of the partition column alone read file footers, not data.
    reads_time = [n for n, cols in _scan_rows(df._jdf.queryExecution().executedPlan())
                  if "timestamp" in cols]
    assert newest_rows in reads_time
    assert max(reads_time) < t.ran.count()


def test_domain_kpis_take_any_grouping(spark):
    from pyspark.sql import functions as F
    from cellwatch.functions import day_of, hour_start
    from cellwatch.plans import domains as D
    from cellwatch.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    keys = ["device_id", "interface_id", "day"]
    daily = D.transport_daily_kpis(t.transport)
    hourly = D.transport_daily_kpis(t.transport, by=["device_id", "interface_id",
                                                     day_of("timestamp").alias("day"),
                                                     hour_start("timestamp").alias("hour")])
    rolled = hourly.groupBy(*keys).agg(F.sum("polls").alias("polls"),
                                       F.max("max_latency_ms").alias("max_latency_ms"),
                                       F.sum("errors_out").alias("errors_out"))
    want = {tuple(r[:3]): tuple(r[3:]) for r in daily.select(*keys, "polls", "max_latency_ms",
                                                             "errors_out").collect()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in rolled.collect()}
    assert got == want
    smf = D.smf_daily_kpis(t.core, by=["node_id"])
    assert smf.columns == ["node_id", "pdu_session_success_rate", "avg_active_sessions",
                           "max_active_sessions"]
    upf = D.upf_daily_kpis(t["upf_perf"], by=[hour_start("timestamp").alias("hour")])
    assert upf.columns[0] == "hour" and "upf_id" not in upf.columns
    assert upf.agg(F.sum("dl_octets")).first()[0] == t["upf_perf"].agg(F.sum("gtp_n3_octets_dl")).first()[0]
