"""Streaming jobs resume after a restart without losing or repeating rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cellwatch.functions import clean_text, finite, hour_start
from cellwatch.plans import reference_sql
from cellwatch.plans.assurance import availability_incidents
from cellwatch.schemas import schema_of
from cellwatch.streaming import incidents as I
from cellwatch.streaming import live as L
from cellwatch.streaming.common import compact_batches, run_to_end

from tests.compare import duckdb_rows
from tests.conftest import data_dir


def _deliver(spark, src, folder, days):
    """Write the radio rows of the given days as new files in the landing folder."""
    rows = src.where(F.dayofmonth("timestamp").isin(list(days)))
    rows.coalesce(2).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_ingest_restart_keeps_every_row_once(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "ran_performance.parquet"))
    landing = os.path.join(scratch, "landing")
    table, ckpt = (os.path.join(scratch, n) for n in ("table", "ckpt"))
    for days in (list(range(1, 11)), list(range(11, 32))):
        _deliver(spark, src, landing, days)
        stream = spark.readStream.schema(schema_of("ran_performance")).option(
            "maxFilesPerTrigger", "1").parquet(landing)
        run_to_end(L.start_ran_ingest(stream, table, ckpt))
    stored = L.read_ingested(spark, table).drop("event_date")
    rejected = L.read_rejected(spark, table)
    assert rejected.where("reject_reason is null").isEmpty()
    assert stored.count() + rejected.count() == src.count()
    from cellwatch.sources.validate import valid_rows
    assert _sorted(stored.select(*src.columns).collect()) == _sorted(valid_rows(src, "ran_performance").collect())


def test_incident_tracker_restart_matches_batch(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "ran_performance.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    # The second delivery includes late rows for days already seen.
    for days in (list(range(1, 16)), list(range(16, 32)) + [3, 9]):
        rows = src.where(F.dayofmonth("timestamp").isin(list(days)))
        if days[-1] == 9:
            rows = rows.where(F.dayofmonth("timestamp") > 15).unionByName(
                src.where(F.dayofmonth("timestamp").isin(3, 9)).limit(50))
        rows.coalesce(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(I.start_incident_tracker(stream, out, ckpt, lateness="800 hours"))
    landed = spark.read.parquet(landing)
    expected = _sorted(availability_incidents(landed).collect())
    got = _sorted(I.read_incidents(spark, out).collect())
    assert got == expected


def test_cell_kpis_restart_matches_batch(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ran_performance.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for days in (list(range(1, 11)), list(range(11, 32))):
        _deliver(spark, src, landing, days)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(L.start_cell_kpis(stream, out, ckpt, lateness="800 hours"))
    got = {(r.window_start, r.technology): r.samples for r in L.read_cell_kpis(spark, out).collect()}
    distinct = src.distinct()
    want = {(r.h, r.t): r.n for r in distinct.groupBy(hour_start("timestamp").alias("h"),
                                                      clean_text("technology").alias("t"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_incidents_ignore_rows_behind_the_watermark(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "ran_performance.parquet"))
    src = src.where(F.col("timestamp") < F.lit("2025-09-29 00:00:00").cast("timestamp_ntz"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(I.start_incident_tracker(stream, out, ckpt, lateness="6 hours"))

    for week in range(4):
        deliver(src.where(((F.dayofmonth("timestamp") - 1) / 7).cast("int") == week))
    expected = _sorted(availability_incidents(src).collect())
    assert expected
    assert _sorted(I.read_incidents(spark, out).collect()) == expected
    # Made-up late rows: every cell fully down on the second day.
    deliver(src.where(F.dayofmonth("timestamp") == 2).withColumn("cell_availability", F.lit(0.0)))
    assert _sorted(I.read_incidents(spark, out).collect()) == expected


def test_compacted_batches_read_the_same(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ran_performance.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))

    def deliver(days):
        _deliver(spark, src, landing, days)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(L.start_cell_kpis(stream, out, ckpt, lateness="800 hours"))

    deliver(range(1, 11))
    deliver(range(5, 15))  # delivered twice in part, so windows have two versions
    before = _sorted(L.read_cell_kpis(spark, out).collect())
    compact_batches(spark, out, ["window_start", "technology"])
    assert _sorted(L.read_cell_kpis(spark, out).collect()) == before
    deliver(range(15, 32))
    compact_batches(spark, out, ["window_start", "technology"])
    after = L.read_cell_kpis(spark, out)
    assert after.agg(F.sum("samples")).first()[0] == src.distinct().count()
    # All but the newest batch were folded in: changing what they hold changes nothing.
    newest = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    spark.read.parquet(f"{out}/batch_id={newest}").limit(0).write.mode("overwrite").parquet(f"{out}/batch_id=0")
    assert L.read_cell_kpis(spark, out).agg(F.sum("samples")).first()[0] == src.distinct().count()


def test_closed_windows_are_written_once(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ran_performance.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for days in (range(1, 11), range(11, 21), range(21, 32)):
        _deliver(spark, src, landing, days)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(L.start_cell_kpis(stream, out, ckpt, closed_only=True))
    rows = spark.read.parquet(out).select("window_start", "technology", "samples").collect()
    got = {(r.window_start, r.technology): r.samples for r in rows}
    assert len(got) == len(rows)
    newest = src.agg(F.max("timestamp")).first()[0]
    want = {(r.h, r.t): r.n for r in src.distinct().groupBy(
        hour_start("timestamp").alias("h"), clean_text("technology").alias("t")).agg(F.count("*").alias("n")).collect()
        if r.h + dt.timedelta(hours=1) <= newest - dt.timedelta(hours=2)}
    assert got == want


def test_transport_jobs_restart_without_loss(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "transport_perf.parquet"))
    landing, load, alerts = (os.path.join(scratch, n) for n in ("landing", "load", "alerts"))
    for half in (0, 1):  # every device and most windows come in two deliveries
        src.where(F.minute("timestamp").isin([0, 30] if half == 0 else [15, 45])).coalesce(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema_of("transport_perf")).parquet(landing)
        run_to_end(L.start_device_load(stream, load, f"{load}-state", window="1 hour", lateness="800 hours"))
        run_to_end(L.start_transport_loss_alerts(stream, alerts, f"{alerts}-state"))
    want = src.distinct().groupBy("device_id", hour_start("timestamp").alias("window_start")).agg(
        F.count("*").alias("polls"), F.countDistinct("interface_id").alias("interfaces"),
        F.max(finite("bandwidth_utilization_in")).alias("max_util_in"))
    assert _sorted(L.read_device_load(spark, load).select(want.columns).collect()) == _sorted(want.collect())
    assert _sorted(spark.read.parquet(alerts).collect()) == _sorted(L.transport_loss_alerts(src).collect())


def test_device_load_keeps_only_seen_polls_and_on_disk(spark, scratch):
    # Made-up polls: 3 devices with 4 interfaces each, every 15 minutes; some have no utilization, some come twice.
    start = dt.datetime(2025, 9, 1)
    rows = [(f"d{n % 3}", f"i{n % 4}", start + dt.timedelta(minutes=15 * (n // 12)), float(n % 90) if n % 7 else None,
             1.0, n, 0, 2.0, 0.5, 0.1, 30.0) for n in range(480)]
    src = spark.createDataFrame(rows + rows[::5], schema_of("transport_perf"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store, None)
    for minutes in ([0, 30], [15, 30], [0, 45]):  # some polls come twice
        src.where(F.minute("timestamp").isin(minutes)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema_of("transport_perf")).parquet(landing)
        query = L.start_device_load(stream, out, ckpt, window="1 hour", lateness="800 hours")
        run_to_end(query)
        state = query.lastProgress["stateOperators"]
        assert len(state) == 1 and "rocksdbPutCount" in state[0]["customMetrics"]
    assert spark.conf.get(store, None) == before
    want = src.distinct().groupBy("device_id", hour_start("timestamp").alias("window_start")).agg(
        F.count("*").alias("polls"), F.countDistinct("interface_id").alias("interfaces"),
        F.max(finite("bandwidth_utilization_in")).alias("max_util_in"))
    for _ in range(2):
        assert _sorted(L.read_device_load(spark, out).select(want.columns).collect()) == _sorted(want.collect())
        L.compact_device_load(spark, out)


def test_kpi_alerts_restart_without_loss(spark, scratch):
    root = data_dir("odd")
    src = spark.read.parquet(os.path.join(root, "ran_performance.parquet"))
    sites = spark.read.parquet(os.path.join(root, "cell_site.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for days in (range(1, 11), range(11, 32)):
        _deliver(spark, src, landing, days)
        stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
        run_to_end(L.start_kpi_alerts(stream, sites, out, ckpt))
    assert _sorted(spark.read.parquet(out).collect()) == _sorted(L.kpi_alerts(src, sites).collect())


def test_sliding_region_kpis_match_batch(spark, scratch):
    from cellwatch.operators.joins import with_sites

    root = data_dir("sf0.001")
    src = spark.read.parquet(os.path.join(root, "ran_performance.parquet"))
    sites = spark.read.parquet(os.path.join(root, "cell_site.parquet"))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _deliver(spark, src, landing, list(range(1, 32)))
    stream = spark.readStream.schema(schema_of("ran_performance")).parquet(landing)
    run_to_end(L.start_cell_kpis(stream, out, ckpt, window="2 hours", lateness="800 hours",
                                 slide="1 hour", by=["region"], sites=sites))
    got = {(r.window_start, r.region): (r.samples, r.rrc_success_rate)
           for r in L.read_cell_kpis(spark, out, by=["region"]).collect()}
    # A sample at hour h falls in the windows starting at h and h - 1.
    rows = with_sites(src.distinct(), sites, ["region"]).withColumn("h", hour_start("timestamp"))
    starts = rows.select("*", F.explode(F.array(
        F.col("h"), F.timestamp_add("HOUR", F.lit(-1), F.col("h")))).alias("start"))
    want = {(r.start, r.region): (r.n, r.rate) for r in starts.groupBy("start", "region").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.lit(100.0) * F.sum("rrc_connestabsucc"), F.sum("rrc_connestabatt")).alias("rate")).collect()}
    assert got.keys() == want.keys()
    for k, (n, rate) in want.items():
        assert got[k][0] == n
        assert (rate is None and got[k][1] is None) or abs(got[k][1] - rate) < 1e-9


def test_fault_alerts_restart_loses_and_doubles_none(spark, scratch):
    root = data_dir("odd")
    radio, transport, sites = (spark.read.parquet(f"{root}/{name}.parquet")
                               for name in ("ran_performance", "transport_perf", "cell_site"))
    folders = {name: os.path.join(scratch, name) for name in ("ran_performance", "transport_perf")}
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    early = F.dayofmonth("timestamp") <= 14

    def run():
        streams = [spark.readStream.schema(schema_of(name)).parquet(folder) for name, folder in folders.items()]
        run_to_end(L.start_backhaul_fault_alerts(*streams, sites, out, ckpt, lateness="800 hours"))
        return _sorted(spark.read.parquet(out).collect())

    # The radio rows arrive before, and then after, the polls that they match.
    radio.where(early).coalesce(2).write.parquet(folders["ran_performance"])
    transport.where(~early).coalesce(2).write.parquet(folders["transport_perf"])
    first = run()
    transport.where(early).coalesce(2).write.mode("append").parquet(folders["transport_perf"])
    radio.where(~early).coalesce(2).write.mode("append").parquet(folders["ran_performance"])
    radio.limit(200).coalesce(1).write.mode("append").parquet(folders["ran_performance"])
    both = run()
    assert run() == both
    _, expected = duckdb_rows(root, reference_sql("stream_backhaul_fault_alerts"))
    assert len(first) < len(both) and both == sorted(expected, key=repr)
