"""Streaming jobs over the tables of a folder, run until the available input is processed.

Each run uses a fresh folder under the cluster's checkpoint root for its
output and checkpoint; calling the ``start_*`` functions of
:mod:`cellwatch.streaming.live` with a fixed checkpoint instead makes a
job resume across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import new_run_dir
from cellwatch.sources.tables import Tables
from cellwatch.streaming import incidents as I
from cellwatch.streaming import live as L
from cellwatch.streaming.common import run_to_end, stream_table


def lateness_covering(df: DataFrame, ts: str = "timestamp") -> str:
    """A watermark delay longer than the data's whole time span."""
    hours = df.agg(F.timestamp_diff("HOUR", F.min(ts), F.max(ts))).first()[0]
    return f"{int(hours or 0) + 2} hours"


def stream_cell_kpis(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_cell_kpis")
    lateness = lateness_covering(Tables(spark, root).ran)
    run_to_end(L.start_cell_kpis(stream_table(spark, root, "ran_performance"), f"{run}/out",
                                 f"{run}/checkpoint", lateness=lateness))
    return L.read_cell_kpis(spark, f"{run}/out")


def stream_device_load(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_device_load")
    lateness = lateness_covering(Tables(spark, root).transport)
    run_to_end(L.start_device_load(stream_table(spark, root, "transport_perf"), f"{run}/out",
                                   f"{run}/checkpoint", lateness=lateness))
    return L.read_device_load(spark, f"{run}/out")


def stream_kpi_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_kpi_alerts")
    run_to_end(L.start_kpi_alerts(stream_table(spark, root, "ran_performance"),
                                  Tables(spark, root).sites, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_transport_loss_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_transport_loss_alerts")
    run_to_end(L.start_transport_loss_alerts(stream_table(spark, root, "transport_perf"),
                                             f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_backhaul_fault_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_backhaul_fault_alerts")
    t = Tables(spark, root)
    times = t.ran.select("timestamp").unionByName(t.transport.select("timestamp"))
    run_to_end(L.start_backhaul_fault_alerts(
        stream_table(spark, root, "ran_performance"), stream_table(spark, root, "transport_perf"), t.sites,
        f"{run}/out", f"{run}/checkpoint", lateness_covering(times)))
    return L.read_backhaul_fault_alerts(spark, f"{run}/out")


def stream_ingest_ran(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_ran")
    run_to_end(L.start_ran_ingest(stream_table(spark, root, "ran_performance"), f"{run}/table",
                                  f"{run}/checkpoint"))
    return L.read_ingested(spark, f"{run}/table").drop("event_date")


def stream_availability_incidents(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_availability_incidents")
    lateness = lateness_covering(Tables(spark, root).ran)
    run_to_end(I.start_incident_tracker(stream_table(spark, root, "ran_performance"),
                                        f"{run}/out", f"{run}/checkpoint", lateness))
    return I.read_incidents(spark, f"{run}/out")
