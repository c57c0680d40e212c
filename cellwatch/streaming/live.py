"""Live KPIs, alerts and ingest over the counter streams.

Every ``start_*`` function returns a running ``StreamingQuery``; its
``checkpoint`` folder holds offsets and state, so stopping and starting the
same query resumes where it left off without losing or repeating rows.
``trigger`` defaults to processing what is available and stopping; pass
``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.functions import (
    AVAILABILITY_TARGET,
    PRB_TARGET,
    RRC_TARGET,
    THROUGHPUT_TARGET,
    clean_key,
    clean_text,
    finite,
    mean,
    percent,
    prb_severity,
)
from cellwatch.operators.joins import cell_links, with_sites
from cellwatch.operators.partial import Largest, Mean, Rows, combine
from cellwatch.sources.validate import with_reject_reason
from cellwatch.streaming.common import (all_batches, compact_batches, event_time, latest_per_key, start_query, to_wall_clock,
                                        versioned_batches)

INTERFACE_KEY = ["device_id", "interface_id", "window_start"]
DEVICE_LOAD = [Rows("polls"), Mean("avg_util_in", "bandwidth_utilization_in"),
               Largest("max_util_in", "bandwidth_utilization_in"), Mean("avg_loss_pct", "packet_loss_percent")]


def cell_kpi_windows(stream: DataFrame, window: str = "1 hour", lateness: str = "2 hours",
                     *, slide: str | None = None, by: Sequence[str] = ("technology",),
                     sites: DataFrame | None = None) -> DataFrame:
    """Radio KPIs per event-time window and group.

    ``by`` names ``technology`` (from the samples, trimmed and upper-cased)
    and any site-table columns (``site_id``, ``city``, ``region``); those
    need ``sites``, joined to the stream as a static table on ``cell_id``
    (cells without a site row form the null group).  Windows tumble, or
    slide every ``slide`` when it is given.  Identical rows count once: they
    are dropped while the watermark still covers them (``lateness``), then
    the window aggregate is updated.
    """
    by = list(by)
    site_cols = [c for c in by if c != "technology"]
    if site_cols and sites is None:
        raise ValueError(f"grouping by {site_cols} needs the site table")
    columns = stream.columns
    rows = (stream.withColumn("_et", event_time("timestamp"))
            .withWatermark("_et", lateness)
            .dropDuplicates([*columns, "_et"]))
    if site_cols:
        rows = with_sites(rows, sites, site_cols)
    keys = [clean_text("technology").alias("technology") if c == "technology" else F.col(c)
            for c in by]
    win = F.window("_et", window, slide) if slide else F.window("_et", window)
    agg = rows.groupBy(win.alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("rrc_connestabsucc").alias("_rs"), F.sum("rrc_connestabatt").alias("_ra"),
        F.sum("handover_successes").alias("_hs"), F.sum("handover_attempts").alias("_ha"),
        mean("dl_prb_utilization").alias("avg_dl_prb"),
        mean("cell_availability").alias("avg_availability"),
        mean("dl_throughput_mbps").alias("avg_dl_throughput"))
    return agg.select(to_wall_clock(F.col("w.start")).alias("window_start"), *by, "samples",
                      percent("_rs", "_ra").alias("rrc_success_rate"),
                      percent("_hs", "_ha").alias("ho_success_rate"),
                      "avg_dl_prb", "avg_availability", "avg_dl_throughput")


def start_cell_kpis(stream: DataFrame, out: str, checkpoint: str, window: str = "1 hour",
                    lateness: str = "2 hours", trigger: dict | None = None, *,
                    slide: str | None = None, by: Sequence[str] = ("technology",),
                    sites: DataFrame | None = None, closed_only: bool = False) -> StreamingQuery:
    """Keep the live windowed KPI table at ``out`` up to date.

    Windows are revised while rows arrive.  With ``closed_only`` each window is
    written once, when the watermark has passed its end.
    """
    kpis = cell_kpi_windows(stream, window, lateness, slide=slide, by=by, sites=sites)
    writer = (kpis.writeStream.outputMode("append" if closed_only else "update")
              .foreachBatch(versioned_batches(out)).option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def read_cell_kpis(spark: SparkSession, out: str, by: Sequence[str] = ("technology",)) -> DataFrame:
    """The newest version of each window and group written by :func:`start_cell_kpis`."""
    return latest_per_key(spark, out, ["window_start", *by])


def distinct_polls(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Each transport poll once; identical ones are dropped while the watermark still covers them."""
    return (stream.withColumn("_et", event_time("timestamp"))
            .withWatermark("_et", lateness)
            .dropDuplicates([*stream.columns, "_et"]))


def interface_load(polls: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Sums per device, interface and event-time window.

    :func:`read_device_load` combines the interfaces, so that a hub with very
    many of them is spread over the cluster while it is counted.
    """
    agg = combine(polls, ["device_id", "interface_id", F.window("_et", window).alias("w")], DEVICE_LOAD)
    return agg.select(to_wall_clock(F.col("w.start")).alias("window_start"), "*").drop("w")


def start_device_load(stream: DataFrame, out: str, checkpoint: str, window: str = "15 minutes",
                      lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's new polls to the windowed sums at ``out``.

    The state holds the polls seen, to tell repeats; the sums need none.
    """
    write = versioned_batches(out)
    writer = (distinct_polls(stream, lateness).writeStream.outputMode("append")
              .foreachBatch(lambda polls, batch_id: write(interface_load(polls, window), batch_id))
              .option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def read_device_load(spark: SparkSession, out: str) -> DataFrame:
    """Load per transport device and window, from the sums that the batches hold for its interfaces."""
    return all_batches(spark, out).groupBy("device_id", "window_start").agg(
        DEVICE_LOAD[0].final(), F.countDistinct("interface_id").alias("interfaces"), *[m.final() for m in DEVICE_LOAD[1:]])


def compact_device_load(spark: SparkSession, out: str) -> None:
    """Fold the finished batches of :func:`start_device_load` into one row per interface and window."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in (*INTERFACE_KEY, "batch_id")]
        return rows.groupBy(*INTERFACE_KEY).agg(
            F.max("batch_id").alias("batch_id"), *[(F.max(c) if c.endswith("__m") else F.sum(c)).alias(c) for c in sums])
    compact_batches(spark, out, INTERFACE_KEY, merge)


def kpi_alerts(stream: DataFrame, sites: DataFrame) -> DataFrame:
    """One alert per sample and missed service target, with severity and geography.

    Stateless: each sample is checked on its own and joined to the (static)
    inventory, so alerts flow out as soon as their sample arrives.
    """
    rrc = percent("rrc_connestabsucc", "rrc_connestabatt")
    prb, avail, thr = (finite("dl_prb_utilization"), finite("cell_availability"),
                       finite("dl_throughput_mbps"))
    alert = F.struct
    checks = F.array(
        F.when(rrc < RRC_TARGET, alert(F.lit("rrc").alias("target"), rrc.alias("value"))),
        F.when(prb >= PRB_TARGET, alert(F.lit("prb").alias("target"), prb.alias("value"))),
        F.when(avail < AVAILABILITY_TARGET,
               alert(F.lit("availability").alias("target"), avail.alias("value"))),
        F.when(thr < THROUGHPUT_TARGET, alert(F.lit("throughput").alias("target"), thr.alias("value"))))
    alerts = (stream.select("timestamp", "cell_id", prb_severity("dl_prb_utilization").alias("prb_severity"),
                            F.explode(F.filter(checks, lambda a: a.isNotNull())).alias("a"))
              .join(sites.select("cell_id", "region", "city"), "cell_id", "left"))
    return alerts.select("timestamp", "cell_id", F.col("a.target").alias("target"),
                         F.col("a.value").alias("value"), "prb_severity", "region", "city")


def start_kpi_alerts(stream: DataFrame, sites: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    writer = (kpi_alerts(stream, sites).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def transport_loss_alerts(stream: DataFrame, loss_above: float = 1.0) -> DataFrame:
    """Interface polls with packet loss above the threshold, as stored."""
    return (stream.where(finite("packet_loss_percent") > loss_above)
            .select("device_id", "interface_id", "timestamp", "packet_loss_percent", "latency_ms"))


def start_transport_loss_alerts(stream: DataFrame, out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    writer = (transport_loss_alerts(stream).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def backhaul_fault_alerts(radio: DataFrame, transport: DataFrame, sites: DataFrame, lateness: str = "2 hours",
                          loss_above: float = 1.0) -> DataFrame:
    """Radio samples under the availability target, each with the lossy polls of its cell's link in the hour from then on.

    Both inputs are streams, and either may arrive first.  Only samples and
    polls that could make an alert are kept as state, repeated ones once, and
    they are dropped when the watermarks (``lateness`` behind the newest time
    of each stream) show that no match can come any more.
    """
    low = (radio.where(finite("cell_availability") < AVAILABILITY_TARGET)
           .select("cell_id", F.col("timestamp").alias("sample_time"), "cell_availability", event_time("timestamp").alias("_sampled"))
           .withWatermark("_sampled", lateness).dropDuplicates(["cell_id", "_sampled", "cell_availability"])
           .join(cell_links(sites), "cell_id"))
    lossy = (transport.where(finite("packet_loss_percent") > loss_above)
             .select(clean_key("device_id").alias("_device"), clean_key("interface_id").alias("_interface"),
                     F.col("timestamp").alias("poll_time"), "packet_loss_percent", event_time("timestamp").alias("_polled"))
             .withWatermark("_polled", lateness).dropDuplicates(["_device", "_interface", "_polled", "packet_loss_percent"]))
    same_link = (F.col("device_id") == F.col("_device")) & (F.col("interface_id") == F.col("_interface"))
    in_time = (F.col("_polled") >= F.col("_sampled")) & (F.col("_polled") < F.col("_sampled") + F.expr("INTERVAL 1 HOUR"))
    return low.join(lossy, same_link & in_time).select(
        "cell_id", "sample_time", "cell_availability", "device_id", "interface_id", "poll_time", "packet_loss_percent")


def start_backhaul_fault_alerts(radio: DataFrame, transport: DataFrame, sites: DataFrame, out: str, checkpoint: str,
                                lateness: str = "2 hours", trigger: dict | None = None) -> StreamingQuery:
    alerts = backhaul_fault_alerts(radio, transport, sites, lateness)
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    return start_query(radio.sparkSession, writer, trigger)


def read_backhaul_fault_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written by :func:`start_backhaul_fault_alerts`, also if there are none."""
    return spark.read.schema("cell_id string, sample_time timestamp_ntz, cell_availability double, device_id string, "
                             "interface_id string, poll_time timestamp_ntz, packet_loss_percent double").parquet(out)


def start_ran_ingest(stream: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append radio rows to ``table``, partitioned by load status and date.

    One pass over the source judges every row; :func:`read_ingested` and
    :func:`read_rejected` prune to their partitions.  The file sink's commit
    log lets a restart resume without loss or duplicates.
    """
    checked = with_reject_reason(stream, "ran_performance").withColumns({
        "load_status": F.when(F.col("reject_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")),
        "event_date": F.to_date("timestamp")})
    writer = (checked.writeStream.outputMode("append").format("parquet").partitionBy("load_status", "event_date")
              .option("path", table).option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The valid rows stored by :func:`start_ran_ingest`."""
    return spark.read.parquet(table).where("load_status = 'loaded'").drop("load_status", "reject_reason")


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """The invalid rows set aside by :func:`start_ran_ingest`, with their reason."""
    return spark.read.parquet(table).where("load_status = 'rejected'").drop("load_status")
