"""Outages seen from the network: events per backhaul device, and the traffic that sites lose.

A cell is down in an hour if its mean availability is under target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import AVAILABILITY_TARGET, clean_key, epoch_micros, finite, hour_start, mean, percent
from cellwatch.operators.joins import cell_links, with_sites

_HOUR_US = 3_600_000_000


def cell_hours(ran: DataFrame) -> DataFrame:
    """Mean availability and connection attempts of every cell and whole hour."""
    return ran.groupBy("cell_id", hour_start("timestamp").alias("hour")).agg(
        mean("cell_availability").alias("availability"), F.avg("rrc_connestabatt").alias("attempts"))


def network_outage_events(ran: DataFrame, sites: DataFrame, transport: DataFrame,
                          below: float = AVAILABILITY_TARGET, loss_above: float = 1.0) -> DataFrame:
    """Outages of the cells behind one backhaul device, merged into events.

    An event lasts as long as some cell of the device is down in every hour.
    Its probable cause is ``backhaul`` if the link of a cell lost packets while
    that cell was down, else ``radio``.  Cells without a device are left out.

    Events are told apart over one row per device and hour, so a device with
    very many cells sends no more rows into its window than the time span has hours.
    """
    down = (cell_hours(ran).where(F.col("availability") < below).join(cell_links(sites), "cell_id")
            .join(sites.select("cell_id", "site_id"), "cell_id"))
    lossy = (transport.where(finite("packet_loss_percent") > loss_above)
             .select(clean_key("device_id").alias("device_id"), clean_key("interface_id").alias("interface_id"),
                     hour_start("timestamp").alias("hour")).distinct().withColumn("lossy", F.lit(True)))
    down = down.join(lossy, ["device_id", "interface_id", "hour"], "left")
    # Hours in a row keep the same distance to their number.
    number = F.row_number().over(Window.partitionBy("device_id").orderBy("hour"))
    hours = down.groupBy("device_id", "hour").agg(
        F.count("*").alias("cell_hours"), F.min("availability").alias("min_availability"),
        F.coalesce(F.bool_or("lossy"), F.lit(False)).alias("lossy")).withColumn(
            "event", epoch_micros("hour") - number * F.lit(_HOUR_US))
    events = hours.groupBy("device_id", "event").agg(
        F.min("hour").alias("start_time"), F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("end_time"),
        F.sum("cell_hours").alias("cell_hours"), F.min("min_availability").alias("min_availability"),
        F.count_if("lossy").alias("lossy_hours"))
    extent = (down.join(hours.select("device_id", "hour", "event"), ["device_id", "hour"])
              .groupBy("device_id", "event").agg(F.count_distinct("cell_id").alias("cells"),
                                                 F.count_distinct("site_id").alias("sites")))
    return events.join(extent, ["device_id", "event"]).select(
        "device_id", "start_time", "end_time", "cells", "sites", "cell_hours", "min_availability", "lossy_hours",
        F.when(F.col("lossy_hours") > 0, "backhaul").otherwise("radio").alias("probable_cause"))


def outage_traffic_loss(ran: DataFrame, sites: DataFrame, below: float = AVAILABILITY_TARGET) -> DataFrame:
    """Connection attempts that each site lost while its cells were down.

    What a cell would have served is its mean over its healthy hours at the
    same hour of day.  A cell without such an hour counts as down but adds no
    attempts.  A site may have gained attempts, which gives a negative loss.
    """
    same_hour = Window.partitionBy("cell_id", F.hour("hour"))
    usual = F.avg(F.when(F.col("availability") >= below, F.col("attempts"))).over(same_hour)
    down = cell_hours(ran).withColumn("usual", usual).where(F.col("availability") < below)
    known = F.col("usual").isNotNull() & F.col("attempts").isNotNull()
    cells = down.groupBy("cell_id").agg(
        F.count("*").alias("hours"), F.sum(F.when(known, F.col("usual"))).alias("expected"),
        F.sum(F.when(known, F.col("usual") - F.col("attempts"))).alias("lost"))
    return with_sites(cells, sites, ["site_id"]).groupBy("site_id").agg(
        F.count("cell_id").alias("cells"), F.sum("hours").alias("down_hours"),
        F.sum("expected").alias("expected_attempts"), F.sum("lost").alias("lost_attempts")).withColumn(
            "lost_pct", percent("lost_attempts", "expected_attempts"))
