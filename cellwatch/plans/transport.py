"""Backhaul transport reports: device load, link capacity, degradation periods
and the pairing of cells with their links.

One aggregation router may carry a large share of all polls over many
interfaces; every per-poll operation is therefore keyed by device *and*
interface (never by device alone), and per-device results are plain
aggregates that Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import day_of, finite, hour_start, mean, nonneg, percent
from cellwatch.operators.joins import cell_links
from cellwatch.operators.runs import merge_runs
from cellwatch.plans.trends import linear_projection


def device_hourly_load(transport: DataFrame) -> DataFrame:
    """Hourly load per transport device across all its interfaces."""
    return transport.groupBy("device_id", hour_start("timestamp").alias("hour")).agg(
        F.count_distinct("interface_id").alias("interfaces"),
        F.count(F.lit(1)).alias("polls"),
        mean("bandwidth_utilization_in").alias("avg_util_in"),
        F.max(finite("bandwidth_utilization_in")).alias("max_util_in"),
        mean("latency_ms").alias("avg_latency_ms"),
        F.sum(nonneg("interface_discards_in")).alias("discards_in"))


def link_utilization_p95(transport: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Daily nearest-rank 95th percentile of inbound utilization per interface.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches the percentile, i.e. the value at rank ``ceil(0.95 * n)``.  Its
    buffer holds one count per distinct value, built map-side, so repeated
    polls never grow it.
    """
    x = F.col("bandwidth_utilization_in")
    rows = transport.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return rows.groupBy("device_id", "interface_id", day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.expr(f"percentile_disc({percentile}) WITHIN GROUP (ORDER BY bandwidth_utilization_in)")
        .alias("p95_util_in"),
        F.max(x).alias("max_util_in"))


def link_capacity_forecast(transport: DataFrame, level: float = 80.0,
                           horizon_days: int = 30) -> DataFrame:
    """When each backhaul interface's busy-period utilization reaches ``level``.

    The daily 95th percentile of inbound utilization (see
    :func:`link_utilization_p95`) is fitted with a straight line per
    interface.  ``days_to_80`` (named for ``level``) counts days from the interface's last day
    until the line reaches the level: 0 when it already has, null when the
    line is not rising or fewer than two days are known.  The last observed
    daily percentile is given beside the projection.
    """
    daily = link_utilization_p95(transport).where(F.col("p95_util_in").isNotNull())
    days_to = f"days_to_{level:g}"
    fc = linear_projection(daily, ["device_id", "interface_id"], "p95_util_in", horizon_days,
                           {days_to: level},
                           [F.max("day").alias("last_day"),
                            F.max_by("p95_util_in", "day").alias("last_p95_util_in")])
    return fc.select("device_id", "interface_id", "days", "last_day", "last_p95_util_in",
                     "slope_per_day", F.col("projected").alias(f"projected_p95_{horizon_days}d"), days_to)


def link_degradation_periods(transport: DataFrame, loss_above: float = 1.0,
                             poll_minutes: int = 15) -> DataFrame:
    """Consecutive degraded polls of each interface merged into periods."""
    polls = (transport.groupBy("device_id", "interface_id", "timestamp")
             .agg(mean("packet_loss_percent").alias("loss"))
             .where(F.col("loss").isNotNull()))
    runs = merge_runs(polls, ["device_id", "interface_id"], "timestamp", "loss",
                      F.col("loss") > loss_above, poll_minutes, peak="max")
    return runs.select("device_id", "interface_id", "start_time", "end_time",
                       F.col("samples").alias("polls"), F.col("peak_value").alias("peak_loss_pct"),
                       "is_open")


def link_hourly(transport: DataFrame) -> DataFrame:
    """Per interface and hour: mean loss, mean latency, peak inbound utilization."""
    return transport.groupBy("device_id", "interface_id", hour_start("timestamp").alias("hour")).agg(
        F.avg("packet_loss_percent").alias("avg_loss_pct"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("bandwidth_utilization_in").alias("max_util_in"))


def cell_backhaul_hourly(ran: DataFrame, sites: DataFrame, transport: DataFrame) -> DataFrame:
    """Each cell's hourly radio KPIs beside the hourly KPIs of its backhaul link.

    Both sides are reduced to one row per entity and hour before the join,
    which is then an equi-join on (device, interface, hour).
    """
    cells = (ran.groupBy("cell_id", hour_start("timestamp").alias("hour"))
             .agg(percent(F.sum("rrc_connestabsucc"), F.sum("rrc_connestabatt"))
                  .alias("rrc_success_rate"),
                  mean("cell_availability").alias("avg_availability")))
    linked = cells.join(cell_links(sites, require_device=False), "cell_id", "left")
    return (linked.join(link_hourly(transport), ["device_id", "interface_id", "hour"], "left")
            .select("cell_id", "hour", "device_id", "interface_id", "rrc_success_rate",
                    "avg_availability", "avg_loss_pct", "avg_latency_ms", "max_util_in"))


__all__ = [
    "device_hourly_load", "link_utilization_p95", "link_capacity_forecast",
    "link_degradation_periods", "link_hourly",
    "cell_backhaul_hourly",
]
