"""Service assurance: availability incidents, tickets, repair times and root causes.

Incidents are runs of consecutive breaching hours per cell.  Matching them
with tickets or transport samples is an interval join; every such join here
uses the entity key *and* an hour bucket as its equi-join key (an incident
is expanded into the hours it covers, a ticket or sample falls in exactly
one hour), then checks the exact time range.  A cell with many incidents and
many tickets therefore never produces all incident-ticket pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import AVAILABILITY_TARGET, clean_text, day_of, finite, hour_start, mean
from cellwatch.operators.joins import cell_links
from cellwatch.operators.ranking import top_k
from cellwatch.operators.runs import merge_runs
from cellwatch.plans.reports import hourly_availability

_US_PER_MINUTE = 60_000_000.0
_US_PER_HOUR = 3_600_000_000.0


def availability_incidents(ran: DataFrame, below: float = AVAILABILITY_TARGET) -> DataFrame:
    """Consecutive hours with a cell's mean availability under target, as incidents.

    A healthy hour or a missing hour ends an incident; one that reaches the
    cell's last reported hour is open.
    """
    return incidents_of_hours(hourly_availability(ran), below)


def incidents_of_hours(hourly: DataFrame, below: float = AVAILABILITY_TARGET) -> DataFrame:
    """Incidents from one ``availability`` per ``cell_id`` and hourly ``timestamp``."""
    runs = merge_runs(hourly.where(F.col("availability").isNotNull()), ["cell_id"], "timestamp", "availability",
                      F.col("availability") < below, 60)
    return runs.select("cell_id", "start_time", "end_time", F.col("samples").alias("hours"),
                       F.col("peak_value").alias("min_availability"), "is_open")


def incident_hours(incidents: DataFrame) -> DataFrame:
    """One row per incident and wall-clock hour bucket it overlaps."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_time"))
    return incidents.withColumn(
        "hour", F.explode(F.sequence(hour_start("start_time"), hour_start(last),
                                     F.expr("INTERVAL 1 HOUR"))))


def _minutes_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(_US_PER_MINUTE)


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets once each: rows repeating a ticket id are copies."""
    return tickets.dropDuplicates(["ticket_id"])


def ticket_incident_match(tickets: DataFrame, incidents: DataFrame) -> DataFrame:
    """For every ticket, the incident of its cell it was opened in, if any."""
    t = distinct_tickets(tickets).select("ticket_id", "cell_id", "opened_at",
                                         hour_start("opened_at").alias("hour"))
    hours = incident_hours(incidents).select("cell_id", "hour", "start_time", "end_time")
    cond = ((t.cell_id == hours.cell_id) & (t.hour == hours.hour)
            & (t.opened_at >= hours.start_time) & (t.opened_at < hours.end_time))
    m = t.join(hours, cond, "left")
    return m.select(t.ticket_id, t.cell_id, t.opened_at,
                    hours.start_time.alias("incident_start"),
                    _minutes_between(hours.start_time, t.opened_at).alias("minutes_after_start"))


def incident_detection(incidents: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each incident with the earliest ticket of its cell opened during it (or null)."""
    t = distinct_tickets(tickets).where(F.col("cell_id").isNotNull()).select(
        F.col("cell_id").alias("t_cell"), "opened_at", hour_start("opened_at").alias("t_hour"))
    hours = incident_hours(incidents)
    cond = ((hours.cell_id == t.t_cell) & (hours.hour == t.t_hour)
            & (t.opened_at >= hours.start_time) & (t.opened_at < hours.end_time))
    return (hours.join(t, cond, "left").groupBy(*incidents.columns)
            .agg(F.min("opened_at").alias("first_ticket_at")))


def incident_repair_times(incidents: DataFrame, sites: DataFrame, tickets: DataFrame,
                          by: Sequence[str] = ("region",)) -> DataFrame:
    """Mean time to repair and to detect availability incidents, per group.

    ``by`` names site-table columns (region by default); incidents of cells
    without a site row form the null group.
    """
    by = list(by)
    detected = incident_detection(incidents, tickets).join(
        sites.select("cell_id", *by), "cell_id", "left")
    length_h = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(_US_PER_HOUR)
    delay = _minutes_between(F.col("start_time"), F.col("first_ticket_at"))
    return detected.groupBy(*by).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(~F.col("is_open")).alias("closed_incidents"),
        F.avg(F.when(~F.col("is_open"), length_h)).alias("mttr_hours"),
        F.count("first_ticket_at").alias("detected_incidents"),
        F.avg(delay).alias("mttd_minutes"))


def fault_correlation(ran: DataFrame, sites: DataFrame, transport: DataFrame,
                      min_hours: int = 3, x: str = "cell_availability",
                      y: str = "packet_loss_percent") -> DataFrame:
    """Pearson correlation per backhaul link of a radio KPI of its cells and a link KPI.

    ``x`` is a radio column (cell availability by default), averaged over the
    link's cells each hour; ``y`` is a transport column (packet loss by
    default), averaged over the link's polls each hour.  Both series are
    reduced to one value per link and hour first.  Correlation is null below
    ``min_hours`` pairs or when either side is flat.
    """
    per_cell = (ran.groupBy("cell_id", hour_start("timestamp").alias("hour"))
                .agg(F.sum(finite(x)).alias("s"), F.count(finite(x)).alias("n")))
    cells = (per_cell.join(cell_links(sites), "cell_id", "inner")
             .groupBy("device_id", "interface_id", "hour")
             .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("x")))
    link = (transport.groupBy("device_id", "interface_id", hour_start("timestamp").alias("hour"))
            .agg(mean(y).alias("y")))
    pairs = cells.join(link, ["device_id", "interface_id", "hour"], "inner").where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("device_id", "interface_id").agg(
        F.count(F.lit(1)).alias("hours"), F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    ok = (F.col("hours") >= min_hours) & (F.col("sx") > 0) & (F.col("sy") > 0)
    corr = F.when(ok, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return stats.select("device_id", "interface_id", "hours", corr.alias("correlation"))


def root_cause_links(incidents: DataFrame, sites: DataFrame, transport: DataFrame,
                     loss_above: float = 1.0, k: int = 10) -> DataFrame:
    """Links ranked by how many cell incidents overlap their degraded samples."""
    degraded = (transport.where(finite("packet_loss_percent") > loss_above)
                .select("device_id", "interface_id", "timestamp").distinct()
                .withColumn("hour", hour_start("timestamp")))
    on_link = incident_hours(incidents).join(cell_links(sites), "cell_id", "inner")
    hits = (on_link.join(degraded, ["device_id", "interface_id", "hour"], "inner")
            .where((F.col("timestamp") >= F.col("start_time")) & (F.col("timestamp") < F.col("end_time")))
            .select("device_id", "interface_id", "cell_id", "start_time").distinct())
    per_link = hits.groupBy("device_id", "interface_id").agg(F.count(F.lit(1)).alias("incidents"))
    best = top_k(per_link, [F.desc("incidents"), F.asc("device_id"), F.asc("interface_id")], k)
    return best.select(F.col("rank").cast("int"), "device_id", "interface_id", "incidents")


def team_performance(tickets: DataFrame, target_minutes: float = 240.0) -> DataFrame:
    """Per team: tickets opened and resolved, mean resolution time, share on target."""
    t = distinct_tickets(tickets)
    resolved = F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("opened_at"))
    minutes = F.when(resolved, _minutes_between(F.col("opened_at"), F.col("resolved_at")))
    per = t.select(clean_text("team").alias("team"), minutes.alias("m"))
    return per.groupBy("team").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count("m").alias("resolved"),
        F.avg("m").alias("mean_resolution_minutes"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("m") <= target_minutes), F.count("m"))
        .alias("on_target_pct"))


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Tickets still open at the end of each day, per team.

    Each ticket adds +1 on its opening day and -1 on its resolution day; a
    running sum per team over the days where the count changes gives the
    backlog, which is then spread over the days until the next change.
    Work is proportional to the number of tickets plus the output rows.
    """
    t = distinct_tickets(tickets).select(
        clean_text("team").alias("team"), day_of("opened_at").alias("opened_day"),
        F.when(F.col("resolved_at") >= F.col("opened_at"), day_of("resolved_at")).alias("resolved_day"))
    span = t.agg(F.max("opened_day"))
    last_day = span.scalar()
    events = (t.select("team", F.col("opened_day").alias("day"), F.lit(1).alias("delta"))
              .unionByName(t.where(F.col("resolved_day").isNotNull())
                           .select("team", F.col("resolved_day").alias("day"),
                                   F.lit(-1).alias("delta")))
              .where(F.col("day") <= last_day)
              .groupBy("team", "day").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy("team").orderBy("day")
    steps = (events.withColumn("open_tickets", F.sum("delta").over(
                 w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day)))
    return (steps.where(F.col("open_tickets") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("day"), "team",
                    F.col("open_tickets").cast("bigint")))


__all__ = [
    "availability_incidents", "incident_hours", "ticket_incident_match", "incident_detection",
    "incident_repair_times", "fault_correlation", "root_cause_links", "team_performance",
    "ticket_backlog_daily", "distinct_tickets",
]
