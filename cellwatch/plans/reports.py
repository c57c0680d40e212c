"""Radio network reports: the operations team's standing questions.

Each report takes DataFrames and returns a lazy DataFrame.  Reports over
"the last 24 hours" anchor the window on the newest sample in the fact table,
not on the clock, so a late-arriving feed still yields a full day.

Reports by site, region or city first combine samples per cell (and period),
then join the cell inventory, so the join moves one row per cell instead of
one per sample; reports at hourly grain join samples directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import (
    AVAILABILITY_TARGET,
    RRC_TARGET,
    THROUGHPUT_TARGET,
    clean_text,
    day_of,
    hour_start,
    mean,
    percent,
    prb_severity,
    target_flags,
)
from cellwatch.operators.joins import with_site_inner, with_sites
from cellwatch.operators.partial import Entities, Mean, Rate, Rows, combine, finish, single_level
from cellwatch.operators.ranking import top_k, top_k_per_group
from cellwatch.operators.windowing import anchor_time, trailing_window
from cellwatch.session import stored

RRC = Rate("rrc_success_rate", "rrc_connestabsucc", "rrc_connestabatt")
HO = Rate("ho_success_rate", "handover_successes", "handover_attempts")
DL_PRB = Mean("avg_dl_prb", "dl_prb_utilization")
UL_PRB = Mean("avg_ul_prb", "ul_prb_utilization")
DL_THR = Mean("avg_dl_throughput", "dl_throughput_mbps")
UL_THR = Mean("avg_ul_throughput", "ul_throughput_mbps")
AVAIL = Mean("avg_availability", "cell_availability")


def _tech() -> Column:
    return clean_text("technology").alias("technology")


def low_rrc_cells(ran: DataFrame, sites: DataFrame, below: float = RRC_TARGET,
                  hours: int = 24) -> DataFrame:
    """Cells whose connection setup success rate is under target, with geography."""
    per_cell = single_level(trailing_window(ran, hours), ["cell_id"], [RRC])
    low = per_cell.where(F.col("rrc_success_rate") < below)
    return with_sites(low, sites).select("cell_id", "site_id", "city", "region",
                                         "rrc_success_rate")


def top_congested_sites(ran: DataFrame, sites: DataFrame, k: int = 10,
                        hours: int = 24) -> DataFrame:
    """The k sites with the highest mean downlink PRB use, with severity."""
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], [DL_PRB])
    per_site = finish(with_site_inner(per_cell, sites), ["site_id"], [DL_PRB])
    best = top_k(per_site, [F.desc_nulls_last("avg_dl_prb"), F.asc("site_id")], k)
    return best.select(F.col("rank").cast("int"), "site_id", "avg_dl_prb",
                       prb_severity("avg_dl_prb").alias("prb_severity"))


def throughput_by_technology(ran: DataFrame, hours: int = 24) -> DataFrame:
    """4G against 5G mean downlink and uplink throughput."""
    return single_level(trailing_window(ran, hours).withColumn("technology", _tech()),
                        ["technology"], [DL_THR, UL_THR, Rows("samples")])


def prb_by_region(ran: DataFrame, sites: DataFrame, hours: int = 24) -> DataFrame:
    """Mean downlink and uplink PRB use per region; unknown region kept as null."""
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], [DL_PRB, UL_PRB])
    return finish(with_sites(per_cell, sites, ["region"]), ["region"], [DL_PRB, UL_PRB])


def city_hourly_performance(ran: DataFrame, sites: DataFrame, city: str = "Marvela",
                            hours: int = 24) -> DataFrame:
    """One city's radio KPIs hour by hour over the network's last day.

    The window is anchored on the whole table, so a city that stopped
    reporting gives no rows rather than an older day.
    """
    city_cells = sites.where(clean_text("city") == F.upper(F.trim(F.lit(city)))).select("cell_id")
    rows = trailing_window(ran, hours).join(city_cells, "cell_id", "left_semi")
    return single_level(rows, [F.col("timestamp").alias("hour")],
                        [RRC, DL_PRB, UL_PRB, DL_THR, UL_THR, AVAIL, HO])


def low_availability_sites(ran: DataFrame, sites: DataFrame,
                           below: float = AVAILABILITY_TARGET, hours: int = 24) -> DataFrame:
    """Sites whose mean cell availability is under target."""
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], [AVAIL])
    per_site = finish(with_site_inner(per_cell, sites), ["site_id"], [AVAIL])
    return per_site.where(F.col("avg_availability") < below)


def network_kpi_summary(ran: DataFrame, sites: DataFrame, hours: int = 24) -> DataFrame:
    """Headline KPIs of the last day, plus the number of cells in inventory.

    ``total_sites`` counts distinct cells of the whole inventory (the
    metric's historical name); it is a scalar subquery, not a join.
    """
    kpis = single_level(trailing_window(ran, hours), [],
                        [RRC, DL_PRB, UL_PRB, DL_THR, UL_THR, AVAIL, HO])
    total = sites.select(F.count_distinct("cell_id")).scalar()
    return kpis.select("*", total.alias("total_sites"))


def kpis_by_region_technology(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Every semantic-model radio KPI by region and technology, whole history."""
    metrics = [RRC, HO, DL_PRB, UL_PRB, DL_THR, UL_THR, AVAIL]
    per_cell = combine(ran, ["cell_id", _tech()], metrics)
    out = finish(with_sites(per_cell, sites, ["region"]), ["region", "technology"],
                 [Entities("cells"), *metrics])
    return out


def prb_severity_counts(ran: DataFrame, hours: int = 24) -> DataFrame:
    """Samples of the last day per downlink PRB severity (null severity kept)."""
    return (trailing_window(ran, hours)
            .groupBy(prb_severity("dl_prb_utilization").alias("prb_severity"))
            .agg(F.count(F.lit(1)).alias("samples")))


def sample_target_flags(ran: DataFrame, hours: int = 24) -> DataFrame:
    """Every sample of the last day marked against the four service targets."""
    flags = target_flags(percent("rrc_connestabsucc", "rrc_connestabatt"),
                         F.col("dl_prb_utilization"), F.col("cell_availability"),
                         F.col("dl_throughput_mbps"))
    return trailing_window(ran, hours).select(
        "timestamp", "cell_id", *[c.alias(n) for n, c in flags.items()])


def worst_cells_per_region(ran: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """The k cells with the lowest connection success rate in each region."""
    per_cell = single_level(ran, ["cell_id"], [RRC]).where(F.col("rrc_success_rate").isNotNull())
    ranked = top_k_per_group(with_sites(per_cell, sites, ["region"]), ["region"],
                             [F.asc("rrc_success_rate"), F.asc("cell_id")], k)
    return ranked.select("region", F.col("rank").cast("int"), "cell_id", "rrc_success_rate")


def city_daily_kpis(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily KPIs per city, city names matched regardless of case and blanks."""
    metrics = [RRC, DL_PRB, DL_THR, AVAIL]
    per_cell = combine(ran, ["cell_id", day_of("timestamp").alias("day")], metrics)
    dim = sites.select("cell_id", clean_text("city").alias("city"))
    return finish(per_cell.join(dim, "cell_id", "left"), ["city", "day"],
                  [Entities("cells"), *metrics])


def region_hourly_kpis(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly KPIs per region and technology, the base of trend charts."""
    rows = with_sites(ran, sites, ["region"])
    return single_level(rows, ["region", _tech(), hour_start("timestamp").alias("hour")],
                        [Rows("samples"), RRC, DL_PRB, DL_THR, AVAIL])


def cell_daily_kpis(ran: DataFrame) -> DataFrame:
    """Every radio KPI per cell and day."""
    return single_level(
        ran, ["cell_id", day_of("timestamp").alias("day")],
        [Rows("samples"), RRC, HO, DL_PRB, UL_PRB, DL_THR, UL_THR, AVAIL,
         Mean("avg_erab_rate", "erab_estabsuccrate"),
         Mean("avg_pdu_rate", "pdu_sessestabsuccrate")])


def handover_success_by_site(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily handover volume and success rate per site."""
    per_cell = (ran.groupBy("cell_id", day_of("timestamp").alias("day"))
                .agg(F.sum("handover_attempts").alias("a"),
                     F.sum("handover_successes").alias("s")))
    per_site = (with_site_inner(per_cell, sites).groupBy("site_id", "day")
                .agg(F.sum("a").alias("ho_attempts"), F.sum("s").alias("ho_successes")))
    return per_site.withColumn("ho_success_rate", percent("ho_successes", "ho_attempts"))


def hourly_availability(ran: DataFrame) -> DataFrame:
    """One row per cell and timestamp: mean availability of its samples.

    Repeated and re-sent samples are combined map-side before the shuffle,
    so a burst of copies of one sample never lands whole in one task.
    """
    return (ran.groupBy("cell_id", "timestamp")
            .agg(mean("cell_availability").alias("availability")))


def daily_cell_downtime(ran: DataFrame) -> DataFrame:
    """Daily downtime minutes and mean availability per cell.

    An hour at availability ``a`` contributes ``(100 - a) * 0.6`` minutes;
    hours without data add nothing.
    """
    hourly = (ran.groupBy("cell_id", day_of("timestamp").alias("day"), "timestamp")
              .agg(mean("cell_availability").alias("a"))
              .withColumn("a", F.when(F.col("a").isNotNull(), F.least(F.greatest("a", F.lit(0.0)), F.lit(100.0)))))
    return hourly.groupBy("cell_id", "day").agg(
        F.count("a").alias("hours_reported"),
        F.avg("a").alias("avg_availability"),
        F.sum((F.lit(100.0) - F.col("a")) * F.lit(0.6)).alias("downtime_minutes"))


def cell_busy_hour(ran: DataFrame) -> DataFrame:
    """Each cell's busy hour of day (highest mean attempts; ties to the earlier hour)."""
    by_hour = (ran.groupBy("cell_id", F.hour("timestamp").alias("h"))
               .agg(F.avg("rrc_connestabatt").alias("att"), mean("dl_prb_utilization").alias("prb"))
               .where(F.col("att").isNotNull()))
    best = by_hour.groupBy("cell_id").agg(
        F.max(F.struct(F.col("att"), (-F.col("h")).alias("neg_h"), F.col("prb"))).alias("b"))
    return best.select("cell_id", (-F.col("b.neg_h")).cast("int").alias("busy_hour"),
                       F.col("b.att").alias("busy_hour_avg_attempts"),
                       F.col("b.prb").alias("busy_hour_avg_dl_prb"))


def approx_reporting_cells(ran: DataFrame, sites: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reporting cells per region and day.

    A mergeable HLL sketch per group is built map-side and merged after the
    shuffle; with ``lg_k = 14`` the relative error is about 0.8 percent and
    small groups are counted exactly.  Samples are reduced to one row per cell
    and day before they meet the sites.
    """
    reporting = ran.select("cell_id", day_of("timestamp").alias("day")).distinct()
    return (with_sites(reporting, sites, ["region"]).groupBy("region", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cell_id", lg_k)).alias("reporting_cells")))


def reporting_sketches(ran: DataFrame, sites: DataFrame, lg_k: int = 14) -> DataFrame:
    """A small summary of the cells that reported, per region and whole hour.

    Theta sketches can be united, intersected and subtracted, so any two
    periods can be compared from their summaries alone.  Up to ``2**lg_k``
    cells are counted exactly.
    """
    reporting = ran.select("cell_id", hour_start("timestamp").alias("hour")).distinct()
    return (with_sites(reporting, sites, ["region"]).groupBy("region", "hour")
            .agg(F.theta_sketch_agg("cell_id", lg_k).alias("cells")))


def reporting_changes(sketches: DataFrame) -> DataFrame:
    """Cells per region that reported in each hour, and that stopped or began since the hour before."""
    newest = sketches.agg(F.max("hour")).scalar()
    none = F.lit(None).cast("binary")
    now = sketches.select("region", "hour", F.col("cells").alias("now"), none.alias("before"))
    before = sketches.select("region", F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"), none.alias("now"),
                             F.col("cells").alias("before"))
    both = now.unionByName(before.where(F.col("hour") <= newest)).groupBy("region", "hour").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))

    def only(a: str, b: str) -> Column:
        """Cells in the first summary that are not in the second."""
        known = F.when(F.col(b).isNull(), F.theta_sketch_estimate(a)).otherwise(F.theta_sketch_estimate(F.theta_difference(a, b)))
        return F.coalesce(known, F.lit(0)).cast("long")

    return both.select("region", "hour", F.coalesce(F.theta_sketch_estimate("now"), F.lit(0)).cast("long").alias("reporting"),
                       only("before", "now").alias("stopped"), only("now", "before").alias("began"))


def approx_throughput_quantiles(ran: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of downlink throughput per technology.

    Rank error is at most ``1 / accuracy`` of the group size.
    """
    x = F.col("dl_throughput_mbps")
    rows = (ran.select(_tech(), x)
            .where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))))
    q = F.percentile_approx(x, [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy("technology").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("technology", "samples", F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def latest_cell_status(ran: DataFrame) -> DataFrame:
    """Each cell's newest sample, with PRB severity and whether all targets are met.

    The newest time of each cell is stored first, so that Spark knows how small
    that table is and filters the history with it before anything is shuffled.
    """
    last = stored(ran.groupBy(F.col("cell_id").alias("cell")).agg(F.max("timestamp").alias("last_timestamp")),
                  "newest-samples")
    newest = ran.join(last, ran["cell_id"].eqNullSafe(last["cell"])
                      & ran["timestamp"].eqNullSafe(last["last_timestamp"]))
    flat = newest.groupBy("cell_id", "last_timestamp").agg(
        percent(F.sum("rrc_connestabsucc"), F.sum("rrc_connestabatt")).alias("rrc_success_rate"),
        mean("dl_prb_utilization").alias("dl_prb"), mean("cell_availability").alias("availability"),
        mean("dl_throughput_mbps").alias("dl_throughput"))
    flags = target_flags(F.col("rrc_success_rate"), F.col("dl_prb"), F.col("availability"),
                         F.col("dl_throughput"))
    meets = flags["rrc_ok"] & flags["prb_ok"] & flags["availability_ok"] & flags["throughput_ok"]
    return flat.select("*", prb_severity("dl_prb").alias("prb_severity"),
                       meets.alias("meets_all_targets"))


def silent_cells(ran: DataFrame, sites: DataFrame, hours: int = 24) -> DataFrame:
    """Active inventory cells with no sample in the last day, and when they last reported."""
    t = anchor_time(ran)
    last = ran.groupBy("cell_id").agg(F.max("timestamp").alias("last_seen"))
    active = sites.where(F.lower(F.trim("status")) == "active").select("cell_id", "site_id")
    lo = F.timestamp_add("HOUR", F.lit(-hours), t)
    return (active.join(last, "cell_id", "left")
            .where(F.col("last_seen").isNull() | (F.col("last_seen") < lo))
            .select("cell_id", "site_id", "last_seen"))


QOE_PARTS = ("rrc_success_rate", "avg_availability", "ho_success_rate", "throughput_score")


def qoe_score(ran: DataFrame, sites: DataFrame, hours: int = 24,
              throughput_target: float = THROUGHPUT_TARGET,
              by: Sequence[str] = ("site_id",),
              weights: Mapping[str, float] | None = None) -> DataFrame:
    """0-100 quality-of-experience score per group from four weighted parts.

    Parts: connection success, availability, handover success and
    ``min(100, 100 * mean throughput / target)``.  The score is the weighted
    mean of the parts that are not null (equal weights unless ``weights``
    names some of :data:`QOE_PARTS`).  ``by`` names site-table columns
    (site, city, region, ...); cells without a site row are left out.
    """
    by = list(by)
    unknown = sorted(set(weights or {}) - set(QOE_PARTS))
    if unknown:
        raise ValueError(f"unknown QoE parts {unknown}; choose from {list(QOE_PARTS)}")
    w = {p: 1.0 for p in QOE_PARTS}
    w.update(weights or {})
    metrics = [RRC, AVAIL, HO, DL_THR]
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], metrics)
    per_group = finish(with_site_inner(per_cell, sites, by), by, metrics)
    share = F.lit(100.0) * F.col("avg_dl_throughput") / F.lit(throughput_target)
    thr = F.when(share.isNotNull(), F.least(F.lit(100.0), share))
    scored = per_group.withColumn("throughput_score", thr)
    total = sum((F.coalesce(F.col(p) * F.lit(float(w[p])), F.lit(0.0)) for p in QOE_PARTS),
                F.lit(0.0))
    present = sum((F.when(F.col(p).isNotNull(), F.lit(float(w[p]))).otherwise(F.lit(0.0))
                   for p in QOE_PARTS), F.lit(0.0))
    return scored.select(*by, *QOE_PARTS, F.try_divide(total, present).alias("qoe_score"))


def site_map_layer(ran: DataFrame, sites: DataFrame, hours: int = 24) -> DataFrame:
    """Per-site position and last-day KPIs with PRB severity, behind the network map."""
    metrics = [RRC, DL_PRB, AVAIL]
    inventory = (sites.where(F.col("site_id").isNotNull()).groupBy("site_id")
                 .agg(F.count(F.lit(1)).alias("cells"), F.avg("location_lat").alias("latitude"),
                      F.avg("location_lon").alias("longitude")))
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], metrics)
    kpis = finish(with_site_inner(per_cell, sites), ["site_id"], metrics)
    return (inventory.join(kpis, "site_id", "left")
            .select("site_id", "cells", "latitude", "longitude", "rrc_success_rate",
                    "avg_dl_prb", "avg_availability",
                    prb_severity("avg_dl_prb").alias("prb_severity")))


def grid_map_layer(ran: DataFrame, sites: DataFrame, grid_deg: float = 0.1,
                   hours: int = 24) -> DataFrame:
    """Last-day KPIs on a latitude/longitude grid for a coverage heat map."""
    metrics = [RRC, DL_PRB, AVAIL]
    per_cell = combine(trailing_window(ran, hours), ["cell_id"], metrics)
    cells = (sites.where(F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull())
             .select("cell_id",
                     F.floor(F.col("location_lat") / F.lit(grid_deg)).cast("bigint").alias("lat_index"),
                     F.floor(F.col("location_lon") / F.lit(grid_deg)).cast("bigint").alias("lon_index")))
    return finish(per_cell.join(cells, "cell_id", "inner"), ["lat_index", "lon_index"],
                  [Entities("cells"), *metrics])


def sla_compliance(ran: DataFrame, sites: DataFrame, by: Sequence[str] = ("region",),
                   targets: Mapping[str, float] | None = None) -> DataFrame:
    """Share of samples meeting each service target, and all four, per group.

    ``by`` names site-table columns; cells without a site row form the null
    group.  ``targets`` overrides any of ``rrc_target``, ``prb_target``,
    ``availability_target`` and ``throughput_target``.  A sample whose flag
    is null (a missing counter) leaves that target's denominator.
    """
    by = list(by)
    flags = target_flags(percent("rrc_connestabsucc", "rrc_connestabatt"),
                         F.col("dl_prb_utilization"), F.col("cell_availability"),
                         F.col("dl_throughput_mbps"), **dict(targets or {}))
    names = {"rrc_ok": "rrc_pct", "prb_ok": "prb_pct", "availability_ok": "availability_pct",
             "throughput_ok": "throughput_pct"}
    all_known = F.lit(True)
    for c in flags.values():
        all_known = all_known & c.isNotNull()
    all_ok = F.when(all_known, flags["rrc_ok"] & flags["prb_ok"] & flags["availability_ok"]
                    & flags["throughput_ok"])
    flagged = ran.select("cell_id", *[c.alias(n) for n, c in flags.items()], all_ok.alias("all_ok"))
    cols = [*flags.keys(), "all_ok"]
    per_cell = flagged.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c)).alias(f"{c}__t") for c in cols],
        *[F.count(F.col(c)).alias(f"{c}__n") for c in cols])
    per_group = with_sites(per_cell, sites, by).groupBy(*by).agg(
        F.sum("rows").alias("samples"),
        *[F.try_divide(F.lit(100.0) * F.sum(f"{c}__t"), F.sum(f"{c}__n"))
          .alias(names.get(c, "all_targets_pct")) for c in cols])
    return per_group


__all__ = [
    "low_rrc_cells", "top_congested_sites", "throughput_by_technology", "prb_by_region",
    "city_hourly_performance", "low_availability_sites", "network_kpi_summary",
    "kpis_by_region_technology", "prb_severity_counts", "sample_target_flags",
    "worst_cells_per_region", "city_daily_kpis", "region_hourly_kpis", "cell_daily_kpis",
    "handover_success_by_site", "hourly_availability", "daily_cell_downtime", "cell_busy_hour",
    "approx_reporting_cells", "approx_throughput_quantiles", "latest_cell_status",
    "silent_cells", "QOE_PARTS", "qoe_score", "site_map_layer", "grid_map_layer", "sla_compliance",
]
