"""Trends, growth, anomalies and capacity forecasts.

Windows here run over already aggregated series (one row per region and
day, per cell and hour, ...), partitioned by the entity, so a window task
holds at most one entity's history at the aggregate grain.  Calendar
arithmetic uses range frames on a day, hour or quarter number, so gaps in
the data are gaps in the frame rather than silently shifted neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import day_of, epoch_micros, hour_start, percent, quarter_start
from cellwatch.operators.anomaly import trailing_outliers
from cellwatch.operators.joins import with_site_inner, with_sites
from cellwatch.operators.partial import Mean, combine, finish, single_level
from cellwatch.plans.semantic import FACT_METRICS

_US_PER_HOUR = 3_600_000_000


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.datediff(F.col(day) if isinstance(day, str) else day, F.lit("1970-01-01").cast("date"))


def quarter_number(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.year(d) * 4 + F.floor((F.month(d) - 1) / 3).cast("int")


def growth_pct(current: Column, earlier: Column) -> Column:
    """``100 * (current - earlier) / earlier``; null when earlier is null or 0."""
    return F.try_divide(F.lit(100.0) * (current - earlier), earlier.cast("double"))


SHIFT_KPIS = ("rrc_success_rate", "avg_dl_prb", "avg_dl_throughput", "avg_availability")


def level_shifts(daily: DataFrame, keys: Sequence[str], least_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """The best split of each daily series into two levels, and whether it is a lasting shift.

    ``daily`` holds ``keys``, ``day`` and a non-null ``value``.  The best split
    leaves the least squared deviation from the means of the two parts, each of
    ``least_days`` days or more; the earliest one wins a tie.  It is a shift if
    the means differ by more than ``threshold`` times the ``spread`` around
    them.  Series with fewer than two parts' days have no row.

    Deviations from the series' mean sum to zero, so their running sum alone
    tells what any split leaves: one ordered pass per series.
    """
    series = Window.partitionBy(*keys)
    so_far = series.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n, k = F.col("_n"), F.col("_k")
    rows = (daily.withColumns({"_n": F.count("*").over(series), "_k": F.count("*").over(so_far),
                               "_away": F.col("value") - F.avg("value").over(series)})
            .where(n >= 2 * least_days).withColumn("_sum", F.sum("_away").over(so_far)))
    # The share of all squared deviations that a split after day k explains; rounded, so that ties are ties.
    explained = F.try_divide(F.col("_sum") * F.col("_sum") * n, k * (n - k) * F.sum(F.col("_away") * F.col("_away")).over(series))
    score = F.when((k >= least_days) & (n - k >= least_days), F.struct(F.round(F.coalesce(explained, F.lit(0.0)), 10), -k))
    rows = rows.withColumn("_later", k > -F.max(score).over(series)["col2"])
    away = F.col("value") - F.avg("value").over(Window.partitionBy(*keys, "_later"))
    found = rows.withColumn("_left", away * away).groupBy(*keys).agg(
        F.min(F.when(F.col("_later"), F.col("day"))).alias("first"), (F.min("value") < F.max("value")).alias("changes"),
        F.avg(F.when(~F.col("_later"), F.col("value"))).alias("before_mean"),
        F.avg(F.when(F.col("_later"), F.col("value"))).alias("after_mean"),
        F.sqrt(F.sum("_left") / (F.count("*") - 2)).alias("spread"))
    return found.select(*keys, F.when(F.col("changes"), F.col("first")).alias("shift_date"), "before_mean", "after_mean", "spread",
                        (F.col("changes") & (F.abs(F.col("after_mean") - F.col("before_mean")) > threshold * F.col("spread"))).alias("is_shift"))


def kpi_level_shifts(ran: DataFrame, least_days: int = 7) -> DataFrame:
    """Lasting level shifts in the daily KPIs of each cell, with date and size.

    A trailing baseline adapts to a shift within its own length and then hides
    it; the split is searched over the whole history instead.
    """
    metrics = [FACT_METRICS[name] for name in SHIFT_KPIS]
    daily = single_level(ran, ["cell_id", day_of("timestamp").alias("day")], metrics)
    series = daily.unpivot(["cell_id", "day"], list(SHIFT_KPIS), "kpi", "value").where("value is not null")
    return level_shifts(series, ["cell_id", "kpi"], least_days)


def kpi_trend(ran: DataFrame, sites: DataFrame, metric: str = "avg_dl_prb",
              by: Sequence[str] = ("region",), grain: str = "day", span: int = 7) -> DataFrame:
    """A model metric per group and wall-clock bucket, with its moving mean and change.

    ``metric`` is one of the semantic model's fact metrics (a ratio of sums
    or a mean), ``by`` names site-table columns (cells without a site row
    form the null group) and ``grain`` is ``"hour"`` or ``"day"``.  The
    moving mean averages the bucket values of the last ``span`` buckets;
    the change is against the previous bucket.  Both use a range frame on
    the bucket number, so a missing bucket is a gap: it shortens the mean
    and leaves the next change null instead of comparing with an older one.
    Sums are combined per cell and bucket first, so the site join moves one
    row per cell and bucket.

    Returns ``by, <grain>, <metric>, moving_avg, change``.
    """
    if metric not in FACT_METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {sorted(FACT_METRICS)}")
    if grain not in ("hour", "day"):
        raise ValueError("grain must be 'hour' or 'day'")
    m = FACT_METRICS[metric]
    by = list(by)
    bucket = hour_start("timestamp") if grain == "hour" else day_of("timestamp")
    per_cell = combine(ran, ["cell_id", bucket.alias(grain)], [m])
    grouped = finish(with_sites(per_cell, sites, by) if by else per_cell, [*by, grain], [m])
    index = (F.floor(epoch_micros(grain) / F.lit(_US_PER_HOUR)) if grain == "hour"
             else day_number(grain))
    w = Window.partitionBy(*by).orderBy(index)
    return grouped.select(
        *by, grain, metric,
        F.avg(metric).over(w.rangeBetween(1 - span, 0)).alias("moving_avg"),
        (F.col(metric) - F.first(metric).over(w.rangeBetween(-1, -1))).alias("change"))


def daily_prb_trend(ran: DataFrame, sites: DataFrame, span_days: int = 7) -> DataFrame:
    """Daily mean downlink PRB per region, its moving mean and day-on-day change."""
    trend = kpi_trend(ran, sites, "avg_dl_prb", ["region"], "day", span_days)
    return trend.select("region", "day", "avg_dl_prb",
                        F.col("moving_avg").alias("moving_avg_7d"),
                        F.col("change").alias("change_1d"))


def period_growth(df: DataFrame, by: list[str], period_index: Column, value: str) -> DataFrame:
    """Change against the previous period and the same period a year earlier.

    ``period_index`` numbers calendar quarters consecutively; a missing
    quarter leaves its neighbours' growth null instead of comparing against
    an older one.
    """
    w = Window.partitionBy(*by).orderBy(period_index)
    prev = F.first(value).over(w.rangeBetween(-1, -1))
    year = F.first(value).over(w.rangeBetween(-4, -4))
    return df.select("*", growth_pct(F.col(value), prev).alias("qoq_growth_pct"),
                     growth_pct(F.col(value), year).alias("yoy_growth_pct"))


def quarterly_growth(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Connection attempts per region and quarter, with QoQ and YoY growth."""
    per_cell = ran.groupBy("cell_id", quarter_start("timestamp").alias("quarter_start")).agg(
        F.sum("rrc_connestabatt").alias("a"))
    per_region = (with_sites(per_cell, sites, ["region"]).groupBy("region", "quarter_start")
                  .agg(F.sum("a").alias("attempts")))
    return period_growth(per_region, ["region"], quarter_number("quarter_start"), "attempts")


def throughput_anomalies(ran: DataFrame, hours: int = 168, z: float = 3.0,
                         min_points: int = 24) -> DataFrame:
    """Samples whose downlink throughput is more than ``z`` deviations off the cell's trailing week.

    The baseline is the cell's finite values in ``[t - hours, t)``; see
    :func:`cellwatch.operators.anomaly.trailing_zscores` for how it is
    computed without holding a cell's raw samples in one window.
    """
    out = trailing_outliers(ran, ["cell_id"], "timestamp", F.col("dl_throughput_mbps"),
                            hours, z, min_points)
    return out.select("cell_id", "timestamp", F.col("value").alias("dl_throughput_mbps"),
                      "baseline_mean", "baseline_sd", "z_score")


def core_node_anomalies(core: DataFrame, hours: int = 168, z: float = 3.0,
                        min_points: int = 24) -> DataFrame:
    """Core node samples whose CPU load or registration success is far off the node's trailing week.

    Each sample of ``core_performance`` gives two values per node: CPU load
    and, where the node registers devices (MME, AMF), the sample's
    registration success percentage.  Both are stacked into one
    (node, metric) series, so a single scan and shuffle score them, and each
    value is compared with the node's own values of the same metric in
    ``[t - hours, t)``.  Rows more than ``z`` deviations off are returned,
    one per node, sample time and metric.
    """
    stacked = core.select(
        "node_type", "node_id", "timestamp",
        F.explode(F.array(
            F.struct(F.lit("cpu_load").alias("metric"),
                     F.col("cpu_load").cast("double").alias("value")),
            F.struct(F.lit("registration_success_rate").alias("metric"),
                     percent("registration_successes", "registration_attempts").alias("value"))
        )).alias("m")).select("node_type", "node_id", "timestamp", "m.metric", "m.value")
    out = trailing_outliers(stacked, ["node_type", "node_id", "metric"], "timestamp",
                            F.col("value"), hours, z, min_points)
    return out.select("node_type", "node_id", "timestamp", "metric", "value",
                      "baseline_mean", "baseline_sd", "z_score")


def linear_projection(daily: DataFrame, by: list[str], y: str, horizon_days: int,
                      levels: dict[str, float], extra: Sequence[Column] = ()) -> DataFrame:
    """Least-squares line through each group's daily ``y``, projected ahead.

    ``daily`` holds one row per group and ``day`` with a non-null ``y``.  The
    fit is a plain aggregate (``regr_slope``, ``regr_intercept``), combined
    map-side, so a group's days never meet in one task.  ``x`` is the day
    number; the fitted value at the group's last day does not depend on
    where ``x`` starts.

    Returns ``by, days, slope_per_day, projected`` plus one column per entry
    of ``levels``: days from the last day until the line reaches the level,
    0 when it is already there, null when the line is not rising.  Groups
    with fewer than two days get null slope, projection and levels.  Named
    aggregates in ``extra`` (over ``daily``'s columns) are computed in the
    same pass and placed after ``days``.
    """
    pts = daily.withColumn("_x", day_number("day").cast("double"))
    fit = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"), *extra, F.regr_slope(y, "_x").alias("slope"),
        F.regr_intercept(y, "_x").alias("intercept"), F.max("_x").alias("last_x"))
    names = [c for c in fit.columns if c not in (*by, "days", "slope", "intercept", "last_x")]
    enough = F.col("days") >= 2
    slope = F.when(enough, F.col("slope"))
    fitted_last = F.when(enough, F.col("intercept") + F.col("slope") * F.col("last_x"))

    def days_to(level: float) -> Column:
        return (F.when(fitted_last >= level, F.lit(0.0))
                 .when(slope.isNull() | (slope <= 0), F.lit(None))
                 .otherwise((F.lit(level) - fitted_last) / slope))

    return fit.select(
        *by, "days", *names, slope.alias("slope_per_day"),
        (fitted_last + slope * F.lit(float(horizon_days))).alias("projected"),
        *[days_to(level).alias(name) for name, level in levels.items()])


def capacity_forecast(ran: DataFrame, sites: DataFrame, horizon_days: int = 30,
                      levels: tuple[float, float] = (70.0, 85.0),
                      by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Linear trend of each group's daily mean downlink PRB, projected ahead.

    ``by`` names site-table columns (site, city, region, ...); the daily mean
    is rebuilt exactly from per-cell sums and counts.  Days until a level are
    0 when the fitted value is already there, null when the trend is not
    rising.  Columns are named after the parameters: ``days_to_70``,
    ``days_to_85`` and ``projected_prb_30d`` by default.
    """
    by = list(by)
    names = [f"days_to_{level:g}".replace(".", "_") for level in levels]
    metric = Mean("y", "dl_prb_utilization")
    per_cell = combine(ran, ["cell_id", day_of("timestamp").alias("day")], [metric])
    daily = (finish(with_site_inner(per_cell, sites, by), [*by, "day"], [metric])
             .where(F.col("y").isNotNull()))
    fc = linear_projection(daily, by, "y", horizon_days, dict(zip(names, levels)))
    return fc.select(*by, "days", "slope_per_day",
                     F.col("projected").alias(f"projected_prb_{horizon_days}d"), *names)


__all__ = [
    "day_number", "quarter_number", "growth_pct", "kpi_trend", "daily_prb_trend", "period_growth",
    "quarterly_growth", "throughput_anomalies", "core_node_anomalies", "linear_projection", "capacity_forecast",
]
