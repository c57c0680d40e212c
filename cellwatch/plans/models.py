"""Learned models over the radio KPIs: behaviour profiles, PRB forecasts, anomaly scores.

All three are fitted with DataFrame aggregates (and MLlib for clustering)
over one row per cell and hour, so training data is distributed by cell and
the driver only ever holds model parameters (k cluster centres).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import epoch_micros, finite, mean, percent
from cellwatch.session import checkpointed

HOURS = list(range(24))
_US_PER_HOUR = 3_600_000_000


def cell_hours(ran: DataFrame) -> DataFrame:
    """One row per cell and timestamp with its hourly KPIs (copies combined)."""
    return ran.groupBy("cell_id", "timestamp").agg(
        percent(F.sum("rrc_connestabsucc"), F.sum("rrc_connestabatt")).alias("rrc_success_rate"),
        F.avg("rrc_connestabatt").alias("attempts"),
        mean("dl_prb_utilization").alias("dl_prb"),
        mean("dl_throughput_mbps").alias("dl_throughput"),
        mean("cell_availability").alias("availability"))


# --------------------------------------------------------------------------- profiles

def daily_shapes(ran: DataFrame) -> DataFrame:
    """Per cell: mean PRB and relative load for each hour of day (24 + 24 features)."""
    hourly = cell_hours(ran).withColumn("h", F.hour("timestamp"))
    by_hour = hourly.groupBy("cell_id", "h").agg(F.avg("dl_prb").alias("prb"),
                                                 F.avg("attempts").alias("att"))
    wide = (by_hour.groupBy("cell_id").pivot("h", HOURS)
            .agg(F.first("prb").alias("prb"), F.first("att").alias("att")))
    levels = hourly.groupBy("cell_id").agg(F.avg("dl_prb").alias("mean_prb"),
                                           F.avg("attempts").alias("mean_att"))
    shaped = wide.join(levels, "cell_id")
    cols = []
    for h in HOURS:
        cols.append(F.coalesce(F.col(f"{h}_prb"), F.col("mean_prb"), F.lit(0.0)).alias(f"prb_{h}"))
        rel = F.try_divide(F.col(f"{h}_att"), F.col("mean_att"))
        cols.append(F.coalesce(rel, F.lit(1.0)).alias(f"load_{h}"))
    return shaped.select("cell_id", F.coalesce("mean_prb", F.lit(0.0)).alias("mean_prb"), *cols)


def cell_profile_clusters(ran: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cells grouped into ``k`` behaviour profiles by their daily PRB and load shapes.

    Features are standardised, then clustered with k-means.  Returns each
    cell's profile, its distance to the profile centre, its mean PRB and its
    busiest hour in the profile's terms.

    The per-cell features are checkpointed to the session's checkpoint
    folder first: fitting the scaler, the k-means passes and the final
    scoring then read one row per cell instead of each re-aggregating the
    whole radio table, and a lost executor recomputes nothing upstream.
    """
    shapes = checkpointed(daily_shapes(ran))
    features = [f"prb_{h}" for h in HOURS] + [f"load_{h}" for h in HOURS]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="profile"),
    ])
    model = pipeline.fit(shapes)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(shapes)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array("features")
    diff = F.transform(F.arrays_zip(vec.alias("v"), F.element_at(center_col, F.col("profile") + 1).alias("c")),
                       lambda p: (p["v"] - p["c"]) * (p["v"] - p["c"]))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    peak = F.array_position(F.array(*[F.col(f"prb_{h}") for h in HOURS]),
                            F.array_max(F.array(*[F.col(f"prb_{h}") for h in HOURS]))) - 1
    return scored.select("cell_id", F.col("profile").cast("int"), distance.alias("distance"),
                         "mean_prb", peak.cast("int").alias("peak_prb_hour"))


# --------------------------------------------------------------------------- forecast

def _days(ts: str) -> Column:
    return epoch_micros(ts) / F.lit(24.0 * _US_PER_HOUR)


def cell_prb_forecast(ran: DataFrame, horizon_hours: int = 168) -> DataFrame:
    """Hourly downlink PRB forecast per cell: linear trend plus daily and weekly seasonality.

    The model is additive, fitted per cell from aggregates:
    ``prb(t) = a + b * day(t) + daily[hour(t)] + weekly[weekday(t)]``.
    The trend is least squares on the hourly means, the daily effect is the
    mean detrended residual per hour of day, the weekly effect the mean
    remaining residual per weekday.  Forecasts start one hour after the
    cell's newest sample and are clipped to 0..100 percent.

    Every sum the fit needs is held by one row per cell, weekday and hour of
    day, so the history is read and reduced once.
    """
    y, x = F.col("dl_prb"), _days("timestamp")
    bins = cell_hours(ran).where(y.isNotNull()).groupBy(
        "cell_id", F.dayofweek("timestamp").alias("dow"), F.hour("timestamp").alias("h")).agg(
        F.count(y).alias("n"), F.sum(y).alias("y"), F.sum(x).alias("x"), F.sum(x * y).alias("xy"),
        F.sum(x * x).alias("xx"), F.max("timestamp").alias("last_ts"))
    cell, hour, day = (Window.partitionBy("cell_id", *more) for more in ([], ["h"], ["dow"]))
    n = F.sum("n").over(cell)
    fitted = bins.withColumns({"my": F.sum("y").over(cell) / n, "mx": F.sum("x").over(cell) / n,
                               "sxy": F.sum("xy").over(cell), "sxx": F.sum("xx").over(cell), "total": n})
    # A single hour has no trend.
    slope = F.when(F.col("total") > 1, F.try_divide(F.col("sxy") - F.col("total") * F.col("mx") * F.col("my"),
                                                    F.col("sxx") - F.col("total") * F.col("mx") * F.col("mx")))
    fitted = fitted.withColumn("b", F.coalesce(slope, F.lit(0.0)))
    left = F.col("y") - F.col("n") * F.col("my") - F.col("b") * (F.col("x") - F.col("n") * F.col("mx"))
    fitted = fitted.withColumn("left", left)
    fitted = fitted.withColumn("daily", F.sum("left").over(hour) / F.sum("n").over(hour))
    fitted = fitted.withColumn("weekly", F.sum(F.col("left") - F.col("n") * F.col("daily")).over(day)
                               / F.sum("n").over(day))
    models = fitted.groupBy("cell_id").agg(
        F.first("b").alias("b"), F.first("my").alias("my"), F.first("mx").alias("mx"), F.max("last_ts").alias("last_ts"),
        F.map_from_entries(F.collect_set(F.struct("h", "daily"))).alias("daily"),
        F.map_from_entries(F.collect_set(F.struct("dow", "weekly"))).alias("weekly"))
    future = models.select("*", F.explode(F.sequence(
        F.timestamp_add("HOUR", F.lit(1), F.col("last_ts")),
        F.timestamp_add("HOUR", F.lit(horizon_hours), F.col("last_ts")), F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))
    effects = future.select(
        "cell_id", "timestamp", (F.col("my") + F.col("b") * (_days("timestamp") - F.col("mx"))).alias("trend_level"),
        F.coalesce(F.try_element_at("daily", F.hour("timestamp")), F.lit(0.0)).alias("daily_effect"),
        F.coalesce(F.try_element_at("weekly", F.dayofweek("timestamp")), F.lit(0.0)).alias("weekly_effect"))
    raw = F.col("trend_level") + F.col("daily_effect") + F.col("weekly_effect")
    return effects.select("cell_id", "timestamp",
                          F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)).alias("predicted_dl_prb"),
                          "trend_level", "daily_effect", "weekly_effect")


# --------------------------------------------------------------------------- anomalies

KPI_FEATURES = ("rrc_success_rate", "dl_prb", "dl_throughput", "availability")


def _robust_z(x: Column, med: Column, mad: Column, sd: Column) -> Column:
    scale = F.coalesce(F.when(mad > 0, mad * F.lit(1.4826)), F.when(sd > 0, sd))
    return F.try_divide(x - med, scale)


def score_limits(threshold: float, most: int) -> list[float]:
    """Limits for the length of 1 to ``most`` normal z-scores, passed as rarely as one passes ``threshold``.

    Wilson and Hilferty's approximation of the chi-square quantile, scaled to
    give ``threshold`` itself for one score.
    """
    normal = NormalDist()
    z = -normal.inv_cdf(2 * normal.cdf(-threshold))
    lengths = [(n * (1 - 2 / (9 * n) + z * (2 / (9 * n)) ** 0.5) ** 3) ** 0.5 for n in range(1, most + 1)]
    return [length * threshold / lengths[0] for length in lengths]


def kpi_anomaly_model(ran: DataFrame, threshold: float = 4.0, accuracy: int = 1000) -> DataFrame:
    """Score every cell-hour by how far its four KPIs lie from the cell's normal behaviour.

    The model of a cell is the median and the median absolute deviation of
    each KPI over its history (learned with mergeable approximate quantiles),
    with the standard deviation standing in where the deviation is zero.
    The score is the length of the vector of robust z-scores of the KPIs
    that are present.  An hour is anomalous when it exceeds ``threshold``,
    raised for each further KPI so that normal hours pass as rarely.  One
    KPI far off flags an hour, and so do several moderately unusual ones of
    which none would alone.
    """
    hours = cell_hours(ran).select("cell_id", "timestamp", *KPI_FEATURES)
    # Partitioned by cell once, for both models and both joins.
    hours = hours.select("cell_id", "timestamp", *[finite(f).alias(f) for f in KPI_FEATURES]).repartition("cell_id")
    med = hours.groupBy("cell_id").agg(
        *[F.percentile_approx(f, 0.5, accuracy).alias(f"{f}_med") for f in KPI_FEATURES],
        *[F.stddev_samp(f).alias(f"{f}_sd") for f in KPI_FEATURES])
    dev = hours.join(med, "cell_id")
    mad = dev.groupBy("cell_id").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, accuracy).alias(f"{f}_mad")
          for f in KPI_FEATURES])
    scored = dev.join(mad, "cell_id")
    zs = {f: _robust_z(F.col(f), F.col(f"{f}_med"), F.col(f"{f}_mad"), F.col(f"{f}_sd"))
          for f in KPI_FEATURES}
    scored = scored.select("cell_id", "timestamp", *KPI_FEATURES,
                           *[z.alias(f"z_{f}") for f, z in zs.items()])
    sq = sum((F.coalesce(F.col(f"z_{f}") * F.col(f"z_{f}"), F.lit(0.0)) for f in KPI_FEATURES), F.lit(0.0))
    n = sum((F.col(f"z_{f}").isNotNull().cast("int") for f in KPI_FEATURES), F.lit(0))
    score = F.when(n > 0, F.sqrt(sq))
    limit = F.get(F.array(*[F.lit(x) for x in score_limits(threshold, len(KPI_FEATURES))]), n.cast("int") - 1)
    return scored.select("*", score.alias("anomaly_score"),
                         F.coalesce(score > limit, F.lit(False)).alias("is_anomaly"))


__all__ = ["cell_hours", "daily_shapes", "cell_profile_clusters", "cell_prb_forecast",
           "kpi_anomaly_model"]
