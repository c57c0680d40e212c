"""Executive reports: revenue, customer churn, growth and peer comparison.

The network tables hold no billing or competitor figures, so these reports
take them as inputs: ``billing`` rows of (customer_id, billed_at, amount)
and ``peers`` rows of (operator, metric, value), optionally with a region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import finite
from cellwatch.plans.trends import growth_pct, quarter_number


def revenue_churn(billing: DataFrame) -> DataFrame:
    """Monthly revenue, revenue per billed customer and churn against the month before.

    Churn is the share of last calendar month's customers with no bill this
    month.  It is computed from distinct (customer, month) pairs with an
    anti-join against the following month, so no customer list is ever
    gathered in one place.
    """
    rows = (billing.where(F.col("billed_at").isNotNull())
            .withColumn("month", F.trunc(F.to_date("billed_at"), "month")))
    monthly = rows.groupBy("month").agg(F.sum(finite("amount")).alias("revenue"),
                                        F.count_distinct("customer_id").alias("customers"))
    pairs = rows.where(F.col("customer_id").isNotNull()).select("customer_id", "month").distinct()
    nxt = pairs.select("customer_id", F.add_months("month", 1).alias("month"))
    churned = (nxt.join(pairs, ["customer_id", "month"], "left_anti")
               .groupBy("month").agg(F.count(F.lit(1)).alias("churned")))
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("customers").alias("prev_customers"))
    out = monthly.join(prev, "month", "left").join(churned, "month", "left")
    churn = F.when(F.col("prev_customers") > 0,
                   F.lit(100.0) * F.coalesce(F.col("churned"), F.lit(0)) / F.col("prev_customers"))
    return out.select("month", "revenue", "customers",
                      F.when(F.col("customers") > 0, F.col("revenue") / F.col("customers"))
                      .alias("revenue_per_customer"),
                      churn.alias("churn_pct"))


def revenue_quarterly_growth(billing: DataFrame) -> DataFrame:
    """Quarterly revenue with quarter-on-quarter and year-on-year growth.

    Earlier quarters are matched by calendar position (joins on the quarter
    number), so a quarter without bills gives null growth.
    """
    rows = (billing.where(F.col("billed_at").isNotNull())
            .withColumn("quarter_start", F.trunc(F.to_date("billed_at"), "quarter")))
    q = (rows.groupBy("quarter_start")
         .agg(F.sum(finite("amount")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
         .withColumn("qn", quarter_number("quarter_start")))
    prev = q.select((F.col("qn") + 1).alias("qn"), F.col("revenue").alias("r1"))
    year = q.select((F.col("qn") + 4).alias("qn"), F.col("revenue").alias("r4"))
    out = q.join(prev, "qn", "left").join(year, "qn", "left")
    return out.select("quarter_start", "revenue", "orders",
                      growth_pct(F.col("revenue"), F.col("r1")).alias("qoq_growth_pct"),
                      growth_pct(F.col("revenue"), F.col("r4")).alias("yoy_growth_pct"))


def own_region_throughput(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Own mean downlink throughput per region (rows without a region left out)."""
    per_cell = ran.groupBy("cell_id").agg(F.sum(finite("dl_throughput_mbps")).alias("s"),
                                          F.count(finite("dl_throughput_mbps")).alias("n"))
    per_region = (per_cell.join(sites.select("cell_id", "region"), "cell_id", "inner")
                  .where(F.col("region").isNotNull()).groupBy("region")
                  .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("own_value")))
    return (per_region.where(F.col("own_value").isNotNull())
            .withColumn("metric", F.lit("avg_dl_throughput")))


def peer_comparison(own: DataFrame, peers: DataFrame) -> DataFrame:
    """Own value per region and metric ranked against competing operators.

    ``own`` has (region, metric, own_value); ``peers`` has (operator, metric,
    value) and, if competitors differ by region, a region column.  Rank 1 is
    the best; ties share a rank.  ``gap`` is negative when behind the best
    competitor.
    """
    keys = ["region", "metric"] if "region" in peers.columns else ["metric"]
    joined = own.join(peers.select(*keys, "operator", "value"), keys, "inner")
    best = F.min_by(F.struct("value", "operator"), F.struct(-F.col("value"), F.col("operator")))
    per = joined.groupBy("region", "metric").agg(
        F.first("own_value").alias("own_value"),
        F.count_if(F.col("value") > F.col("own_value")).alias("higher"),
        F.count(F.lit(1)).alias("competitors"),
        best.alias("best"))
    return per.select(
        "region", "metric", "own_value", (F.col("higher") + 1).cast("int").alias("own_rank"),
        (F.col("competitors") + 1).alias("operators"),
        F.col("best.operator").alias("best_operator"), F.col("best.value").alias("best_value"),
        (F.col("own_value") - F.col("best.value")).alias("gap"))


__all__ = ["revenue_churn", "revenue_quarterly_growth", "own_region_throughput", "peer_comparison"]
