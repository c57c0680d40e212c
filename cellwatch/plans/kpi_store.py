"""A stored table of daily KPIs that grows with each delivery of radio samples.

The store keeps, per day and delivery, the sums that KPIs are made of.  A new
delivery adds its own sums and rewrites the KPIs of its days only, at every
level from the network down to the site in one pass.

Layout: ``sums`` (by day and delivery), ``kpis`` (by day) and ``deliveries``,
the names of those that are in the table.  The name is recorded last, so a run
that was cut short is simply repeated: it replaces the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions import clean_text, day_of
from cellwatch.operators.joins import with_sites
from cellwatch.operators.partial import Mean, Rate, Rows, combine
from cellwatch.sources.store import current_version, read_current, replace_partitions, replace_table

METRICS = [Rows("samples"), Rate("rrc_success_rate", "rrc_connestabsucc", "rrc_connestabatt"),
           Mean("avg_dl_prb", "dl_prb_utilization"), Mean("avg_dl_throughput", "dl_throughput_mbps"),
           Mean("avg_availability", "cell_availability")]
PLACE = ["region", "city", "site_id"]
LEVELS = {0b111: "network", 0b011: "region", 0b001: "city", 0b000: "site"}  # by the PLACE columns summed over


def levels_of(sums: DataFrame) -> DataFrame:
    """KPIs per day for the network, each region, city and site, from rows of sums, in one pass."""
    sets = [["day", *PLACE[:n]] for n in range(len(PLACE) + 1)]
    level = F.coalesce(*[F.when(F.grouping_id() == summed, F.lit(name)) for summed, name in LEVELS.items()])
    return sums.groupingSets([[F.col(c) for c in keys] for keys in sets], "day", *PLACE).agg(
        level.alias("level"), *[m.final() for m in METRICS]).select("day", "level", *PLACE, *[m.name for m in METRICS])


def deliveries(spark: SparkSession, store: str) -> set[str]:
    """Names of the deliveries that are in the table."""
    path = f"{store}/deliveries"
    return {r.delivery for r in read_current(spark, path).collect()} if current_version(spark, path) else set()


def add_delivery(ran: DataFrame, sites: DataFrame, store: str, delivery: str) -> None:
    """Bring the table up to date with the radio samples of one delivery.

    A delivery that is in the table already changes nothing.  Deliveries are
    added one at a time.
    """
    spark = ran.sparkSession
    known = deliveries(spark, store)
    if delivery in known:
        return
    cells = combine(ran, ["cell_id", day_of("timestamp").alias("day")], METRICS)
    parts = [c for c in cells.columns if c not in ("cell_id", "day")]
    sums = (with_sites(cells, sites.withColumn("city", clean_text("city")), PLACE).groupBy("day", *PLACE)
            .agg(*[F.sum(c).alias(c) for c in parts]).withColumn("delivery", F.lit(delivery)))
    (sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "delivery").parquet(f"{store}/sums"))
    stored = spark.read.schema(sums.schema).parquet(f"{store}/sums")
    days = [r.day for r in stored.where(F.col("delivery") == delivery).select("day").distinct().collect()]
    touched = stored.where(F.col("day").isin(days))
    counts = touched.groupBy("day").agg(F.count_distinct("delivery").alias("deliveries"))
    replace_partitions(levels_of(touched).join(counts, "day"), f"{store}/kpis", "day")
    replace_table(spark.createDataFrame([(name,) for name in sorted({*known, delivery})], "delivery string").coalesce(1),
                  f"{store}/deliveries")


def read_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The stored KPIs: one row per day, level and place."""
    return spark.read.parquet(f"{store}/kpis").select("day", "level", *PLACE, *[m.name for m in METRICS], "deliveries")
