"""Live availability incidents: hourly means kept by the stream, runs merged on read.

The stream keeps one mean per cell and hour as the state of a built-in
aggregate, so samples are combined before they are shuffled and a cell that
sends most rows is no heavier than another.  State covers the lateness horizon
only.  A late hour revises its mean; incidents are derived from the newest
means whenever they are read, so it can split, merge, open or close them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwatch.functions import AVAILABILITY_TARGET, mean
from cellwatch.plans.assurance import incidents_of_hours
from cellwatch.streaming.common import event_time, latest_per_key, start_query, to_wall_clock, versioned_batches

HOUR_KEY = ["cell_id", "timestamp"]


def availability_hours(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Mean availability per cell and timestamp; rows behind the watermark are dropped."""
    rows = stream.withColumn("_et", event_time("timestamp")).withWatermark("_et", lateness)
    hours = rows.groupBy("cell_id", "_et").agg(mean("cell_availability").alias("availability"))
    return hours.select("cell_id", to_wall_clock(hours["_et"]).alias("timestamp"), "availability")


def start_incident_tracker(stream: DataFrame, out: str, checkpoint: str, lateness: str = "6 hours",
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly availability behind the live incidents at ``out`` up to date."""
    writer = (availability_hours(stream, lateness).writeStream.outputMode("update")
              .foreachBatch(versioned_batches(out)).option("checkpointLocation", checkpoint))
    return start_query(stream.sparkSession, writer, trigger)


def read_incidents(spark: SparkSession, out: str, below: float = AVAILABILITY_TARGET) -> DataFrame:
    """The current incidents: runs of consecutive hours with availability under ``below``."""
    return incidents_of_hours(latest_per_key(spark, out, HOUR_KEY), below)
