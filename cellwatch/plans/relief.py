"""Neighbouring sites that could take over load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions import PRB_CRITICAL, PRB_TARGET, finite
from cellwatch.operators.joins import cell_links
from cellwatch.operators.partial import Mean, combine
from cellwatch.operators.windowing import trailing_window

EARTH_KM = 6371.0


def site_positions(sites: DataFrame) -> DataFrame:
    """Mean position of each site over its cells that have one."""
    placed = finite("location_lat").isNotNull() & finite("location_lon").isNotNull()
    return sites.where(placed).groupBy("site_id").agg(F.avg("location_lat").alias("lat"), F.avg("location_lon").alias("lon"))


def busy_hour_prb(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's highest mean downlink PRB use by hour of day."""
    prb = Mean("prb", "dl_prb_utilization")
    per_cell = combine(ran, ["cell_id", F.hour("timestamp").alias("hour")], [prb])
    return (per_cell.join(sites.select("cell_id", "site_id").where("site_id is not null"), "cell_id")
            .groupBy("site_id", "hour").agg(prb.final()).groupBy("site_id").agg(F.max("prb").alias("busy_hour_prb")))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    """The cube of space that a position lies in.  Unlike squares of degrees, cubes know no pole and no date line."""
    x, y, z = F.cos(F.radians(lat)) * F.cos(F.radians(lon)), F.cos(F.radians(lat)) * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [F.floor(axis * EARTH_KM / side) for axis in (x, y, z)]


def _around(lat: Column, lon: Column, side: float) -> Column:
    """The cube of a position and the 26 that touch it."""
    x, y, z = _cube(lat, lon, side)
    steps = (-1, 0, 1)
    return F.array(*[F.struct(x + i, y + j, z + k) for i in steps for j in steps for k in steps])


def nearest(points: DataFrame, others: DataFrame, within_km: float, k: int) -> DataFrame:
    """The ``k`` nearest of ``others`` within reach of each of ``points``: ``id``, ``rank``, ``other_id``, ``distance_km``.

    Both tables hold ``id``, ``lat`` and ``lon``.  Ties go to the smaller id.
    Space is cut into cubes as wide as the reach, so only the 27 cubes around a
    point are searched.  Of others at one position only the first ``k`` can be
    among the nearest, so a crowd at one place is no burden.
    """
    same_place = Window.partitionBy("lat", "lon").orderBy("id")
    few = others.withColumn("n", F.row_number().over(same_place)).where(F.col("n") <= k)
    few = few.select(F.col("id").alias("other_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                     F.struct(*_cube(F.col("lat"), F.col("lon"), within_km)).alias("cube"))
    pairs = points.withColumn("cube", F.explode(_around(F.col("lat"), F.col("lon"), within_km))).join(few, "cube").withColumn(
        "distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")))
    order = Window.partitionBy("id").orderBy("distance_km", "other_id")
    return (pairs.where(F.col("distance_km") <= within_km).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("id", "rank", "other_id", "distance_km"))


def load_relief_candidates(ran: DataFrame, sites: DataFrame, limit: float = PRB_TARGET, within_km: float = 5.0,
                           k: int = 3) -> DataFrame:
    """For each congested site the nearest sites with room, which could take over load.

    A site is congested if its busy-hour PRB is above ``limit`` and has room if
    it is below.  A congested site without such a neighbour, or without a
    position, has one row with null neighbour columns.
    """
    busy = busy_hour_prb(ran, sites)
    placed = busy.join(site_positions(sites), "site_id").withColumnRenamed("site_id", "id")
    found = nearest(placed.where(F.col("busy_hour_prb") > limit).select("id", "lat", "lon"),
                    placed.where(F.col("busy_hour_prb") < limit).select("id", "lat", "lon"), within_km, k)
    room = busy.select(F.col("site_id").alias("other_id"), F.col("busy_hour_prb").alias("relief_busy_hour_prb"))
    relief = found.join(room, "other_id").withColumnRenamed("id", "site_id")
    return busy.where(F.col("busy_hour_prb") > limit).join(relief, "site_id", "left").select(
        "site_id", F.coalesce("rank", F.lit(1)).alias("rank"), "busy_hour_prb", F.col("other_id").alias("relief_site_id"),
        "relief_busy_hour_prb", "distance_km")


def backhaul_failure_simulation(ran: DataFrame, sites: DataFrame, hours: int = 24, limit: float = PRB_CRITICAL,
                                within_km: float = 5.0) -> DataFrame:
    """What the network would lose if a backhaul device failed, one row per device.

    All sites with a cell behind the device are down.  The mean PRB use that
    each had in the last ``hours`` moves to the nearest site within reach that
    stays up and has a known use; a site without such a neighbour, or without a
    position, is stranded.  Receivers above ``limit`` count as overloaded.

    Which neighbour is up depends on the device, so every pair of a failure and
    a site is searched on its own.  Only the nearest is kept while pairs are
    formed, and of sites at one place with the same devices one stands for all.
    """
    prb = Mean("prb", "dl_prb_utilization")
    recent = trailing_window(ran, hours).groupBy("cell_id").agg(*prb.partial(), F.sum("rrc_connestabatt").alias("attempts"))
    cells = sites.select("cell_id", "site_id").join(cell_links(sites).select("cell_id", "device_id"), "cell_id", "left").join(
        recent, "cell_id", "left")
    use = cells.groupBy("site_id").agg(prb.final(), F.sort_array(F.collect_set("device_id")).alias("devices")).join(
        site_positions(sites), "site_id", "left")
    down = cells.where("device_id is not null").groupBy("device_id", "site_id").agg(
        F.count("*").alias("cells"), F.sum("attempts").alias("attempts"))

    up = (use.where("prb is not null and lat is not null").groupBy("lat", "lon", "devices").agg(F.min("site_id").alias("other_id"))
          .select("other_id", "devices", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                  F.struct(*_cube(F.col("lat"), F.col("lon"), within_km)).alias("cube")))
    placed = down.select("device_id", "site_id").join(use.select("site_id", "prb", "lat", "lon"), "site_id")
    distance = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    taken = (placed.withColumn("cube", F.explode(_around(F.col("lat"), F.col("lon"), within_km))).join(up, "cube")
             .where(~F.array_contains("devices", F.col("device_id")) & (distance <= within_km))
             .groupBy("device_id", "site_id").agg(F.min(F.struct(distance, "other_id"))["other_id"].alias("other_id"),
                                                  F.first("prb").alias("moved")))
    load = (taken.groupBy("device_id", "other_id").agg(F.sum(F.coalesce("moved", F.lit(0.0))).alias("moved"), F.count("*").alias("served"))
            .join(use.select(F.col("site_id").alias("other_id"), "prb"), "other_id").withColumn("load", F.col("prb") + F.col("moved")))
    effect = load.groupBy("device_id").agg(F.sum("served").alias("served"), F.count_if(F.col("load") > limit).alias("overloaded"),
                                           F.max("load").alias("highest_prb"))
    lost = down.groupBy("device_id").agg(F.sum("cells").alias("cells"), F.count("*").alias("sites"),
                                         F.coalesce(F.sum("attempts"), F.lit(0)).alias("lost_attempts"))
    return lost.join(effect, "device_id", "left").select(
        "device_id", "cells", "sites", "lost_attempts", (F.col("sites") - F.coalesce("served", F.lit(0))).alias("stranded_sites"),
        F.coalesce("overloaded", F.lit(0)).alias("overloaded_sites"), "highest_prb")
