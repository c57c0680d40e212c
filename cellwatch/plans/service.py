"""Service across radio, backhaul and core: its health, and the targets that fail together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import (AVAILABILITY_TARGET, PRB_TARGET, RRC_TARGET, THROUGHPUT_TARGET, clean_key, clean_text,
                                 finite, hour_start, mean, rate)
from cellwatch.operators.joins import cell_links
from cellwatch.operators.partial import Mean, Rate, combine

PARTS = ("radio", "backhaul", "registration", "session")


def link_loss_hours(transport: DataFrame) -> DataFrame:
    """Sum and number of packet loss readings per backhaul link and whole hour."""
    loss = finite("packet_loss_percent")
    return transport.groupBy(clean_key("device_id").alias("device_id"), clean_key("interface_id").alias("interface_id"),
                             hour_start("timestamp").alias("hour")).agg(F.sum(loss).alias("loss"), F.count(loss).alias("polls"))


def end_to_end_service_health(ran: DataFrame, sites: DataFrame, transport: DataFrame, core: DataFrame) -> DataFrame:
    """Share of service that radio, backhaul and core each deliver, per hour and technology, and their product.

    A link that several cells of a technology share counts once.  Parts without
    readings are null, and so is then the product; the weakest part is the
    lowest known one.
    """
    hour = hour_start("timestamp").alias("hour")
    technology = clean_text("technology").alias("technology")
    radio = ran.groupBy(hour, technology).agg(rate("rrc_connestabsucc", "rrc_connestabatt").alias("radio_pct")).where(
        "technology is not null")
    links = sites.select("cell_id", technology).join(cell_links(sites), "cell_id").select(
        "technology", "device_id", "interface_id").distinct()
    backhaul = (link_loss_hours(transport).join(links, ["device_id", "interface_id"]).groupBy("hour", "technology")
                .agg((100 - F.try_divide(F.sum("loss"), F.sum("polls"))).alias("backhaul_pct")))
    nodes = core.groupBy(hour, technology).agg(
        rate("registration_successes", "registration_attempts").alias("registration_pct"),
        rate("session_establish_successes", "session_establish_attempts").alias("session_pct"))
    joined = radio.join(backhaul, ["hour", "technology"], "left").join(nodes, ["hour", "technology"], "left")
    shares = [F.col(f"{part}_pct") for part in PARTS]
    lowest = F.least(*shares)
    weakest = F.coalesce(*[F.when(share == lowest, F.lit(part)) for part, share in zip(PARTS, shares)])
    return joined.select("hour", "technology", *shares,
                         (100 * reduce(lambda a, b: a * b, [share / 100 for share in shares])).alias("end_to_end_pct"),
                         weakest.alias("weakest_part"))


def _subsets(names: Column) -> Column:
    """All non-empty subsets of a short array, each in the array's order."""
    return F.transform(F.sequence(F.lit(1), F.pow(F.lit(2), F.size(names)).cast("int") - 1), lambda bits: F.filter(
        names, lambda _, i: F.getbit(bits.cast("long"), i) == 1))


def missed_target_patterns(ran: DataFrame, sites: DataFrame, transport: DataFrame) -> DataFrame:
    """Sets of service targets that sites missed in the same hour, with support and lift.

    Every set found is counted in all site-hours that miss its targets,
    whatever else they miss.  There are five targets, so a site-hour adds 31
    rows at most, which are combined before they are shuffled.
    """
    metrics = [Mean("availability", "cell_availability"), Mean("prb", "dl_prb_utilization"),
               Rate("rrc", "rrc_connestabsucc", "rrc_connestabatt"), Mean("throughput", "dl_throughput_mbps")]
    places = sites.select("cell_id", "site_id").where("site_id is not null")
    per_cell = combine(ran, ["cell_id", hour_start("timestamp").alias("hour")], metrics)
    radio = per_cell.join(places, "cell_id").groupBy("site_id", "hour").agg(*[m.final() for m in metrics])
    links = cell_links(sites).join(places, "cell_id").select("site_id", "device_id", "interface_id").distinct()
    backhaul = (link_loss_hours(transport).join(links, ["device_id", "interface_id"]).groupBy("site_id", "hour")
                .agg(F.try_divide(F.sum("loss"), F.sum("polls")).alias("loss")))
    missed = {"availability": F.col("availability") < AVAILABILITY_TARGET, "backhaul": F.col("loss") > 1,
              "prb": F.col("prb") >= PRB_TARGET, "rrc": F.col("rrc") < RRC_TARGET, "throughput": F.col("throughput") < THROUGHPUT_TARGET}
    names = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in missed.items()]), lambda name: name.isNotNull())
    # One row per combination is all that the counting below reads.
    found = radio.join(backhaul, ["site_id", "hour"], "left").groupBy(names.alias("names")).agg(F.count("*").alias("n"))
    total = found.agg(F.sum("n")).scalar()
    sets = (found.where(F.size("names") > 0).select(F.explode(_subsets(F.col("names"))).alias("names"), "n")
            .groupBy("names").agg(F.sum("n").alias("site_hours")))
    singles = sets.where(F.size("names") == 1).select(F.col("names")[0].alias("name"), F.col("site_hours").alias("alone"))
    expected = (sets.select("names", F.explode("names").alias("name")).join(singles, "name").groupBy("names")
                .agg(F.product(F.col("alone") / total).alias("expected")))
    return sets.join(expected, "names").select(
        F.array_join("names", "+").alias("pattern"), "site_hours", (F.lit(100.0) * F.col("site_hours") / total).alias("support_pct"),
        (F.col("site_hours") / total / F.col("expected")).alias("lift"))
