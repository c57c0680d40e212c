"""Joins of facts to the inventory dimensions.

Dimension tables are joined with plain equi-joins.  Whether a side is
broadcast is decided by Spark from its measured size
(``spark.sql.autoBroadcastJoinThreshold`` with adaptive execution); above the
threshold the same plan runs as a shuffle join, so an inventory that grows
with the network never overruns executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import clean_key


def with_sites(facts: DataFrame, sites: DataFrame,
               columns: Sequence[str] = ("site_id", "city", "region")) -> DataFrame:
    """Left join of facts to ``cell_site`` on the exact ``cell_id``.

    Adding geography never changes totals: unmatched cells keep their rows
    with null site columns.  The fact table's own ``technology`` wins.
    """
    dim = sites.select("cell_id", *[c for c in columns if c != "cell_id"])
    return facts.join(dim, "cell_id", "left")


def with_site_inner(facts: DataFrame, sites: DataFrame,
                    columns: Sequence[str] = ("site_id",)) -> DataFrame:
    """Facts of cells that have a site row, with the chosen site columns."""
    dim = sites.select("cell_id", *[c for c in columns if c != "cell_id"])
    return facts.join(dim, "cell_id", "inner")


def cell_links(sites: DataFrame, require_device: bool = True) -> DataFrame:
    """Each cell's backhaul link (device, interface), blanks trimmed.

    Cells without a device id are left out unless ``require_device`` is false.
    """
    links = sites.select("cell_id",
                         clean_key("transport_device_id").alias("device_id"),
                         clean_key("transport_interface_id").alias("interface_id"))
    return links.where(F.col("device_id").isNotNull()) if require_device else links
