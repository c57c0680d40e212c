"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; component is the smallest node reachable.

    ``links`` has two columns ``a`` and ``b`` of one ordered type.  Self-links
    and rows with a null add nothing.  Each round links every node's larger
    neighbours to its smallest one, then every node and its smaller neighbours
    to the smallest of those, until only stars are left; the number of rounds
    grows with the logarithm of the longest chain.  A node's minimum is
    aggregated before it is joined back, so a node with very many neighbours
    never gathers them in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = (both.where("b > a").join(nearest, "a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        wide = wide.where("a > b").distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(narrow.union(lowest).where("a > b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
