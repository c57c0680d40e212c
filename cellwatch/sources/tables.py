"""Access to stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select and filter as late as they like.
    """
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy, attribute-style access to the tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def ran(self) -> DataFrame:
        return self["ran_performance"]

    @cached_property
    def sites(self) -> DataFrame:
        return self["cell_site"]

    @cached_property
    def elements(self) -> DataFrame:
        return self["network_element"]

    @cached_property
    def transport(self) -> DataFrame:
        return self["transport_perf"]

    @cached_property
    def core(self) -> DataFrame:
        return self["core_performance"]

    @cached_property
    def tickets(self) -> DataFrame:
        return self["trouble_tickets"]
