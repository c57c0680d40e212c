"""Intermediate tables in the shared checkpoint folder, and keys for text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.session import stored

__all__ = ["KEY", "kept_rows", "row_key", "stored", "text_of"]


def text_of(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def row_key(id_column: Column, text: Column) -> list[Column]:
    """Two columns, never null, that together stand for a row's id and text.

    Ids may be null or repeated; rows that agree in both id and text share a
    key, and any work keyed by it gives them the same result.
    """
    return [F.xxhash64(id_column, text).alias("key_a"),
            F.xxhash64(text, F.lit(1), id_column).alias("key_b")]


KEY = ["key_a", "key_b"]


def kept_rows(docs: DataFrame, key: str, text: str, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, columns unchanged.

    ``decided`` holds KEY and ``stays`` for every row.  Of repeated rows, which
    share a KEY, one stays: nothing tells them apart but their other columns.
    """
    decided = stored(decided.select(*KEY, "stays"), "decided-rows")
    rows = docs.select(F.struct("*").alias("row"), *row_key(docs[key], docs[text])).join(
        decided.where("not stays").select(*KEY), KEY, "left_anti")
    repeated = decided.where("stays").groupBy(*KEY).count().where("count > 1").select(*KEY)
    if not repeated.isEmpty():
        rows = rows.join(repeated, KEY, "left_anti").unionByName(
            rows.join(repeated, KEY, "left_semi").dropDuplicates(KEY))
    return rows.select("row.*")
