"""Exact deduplication by progressive refinement, in DataFrame operations only.

Texts are grouped by length, then by a hash of their first characters, and
only texts that still share a group are read in full and hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import KEY, kept_rows, row_key, stored, text_of

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(text_of(text), r"[\x20\x09-\x0D]+", "")


def _grouped(docs: DataFrame, key: str, text: str, hash_all: bool) -> DataFrame:
    """Per row: ``key``, KEY, ``best`` (the same of the row that stays), ``group_size`` and ``text_sha256``."""
    original = text_of(docs[text])
    body = normalised(docs[text])
    rows = docs.select(docs[key].alias("key"), *row_key(docs[key], docs[text]), F.length(original).alias("n_chars"),
                       body.alias("body"))
    rows = rows.withColumns({"size": F.length("body"), "prefix": F.xxhash64(F.left("body", F.lit(PREFIX_CHARS)))})
    digest = F.sha2(F.col("body").cast("binary"), 256)
    if hash_all:
        # Every hash is asked for, so one pass takes them and no text travels.
        rows = stored(rows.withColumn("text_sha256", digest).drop("body"), "text-hashes")
        outline = rows
    else:
        outline = stored(rows.select("size", "prefix"), "text-outlines")
    shared_sizes = outline.groupBy("size").count().where("count > 1").select("size")
    # Written, so that Spark knows its size and broadcasts it if it is small.
    shared = stored(outline.groupBy("size", "prefix").count().join(shared_sizes, "size", "left_semi")
                    .where("count > 1").select("size", "prefix", F.lit(True).alias("shared")), "shared-outlines")
    hashed = rows.join(shared, ["size", "prefix"], "left").withColumn("shared", F.col("shared").isNotNull())
    if not hash_all:
        hashed = stored(hashed.withColumn("text_sha256", F.when(F.col("shared"), digest)).drop("body"), "text-hashes")
    own = F.struct("key", *KEY)
    groups = hashed.where("shared").groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("order"), own.alias("row"))).alias("first"), F.count("*").alias("group_size"))
    columns = ["key", *KEY, "best", "group_size", "text_sha256"]
    copies = hashed.where("shared").join(groups, "text_sha256").withColumn("best", F.col("first.row"))
    alone = hashed.where("not shared").withColumns({"best": own, "group_size": F.lit(1).cast("long")})
    return copies.select(columns).unionByName(alone.select(columns))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document with the row that stands for its group of equal texts.

    Texts are equal when they are identical without white space.  The longest
    original text stays, then the smallest key (nulls first).  Returns the key,
    ``keep_key``, ``group_size``, ``kept`` and ``text_sha256``.  The hash is
    null for texts that length and prefix already told apart, unless
    ``hash_all`` asks for it.  Null and empty texts form one group.  Repeated
    rows count each, and ``kept`` is the same for all of them.

    A first pass over the texts leaves a narrow table of lengths and prefix
    hashes; the second hashes only the texts whose length and prefix others
    share.  Groups are counted with partial aggregation and joined back one row
    per group, so a group holding most rows is split.
    """
    return _grouped(docs, key, text, hash_all).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_key"), "group_size",
        F.col("key").eqNullSafe(F.col("best.key")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, columns unchanged.

    Of rows that repeat one key and text, one stays.  Different texts may share
    a key, or have none; each is judged by itself.
    """
    stays = (F.col("key_a") == F.col("best.key_a")) & (F.col("key_b") == F.col("best.key_b"))
    return kept_rows(docs, key, text, _grouped(docs, key, text, False).withColumn("stays", stays))


def exact_copy_report(docs: DataFrame) -> DataFrame:
    """Per document: the copy that stays, the group's size and the hash of its text."""
    return exact_copies(docs, hash_all=True).withColumnRenamed("keep_key", "keep_id")
