"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of source tables, and returns a DataFrame.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm.curve_packing import packed
from cellwatch.llm.exact_copies import without_exact_copies
from cellwatch.llm.jobs import documents, word_tokenizer
from cellwatch.llm.quality_rules import with_good_quality
from cellwatch.llm.repeated_text import without_repeated_passages
from cellwatch.llm.simhash import without_near_copies
from cellwatch.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return with_good_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_copies(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of over 50 words repeats an earlier one."""
    return without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, laid out in training sequences."""
    return packed(docs, word_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from the documents table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
