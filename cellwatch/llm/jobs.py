"""One job per corpus operator: it takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm import (curve_packing, decontamination, exact_copies, graded_quality, licenses, piece_tokens,
                           quality_rules, repeated_text, sentence_spans, simhash, target_resampling, whitening)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer(path: str | None = None) -> str:
    """The word tokenizer's file as text; by default from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_copy_report(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return exact_copies.exact_copy_report(documents(spark, folder))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when long repeated substrings are removed."""
    return repeated_text.repeated_text_report(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality_rules.quality_report(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in fixed-length training sequences."""
    return curve_packing.packing_report(documents(spark, folder), word_tokenizer())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice or licence text in the documents."""
    return licenses.license_matches(documents(spark, folder))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Size and hashes of every document's SentencePiece ids and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return piece_tokens.piece_token_report(documents(spark, folder), file.read())


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return sentence_spans.without_repeated_sentences(documents(spark, folder))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and selection of every document, learned from the labelled ones."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = graded_quality.fit_grades(docs, graded_quality.grades_of(labels))
    return graded_quality.graded(docs, model)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark texts, and in which."""
    return decontamination.contamination_report(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def target_resampling_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and its rank if it is drawn."""
    return target_resampling.resampling_report(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions that vary most, scaled to unit variance."""
    return whitening.whitening_report(spark.read.parquet(f"{folder}/embeddings.parquet"))
