"""The corpus pipeline: documents in, token ids out.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. All but the last return the columns of
``docs``, so a stage can be left out or run alone. Between stages the documents are written as Parquet and read again,
which bounds what a lost executor costs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from ledgerlens.llm.corpus import corpus_table
from ledgerlens.llm.token_shares import token_shares
from ledgerlens.session import written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor documents and remove the lines that a host repeats everywhere."""
    return quality_rules.keep_good(spark, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, corpus_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_documents(spark, docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids that a model trains on."""
    return byte_bpe.add_tokens(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


def language_token_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each language and source that the stages leave, to balance a training mix. The ids themselves are not
    stored."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    counted = encode_texts(spark, docs, data_dir).select("lang", "source", "n_tokens")
    return token_shares(written(spark, counted, "token-counts"))
