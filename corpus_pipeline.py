"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept.  All stages but the
last return the columns of ``documents``; their rows are written before the next
stage reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdline.llm.benchmark_leaks import drop_leaking
from crowdline.llm.exact_copies import drop_copies
from crowdline.llm.language import drop_unclear, learn_languages
from crowdline.llm.similar_texts import drop_similar
from crowdline.llm.texts import read_documents, written
from crowdline.llm.tokens import encode_round_trip, folder_vocabulary
from crowdline.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those no language fits clearly."""
    return drop_unclear(docs, learn_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near-duplicates, keep the row with the smallest id."""
    return drop_similar(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left, and check that decoding restores them."""
    return encode_round_trip(docs.select("doc_id", "text", "lang", "source"), folder_vocabulary())


STAGES = [
    ("language", keep_clear_languages),
    ("exact_copies", keep_one_copy),
    ("near_duplicates", keep_one_version),
    ("benchmark_leaks", keep_unseen),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
