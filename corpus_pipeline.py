"""Prepare a training corpus: drop poor documents and those in no known language, drop near duplicates, mix the
sources to their weights, and encode the result as tokens.

Each stage takes the session, the documents that the stage before it kept and the
folder with the other tables. Its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.llm import byte_pair, common, language, mixing, near_dedup, quality


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, common.table(spark, data_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.keep_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return byte_pair.encode_texts(docs, common.tokenizer_file(byte_pair.VOCABULARY))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("byte-level encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents in the finished mix, one row for each time a document is taken."""
    docs = common.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
