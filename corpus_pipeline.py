"""Prepare a text corpus for training: a chain of stages from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns a table. All but the last
return the columns of `docs`. Stages are written as Parquet in between, so a
lost executor repeats at most one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from quoteflow.llm.linking import saved
from quoteflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letter or resembles no known language."""
    return language_id.drop_undetermined(docs, language_id.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document (by doc_id) of all with an equal text."""
    return _without(docs, exact_dedup.duplicate_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group linked by similar texts."""
    return _without(docs, jaccard_join.near_duplicate_groups(docs).where("component_id <> doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    gone = dropped.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(gone, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return docs
