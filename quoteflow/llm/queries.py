"""Ready corpus jobs (spark, data_dir) -> DataFrame over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (byte_bpe, collocations, embedding_dedup, exact_dedup, hidden_markov, jaccard_join,
                           language_id, license_scan, merkle, mixing, pii, token_store, toxicity)
from quoteflow.session import run_folder
from quoteflow.sources.tables import read_table


def _fold(parts: int):
    """Fixed random share of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 85% similar."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read their places and checksums back."""
    path = run_folder(spark, "token_files")
    token_store.write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_store.read_token_files(spark, path)


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again; digests of both."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs.where(_fold(3) != 1), read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes, in training order."""
    plan = mixing.mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.orderBy(F.element_at(F.col("positions"), F.when(F.size("positions") > 0, 1).otherwise(None))
                        .asc_nulls_last(), "doc_id") \
        .select("doc_id", "size", "source_size", "target", "taken", "positions")


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where(_fold(4) != 2))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def merkle_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root digest of all documents and every document's proof, checked on a copy with some changed rows.

    In the copy, a seventh of the documents state one character too many.
    """
    docs = read_table(spark, data_dir, "documents")

    def digest(n_chars):
        return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))

    leaves = docs.withColumn("leaf", digest(F.col("n_chars"))) \
        .withColumn("copy", F.when(_fold(7) == 0, digest(F.col("n_chars") + 1)).otherwise(F.col("leaf")))
    proven = merkle.prove_rows(leaves, "lang", "doc_id", ["copy"])
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                         merkle.fold_proof(F.col("copy"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def text_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = hidden_markov.learn_markov(docs.where(_fold(10) != 0))
    return hidden_markov.score_texts(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
