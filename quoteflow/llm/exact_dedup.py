"""Exact deduplication with a split for heavy hitters, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.linking import saved

# Frequent-item sketches: one per hash group, so that a text holding about a
# thousandth of all rows or more is always among the candidates. Their number
# is bounded by GROUPS * PER_GROUP whatever the size of the corpus.
GROUPS = 64
PER_GROUP = 8
TRACKED = 64


def text_digest(text: str = "text"):
    """SHA-256 (hex) of a text whose runs of white space count as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document, which of the documents with an equal text stays.

    Texts are equal when they are identical after replacing each run of white
    space by one space; a null text counts as empty, so null and empty texts
    form one group. The smallest doc_id of a group stays. Rows that repeat a
    doc_id are the same document and get the same answer. Other columns are
    ignored; an empty table gives an empty result.

    Misra-Gries sketches find texts that hold a large share of all rows. Their
    exact counts and first documents are few and are joined by broadcast, so no
    shuffle ever sends a hot text to one task; all other rows meet their
    group in an ordinary shuffle of digests.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    digests = saved(docs.select("doc_id", text_digest().alias("text_sha256")), "digests")
    found = digests.groupBy(F.pmod(F.hash("text_sha256"), F.lit(GROUPS)).alias("part")) \
        .agg(F.expr(f"approx_top_k(text_sha256, {PER_GROUP}, {TRACKED})").alias("top")) \
        .select(F.explode("top.item").alias("text_sha256"))
    heavy = saved(digests.join(F.broadcast(found), "text_sha256", "left_semi").groupBy("text_sha256")
                  .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .where("group_size > 1"), "digests")
    hot = digests.join(F.broadcast(heavy), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(heavy.select("text_sha256")), "text_sha256", "left_anti") \
        .withColumn("keep_id", F.min("doc_id").over(group)) \
        .withColumn("group_size", F.count("*").over(group))
    return hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
