"""Linking similar items at scale: blocks of candidates, work cells and components.

Items that share a bucket may be similar. Blocks are the connected groups of
the "shares a bucket" graph, so each candidate pair lies in exactly one block.
Large blocks are dealt into pairs of chunks (cells), which bounds the rows of
a task without skipping any pair. Links come back as edges; their connected
components are found with joins and partial aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    This computes it once, cuts its lineage, and survives lost executors.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none itself."""
    roles = edges.select(F.col("a").alias("v"), F.lit(1).alias("child"), F.lit(0).alias("parent")) \
        .unionByName(edges.select(F.col("b").alias("v"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    odd = roles.groupBy("v").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")) \
        .where("child > 1 or (child = 1 and parent = 1)")
    return odd.agg(F.count("*")).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): rows (node, component), the component being
    its smallest node. Nodes without an edge do not appear.

    Each round hangs a node's neighbours on the smallest of them, first the
    larger ones, then the smaller ones, until only stars are left; the number
    of rounds grows with the logarithm of the longest path.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    while not _only_stars(edges):
        both = _both_ways(edges)
        least = saved(both.groupBy("a").agg(F.min("b").alias("m"))
                      .select("a", F.least("a", "m").alias("m")), "edges")
        larger = saved(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "edges")
        least = saved(larger.groupBy("a").agg(F.min("b").alias("m")), "edges")
        edges = saved(larger.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                      .unionByName(least.select("a", F.col("m").alias("b")))
                      .where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def candidate_blocks(buckets: DataFrame) -> DataFrame:
    """Blocks (node, component) of the items that share a bucket; rows (id, bucket) come in.

    Items alone in all of their buckets have no candidate and do not appear.
    """
    buckets = saved(buckets, "buckets")
    first = saved(buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("bucket", "first"), "buckets")
    return components(buckets.join(first, "bucket").select(F.col("id").alias("a"), F.col("first").alias("b")))


def work_cells(blocks: DataFrame, chunk_rows: int) -> DataFrame:
    """Deal each block (node, component) into cells holding every pair of its items once.

    A block of n items has c = ceil(n / chunk_rows) chunks and a cell for each
    pair of chunks (i, j) with i <= j: a cell with i < j compares the two
    chunks with each other, a cell with i = j compares one chunk within itself.
    Returns (node, component, i, j, side), side being 0 for chunk i, 1 for j.
    """
    sizes = blocks.groupBy("component").agg(F.count("*").alias("n"))
    return deal(blocks.join(saved(sizes, "blocks"), "component"), chunk_rows)


def deal(blocks: DataFrame, chunk_rows: int) -> DataFrame:
    """The work cells of blocks that come with their size: rows (node, component, n)."""
    chunked = blocks.withColumn("c", F.ceil(F.col("n") / chunk_rows).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("c")).cast("int"))
    return chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("c") - 1))).select(
        "node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
