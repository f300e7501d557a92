"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Leaves are numbered within their group, and every RUN consecutive nodes of a
level are hashed into one of the next, until one is left. The groups' own
roots are the leaves of a last tree of the same kind.

Only every STRIDE-th level is stored. A proof needs the levels in between as
well: each aligned subtree makes them again from its stored nodes, reads its
part of the proofs from them and forgets them. So what is stored is little more than
the leaves, and no task sees more than one subtree's nodes.

A proof is a list of steps from the leaf to the root. A step is the text that
is hashed at that level, with `*` in the place of the node that comes from
below, so `fold_proof` can check a row without the rest of the tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.linking import saved

# Consecutive nodes that are hashed together.
RUN = 2
# Levels from one stored level to the next.
STRIDE = 8
PLACE = "*"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as `bytes:value`, or `-` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by the steps of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(PLACE), node), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from leaf to root and left to right, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(PLACE), F.lit(""))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 (`place`) in the given order, and store them.

    Rows are sorted into ranges; a range's rows are numbered in place and moved up
    by the rows of the same tree in earlier ranges.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(sorted_rows.withColumn("_at", F.monotonically_increasing_id())
                 .withColumn("_range", F.spark_partition_id()), "merkle")
    ranges = rows.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # One short row per range and tree.
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select("tree", "_range", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_move"),
                           F.sum("_rows").over(whole).alias("nodes"))
    return rows.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("_move")) \
        .drop("_at", "_move", "_range")


def _above(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256))


def _subtrees(nodes: DataFrame, payload: list[str] = ()) -> DataFrame:
    """Aligned subtrees of a stored level: tree, place (of the subtree's top in the next stored
    level), nodes (of that level), members (nodes below, in order) and levels (digests, from below)."""
    width = RUN ** STRIDE
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *payload)))
    # A tree that fits into one subtree ends at its root; others go up by a whole stride.
    steps = F.when(F.col("nodes") > width, STRIDE)
    for height in range(STRIDE, 0, -1):
        steps = steps.when(F.col("nodes") > RUN ** (height - 1), height)
    return nodes.groupBy("tree", F.floor(F.col("place") / width).alias("_top"), "nodes").agg(members.alias("members")) \
        .withColumn("levels", F.aggregate(
            F.slice(F.sequence(F.lit(1), F.lit(STRIDE)), F.lit(1), steps.otherwise(0)), F.array(F.col("members.digest")),
            lambda done, _: F.concat(done, F.array(_above(F.element_at(done, -1)))))) \
        .select("tree", F.col("_top").alias("place"), F.ceil(F.col("nodes") / width).alias("nodes"), "members", "levels")


def _steps(levels: Column, place: Column) -> Column:
    """Proof steps of the node at `place` of a subtree's lowest level."""
    def step(level, height):
        at = F.floor(place / F.pow(F.lit(RUN), height)).cast("int")
        return F.array_join(F.transform(F.slice(level, at - at % RUN + 1, RUN), lambda node, i: F.when(
            i == at % RUN, F.lit(PLACE)).otherwise(node)), "")
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


@dataclass
class Forest:
    """Stored levels of the trees of one kind, from the leaves (with their payload) to the roots."""

    levels: list[DataFrame]
    payload: list[str]

    @classmethod
    def grow(cls, leaves: DataFrame, order: list[str], payload: list[str]) -> Forest:
        """Build the trees over leaves (tree, digest, the columns of `order` and `payload`)."""
        levels = [_numbered(leaves, order)]
        largest = levels[0].agg(F.max("nodes")).first()[0] or 0
        while largest > 1:
            top = F.element_at(F.element_at("levels", -1), 1)
            levels.append(saved(_subtrees(levels[-1]).select("tree", "place", "nodes", top.alias("digest")), "merkle"))
            largest = -(-largest // RUN ** STRIDE)
        return cls(levels, payload)

    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def prove(self, above: DataFrame) -> DataFrame:
        """Every leaf with its tree, digest, payload and proof; `above` (tree, proof) continues from each tree's root."""
        known = self.levels[-1].join(above, "tree")
        for depth in range(len(self.levels) - 2, -1, -1):
            payload = [] if depth else self.payload
            known = _subtrees(self.levels[depth], payload).join(known.select("tree", "place", "proof"), ["tree", "place"]) \
                .select("tree", "levels", "proof", F.posexplode("members").alias("_at", "_node")) \
                .select("tree", "_node.place", "_node.digest", *[f"_node.{c}" for c in payload],
                        F.concat(_steps(F.col("levels"), F.col("_at")), "proof").alias("proof"))
        return known


def prove_rows(rows: DataFrame, group: str, order: str, payload: list[str] = ()) -> DataFrame:
    """The manifest of rows with a `leaf` digest, and a proof for each row.

    Rows are ordered by `order` within each value of `group` (null first), and
    rows that are equal there by their digest, so the input's own order does not
    matter. Groups are ordered by their value's UTF-8 bytes, null first. Repeated
    rows are leaves of their own. Returns `order`, leaf, subroot (of the row's
    group), root, proof and the columns of `payload`; an empty table returns no row.
    """
    kept = {f"_kept{i}": name for i, name in enumerate([order, *payload])}
    # Keeps null apart from every text, and before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col("leaf").alias("digest"),
                         *[F.col(name).alias(short) for short, name in kept.items()])
    groups = Forest.grow(leaves, ["_kept0", "digest"], list(kept))
    top = Forest.grow(groups.roots().select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "digest"),
                      ["group"], ["group"])
    root = top.roots().select("tree", F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    above = top.prove(root.select("tree", "proof")).join(root.select("tree", "root"), "tree") \
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return groups.prove(above.select("tree", "proof")).join(above.drop("proof"), "tree") \
        .select(F.col("_kept0").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                *[F.col(short).alias(name) for short, name in list(kept.items())[1:]])
