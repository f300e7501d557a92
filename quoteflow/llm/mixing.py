"""Mix sources to target weights along a curriculum, in DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.linking import saved

# Weights and ramps of the sources in code-point order, repeating. A ramp r
# lets a source's weight run linearly from (1 - r) to (1 + r) times its mean
# over the training run, so negative ramps come early and positive ones late.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)
MOST_PASSES = 3


def text_size(text: str = "text"):
    """Number of words (runs of characters other than white space); null has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, ramps=RAMPS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: shares by weight of the words of all sources together.

    No source is asked for more than `most_passes` times its size; what is
    above goes to the others by weight. Filling the sources in the order of
    size over weight finds that fixed point without iterating: a source is
    full when an equal level for all that follow would exceed its limit.
    Comes in: source, source_size; one row per source.
    """
    def cycle(values):
        return F.element_at(F.array(*map(F.lit, values)), ((F.col("rank") - 1) % len(values) + 1).cast("int"))

    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("weight", cycle(weights)).withColumn("ramp", cycle(ramps)) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most_passes)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    # The level rises while sources that are full drop out, and falls after the last of them.
    return levels.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight"))) \
        .select("source", "source_size", "target", "ramp")


def mixing_plan(docs: DataFrame, weights=WEIGHTS, ramps=RAMPS, most_passes: int = MOST_PASSES,
                seed: int = 17) -> DataFrame:
    """How often each document is used in training, and where.

    Within a source the documents lie one after another in an order drawn from
    (doc_id, seed); the mix walks along them, several times if need be, and
    takes a document whenever at least half of it lies before the source's
    target. Each source is thus within half a document of its target, and no
    document is used more than `most_passes` times. The distance walked is the
    source's cumulative demand; inverting the integral of its weight
    schedule turns it into a position between 0 and 1 of the training run.

    Null sources are one source of their own. Null, empty and blank texts have
    size 0 and are never taken. Rows that repeat a doc_id count each. Other
    columns are ignored; an empty table gives an empty result.

    Running totals are built from about sqrt(n) ranges of the drawn order, so a source
    holding most rows is spread over many tasks.

    Returns doc_id, source, size, source_size, target, copies, taken, and
    positions (one per copy), one row per document.
    """
    sized = saved(docs.select("doc_id", "source", text_size().alias("size"),
                              F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "mixing")
    ranges = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("range", F.pmod("draw", F.lit(ranges)))
    sums = saved(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixing")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, ramps, most_passes)
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("start"))
    # A null source matches itself.
    starts = saved(starts.join(targets.withColumnRenamed("source", "source_t"),
                               F.col("source").eqNullSafe(F.col("source_t"))).drop("source_t"), "mixing") \
        .withColumnsRenamed({"source": "source_r", "range": "range_r"})
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("source_r")) & (F.col("range") == F.col("range_r"))) \
        .withColumn("offset", F.col("offset") + F.col("start"))
    room = F.col("target") - F.col("offset") - F.col("size") / 2
    copies = F.when((F.col("size") > 0) & (room >= 0),
                    F.least(F.floor(room / F.col("source_size")) + 1, F.lit(most_passes))).otherwise(0)
    planned = placed.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))

    def position(copy):
        share = F.least((copy * F.col("source_size") + F.col("offset")) / F.col("target"), F.lit(1.0))
        r = F.col("ramp")
        return F.when(r == 0, share).otherwise(
            (F.sqrt((1 - r) * (1 - r) + 4 * r * share) - (1 - r)) / (2 * r) + 0.0)

    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position)) \
        .otherwise(F.array().cast("array<double>"))
    return planned.withColumn("positions", positions).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken", "positions")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order: each one as often as the mix takes it, all columns kept."""
    plan = mixing_plan(docs, **options).where("copies > 0") \
        .select(F.col("doc_id").alias("_mixed_id"), F.explode("positions").alias("_mixed_at")).distinct()
    return docs.join(plan, F.col("doc_id") == F.col("_mixed_id")) \
        .orderBy("_mixed_at", "_mixed_id").select(*[F.col(f"`{c}`") for c in docs.columns])
