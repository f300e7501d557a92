"""Toxicity scores from class-conditional Kneser-Ney models of a text's words.

Each class (toxic, ordinary) has a model of its words in which a word counts
once per text it occurs in, as Kneser-Ney's lower orders count contexts
instead of occurrences. Counts are discounted, and the mass set free goes to
counts shared by both classes, so a rare word looks alike to both models. What
is compared is the log-likelihood per word.

The words of a model grow with the corpus, so they stay a table that the words
of the texts are joined with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import saved
from quoteflow.llm.words import hash_runs, mix

DISCOUNT = 2.0
# Weight of the shared counts, in texts.
SHARED = 5.0
# Words are evidence once they are this many times (as a natural log) likelier
# in toxic texts.
LEAST_RATIO = 2.0
# Labelled texts on which the scale of the score is fitted.
CALIBRATION_ROWS = 8_000
DECISION = 0.7

_LETTERS = np.zeros(256, bool)
_LETTERS[128:] = _LETTERS[97:123] = _LETTERS[48:58] = True


def expressions(text: str | None) -> np.ndarray:
    """One hash per word of a text: runs of letters and digits, lower-cased."""
    raw = np.frombuffer((text or "").lower().encode("utf-8"), np.uint8)
    return hash_runs(raw, _LETTERS[raw]).view(np.int64)


def word_weight(toxic: Column, ordinary: Column, texts: tuple[float, float]) -> Column:
    """What a word adds to a text's evidence, from the texts of each class (toxic, ordinary) that hold it."""
    shared = (toxic + ordinary) / sum(texts)
    odds = [(F.greatest(n - DISCOUNT, F.lit(0.0)) + SHARED * shared) / (total + SHARED)
            for n, total in zip((toxic, ordinary), texts)]
    return F.when(toxic > DISCOUNT, F.greatest(F.log(odds[0] / odds[1]) - LEAST_RATIO, F.lit(0.0))).otherwise(0.0)


@dataclass
class ToxicityModel:
    """Words (hashes) with their weights, if there are toxic texts, and the evidence at which a text counts as toxic."""

    weights: DataFrame | None = None
    scale: float = math.inf

    def fit_scale(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Let the score reach DECISION where toxic and ordinary texts part best (by F1)."""
        order = np.argsort(-evidence, kind="stable")
        found, hits = evidence[order], np.cumsum(labels[order])
        f1 = np.where(found > 0, 2 * hits / (np.arange(len(found)) + 1 + max(labels.sum(), 1)), 0)
        last = np.append(found[1:] != found[:-1], True)
        if len(found) and (f1 * last).max() > 0:
            best = int((f1 * last).argmax())
            below = found[best + 1] if best + 1 < len(found) else 0.0
            self.scale = float(found[best] + max(below, found[best] / 4)) / 2


def text_evidence(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean weight of each text's words: doc_id, evidence; one row per row of docs.

    Each batch of texts sends a word once, with the numbers of the texts that
    hold it, so frequent words do not gather in one task.
    """
    def list_words():
        task, batches = TaskContext.get().partitionId(), 0

        def step(rows):
            nonlocal batches
            first = (task << 40) + (batches << 20)
            batches += 1
            found = [expressions(text) for text in rows["text"]]
            sizes = np.array([len(x) for x in found])
            owner = np.repeat(np.arange(len(found), dtype=np.int32), sizes)
            every = np.concatenate(found)
            order = np.argsort(every, kind="stable")
            words, starts = np.unique(every[order], return_index=True)
            ends = np.append(starts, len(every)).astype(np.int32) * 4
            holders = pa.Array.from_buffers(pa.binary(), len(words), [
                None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(owner[order]))])
            # Texts travel along as rows without holders, spread by their number.
            texts = first + np.arange(len(found), dtype=np.int64)
            return {"word": np.concatenate((words, mix(texts.view(np.uint64)).view(np.int64))),
                    "text_no": np.concatenate((np.full(len(words), first), texts)),
                    "holders": pa.concat_arrays([holders, pa.nulls(len(found), pa.binary())]),
                    "doc_id": pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(rows["doc_id"], pa.int64())]),
                    "size": np.concatenate((np.zeros(len(words), np.int64), sizes))}
        return step

    def add_up():
        def step(rows):
            held = [np.frombuffer(x or b"", np.int32) for x in rows["holders"]]
            sizes = [len(x) for x in held]
            texts = np.repeat(np.array(rows["text_no"], np.int64), sizes) + np.concatenate(held)
            texts, at = np.unique(texts, return_inverse=True)
            total = np.bincount(at, np.repeat(np.array(rows["weight"], float), sizes), len(texts))
            own = [i for i, x in enumerate(rows["holders"]) if x is None]
            return {"text_no": [*texts.tolist(), *(rows["text_no"][i] for i in own)],
                    "total": [*total.tolist(), *[0.0] * len(own)],
                    "doc_id": [*[None] * len(texts), *(rows["doc_id"][i] for i in own)],
                    "size": [*[0] * len(texts), *(rows["size"][i] for i in own)]}
        return step

    listed = map_batches(docs.select("doc_id", "text"),
                         "word long, text_no long, holders binary, doc_id long, size long", list_words)
    # Both sides grow with the corpus.
    weighed = listed.join(weights.hint("merge"), "word", "left").where("weight is not null or holders is null") \
        .select("text_no", "holders", "doc_id", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    return map_batches(weighed, "text_no long, total double, doc_id long, size long", add_up).groupBy("text_no") \
        .agg(F.max("doc_id").alias("doc_id"), (F.sum("total") / F.greatest(F.sum("size"), F.lit(1))).alias("evidence")) \
        .select("doc_id", "evidence")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the models on the texts of docs (doc_id, text) that labels (doc_id, toxic 0 or 1) mark.

    Every labelled text counts; only the scale of the score is fitted on a
    sample of about CALIBRATION_ROWS of them. Null labels are ignored. Without
    toxic labels every score is 0.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Labels grow with the corpus, so they are never broadcast.
    labelled = docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id").select("text", "toxic")

    def start():
        words: list[list[np.ndarray]] = [[], []]
        held = {"words": np.zeros(0, np.int64), "n": np.zeros((2, 0), np.int64), "texts": [0, 0]}

        def fold():
            new = [np.concatenate([np.zeros(0, np.int64), *w]) for w in words]
            keys, at = np.unique(np.concatenate([held["words"], *new]), return_inverse=True)
            counts = np.zeros((2, len(keys)), np.int64)
            known = len(held["words"])
            counts[:, at[:known]] = held["n"]
            counts[0] += np.bincount(at[known:known + len(new[0])], minlength=len(keys))
            counts[1] += np.bincount(at[known + len(new[0]):], minlength=len(keys))
            held.update(words=keys, n=counts)
            words[0].clear(), words[1].clear()

        def step(rows):
            for text, toxic in zip(rows.get("text", ()), rows.get("toxic", ())):
                words[toxic].append(np.unique(expressions(text)))
                held["texts"][toxic] += 1
            fold()
            if rows:
                return None
            # The number of texts travels as a row without a word.
            return {"word": [None, *held["words"].tolist()],
                    "ordinary": [held["texts"][0], *held["n"][0].tolist()],
                    "toxic": [held["texts"][1], *held["n"][1].tolist()]}
        return step

    counts = saved(map_batches(labelled, "word long, ordinary long, toxic long", start, finish=True)
                   .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")),
                   "toxicity")
    total = counts.where("word is null").first()
    if total is None or not total["toxic"]:
        return ToxicityModel()
    texts = float(total["toxic"]), float(total["ordinary"])

    def weights(less_toxic: int = 0, less_ordinary: int = 0) -> DataFrame:
        left = [F.greatest(F.col(name) - less, F.lit(0)) for name, less in
                (("toxic", less_toxic), ("ordinary", less_ordinary))]
        return counts.where("word is not null").select("word", word_weight(*left, texts).alias("weight")) \
            .where("weight <> 0")

    share = min(1.0, CALIBRATION_ROWS / sum(texts))
    sample = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    sampled = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity")
    # A text's own share of the counts is left out.
    rated = [text_evidence(sampled.where(F.col("toxic") == label), weights(label, 1 - label))
             .select("evidence", F.lit(label).alias("toxic")) for label in (0, 1)]
    rated = rated[0].unionByName(rated[1]).toPandas()
    model = ToxicityModel(weights())
    model.fit_scale(rated["evidence"].to_numpy(), rated["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document: doc_id, score (0 to 1) and predicted (1 from DECISION up).

    Null and empty texts score 0. Only doc_id and text are read.
    """
    if model.weights is None or math.isinf(model.scale):
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    ratio = F.col("evidence") / model.scale
    return text_evidence(docs, model.weights) \
        .select("doc_id", (ratio / (ratio + (1 - DECISION) / DECISION)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
