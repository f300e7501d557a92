"""Language identification with a bit-sliced Bloom filter of n-grams.

One array of language bitmasks serves as a Bloom filter for every language at
once: looking up an n-gram ANDs a few masks and returns all languages that
contain it. A text's language is the one that contains most of its n-grams,
after correcting for the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import saved
from quoteflow.llm.words import mix

GRAM_BYTES = 5
# An n-gram belongs to a language when it makes up at least this share of the
# language's n-grams, and is at least LIFT times as frequent there as in the
# language that uses it most. The first bounds the model: no more than
# 1 / LEAST_SHARE n-grams of a language can pass, however large the corpus.
LEAST_SHARE = 2e-5
LIFT = 0.25
SLOTS = 1 << 21
PROBES = 3
MASK_BITS = 64
UNDETERMINED = "und"
# Texts are rejected when no language knows this share of their n-grams; texts
# of fewer characters than SHORT_TEXT give too little evidence for that.
LEAST_KNOWN = 0.1
SHORT_TEXT = 40
# N-grams that a task holds before it counts them.
HELD_GRAMS = 2_000_000

_KEEP = np.full(256, 32, np.uint8)
_KEEP[128:] = np.arange(128, 256)
_KEEP[97:123] = _KEEP[65:91] = np.arange(97, 123)


def letter_grams(text: str | None, size: int = GRAM_BYTES) -> np.ndarray:
    """Hashes of all runs of `size` bytes; letters lower-cased, all else a single space."""
    raw = _KEEP[np.frombuffer(f" {text or ''} ".lower().encode("utf-8"), np.uint8)]
    blank = raw == 32
    raw = raw[~(blank & np.concatenate(([False], blank[:-1])))]
    if len(raw) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(raw) - size + 1, np.uint64)
    for i in range(size):
        out = (out << np.uint64(8)) | raw[i:len(raw) - size + 1 + i]
    return mix(out)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(PROBES)]


class LanguageFilter:
    """Languages, the slots' bitmasks, and each language's false-positive rate.

    A slot has one mask for every MASK_BITS languages.
    """

    def __init__(self, languages: list[str], grams: list[np.ndarray]):
        self.languages = languages
        self.masks = np.zeros((max(1, -(-len(languages) // MASK_BITS)), SLOTS), np.uint64)
        for i, own in enumerate(grams):
            for at in _slots(own):
                self.masks[i // MASK_BITS, at] |= np.uint64(1 << i % MASK_BITS)
        self.false = (self._held(self.masks) / SLOTS) ** PROBES

    def _held(self, masks: Sequence[np.ndarray]) -> np.ndarray:
        """In how many of the given masks each language's bit is set."""
        return np.array([np.count_nonzero(masks[i // MASK_BITS] & np.uint64(1 << i % MASK_BITS))
                         for i in range(len(self.languages))])

    def shares(self, text: str | None) -> np.ndarray:
        """Share of the text's n-grams that each language contains, without false positives."""
        grams = letter_grams(text)
        a, b, c = _slots(grams)
        held = self._held([own[a] & own[b] & own[c] for own in self.masks])
        return np.clip((held / max(len(grams), 1) - self.false) / (1 - self.false), 0, 1)

    def determined(self, text: str | None) -> bool:
        """Whether the text has letters and, if any language is known, resembles one."""
        if not text or not any(map(str.isalpha, text)):
            return False
        return not self.languages or len(text) < SHORT_TEXT or bool(self.shares(text).max() >= LEAST_KNOWN)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence, from 0 to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        share = self.shares(text)
        best = int(share.argmax())
        return self.languages[best], float(share[best] ** 2 / max((share ** 2).sum(), 1e-12))


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Build the filters from the columns text and lang of all given documents.

    Rows without text or language teach nothing. Languages are ordered by how
    many n-grams they have, ties by name; texts without evidence get the first.
    """
    def start():
        seen: dict[str, list[np.ndarray]] = {}
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def fold(lang):
            grams, counts = np.unique(np.concatenate(seen.pop(lang)), return_counts=True)
            if lang in total:
                grams, at = np.unique(np.concatenate((grams, total[lang][0])), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, total[lang][1]))).astype(np.int64)
            total[lang] = grams, counts

        def step(rows):
            held = 0
            for text, lang in zip(rows.get("text", ()), rows.get("lang", ())):
                seen.setdefault(lang, []).append(letter_grams(text))
                held += len(text)
                if held > HELD_GRAMS:
                    held = 0
                    for known in list(seen):
                        fold(known)
            for lang in list(seen):
                fold(lang)
            if rows or not total:
                return None
            return {"lang": [lang for lang, (g, _) in total.items() for _ in range(len(g))],
                    "gram": np.concatenate([g for g, _ in total.values()]).view(np.int64),
                    "n": np.concatenate([n for _, n in total.values()])}
        return step

    counted = map_batches(docs.where("text is not null and lang is not null").select("text", "lang"),
                          "lang string, gram long, n long", start, finish=True)
    # Partial sums leave each task; one row per language gives the totals.
    counts = counted.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    spark = docs.sparkSession
    counts = saved(counts, "languages")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter([], [])
    sizes = spark.createDataFrame([(k, float(v)) for k, v in totals.items()], "lang string, total double")
    shares = counts.join(F.broadcast(sizes), "lang").withColumn("share", F.col("n") / F.col("total")) \
        .where(F.col("share") >= LEAST_SHARE)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    kept = shares.join(most, "gram").where(F.col("share") >= LIFT * F.col("most")).select("lang", "gram").toPandas()
    by_lang = kept.groupby("lang")["gram"]
    grams = {lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in by_lang}
    return LanguageFilter(languages, [grams.get(x, np.zeros(0, np.uint64)) for x in languages])


def predict_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Language of every document: doc_id, lang_pred, score.

    `und` with score 0 for null texts, texts without a letter, and when the
    model knows no language. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(rows):
            found = [model.predict(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found]}
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", start)


def drop_undetermined(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The documents whose language can be determined, all columns kept, without a shuffle.

    Null texts, texts without a letter and texts that resemble no learned language go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def determined(text: pd.Series) -> pd.Series:
        return text.map(shared.value.determined).astype(bool)

    return docs.where(determined("text"))
