"""Collocations: phrases that occur far more often than their parts would meet by chance.

Phrases are counted in a dictionary of text chunks instead of in the texts. A
chunk starts at a word whose hash says so, hence equal passages fall into equal
chunks wherever they stand, and each distinct chunk is searched once, with its frequency as
weight. Neighbouring chunks overlap, so that no phrase is cut; a phrase belongs
to the chunk in whose own part it starts.

A frequent phrase has frequent parts only. So words are counted first, and then,
length by length, phrases whose two parts of one word less may be frequent. What may be
frequent is looked up in a bit filter of fixed size. It can let rare phrases
through, which costs time but no correctness: phrases are counted by their text.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import saved
from quoteflow.llm.words import hash_runs, mix

LONGEST = 5
LEAST = 100
BEST = 2000
# One word in so many starts a chunk; so many words after its start, a chunk ends in any case.
TRIGGER = 32
CHUNK_WORDS = 512
FILTER_BITS = 26
# Exact beyond 64 bits: the products are decimals.
SCORE = """(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))
    div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"""

_NEWLINE, _SPACE = 10, 32
# Lower-cases A-Z, and leaves two separators: a newline between pieces of text, a space between words.
_CLEAN = bytearray(bytes(range(256)).lower())
_CLEAN[9] = _SPACE
for _byte in b".,;:!?\n\x0b\x0c\r":
    _CLEAN[_byte] = _NEWLINE
_CLEAN = bytes(_CLEAN)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words of clean texts joined into one: where they start and end, their hashes and their pieces."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        inside = (raw != _SPACE) & (raw != _NEWLINE)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = hash_runs(raw, inside)
        self.pieces = np.cumsum(raw == _NEWLINE)[self.starts] if len(raw) else self.starts


def clean_text(text: str | None) -> bytes:
    """Pieces of a text, one a line, with single spaces between their words."""
    pieces = (text or "").encode("utf-8").translate(_CLEAN).split(b"\n")
    return b"\n".join([b" ".join(words) for p in pieces if (words := p.split())])


def chunks(text: bytes) -> list[tuple[bytes, int, int]]:
    """Overlapping chunks of a clean text: their text, and the bytes and words of their own part."""
    words = Words(text)
    n = len(words.starts)
    if not n:
        return []
    cuts = np.union1d(np.flatnonzero(words.hashes % np.uint64(TRIGGER) == 0), [0, n])
    if np.diff(cuts).max() > CHUNK_WORDS:
        cuts = np.concatenate([np.arange(a, b, CHUNK_WORDS) for a, b in zip(cuts[:-1], cuts[1:])] + [[n]])
    # The last word of the piece in which the own part ends, or as far as a phrase can reach.
    piece_end = np.searchsorted(words.pieces, words.pieces[cuts[1:] - 1], side="right")
    last = np.maximum(np.minimum(piece_end, cuts[1:] + LONGEST - 1), cuts[1:]) - 1
    begin = words.starts[cuts[:-1]]
    return [(text[a:b], own, size) for a, b, own, size in zip(
        begin.tolist(), words.ends[last].tolist(), (words.ends[cuts[1:] - 1] - begin).tolist(), np.diff(cuts).tolist())]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of all texts per language: lang, chunk, own, words, n (how often it occurs)."""
    def start():
        def step(rows):
            found = [(lang, *c) for lang, text in zip(rows["lang"], rows["text"]) for c in chunks(clean_text(text))]
            return dict(zip(("lang", "chunk", "own", "words"), zip(*found))) if found else None
        return step

    known = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return map_batches(known, "lang string, chunk binary, own long, words long", start) \
        .groupBy("lang", "chunk", "own", "words").agg(F.count("*").alias("n"))


def _language_hashes(langs: list[str]) -> np.ndarray:
    seeds = {lang: zlib.crc32(lang.encode("utf-8")) + 1 for lang in set(langs)}
    return np.array([seeds[lang] for lang in langs], np.uint64)


def _phrase_hashes(first: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` words, mixed with a start value for each."""
    out = first[:len(hashes) - size + 1]
    for i in range(size):
        out = mix(out * _STEP + hashes[i:len(hashes) - size + 1 + i])
    return out


def _may_be_frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A filter of 2 ** FILTER_BITS bits, those of the given phrases (of `size` words) set."""
    def start():
        def step(rows):
            words = Words(b"\n".join([p.encode("utf-8") for p in rows["phrase"]]))
            at = _phrase_hashes(np.repeat(_language_hashes(rows["lang"]), size), words.hashes, size)[::size]
            at = np.unique(at >> np.uint64(64 - FILTER_BITS))
            slots, first = np.unique(at >> np.uint64(6), return_index=True)
            return {"slot": slots.view(np.int64),
                    "bits": np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first).view(np.int64)}
        return step

    # At most one row per 64 bits.
    found = map_batches(phrases.select("lang", "phrase"), "slot long, bits long", start) \
        .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _count(dictionary: DataFrame, size: int, least: int, bits: np.ndarray | None = None) -> DataFrame:
    """Phrases of `size` words that occur at least `least` times: lang, phrase, words, f.

    With a filter of the frequent phrases one word shorter, only phrases are
    counted whose first and last words up to that length may be frequent.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(bits)

    def start():
        def step(rows):
            text, lengths = b"\n".join(rows["chunk"]), np.array([len(c) + 1 for c in rows["chunk"]])
            words, offsets = Words(text), np.concatenate(([0], np.cumsum(lengths)))
            count = len(words.starts) - size + 1
            if count < 1:
                return None
            chunk = np.searchsorted(offsets, words.starts, side="right") - 1
            seed = _language_hashes(rows["lang"])[chunk]
            keep = (words.starts < offsets[chunk] + np.array(rows["own"])[chunk])[:count] \
                & (words.pieces[:count] == words.pieces[size - 1:])
            if shared.value is not None:
                good = _may_be_frequent(shared.value, _phrase_hashes(seed, words.hashes, size - 1))
                keep &= good[:-1] & good[1:]
            at = np.flatnonzero(keep)
            _, first, same = np.unique(_phrase_hashes(seed, words.hashes, size)[at], return_index=True, return_inverse=True)
            total = np.bincount(same, np.array(rows["n"])[chunk[at]], len(first)).astype(np.int64)
            first = at[first]
            return {"lang": [rows["lang"][i] for i in chunk[first].tolist()], "n": total,
                    "phrase": [text[a:b].decode("utf-8") for a, b in zip(
                        words.starts[first].tolist(), words.ends[first + size - 1].tolist())]}
        return step

    return map_batches(dictionary.select("lang", "chunk", "own", "n"), "lang string, phrase string, n long", start) \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least) \
        .select("lang", "phrase", F.lit(size).alias("words"), "f")


def frequent_phrases(dictionary: DataFrame, least: int = LEAST) -> DataFrame:
    """All phrases of up to LONGEST words that occur at least `least` times within pieces: lang, phrase, words, f."""
    found = [saved(_count(dictionary, 1, least), "phrases")]
    for size in range(2, LONGEST + 1):
        found.append(saved(_count(dictionary, size, least, _bit_filter(found[-1], size - 1)), "phrases"))
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The strongest phrases of each language in docs (lang, text), best first.

    A phrase has 2 to LONGEST words and occurs a >= `least` times. Cut in two
    parts that occur l and r times, among n words of its language, it scores floor(1000 * a * n / (l * r));
    its weakest cut counts (of equal ones, the first). Phrases that always stand
    within one same longer phrase are left out. Returns lang, rank (1 to `best`), phrase, a,
    l, r, n and score. Null languages count as `und`, null texts as empty, and
    repeated rows count each time.
    """
    dictionary = saved(chunk_dictionary(docs), "phrases")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n") * F.col("words")).alias("n"))
    frequent = frequent_phrases(dictionary, least)
    phrases = frequent.where("words > 1").withColumn("_words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("_words", start, length), " ")

    counts = frequent.select("lang", "phrase", "f")
    cuts = phrases.withColumn("_cut", F.explode(F.expr("sequence(1, words - 1)"))) \
        .select("lang", "phrase", "words", F.col("f").alias("a"), "_cut", part(F.lit(1), F.col("_cut")).alias("_first"),
                part(F.col("_cut") + 1, F.col("words")).alias("_rest")) \
        .join(counts.select("lang", F.col("phrase").alias("_first"), F.col("f").alias("l")), ["lang", "_first"]) \
        .join(counts.select("lang", F.col("phrase").alias("_rest"), F.col("f").alias("r")), ["lang", "_rest"]) \
        .join(totals, "lang")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr(SCORE).alias("score"), "_cut", "l", "r")).alias("_weakest"))
    inner = phrases.where("words > 2").select("lang", "f", "_words", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> struct(i, s))))"
    )).alias("_part")).groupBy("lang", part(F.col("_part.i"), F.col("_part.s")).alias("phrase")).agg(F.max("f").alias("_longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(inner, ["lang", "phrase"], "left").where("_longer is null or _longer < a") \
        .select("lang", "phrase", "a", "_weakest.l", "_weakest.r", "n", "_weakest.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
