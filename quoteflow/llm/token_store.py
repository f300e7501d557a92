"""Token files: documents encoded in doc_id order, one wavelet matrix per shard."""

from __future__ import annotations

import functools
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.wavelet import WaveletMatrix

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Tokens after which a shard is closed (a document is never split).
SHARD_TOKENS = 4_000_000
# Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 700_000
# Texts that are split and encoded together.
TEXTS_AT_ONCE = 2500


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; without a path, the word tokenizer of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


# Letters, then perhaps other ASCII characters: what the tokenizer treats apart anyway.
_LETTERS_FIRST = re.compile(r"([^\W\d_]+)([!-@\[-`{-~][!-~]*)")


# Control characters at which Python splits words and the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f\x85]")


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that never merges across white space.

    Each distinct word is encoded once. New words go through the tokenizer
    together. Where one of them ends shows in its last id, which stands for
    the end of a word; words of other characters are set apart by a
    special token, and those that could hold one themselves are encoded alone,
    as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.joined, self.plain = (Tokenizer.from_str(tokenizer_json) for _ in range(2))
        self.plain.encode_special_tokens = True
        special = self.joined.get_added_tokens_decoder()
        self.mark_id = min(special)
        self.mark = special[self.mark_id].content
        vocabulary = self.plain.get_vocab()
        self.bits = max(1, max(vocabulary.values()).bit_length())
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, tokenizer, text: str) -> np.ndarray:
        # Unlike encode(), this doesn't keep track of where each token stands in the text.
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _cut(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        for word, a, b in zip(words, (starts * 4).tolist(), (ends * 4).tolist(), strict=True):
            self.known[word] = data[a:b]

    def _encode_new(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()]
        ids = self._ids(self.plain, " ".join(plain))
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(plain):
            self._cut(plain, ids, np.concatenate(([0], ends[:-1])) if len(ends) else ends, ends)
            words = [w for w in words if not w.isalpha()]
        alone = [w for w in words if "<" in w]
        for word in alone:
            self.known[word] = self._ids(self.plain, word).tobytes()
        if words := [w for w in words if "<" not in w]:
            ids = self._ids(self.joined, self.mark.join(words))
            marks = np.flatnonzero(ids == self.mark_id)
            self._cut(words, ids, np.concatenate(([0], marks + 1)), np.concatenate((marks, [len(ids)])))

    def _learn(self, words: set[str]) -> None:
        known, new, composed = self.known, set(), {}
        for word in words:
            match = None if word.isalpha() else _LETTERS_FIRST.fullmatch(word)
            if match and match[1].lower().isalpha():
                composed[word] = match.groups()
                new.update(match.groups())
            else:
                new.add(word)
        if new := sorted(new.difference(known)):
            self._encode_new(new)
        for word, (letters, rest) in composed.items():
            known[word] = known[letters] + known[rest]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null counts as empty."""
        out = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text or "" for text in texts[i:i + TEXTS_AT_ONCE]]
            alone = [k for k, text in enumerate(some) if _NOT_SPACE.search(text)]
            ids = {k: self._ids(self.plain, some[k]).tobytes() for k in alone}
            for k in alone:
                some[k] = ""
            out += [ids.get(k, found) for k, found in enumerate(self._encode_words(some))]
        return out

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Look up each distinct word of the texts once, and copy its ids to wherever it stands."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        # What a capital sigma becomes depends on its neighbours in Python, and not in the tokenizer.
        words = [w if "\u03a3" in w else w.lower() for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := set(words).difference(self.known):
            self._learn(new)
        found = [self.known[w] for w in words]
        lengths = np.array([len(x) // 4 for x in found], np.int64)
        starts, place = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        copied = lengths[place]
        ends = np.concatenate(([0], np.cumsum(copied)))
        at = np.repeat(starts[place] - ends[:-1], copied) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * 4).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker: later tasks find its words already known."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str | None = None, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents in ascending doc_id order into token shards below `path`.

    The files are Parquet, written and committed by Spark, so a lost executor
    leaves no half-written shard. A row is a shard: `shard` (ascending in
    document order), `n_tokens`, `doc_ids`, `ends` (end position of each
    document in the shard) and `wavelet`, the bytes of a WaveletMatrix of all its
    ids. Each document ends with `end_id`, so null and empty texts have one
    token. Rows with a null doc_id come first. An empty table writes no shard.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json or read_tokenizer())
    ending = np.array([end_id], "<u4").tobytes()

    def start():
        encoder, part = worker_encoder(shared.value), TaskContext.get().partitionId()
        held: dict = {"docs": [], "ids": [], "tokens": 0, "shards": 0}

        def close():
            ends = np.cumsum([len(x) // 4 for x in held["ids"]])
            ids = np.frombuffer(b"".join(held["ids"]), "<u4")
            shard = {"shard": [part << 32 | held["shards"]], "n_tokens": [len(ids)], "doc_ids": [held["docs"]],
                     "ends": [ends.tolist()], "wavelet": [WaveletMatrix.build(ids, encoder.bits).to_bytes()]}
            held.update(docs=[], ids=[], tokens=0, shards=held["shards"] + 1)
            return shard

        def step(rows):
            shards: dict[str, list] = {}
            for doc, ids in zip(rows.get("doc_id", ()), encoder.encode(rows.get("text", ()))):
                held["docs"].append(doc)
                held["ids"].append(ids + ending)
                held["tokens"] += len(ids) // 4 + 1
                if held["tokens"] >= shard_tokens:
                    for name, values in close().items():
                        shards.setdefault(name, []).extend(values)
            if not rows and held["docs"]:
                return close()
            return shards or None
        return step

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, "shard long, n_tokens long, doc_ids array<long>, ends array<long>, wavelet binary",
                start, finish=True).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token shards back: one row per document with where its ids start and their checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    shards = spark.read.parquet(path)

    def start():
        def step(rows):
            out = {name: [] for name in ("doc_id", "shard", "at", "n_tokens", "ids_crc32")}
            for shard, docs, ends, data in zip(rows["shard"], rows["doc_ids"], rows["ends"], rows["wavelet"]):
                ids = WaveletMatrix.from_bytes(data).decode().astype("<u4", copy=False)
                begin = 0
                for doc, end in zip(docs, ends):
                    for name, value in (("doc_id", doc), ("shard", shard), ("at", begin), ("n_tokens", end - begin),
                                        ("ids_crc32", zlib.crc32(ids[begin:end].tobytes()))):
                        out[name].append(value)
                    begin = end
            return out
        return step

    docs = map_batches(shards, "doc_id long, shard long, at long, n_tokens long, ids_crc32 long", start)
    # One short row per shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    return docs.join(starts, "shard").select("doc_id", (F.col("offset") + F.col("at")).alias("start"),
                                             "n_tokens", "ids_crc32")
