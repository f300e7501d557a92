"""Byte-level BPE: encode texts by a table of merge ranks, and decode them again."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import numpy as np
import regex
from pyspark.sql import DataFrame

from quoteflow.llm.batches import map_batches

# How texts are split into words before merging, as the rank files expect it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Distinct words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Merge ranks by byte string, from lines of base64 text and rank.

    Without a path the multilingual table of the folder TOKENIZER_DIR is read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the adjacent pair of lowest rank, leftmost first, until none is known."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))        # part i is word[i:ends[i]]; 0 once joined to the left
    before = list(range(-1, len(word) - 1))

    def pair(i: int) -> tuple[int, int, int] | None:
        j = ends[i]
        if j < len(word) and (rank := ranks.get(word[i:ends[j]])) is not None:
            return rank, i, ends[j]
        return None

    heap = [p for i in range(len(word) - 1) if (p := pair(i))]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = ends[i]
        if not j or j >= len(word) or ends[j] != end:
            continue                             # one of its parts has grown since
        ends[i], ends[j] = end, 0
        if end < len(word):
            before[end] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heapq.heappush(heap, p)
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


class Codec:
    """Encodes texts to little-endian 32-bit ids and back, merging each distinct word once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.words = regex.compile(WORD_PATTERN).findall
        self.pieces = {rank: piece for piece, rank in ranks.items()}

    def encode(self, text: str | None) -> bytes:
        known, out = self.known, []
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in self.words(text or ""):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids (binary, little-endian 32-bit).

    Null and empty texts have no tokens. Every input row gives one row; other
    columns are ignored. Decode with `decode_documents`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def start():
        codec = Codec(shared.value)

        def step(rows):
            ids = [codec.encode(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids}
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids binary", start)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Texts of encoded documents as UTF-8 bytes: doc_id, decoded (empty for null ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def start():
        codec = Codec(shared.value)
        return lambda rows: {"doc_id": rows["doc_id"], "decoded": [codec.decode(x or b"") for x in rows["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), "doc_id long, decoded binary", start)


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Encode and decode every document in one pass and return digests of both sides.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex);
    null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def start():
        codec = Codec(shared.value)

        def step(rows):
            ids = [codec.encode(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(codec.decode(x)).hexdigest() for x in ids]}
        return step

    return map_batches(docs.select("doc_id", "text"),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", start)
