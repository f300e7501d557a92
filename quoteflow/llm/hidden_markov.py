"""Text likelihood under a hidden Markov model whose states are trained by Baum-Welch.

A text is a sequence of words and one end. The model walks through hidden
states; a state emits a class of words, and the class a word. Words fall into
CLASSES classes by their hash, so the states' tables have a fixed size at any
number of words, while each word keeps its own probability within its class,
from its count in the whole training text. Those counts grow with the corpus
and stay a table.

Training runs over all training texts PASSES times. Each task runs the forward
and backward recursions on its texts and returns expected counts, which are
summed by key; only the sums, a table of fixed size, come to the driver.

Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import saved
from quoteflow.llm.words import mix, word_hashes

STATES = 4
PASSES = 6
CLASS_BITS = 14
# The end of a text has a class of its own.
CLASSES = (1 << CLASS_BITS) + 1
END = np.uint64(0)
# Words are learned from pieces of at most this many.
PIECE = 512
# Added to each count, so that words never seen have a probability.
ADDED = 0.1
# Weight of a class's overall share in each state's table, in words.
PRIOR = 100.0
# Words that make up at least one in COMMON of all training words. There can't be
# more than COMMON of them, so every task can hold them.
COMMON = 1 << 15
# Words that one run of the recursions takes at once.
BLOCK = 1 << 18


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, and the end."""
    return np.append(word_hashes(text), END)


def classes(words: np.ndarray) -> np.ndarray:
    return np.where(words == END, CLASSES - 1, (words >> np.uint64(64 - CLASS_BITS)).astype(np.int64))


@dataclass
class States:
    """Probabilities of the first state, of the next one, and what each state emits (one row per class)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first_guess(cls, share: np.ndarray, states: int) -> States:
        """States that tend to stay, and differ at random; the same ones in every run."""
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        emit = share[:, None] * np.exp(np.random.default_rng(1).normal(0, 1, (len(share), states)))
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, share: np.ndarray, states: int) -> States:
        """The most likely probabilities for expected counts, laid out as `expected_counts` returns them."""
        start, move, emit = np.split(counts, [states, states + states ** 2])
        start, move = start + ADDED, move.reshape(states, states) + ADDED
        emit = emit.reshape(-1, states) + PRIOR * share[:, None]
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


class Lattice:
    """Forward probabilities of several sequences at once, scaled to 1 at each position.

    Positions are laid out one after the other, each with the sequences that
    reach it, longest first.
    """

    def __init__(self, sequences: list[np.ndarray], states: States):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        reach = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        self.at = np.concatenate(([0], np.cumsum(reach)))
        self.codes = np.zeros(self.at[-1], np.int64)
        for i, k in enumerate(self.order):
            self.codes[self.at[:lengths[i]] + i] = sequences[k]
        self.states, self.emitted = states, states.emit[self.codes]
        self.forward, self.scale = np.empty_like(self.emitted), np.empty(len(self.codes))
        ones = np.ones(len(states.start))
        for t in range(len(reach)):
            a, b = self.at[t], self.at[t + 1]
            before = self.forward[self.at[t - 1]:self.at[t - 1] + b - a] @ states.move if t else states.start
            now = before * self.emitted[a:b]
            self.scale[a:b] = now @ ones
            self.forward[a:b] = now / self.scale[a:b, None]

    def log10_likelihoods(self) -> np.ndarray:
        """The exact probability of each sequence over all paths of states, as log10."""
        nth = np.arange(len(self.codes)) - np.repeat(self.at[:-1], np.diff(self.at))
        out = np.empty(len(self.order))
        out[self.order] = np.bincount(nth, np.log10(self.scale), len(self.order))
        return out

    def expected_counts(self) -> np.ndarray:
        """How often a state is expected to come first, to follow another, and to emit a class, in one array."""
        move, seen, n = np.zeros_like(self.states.move), self.forward, len(self.states.start)
        after = np.ones((self.at[-1] - self.at[-2], n))
        for t in range(len(self.at) - 2, 0, -1):
            a, b, c = self.at[t - 1], self.at[t], self.at[t + 1]
            ahead = self.emitted[b:c] * after / self.scale[b:c, None]
            move += seen[a:a + c - b].T @ ahead
            seen[b:c] *= after
            after = np.ones((b - a, n))
            after[:c - b] = ahead @ self.states.move.T
        seen[:self.at[1]] *= after
        emit = np.stack([np.bincount(self.codes, seen[:, k], len(self.states.emit)) for k in range(n)], axis=1)
        return np.concatenate((seen[:self.at[1]].sum(axis=0), (move * self.states.move).ravel(), emit.ravel()))


def blocks(sequences: list[np.ndarray]) -> Iterator[list[int]]:
    """Numbers of the sequences, longest first, in groups of about BLOCK words."""
    held, size = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        held.append(i)
        size += len(sequences[i])
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


@dataclass
class MarkovModel:
    """Word counts (word, n) of the training texts with their totals, and the trained states.

    `common_words` (sorted) and `common_counts` repeat the counts of frequent words.
    `class_words` is what the counts within each class are divided by.
    """

    counts: DataFrame
    train_tokens: int
    distinct: int
    common_words: np.ndarray
    common_counts: np.ndarray
    class_words: np.ndarray
    states: States


def _read_texts(docs: DataFrame) -> DataFrame:
    """Counts of words by task, and the classes of all words in pieces, from one reading of the texts."""
    def start():
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]

        def step(rows):
            if not rows:
                return {"word": held[0].view(np.int64), "n": held[1], "piece": pa.nulls(len(held[0]), pa.binary())}
            found = [tokens(text) for text in rows["text"]]
            words, n = np.unique(np.concatenate(found), return_counts=True)
            both, at = np.unique(np.concatenate((held[0], words)), return_inverse=True)
            held[:] = both, np.bincount(at, np.concatenate((held[1], n)), len(both)).astype(np.int64)
            pieces = [codes[i:i + PIECE].astype("<u2").tobytes() for codes in map(classes, found)
                      for i in range(0, len(codes), PIECE)]
            return {"word": pa.nulls(len(pieces), pa.int64()), "n": pa.nulls(len(pieces), pa.int64()), "piece": pieces}
        return step

    return map_batches(docs.select("text"), "word long, n long, piece binary", start, finish=True)


def _improve(pieces: DataFrame, states: States, share: np.ndarray) -> States:
    """One pass of Baum-Welch over all pieces."""
    shared, n = pieces.sparkSession.sparkContext.broadcast(states), len(states.start)
    size = n + n ** 2 + states.emit.size

    def start():
        total = np.zeros(size)

        def step(rows):
            if rows:
                found = [np.frombuffer(p, "<u2") for p in rows["piece"]]
                for block in blocks(found):
                    total[:] += Lattice([found[i] for i in block], shared.value).expected_counts()
                return None
            keys = np.flatnonzero(total)
            return {"key": keys, "expected": total[keys]}
        return step

    sums = map_batches(pieces, "key long, expected double", start, finish=True) \
        .groupBy("key").agg(F.sum("expected").alias("expected")).toPandas()
    counts = np.zeros(size)
    counts[sums["key"].to_numpy()] = sums["expected"].to_numpy()
    shared.unpersist()
    return States.from_counts(counts, share, n)


def learn_markov(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> MarkovModel:
    """Train on the texts of docs (text). Null texts count as empty ones, which have an end only.

    Without texts, each word is as likely as any other.
    """
    read = saved(_read_texts(docs), "markov")
    counts = saved(read.where("piece is null").groupBy("word").agg(F.sum("n").alias("n")), "markov")
    of_class = F.when(F.col("word") == 0, CLASSES - 1).otherwise(F.shiftrightunsigned("word", 64 - CLASS_BITS))
    # One row per class.
    by_class = counts.groupBy(of_class.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    total, distinct = int(by_class["n"].sum()), int(by_class["distinct"].sum())
    class_words = np.full(CLASSES, ADDED)
    class_words[by_class["class"].to_numpy(np.int64)] += by_class["n"].to_numpy() + ADDED * by_class["distinct"].to_numpy()
    common = counts.where(F.col("n") * COMMON >= total).toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    share = class_words / class_words.sum()
    trained, pieces = States.first_guess(share, states), read.where("piece is not null").select("piece")
    for _ in range(passes if total else 0):
        trained = _improve(pieces, trained, share)
    return MarkovModel(counts, total, distinct, words[order], common["n"].to_numpy(np.int64)[order], class_words, trained)


def score_texts(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Log10 probability of every whole text, under the model and under its word counts alone.

    Returns doc_id, n_tokens (words and the end), n_known (of them in the
    training texts), base_score (each word on its own, by its smoothed share of
    the training words) and score (under the hidden Markov model). There is one row per
    row of docs, whatever its doc_id; null texts count as empty.

    Frequent words are looked up in each task. Of the others, a batch of texts
    sends each word once to the table of counts, with the numbers of the texts that hold it.
    """
    states = States(model.states.start, model.states.move, model.states.emit / model.class_words[:, None])
    shared = docs.sparkSession.sparkContext.broadcast((states, model.common_words, np.log10(model.common_counts + ADDED)))

    def read():
        task, batches = TaskContext.get().partitionId(), 0
        states, common, logs = shared.value

        def step(rows):
            nonlocal batches
            first = (task << 40) + (batches << 20)
            batches += 1
            found = [tokens(text) for text in rows["text"]]
            sizes = np.array([len(x) for x in found])
            owner, every = np.repeat(np.arange(len(found), dtype=np.int32), sizes), np.concatenate(found)
            at = np.searchsorted(common, every)
            at[at == len(common)] = 0
            hit = common[at] == every if len(common) else np.zeros(len(every), bool)
            path = np.empty(len(found))
            coded = [classes(x) for x in found]
            for block in blocks(coded):
                path[block] = Lattice([coded[i] for i in block], states).log10_likelihoods()
            rare, holder = every[~hit], owner[~hit]
            order = np.argsort(rare, kind="stable")
            words, starts = np.unique(rare[order], return_index=True)
            ends = np.append(starts, len(rare)).astype(np.int32) * 4
            holders = pa.Array.from_buffers(pa.binary(), len(words), [
                None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(holder[order]))])
            # Texts travel along as rows without holders, spread by their number.
            texts, none, empty = first + np.arange(len(found), dtype=np.int64), len(words), np.zeros(len(words))
            return {"word": np.concatenate((words.view(np.int64), mix(texts.view(np.uint64)).view(np.int64))),
                    "text_no": np.concatenate((np.full(none, first), texts)),
                    "holders": pa.concat_arrays([holders, pa.nulls(len(found), pa.binary())]),
                    "doc_id": pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(rows["doc_id"], pa.int64())]),
                    "size": np.concatenate((empty.astype(np.int64), sizes)),
                    "known": np.concatenate((empty.astype(np.int64), np.bincount(owner[hit], minlength=len(found)))),
                    "logs": np.concatenate((empty, np.bincount(owner[hit], logs[at[hit]], len(found)))),
                    "path": np.concatenate((empty, path))}
        return step

    def add_up():
        def step(rows):
            held = [np.frombuffer(x or b"", np.int32) for x in rows["holders"]]
            sizes, n = [len(x) for x in held], np.array(rows["n"], float)
            texts = np.repeat(np.array(rows["text_no"], np.int64), sizes) + np.concatenate(held)
            texts, at = np.unique(texts, return_inverse=True)
            known = np.bincount(at, np.repeat(n > 0, sizes), len(texts)).astype(np.int64)
            logs = np.bincount(at, np.repeat(np.log10(n + ADDED), sizes), len(texts))
            own = [i for i, x in enumerate(rows["holders"]) if x is None]
            zeros = [0] * len(texts)
            return {"text_no": [*texts.tolist(), *(rows["text_no"][i] for i in own)],
                    "known": [*known.tolist(), *(rows["known"][i] for i in own)],
                    "logs": [*logs.tolist(), *(rows["logs"][i] for i in own)],
                    "doc_id": [*[None] * len(texts), *(rows["doc_id"][i] for i in own)],
                    "size": [*zeros, *(rows["size"][i] for i in own)],
                    "path": [*map(float, zeros), *(rows["path"][i] for i in own)]}
        return step

    kinds = {"doc_id": "long", "size": "long", "known": "long", "logs": "double", "path": "double"}
    carried = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    listed = map_batches(docs.select("doc_id", "text"), f"word long, text_no long, holders binary, {carried}", read)
    # Both sides grow with the corpus.
    counted = listed.join(model.counts.hint("merge"), "word", "left") \
        .select("text_no", "holders", F.coalesce("n", F.lit(0)).alias("n"), *kinds)
    per_word = float(np.log10(model.train_tokens + ADDED * (model.distinct + 1)))
    return map_batches(counted, f"text_no long, {carried}", add_up).groupBy("text_no").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(name).alias(name) for name in list(kinds)[1:]]).select(
        "doc_id", F.col("size").alias("n_tokens"), F.col("known").alias("n_known"),
        (F.col("logs") - F.col("size") * per_word).alias("base_score"), (F.col("logs") + F.col("path")).alias("score"))
