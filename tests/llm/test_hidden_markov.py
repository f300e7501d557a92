"""Hidden Markov likelihoods against sums over every path of states, on texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from quoteflow.llm import hidden_markov as HM


def small_states(rng, states, emitted):
    return HM.States(*[x / x.sum(axis=-1, keepdims=True) for x in (rng.random(states), rng.random((states, states)))],
                     rng.random((emitted, states)))


def paths(sequence, states):
    """Every path of states with its probability together with the sequence."""
    for path in itertools.product(range(len(states.start)), repeat=len(sequence)):
        p = states.start[path[0]] * states.emit[sequence[0], path[0]]
        for before, now, code in zip(path, path[1:], sequence[1:]):
            p *= states.move[before, now] * states.emit[code, now]
        yield path, p


def test_recursions_equal_all_paths():
    rng = np.random.default_rng(2)
    states = small_states(rng, 3, 5)
    sequences = [rng.integers(0, 5, n) for n in (4, 1, 6, 6, 2)]
    lattice = HM.Lattice(sequences, states)
    totals = [sum(p for _, p in paths(s, states)) for s in sequences]
    assert np.allclose(lattice.log10_likelihoods(), np.log10(totals))
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for sequence, total in zip(sequences, totals):
        for path, p in paths(sequence, states):
            start[path[0]] += p / total
            for before, now in zip(path, path[1:]):
                move[before, now] += p / total
            for code, state in zip(sequence, path):
                emit[code, state] += p / total
    assert np.allclose(lattice.expected_counts(), np.concatenate((start, move.ravel(), emit.ravel())))


def test_blocks_hold_every_sequence_once(monkeypatch):
    monkeypatch.setattr(HM, "BLOCK", 10)
    sequences = [np.zeros(n) for n in (3, 50, 1, 9, 2, 2)]
    assert sorted(i for block in HM.blocks(sequences) for i in block) == list(range(6))


@pytest.fixture(scope="module")
def texts():
    """Two kinds of text with few words in common, nulls, blanks, repeated ids and one long text."""
    rng = random.Random(5)

    def text(letter, n):
        return " ".join(f"{letter}{min(int(rng.expovariate(0.1)), 80)}" for _ in range(n))
    found = [text("ab"[i % 2], rng.randrange(1, 60)).title() for i in range(120)]
    return [*enumerate(found), (3, "a1 a1 unseen"), (None, "b2"), (500, None), (501, " \t\n"), (502, text("a", 20_000))]


def test_scores(spark, texts, monkeypatch):
    # Few words are common enough for the tasks' own table, so both ways are used.
    monkeypatch.setattr(HM, "COMMON", 40)
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, n string")
    train = [t for i, t in texts if i is None or i % 10]
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), "<end>"])
    model = HM.learn_markov(docs.where("doc_id is null or doc_id % 10 <> 0"))
    total = sum(counts.values())
    assert (model.train_tokens, model.distinct) == (total, len(counts))
    assert 0 < len(model.common_words) < len(counts)
    want = []
    for i, text in texts:
        words = [*(text or "").lower().split(), "<end>"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        within = sum(math.log10((counts[w] + 0.1) / model.class_words[c])
                     for w, c in zip(words, HM.classes(HM.tokens(text))))
        path = HM.Lattice([HM.classes(HM.tokens(text))], model.states).log10_likelihoods()[0]
        want.append((i or -1, len(words), sum(w in counts for w in words), round(base, 6), round(within + path, 6)))
    got = HM.score_texts(docs, model).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got) == sorted(want)


def test_training_helps_on_new_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    train, new = docs.where("doc_id % 10 <> 0"), docs.where("doc_id % 10 = 0")

    def total(**settings):
        return HM.score_texts(new, HM.learn_markov(train, **settings)).groupBy().sum("score", "base_score").first()
    trained, one_state = total(), total(states=1)
    assert trained[0] > trained[1]
    assert trained[0] > one_state[0]


def test_probabilities_sum_to_one(spark, texts):
    """All words of each class, and one never seen, share the class's probability."""
    model = HM.learn_markov(spark.createDataFrame(texts, "doc_id long, text string"), passes=1)
    counts = model.counts.toPandas()
    codes = HM.classes(counts["word"].to_numpy().view(np.uint64))
    within = np.bincount(codes, counts["n"] + HM.ADDED, HM.CLASSES) + HM.ADDED
    assert np.allclose(within, model.class_words)
    assert np.allclose(model.states.emit.sum(axis=0), 1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = HM.score_texts(docs, HM.learn_markov(docs.limit(0))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in got] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert HM.score_texts(docs.limit(0), HM.learn_markov(docs)).count() == 0
