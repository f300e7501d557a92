"""Phrases counted in chunks against a plain count of every phrase, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quoteflow.llm import collocations as C


def brute_force(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in kept.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        ranked = []
        for p, a in kept.items():
            if inside[p] < a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Repeated passages, nulls, odd white space, one word in a row, and a long text."""
    rng = random.Random(6)

    def text(n):
        return "".join(f"w{min(int(rng.expovariate(0.2)), 60)}" + rng.choice(["  ", " ", " ", " ", "\t", ". ", "\n", ",", " É ", "\x1f"])
                       for _ in range(n))
    passages = [text(n) for n in (30, 80, 300)]
    found = [(rng.choice(["en", "de", "und", None]), text(rng.randrange(40)) + rng.choice(passages) + text(5)) for _ in range(80)]
    return found + [("en", None), ("en", ""), ("de", " ., "), ("en", "Same same " * 3000), ("de", text(20_000)), found[0]]


@pytest.mark.parametrize("least,best", [(3, 10_000), (40, 7)])
def test_collocations(spark, rows, least, best):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n long").repartition(5)
    got = sorted(map(tuple, C.collocations(docs, least, best).collect()))
    want = brute_force(rows, least, best)
    assert len(want) > 20
    assert got == want


def test_chunks_give_every_phrase_one_place():
    rng = random.Random(7)
    text = C.clean_text(" ".join(rng.choice(["a", "b", "c.", "d", "e", f"x{rng.randrange(99)}"]) for _ in range(3000)))
    want = Counter(tuple(p[i:i + k]) for p in map(bytes.split, text.split(b"\n")) for k in range(1, 6)
                   for i in range(len(p) - k + 1))
    got = Counter()
    for chunk, own, size in C.chunks(text):
        assert len(chunk[:own].split()) == size
        at = 0
        for piece in chunk.split(b"\n"):
            words = piece.split(b" ")
            for i in range(len(words)):
                if at < own:
                    got.update(tuple(words[i:i + k]) for k in range(1, 6) if i + k <= len(words))
                at += len(words[i]) + 1
    assert got == want


def test_scores_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 10**15 + 3, 3 * 10**13 + 1, 10**12 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(C.SCORE + " as score").first()
    assert row.score == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
