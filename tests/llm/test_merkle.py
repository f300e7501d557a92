"""Merkle manifests against a tree that is built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduce_level(nodes):
    return [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def climb(nodes, at):
    """Root of the nodes, and the siblings of the one at `at` from below."""
    beside = []
    while len(nodes) > 1:
        first = at - at % 2
        beside += [n for i, n in enumerate(nodes[first:first + 2], first) if i != at]
        nodes, at = reduce_level(nodes), at // 2
    return nodes[0], beside


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 3, None: 1, "": 2}, {"de": 600, "en": 257, "é": 5, "zz": 1, None: 256}])
def test_proofs_and_roots(spark, sizes):
    rng = random.Random(4)
    rows = [(i, lang, rng.choice([None, "", "text", "käse:-*"]), "x")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, digest string")
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.prove_rows(leaves, "lang", "doc_id", ["digest"]).withColumns({
        "beside": merkle.siblings(F.col("proof")), "folded": merkle.fold_proof(F.col("leaf"), F.col("proof"))}).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(r for r in rows if r[1] == g) for g in groups}
    trees = {g: [leaf_of((r[0], r[2])) for r in members[g]] for g in groups}
    subroots = [climb(trees[g], 0)[0] for g in groups]
    want = {}
    for k, g in enumerate(groups):
        for at, row in enumerate(members[g]):
            subroot, low = climb(trees[g], at)
            root, high = climb(subroots, k)
            want[row[0]] = (trees[g][at], subroot, root, "".join(low + high), root, "x")
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.beside, r.folded, r.digest) for r in got} == want


def test_changed_rows_fail_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", None), (2, None, "b")],
                                 "doc_id long, lang string, text string")
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text"))) \
        .withColumn("changed", merkle.row_digest(F.col("doc_id"), F.concat("text", F.lit("!"))))
    got = merkle.prove_rows(leaves, "lang", "doc_id", ["changed"]) \
        .withColumn("same", merkle.fold_proof(F.col("changed"), F.col("proof")) == F.col("root")).collect()
    # A null text stays null, and so the row is unchanged.
    assert sorted((r.doc_id or 0, r.same) for r in got) == [(0, True), (1, False), (1, False), (2, False)]
    assert len({r.root for r in got}) == 1
    assert merkle.prove_rows(leaves.limit(0), "lang", "doc_id").count() == 0
