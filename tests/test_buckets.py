"""Time-bucketed detectors give the same matches whatever the bucket width.

Events are random but seeded; they are made up for the test. Matches are
checked against a brute-force pass over each key's sorted events.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.timeslices import previous_within, running_counts, with_buckets

T0 = dt.datetime(2025, 12, 1, 2, 59, 50)


def _events(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.choice(range(keys)) if rnd.random() < 0.5 else 0   # key 0 is hot
        t = T0 + dt.timedelta(milliseconds=rnd.randrange(0, 40_000))
        rows.append((k, t, rnd.choice(["fail", "fail", "ok"])))
    return rows


def _brute_pairs(rows, within_s):
    out = []
    for k in {r[0] for r in rows}:
        evs = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for a, b in zip(evs, evs[1:]):
            if a[2] == b[2] == "fail" and (b[1] - a[1]).total_seconds() < within_s:
                out.append((k, a[1], b[1]))
    return sorted(out)


@pytest.mark.parametrize("bucket_s", [2, 3, 7, 3600])
def test_previous_within_matches_brute_force(spark, bucket_s):
    rows = _events()
    df = spark.createDataFrame(rows, "k int, t timestamp, s string")
    x = previous_within(df, ["k"], [F.col("t"), F.col("s")], "t", "2 seconds", ["s", "t"],
                        bucket_us=bucket_s * 1_000_000)
    got = sorted((r.k, r.prev_t, r.t) for r in x.filter(
        (F.col("s") == "fail") & (F.col("prev_s") == "fail")).collect())
    assert got == _brute_pairs(rows, 2)


@pytest.mark.parametrize("bucket_s", [1, 5, 3600])
def test_running_counts_match_brute_force(spark, bucket_s):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, "k int, t timestamp, s string")
    out = running_counts(df, ["k"], [F.col("t"), F.col("s")], {"n": F.col("s") == "fail"}, "t",
                         bucket_us=bucket_s * 1_000_000)
    got = sorted((r.k, r.t, r.s, r.n) for r in out.collect())
    want = []
    for k in {r[0] for r in rows}:
        evs = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        n = 0
        for e in evs:
            n += e[2] == "fail"
            want.append((k, e[1], e[2], n))
    # Equal (time, type) rows may be numbered in either order; compare per tie group.
    def groups(xs):
        acc = {}
        for k, t, s, n in xs:
            acc.setdefault((k, t, s), []).append(n)
        return {g: sorted(v) for g, v in acc.items()}
    assert groups(got) == groups(want)


def test_halo_rows_stay_within_bound(spark):
    df = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s)) for s in range(0, 20)],
                               "k int, t timestamp")
    x = with_buckets(df, "t", 10_000_000, halo_before_us=2_000_000)
    # Edges at 03:00:00 and 03:00:10 each take the 2 rows of the preceding 2 s.
    halo = x.filter(~F.col("_native")).count()
    assert halo == 4 and x.filter("_native").count() == 20
