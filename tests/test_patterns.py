"""Pattern detectors against their SQL statements, brute-force matchers and worked examples."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from quoteflow.plans import patterns as PP
from tests.oracle import assert_same, duck

CASES = [
    (PP.consecutive_failures_job, PP.CONSECUTIVE_FAILURES_SQL),
    (PP.repeated_messages_job, PP.REPEATED_MESSAGES_SQL),
    (PP.order_timeouts_job, PP.ORDER_TIMEOUTS_SQL),
    (PP.runs_until_job, PP.RUNS_UNTIL_SQL),
    (PP.temperature_warnings_job, PP.TEMPERATURE_WARNINGS_SQL),
    (PP.escalating_alerts_job, PP.ESCALATING_ALERTS_SQL),
    (PP.parse_product_events_job, PP.PARSE_PRODUCT_EVENTS_SQL),
    (PP.flag_over_threshold_job, PP.FLAG_OVER_THRESHOLD_SQL),
    (PP.price_breach_pairs_job, PP.PRICE_BREACH_PAIRS_SQL),
]

T0 = dt.datetime(2025, 12, 2, 2, 0, 0)


def at(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def _brute_bracketed(letters, mode):
    n = 0
    for si, c in enumerate(letters):
        if c != "c":
            continue
        mids = [i for i in range(si + 1, len(letters)) if letters[i] == "a"]
        if not mids:
            continue
        m1, rest = mids[0], mids[1:]
        if mode == "combinations":
            lists = [[m1, *sub] for k in range(len(rest) + 1)
                     for sub in itertools.combinations(rest, k)]
        else:
            lists = [mids[:k] for k in range(1, len(mids) + 1)]
            if mode == "consecutive":
                lists = [lst for lst in lists if all(b == a + 1 for a, b in zip(lst, lst[1:]))]
        n += sum(1 for lst in lists if any(letters[i] == "b" for i in range(lst[-1] + 1,
                                                                          len(letters))))
    return n
