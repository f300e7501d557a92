"""Alert jobs against their SQL statements, and the outbox id's stability."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteflow.operators import alerts as A
from quoteflow.plans import alerts as PA
from tests.oracle import assert_same, duck

START = dt.datetime(2025, 12, 1, 2)

CASES = [
    (PA.read_thresholds_job, PA.READ_THRESHOLDS_SQL),
    (PA.amplitude_alerts_job, PA.AMPLITUDE_ALERTS_SQL),
    (PA.price_change_alerts_job, PA.PRICE_CHANGE_ALERTS_SQL),
    (PA.turnover_alerts_job, PA.TURNOVER_ALERTS_SQL),
    (PA.market_alerts_job, PA.MARKET_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def test_shipped_limits(spark, small_dir):
    r = PA.read_thresholds_job(spark, small_dir).collect()
    assert len(r) == 1
    assert tuple(r[0]) == (Decimal(-1), Decimal(-1), Decimal(100), Decimal(-1))


def test_some_alerts_kept_and_some_dropped(spark):
    ranges = spark.createDataFrame(
        [("A", Decimal(10), Decimal(11), Decimal(9)), ("B", Decimal(10), Decimal("10.01"),
                                                       Decimal(10)),
         ("C", Decimal(0), Decimal(2), Decimal(1))],
        "code string, pre_close decimal(18,4), high decimal(18,4), low decimal(18,4)")
    out = A.amplitude_alerts(ranges, Decimal("0.05")).collect()
    assert [(r.code, r.value) for r in out] == [("A", Decimal("0.20"))]


def test_price_changes_on_both_sides_of_each_limit(spark):
    changes = spark.createDataFrame(
        [(c, Decimal(10), START, None if v is None else Decimal(v)) for c, v in
         (("below", "-0.06"), ("at lower", "-0.05"), ("between", "0.00"), ("at upper", "0.08"), ("above", "0.09"), ("none", None))],
        "code string, pre_close decimal(18,4), window_start timestamp, increase decimal(18,2)")
    got = A.price_change_alerts(changes, Decimal("-0.05"), Decimal("0.08")).orderBy("code").collect()
    assert [(r.code, r.direction, r.value, r.limit_value) for r in got] == [
        ("above", "up", Decimal("0.09"), Decimal("0.08")), ("below", "down", Decimal("-0.06"), Decimal("-0.05"))]
    assert {(r.window_end - r.window_start).total_seconds() for r in got} == {60}


def test_outbox_ids_are_stable(spark, small_dir):
    a = A.alert_outbox(PA.market_alerts_job(spark, small_dir))
    ids1 = sorted(r.alert_id for r in a.collect())
    ids2 = sorted(r.alert_id for r in a.collect())
    assert ids1 == ids2 and len(set(ids1)) == len(ids1) and ids1
