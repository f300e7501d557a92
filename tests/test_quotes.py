"""Quote jobs against their SQL statements on stored tables, plus small worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteflow.operators import bars as B
from quoteflow.operators.clean import clean_ticks
from quoteflow.plans import quotes as Q
from quoteflow.schemas import RAW_QUOTE
from quoteflow.schemas import RAW_QUOTE
from tests.oracle import assert_same, duck

CASES = [
    (Q.clean_ticks_job, Q.CLEAN_TICKS_RESULT_SQL),
    (Q.latest_per_window_job, Q.LATEST_PER_WINDOW_SQL),
    (Q.stock_snapshots_job, Q.STOCK_SNAPSHOTS_SQL),
    (Q.index_snapshots_job, Q.INDEX_SNAPSHOTS_SQL),
    (Q.stock_minute_bars_job, Q.STOCK_MINUTE_BARS_SQL),
    (Q.index_minute_bars_job, Q.INDEX_MINUTE_BARS_SQL),
    (Q.late_messages_job, Q.LATE_MESSAGES_SQL),
    (Q.stock_change_metrics_job, Q.STOCK_CHANGE_METRICS_SQL),
    (Q.index_change_metrics_job, Q.INDEX_CHANGE_METRICS_SQL),
    (Q.price_range_job, Q.PRICE_RANGE_SQL),
    (Q.feed_health_job, Q.FEED_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def _ms(day: str, hhmmss: str) -> int:
    local = dt.datetime.fromisoformat(f"{day}T{hhmmss}")
    return int((local - dt.timedelta(hours=8)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _raw(spark, rows):
    # Made-up quote messages for one code; only time, price and volume vary.
    full = []
    for seq, t, price, vol in rows:
        full.append((seq, "szse", "010", "000001", "AB", vol, vol * 10, 10.0, 10.0, 11.0, 9.0,
                     price, price, "T0", t))
    return spark.createDataFrame(full, RAW_QUOTE)


def test_minute_bar_example(spark):
    rows = [
        (1, _ms("2025-12-01", "09:30:00"), 10.00, 50),    # exactly at the open: dropped
        (2, _ms("2025-12-01", "09:30:40"), 10.10, 100),   # first bar: vol 0
        (3, _ms("2025-12-01", "09:30:40"), 10.20, 120),   # same time, later arrival: loses
        (4, _ms("2025-12-01", "09:31:00"), 10.30, 180),
        (5, _ms("2025-12-01", "09:34:10"), 10.05, 300),
        (6, _ms("2025-12-02", "09:30:05"), 10.00, 40),    # next day: daily reset
    ]
    out = B.stock_minute_bars(clean_ticks(_raw(spark, rows), "stock")).orderBy("window_start")
    got = [(r.close, r.vol, r.vol_day, r.trade_time) for r in out.collect()]
    assert got == [
        (Decimal("10.1000"), 0, 100, 20251201093040),
        (Decimal("10.3000"), 80, 180, 20251201093100),
        (Decimal("10.0500"), 120, 300, 20251201093410),
        (Decimal("10.0000"), 0, 40, 20251202093005),
    ]


def test_ratio_rounds_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from quoteflow.functions import ratio
    df = spark.createDataFrame(
        [(Decimal("201"), Decimal("200")), (Decimal("-201"), Decimal("200")),
         (Decimal("0.0049999999"), Decimal("1")), (Decimal("1"), Decimal("0")),
         (Decimal("1"), None), (Decimal("-0.005"), Decimal("1"))],
        "a decimal(18,10), b decimal(18,4)")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), None, None,
                   Decimal("-0.01")]
