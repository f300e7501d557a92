"""Candlestick jobs against their SQL statements, and the weekly worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteflow.operators import klines as K
from quoteflow.plans import klines as PK
from tests.oracle import assert_same, duck

CASES = [
    (PK.stock_kline_day_job, PK.STOCK_KLINE_DAY_SQL),
    (PK.stock_kline_week_job, PK.STOCK_KLINE_WEEK_SQL),
    (PK.stock_kline_month_job, PK.STOCK_KLINE_MONTH_SQL),
    (PK.stock_kline_year_job, PK.STOCK_KLINE_YEAR_SQL),
    (PK.index_klines_job, PK.INDEX_KLINES_SQL),
    (PK.period_history_job, PK.PERIOD_HISTORY_SQL),
    (PK.period_to_date_job, PK.PERIOD_TO_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def test_history_reads_its_days_only(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)      # shows the scan's filters in full
    plan = PK.period_history_job(spark, small_dir, "2025-12-02", "2025-12-03")._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    first = int(dt.datetime(2025, 12, 2, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp()) * 1000
    assert f"GreaterThanOrEqual(quote_time,{first})" in plan
    assert f"LessThanOrEqual(quote_time,{first + 2 * 86_400_000 - 1})" in plan


def test_week_example(spark):
    mon, tue = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    t = dt.datetime(2025, 12, 1, 7)
    day = spark.createDataFrame(
        [("X", "1", mon, mon, "x", Decimal(9), Decimal(10), Decimal(12), Decimal(9), Decimal(11),
          100, 1050, Decimal(0), t),
         ("X", "1", tue, tue, "x", Decimal(11), Decimal(11), Decimal(13), Decimal(10),
          Decimal(12), 300, 3600, Decimal(0), t)],
        "code string, k_type string, period_start date, trade_date date, name string, "
        "pre_close decimal(18,4), open decimal(18,4), high decimal(18,4), low decimal(18,4), "
        "close decimal(18,4), vol bigint, amt bigint, avg_price decimal(18,4), updated_at timestamp")
    cal = spark.createDataFrame(
        [(mon, mon, mon, mon, mon), (tue, mon, mon, mon, mon)],
        "trade_date date, last_trade_date date, week_first_txdate date, month_first_txdate date, "
        "year_first_txdate date")
    r = K.period_klines(day, cal, ("2",)).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.vol, r.amt, r.avg_price) == (
        Decimal(10), Decimal(13), Decimal(9), Decimal(12), 400, 4650, Decimal("11.63"))
    assert r.pre_close == Decimal(9) and r.trade_date == tue
    ptd = K.period_to_date(day, cal, ("2",)).orderBy("trade_date").collect()
    assert [p.vol for p in ptd] == [100, 400] and ptd[-1].avg_price == Decimal("11.63")
