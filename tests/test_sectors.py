"""Sector index jobs against their SQL statements, and the three-window worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteflow.operators import sectors as S
from quoteflow.plans import sectors as PS
from tests.oracle import assert_same, duck

CASES = [
    (PS.sector_member_lists_job, PS.SECTOR_MEMBER_LISTS_SQL),
    (PS.sector_market_value_job, PS.SECTOR_MARKET_VALUE_SQL),
    (PS.sector_minute_bars_job, PS.SECTOR_MINUTE_BARS_SQL),
    (PS.sector_snapshots_job, PS.SECTOR_SNAPSHOTS_SQL),
    (PS.chain_sector_levels_job, PS.CHAIN_SECTOR_LEVELS_SQL),
    (PS.sector_klines_job, PS.SECTOR_KLINES_SQL),
    (PS.sector_base_values_job, PS.SECTOR_BASE_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), duck(d), sql)


def test_sector_example(spark):
    day = dt.date(2025, 12, 1)
    t0 = dt.datetime(2025, 12, 1, 2, 0)
    rows = []
    for i, (a, b) in enumerate([(11, 21), (9, 19), (12, None)]):
        ws = t0 + dt.timedelta(minutes=i)
        for code, close, open_ in (("A", a, 10), ("B", b, 20)):
            if close is not None:
                rows.append((code, ws, "n", "sse", ws, day, 0, Decimal(0), Decimal(open_),
                             Decimal(0), Decimal(0), Decimal(close), 0, 0, 0, 0))
    bars = spark.createDataFrame(
        rows, "code string, window_start timestamp, name string, source string, "
        "event_time timestamp, trade_date date, trade_time bigint, pre_close decimal(18,4), "
        "open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
        "vol bigint, amt bigint, vol_day bigint, amt_day bigint")
    members = spark.createDataFrame(
        [("S1", "s", "A", "ss", Decimal(100), Decimal(5000), day),
         ("S1", "s", "B", "ss", Decimal(200), Decimal(5000), day),
         ("S1", "s", "B", "ss", Decimal(200), Decimal(5000), day)],   # repeated row
        "sector_code string, sector_name string, sec_code string, sec_abbr string, "
        "nego_cap decimal(20,0), pre_sector_nego_cap decimal(28,4), trade_date date")
    cal = spark.createDataFrame([(day, day - dt.timedelta(days=3), day, day, day)],
                                "trade_date date, last_trade_date date, week_first_txdate date, "
                                "month_first_txdate date, year_first_txdate date")
    out = S.sector_minute_bars(bars, members, cal).orderBy("window_start").collect()
    got = [(r.open, r.close, r.high, r.low) for r in out]
    assert got == [(Decimal("1000"), Decimal("1060"), Decimal("1060"), Decimal("1000")),
                   (Decimal("1000"), Decimal("940"), Decimal("1060"), Decimal("940")),
                   (Decimal("200"), Decimal("240"), Decimal("1060"), Decimal("200"))]
