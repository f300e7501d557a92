"""Small operators: dimension readers, time helpers, incremental candles, order state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteflow.functions import parse_time, session_bounds, trade_time
from quoteflow.operators import klines as K
from quoteflow.operators.alerts import alert_inputs
from quoteflow.operators.clean import clean_ticks, merge_exchanges
from quoteflow.plans import klines as PK
from quoteflow.sources import dimensions as D
from quoteflow.sources.tables import read_calendar, read_quote_ticks
from tests.oracle import rows_of_spark


def test_keyed_and_grouped_rows(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")],
                               "k string, v int, s string")
    assert sorted(tuple(r) for r in D.keyed_rows(df, ["k"], "v").collect()) == [
        ("a", 2, "y"), ("b", 1, "z")]
    g = {r.k: [tuple(x) for x in r.items] for r in D.grouped_rows(df, ["k"], ["v", "s"]).collect()}
    assert g == {"a": [(1, "x"), (2, "y")], "b": [(1, "z")]}
    with pytest.raises(ValueError):
        D.single_row(df)


def test_local_time_helpers(spark):
    df = spark.createDataFrame([("2025-12-01 09:31:05",)], "s string")
    row = df.select(parse_time("s", "yyyy-MM-dd HH:mm:ss").alias("t")).select(
        "t", trade_time("t").alias("tt")).first()
    assert row.tt == 20251201093105
    assert row.t == dt.datetime(2025, 12, 1, 1, 31, 5)
    o, c = session_bounds(F.lit("2025-12-01").cast("date"))
    r = spark.range(1).select(o.alias("o"), c.alias("c")).first()
    assert (r.o, r.c) == (dt.datetime(2025, 12, 1, 1, 30), dt.datetime(2025, 12, 1, 7, 0))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_parse_time_in_any_session_zone(spark, zone):
    df = spark.createDataFrame([("2025-12-01 09:31:05",), ("no time",), (None,)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_time("s", "yyyy-MM-dd HH:mm:ss"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1764552665, None, None]


def test_incremental_candles_equal_backfill(spark, small_dir):
    """Today's candle merged with the period's earlier days equals the backfilled row."""
    day = PK.stock_day_klines(spark, small_dir)
    cal = read_calendar(spark, small_dir)
    backfill = K.period_to_date(day, cal, ("2",))
    last_day = day.agg(F.max("trade_date")).first()[0]
    week_start = cal.filter(F.col("trade_date") == last_day).first().week_first_txdate
    earlier = day.filter((F.col("trade_date") >= week_start) & (F.col("trade_date") < last_day))
    hist = K.period_history(earlier, str(week_start), str(last_day - dt.timedelta(days=1)))
    today = day.filter(F.col("trade_date") == last_day)
    cols = ["code", "trade_date", "pre_close", "open", "high", "low", "vol", "amt", "avg_price"]
    merged = K.merge_period_history(today, hist).select(*cols)
    want = backfill.filter(F.col("trade_date") == last_day).select(*cols)
    assert rows_of_spark(merged) == rows_of_spark(want)


def test_ratio_on_integers(spark):
    from quoteflow.functions import ratio
    df = spark.createDataFrame([(4041900, 316124), (0, 5), (7, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [
        Decimal("12.79"), Decimal("0.00"), None]


def test_merged_exchanges_are_the_whole_feed(spark, small_dir):
    raw = read_quote_ticks(spark, small_dir)
    merged = merge_exchanges(raw.where("topic = 'szse'"), raw.where("topic = 'sse'"))
    assert rows_of_spark(merged) == rows_of_spark(raw.where("topic IN ('sse', 'szse')"))
    inputs = alert_inputs(clean_ticks(merged, "stock"))
    assert inputs.columns == ["code", "pre_close", "high", "low", "close", "event_time"]
    assert inputs.count() == clean_ticks(merged, "stock").count() > 0
