"""Jobs over the quote feed: ticks, snapshots, bars, change metrics and price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import bars as B
from quoteflow.operators.clean import clean_ticks, feed_health
from quoteflow.operators.late import late_messages
from quoteflow.operators.store import materialize
from quoteflow.plans.sqltext import (
    local_date_of_ms, ratio_sql, trade_time_of_ms, ts_of_ms, window_start_ms)
from quoteflow.schemas import TICK_COLUMNS
from quoteflow.sources.tables import read_quote_ticks


def ticks(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    return clean_ticks(read_quote_ticks(spark, data_dir), kind)


def thinned_ticks(spark: SparkSession, data_dir: str, width: str, by_day: bool = False) -> DataFrame:
    """The latest tick per kind, code and window, computed once.

    Bars and change metrics of that width, or of a multiple of it, are the same
    from these ticks as from all, so a job with several outputs scans the feed once.
    With `by_day` the ticks of a day lie in few partitions, ready to be written to a folder for each day.
    """
    found = ticks(spark, data_dir).select("kind", *B.BAR_INPUT)
    if by_day:
        found = found.repartitionByRange("trade_date", "code")
    return materialize(B.latest_per_window(found, width))


def clean_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stock and index ticks of both exchanges."""
    return ticks(spark, data_dir)


def feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of each exchange's messages and why some never became ticks."""
    return feed_health(read_quote_ticks(spark, data_dir))


def latest_per_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tick per kind, code and minute."""
    out = B.latest_per_window(ticks(spark, data_dir), "60 seconds", keys=("kind", "code"))
    return out.select(*TICK_COLUMNS, "window_start")


def stock_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stock_snapshots(ticks(spark, data_dir, "stock"))


def index_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.index_snapshots(ticks(spark, data_dir, "index"))


def stock_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stock_minute_bars(ticks(spark, data_dir, "stock"))


def index_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.index_minute_bars(ticks(spark, data_dir, "index"))


def index_change_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index and minute, change against the previous close."""
    return B.change_metrics_from_latest(B.latest_for_bars(ticks(spark, data_dir, "index"), "60 seconds"))


def late_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock messages that came too late for their minute bar."""
    return late_messages(read_quote_ticks(spark, data_dir))


def stock_change_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stock_change_metrics(ticks(spark, data_dir, "stock"))


def price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.price_range(ticks(spark, data_dir, "stock"))


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

CLEAN_TICKS_SQL = f"""
SELECT msg_id AS seq,
       CASE WHEN md_stream_id IN ('MD002', '010') THEN 'stock' ELSE 'index' END AS kind,
       security_id AS code, symbol AS name, topic AS source, md_stream_id,
       CAST(pre_close_px AS DECIMAL(18,4)) AS pre_close, CAST(open_price AS DECIMAL(18,4)) AS open,
       CAST(high_price AS DECIMAL(18,4)) AS high, CAST(low_price AS DECIMAL(18,4)) AS low,
       CAST(trade_price AS DECIMAL(18,4)) AS price,
       trade_volume AS vol_day, total_value_traded AS amt_day,
       {ts_of_ms('quote_time')} AS event_time, {local_date_of_ms('quote_time')} AS trade_date,
       quote_time AS _ms
FROM quote_ticks
WHERE security_id IS NOT NULL AND quote_time IS NOT NULL
  AND (quote_time + 28800000) % 86400000 > 34200000
  AND (quote_time + 28800000) % 86400000 < 54000000
  AND trade_price IS NOT NULL AND trade_price <> 0 AND high_price IS NOT NULL AND high_price <> 0
  AND low_price IS NOT NULL AND low_price <> 0 AND open_price IS NOT NULL AND open_price <> 0
  AND md_stream_id IN ('MD002', '010', 'MD001', '900')
"""

_TICK_COLS = ("seq, kind, code, name, source, md_stream_id, pre_close, open, high, low, price, "
              "vol_day, amt_day, event_time, trade_date")


def _latest_sql(width_ms: int, kind: str | None, keys: str) -> str:
    where = f"WHERE kind = '{kind}'" if kind else ""
    return f"""
SELECT *, {ts_of_ms(window_start_ms('_ms', width_ms))} AS window_start
FROM ({CLEAN_TICKS_SQL}) t {where}
QUALIFY row_number() OVER (PARTITION BY {keys}, {window_start_ms('_ms', width_ms)}
                           ORDER BY _ms DESC, seq ASC) = 1
"""


def _bars_sql(width_ms: int, kind: str, deltas: bool) -> str:
    vol = ("CASE WHEN lag(window_start) OVER w IS NULL THEN 0 "
           "ELSE vol_day - lag(vol_day) OVER w END") if deltas else "CAST(0 AS BIGINT)"
    amt = ("CASE WHEN lag(window_start) OVER w IS NULL THEN 0 "
           "ELSE amt_day - lag(amt_day) OVER w END") if deltas else "CAST(0 AS BIGINT)"
    return f"""
SELECT code, window_start, name, source, event_time, trade_date,
       {trade_time_of_ms('_ms')} AS trade_time, pre_close, open, high, low, price AS close,
       {vol} AS vol, {amt} AS amt, vol_day, amt_day
FROM ({_latest_sql(width_ms, kind, 'code')}) l
WINDOW w AS (PARTITION BY code, trade_date ORDER BY window_start)
"""


LATEST_PER_WINDOW_SQL = (f"SELECT {_TICK_COLS}, window_start FROM "
                         f"({_latest_sql(60_000, None, 'kind, code')}) x")
STOCK_SNAPSHOTS_SQL = _bars_sql(5_000, "stock", deltas=False)
INDEX_SNAPSHOTS_SQL = _bars_sql(5_000, "index", deltas=False)
STOCK_MINUTE_BARS_SQL = _bars_sql(60_000, "stock", deltas=True)
INDEX_MINUTE_BARS_SQL = _bars_sql(60_000, "index", deltas=True)
CLEAN_TICKS_RESULT_SQL = f"SELECT {_TICK_COLS} FROM ({CLEAN_TICKS_SQL}) t"

def _change_sql(kind: str) -> str:
    return f"""
SELECT code, window_start, event_time, name,
       {ratio_sql('price - pre_close', 'pre_close')} AS increase, price,
       CAST(price - pre_close AS DECIMAL(18,4)) AS updown, vol_day,
       {ratio_sql('high - low', 'pre_close')} AS amplitude, pre_close, amt_day,
       {trade_time_of_ms('_ms')} AS trade_time, source
FROM ({_latest_sql(60_000, kind, 'code')}) l
"""


STOCK_CHANGE_METRICS_SQL = _change_sql("stock")
INDEX_CHANGE_METRICS_SQL = _change_sql("index")

PRICE_RANGE_SQL = f"""
SELECT code, pre_close, {ts_of_ms(window_start_ms('_ms', 2000))} AS window_start,
       {ts_of_ms(window_start_ms('_ms', 2000) + ' + 2000')} AS window_end,
       max(high) AS high, min(low) AS low
FROM ({CLEAN_TICKS_SQL}) t WHERE kind = 'stock'
GROUP BY code, pre_close, {window_start_ms('_ms', 2000)}
"""

LATE_MESSAGES_SQL = """
SELECT * FROM (
  SELECT *, max(quote_time) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 2000 AS watermark_ms
  FROM quote_ticks
  WHERE security_id IS NOT NULL AND quote_time IS NOT NULL AND md_stream_id IN ('MD002', '010')
    AND trade_price IS NOT NULL AND trade_price <> 0 AND high_price IS NOT NULL AND high_price <> 0
    AND low_price IS NOT NULL AND low_price <> 0 AND open_price IS NOT NULL AND open_price <> 0) t
WHERE (quote_time + 28800000) % 86400000 > 34200000 AND (quote_time + 28800000) % 86400000 < 54000000
  AND quote_time - quote_time % 60000 + 60000 <= watermark_ms
"""

FEED_HEALTH_SQL = f"""
WITH m AS (
  SELECT *, min(msg_id) OVER (PARTITION BY topic, md_stream_id, security_id, symbol, trade_volume,
           total_value_traded, pre_close_px, open_price, high_price, low_price, trade_price, close_px,
           trading_phase_code, quote_time) AS first_id,
         (quote_time + 28800000) % 86400000 AS clock,
         least(abs(trade_price), abs(high_price), abs(low_price), abs(open_price)) = 0
           OR trade_price + high_price + low_price + open_price IS NULL AS bad
  FROM quote_ticks),
c AS (
  SELECT *, CASE WHEN security_id IS NULL OR quote_time IS NULL THEN 'no_key'
                 WHEN clock <= 34200000 OR clock >= 54000000 THEN 'out_of_session'
                 WHEN bad THEN 'bad_price'
                 WHEN md_stream_id IN ('MD002', '010') THEN 'stock'
                 WHEN md_stream_id IN ('MD001', '900') THEN 'index' ELSE 'other' END AS outcome
  FROM m)
SELECT topic, {local_date_of_ms('quote_time')} AS trade_date, count(*) AS messages,
       count(*) FILTER (WHERE msg_id > first_id) AS redelivered,
       count(*) FILTER (WHERE outcome = 'no_key') AS no_key,
       count(*) FILTER (WHERE outcome = 'out_of_session') AS out_of_session,
       count(*) FILTER (WHERE outcome = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE outcome = 'other') AS other_stream,
       count(*) FILTER (WHERE outcome = 'stock') AS stock_ticks,
       count(*) FILTER (WHERE outcome = 'index') AS index_ticks
FROM c GROUP BY ALL
"""
