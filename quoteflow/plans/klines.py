"""Candlestick jobs over the stored quote feed and trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.times import local_days_ms
from quoteflow.operators import klines as K
from quoteflow.operators.bars import stock_minute_bars
from quoteflow.operators.clean import clean_ticks
from quoteflow.plans import quotes as Q
from quoteflow.plans.sqltext import ratio_sql
from quoteflow.schemas import KLINE_COLUMNS
from quoteflow.sources.tables import read_calendar, read_quote_ticks


def stock_day_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.day_klines(Q.stock_minute_bars_job(spark, data_dir), read_calendar(spark, data_dir))


def stock_kline_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_day_klines(spark, data_dir).select(*KLINE_COLUMNS)


def _stock_period(spark: SparkSession, data_dir: str, k_type: str) -> DataFrame:
    cal = read_calendar(spark, data_dir)
    return K.period_klines(stock_day_klines(spark, data_dir), cal, (k_type,)).select(*KLINE_COLUMNS)


def stock_kline_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_period(spark, data_dir, "2")


def stock_kline_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_period(spark, data_dir, "3")


def stock_kline_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_period(spark, data_dir, "4")


def index_klines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = read_calendar(spark, data_dir)
    return K.all_klines(Q.index_minute_bars_job(spark, data_dir), cal).select(*KLINE_COLUMNS)


def period_history_job(spark: SparkSession, data_dir: str, start: str = "2025-12-01",
                       end: str = "2025-12-31") -> DataFrame:
    """High, low, volume and amount of each stock from `start` to `end`; other days' quotes are not read."""
    quotes = read_quote_ticks(spark, data_dir).where(F.col("quote_time").between(*local_days_ms(start, end)))
    day = K.day_klines(stock_minute_bars(clean_ticks(quotes, "stock")), read_calendar(spark, data_dir))
    return K.period_history(day, start, end).drop("open", "pre_close")


def period_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = read_calendar(spark, data_dir)
    return K.period_to_date(stock_day_klines(spark, data_dir), cal, ("2", "3"))


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

def _avg_sql(amt: str = "amt", vol: str = "vol") -> str:
    return (f"(CASE WHEN {vol} = 0 THEN CAST(0 AS DECIMAL(18,4)) "
            f"ELSE CAST({ratio_sql(amt, vol, unit=1)} AS DECIMAL(18,4)) END)")


def day_klines_sql(bars_sql: str) -> str:
    return f"""
SELECT code, '1' AS k_type, trade_date AS period_start, trade_date, name, pre_close, open, high,
       low, close, vol_day AS vol, amt_day AS amt, {_avg_sql('amt_day', 'vol_day')} AS avg_price,
       event_time AS updated_at
FROM ({bars_sql}) b
WHERE trade_date IN (SELECT trade_date FROM trade_calendar)
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY window_start DESC) = 1
"""


def period_klines_sql(day_sql: str, k_type: str, start_col: str) -> str:
    return f"""
SELECT code, '{k_type}' AS k_type, period_start,
       max(trade_date) AS trade_date, arg_max_null(name, trade_date) AS name,
       arg_min_null(pre_close, trade_date) AS pre_close, arg_min_null(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max_null(close, trade_date) AS close,
       CAST(sum(vol) AS BIGINT) AS vol, CAST(sum(amt) AS BIGINT) AS amt,
       {_avg_sql('CAST(sum(amt) AS BIGINT)', 'CAST(sum(vol) AS BIGINT)')} AS avg_price,
       arg_max_null(updated_at, trade_date) AS updated_at
FROM (SELECT d.* EXCLUDE (period_start, k_type), c.{start_col} AS period_start
      FROM ({day_sql}) d JOIN trade_calendar c USING (trade_date)) x
GROUP BY code, period_start
"""


STOCK_KLINE_DAY_SQL = day_klines_sql(Q.STOCK_MINUTE_BARS_SQL)
STOCK_KLINE_WEEK_SQL = period_klines_sql(STOCK_KLINE_DAY_SQL, "2", "week_first_txdate")
STOCK_KLINE_MONTH_SQL = period_klines_sql(STOCK_KLINE_DAY_SQL, "3", "month_first_txdate")
STOCK_KLINE_YEAR_SQL = period_klines_sql(STOCK_KLINE_DAY_SQL, "4", "year_first_txdate")

_INDEX_DAY = day_klines_sql(Q.INDEX_MINUTE_BARS_SQL)
INDEX_KLINES_SQL = (f"{_INDEX_DAY} UNION ALL "
                    f"{period_klines_sql(_INDEX_DAY, '2', 'week_first_txdate')} UNION ALL "
                    f"{period_klines_sql(_INDEX_DAY, '3', 'month_first_txdate')}")

PERIOD_HISTORY_SQL = f"""
SELECT code, max(high) AS high, min(low) AS low, CAST(sum(vol) AS BIGINT) AS vol,
       CAST(sum(amt) AS BIGINT) AS amt, count(*) AS days
FROM ({STOCK_KLINE_DAY_SQL}) d
WHERE trade_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY code
"""


def _ptd_sql(k_type: str, start_col: str) -> str:
    return f"""
SELECT code, '{k_type}' AS k_type, period_start, trade_date, name,
       first(pre_close) OVER w AS pre_close, first(open) OVER w AS open,
       max(high) OVER w AS high, min(low) OVER w AS low, close,
       CAST(sum(vol) OVER w AS BIGINT) AS vol, CAST(sum(amt) OVER w AS BIGINT) AS amt,
       {_avg_sql('CAST(sum(amt) OVER w AS BIGINT)', 'CAST(sum(vol) OVER w AS BIGINT)')} AS avg_price,
       updated_at
FROM (SELECT d.* EXCLUDE (period_start, k_type), c.{start_col} AS period_start
      FROM ({STOCK_KLINE_DAY_SQL}) d JOIN trade_calendar c USING (trade_date)) x
WINDOW w AS (PARTITION BY code, period_start ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


PERIOD_TO_DATE_SQL = (f"{_ptd_sql('2', 'week_first_txdate')} UNION ALL "
                      f"{_ptd_sql('3', 'month_first_txdate')}")
