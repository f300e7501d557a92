"""Sector index jobs over the stored quote feed, membership and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import klines as K
from quoteflow.operators import sectors as S
from quoteflow.plans import klines as PK
from quoteflow.plans import quotes as Q
from quoteflow.plans.sqltext import ratio_sql, trade_time_of_ms
from quoteflow.schemas import KLINE_COLUMNS
from quoteflow.sources.tables import read_calendar, read_sector_members


def sector_member_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sector_member_lists(read_sector_members(spark, data_dir))


def sector_market_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sector_market_value(Q.stock_minute_bars_job(spark, data_dir),
                                 read_sector_members(spark, data_dir))


def sector_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sector_minute_bars(Q.stock_minute_bars_job(spark, data_dir),
                                read_sector_members(spark, data_dir),
                                read_calendar(spark, data_dir))


def sector_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sector_snapshots(Q.stock_snapshots_job(spark, data_dir),
                              Q.stock_minute_bars_job(spark, data_dir),
                              read_sector_members(spark, data_dir),
                              read_calendar(spark, data_dir))


def sector_base_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sector's members are worth before each trading day."""
    return S.sector_base_values(PK.stock_day_klines(spark, data_dir), read_sector_members(spark, data_dir))


def chain_sector_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.chain_sector_levels(PK.stock_day_klines(spark, data_dir),
                                 read_sector_members(spark, data_dir),
                                 read_calendar(spark, data_dir))


def sector_klines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.all_klines(sector_minute_bars_job(spark, data_dir),
                        read_calendar(spark, data_dir)).select(*KLINE_COLUMNS)


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

SECTOR_MEMBER_LISTS_SQL = """
SELECT sector_code, trade_date, max(sector_name) AS sector_name,
       list_sort(list_distinct(list(sec_code))) AS members,
       CAST(count(DISTINCT sec_code) AS INTEGER) AS member_count,
       CAST(count(DISTINCT sec_code) FILTER (WHERE sec_abbr = 'ss') AS INTEGER) AS ss_count
FROM sector_members GROUP BY sector_code, trade_date
"""

_WEIGHTING = """(SELECT DISTINCT ON (sector_code, sec_code, trade_date) sec_code AS code, trade_date,
                 sector_code, sector_name, nego_cap, pre_sector_nego_cap
          FROM sector_members WHERE sec_abbr = 'ss' AND nego_cap IS NOT NULL)"""


def market_value_sql(bars_sql: str) -> str:
    return f"""
SELECT sector_code, window_start, trade_date, max(sector_name) AS sector_name,
       CAST(sum(open * nego_cap) AS DECIMAL(38,4)) AS open_value,
       CAST(sum(close * nego_cap) AS DECIMAL(38,4)) AS close_value,
       CAST(sum(vol_day) AS BIGINT) AS vol_day, CAST(sum(amt_day) AS BIGINT) AS amt_day,
       count(*) AS member_count, max(event_time) AS event_time,
       max(pre_sector_nego_cap) AS pre_sector_nego_cap
FROM ({bars_sql}) b JOIN {_WEIGHTING} m USING (code, trade_date)
GROUP BY sector_code, window_start, trade_date
"""


def _chain_sql(daily_sql: str) -> str:
    """Recursive fold over each sector's days; daily_sql gives sector_code, trade_date,
    last_trade_date, value and cap."""
    b = "CASE WHEN p.trade_date = d.last_trade_date THEN p.level ELSE CAST(1000 AS DECIMAL(18,2)) END"
    return f"""
WITH RECURSIVE daily AS (
  SELECT *, row_number() OVER (PARTITION BY sector_code ORDER BY trade_date) AS rn
  FROM ({daily_sql}) x
), chain AS (
  SELECT sector_code, rn, trade_date, CAST(1000 AS DECIMAL(18,2)) AS base,
         {ratio_sql('CAST(1000 AS DECIMAL(18,2)) * value', 'cap', unit=1_000_000)} AS level
  FROM daily WHERE rn = 1
  UNION ALL
  SELECT sector_code, rn, trade_date, b AS base,
         {ratio_sql('b * value', 'cap', unit=1_000_000)} AS level
  FROM (SELECT d.*, {b} AS b FROM chain p JOIN daily d
        ON d.sector_code = p.sector_code AND d.rn = p.rn + 1) y
)
SELECT sector_code, trade_date, base, level FROM chain
"""


def _last_value_sql(values_sql: str) -> str:
    return f"""
SELECT v.sector_code, v.trade_date, c.last_trade_date,
       arg_max_null(close_value, window_start) AS value,
       arg_max_null(pre_sector_nego_cap, window_start) AS cap
FROM ({values_sql}) v JOIN trade_calendar c USING (trade_date)
GROUP BY v.sector_code, v.trade_date, c.last_trade_date
"""


def sector_bars_sql(values_sql: str, bases_sql: str) -> str:
    pre = "coalesce(k.base, CAST(1000 AS DECIMAL(18,2)))"
    o = f"CAST({ratio_sql(f'{pre} * v.open_value', 'v.pre_sector_nego_cap', unit=1_000_000)} AS DECIMAL(18,4))"
    c = f"CAST({ratio_sql(f'{pre} * v.close_value', 'v.pre_sector_nego_cap', unit=1_000_000)} AS DECIMAL(18,4))"
    return f"""
SELECT code, window_start, name, source, event_time, trade_date, trade_time, pre_close, open,
       max(greatest(open, close)) OVER wr AS high, min(least(open, close)) OVER wr AS low, close,
       CASE WHEN lag(window_start) OVER w IS NULL THEN 0 ELSE vol_day - lag(vol_day) OVER w END AS vol,
       CASE WHEN lag(window_start) OVER w IS NULL THEN 0 ELSE amt_day - lag(amt_day) OVER w END AS amt,
       vol_day, amt_day
FROM (SELECT v.sector_code AS code, v.window_start, v.sector_name AS name,
             CAST(NULL AS VARCHAR) AS source, v.event_time, v.trade_date,
             {trade_time_of_ms('epoch_ms(v.event_time)')} AS trade_time,
             CAST({pre} AS DECIMAL(18,4)) AS pre_close, {o} AS open, {c} AS close,
             v.vol_day, v.amt_day
      FROM ({values_sql}) v LEFT JOIN ({bases_sql}) k
        ON k.sector_code = v.sector_code AND k.trade_date = v.trade_date) s
WINDOW w AS (PARTITION BY code, trade_date ORDER BY window_start),
       wr AS (PARTITION BY code, trade_date ORDER BY window_start
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


SECTOR_MARKET_VALUE_SQL = market_value_sql(Q.STOCK_MINUTE_BARS_SQL)
_MINUTE_CHAIN = _chain_sql(_last_value_sql(SECTOR_MARKET_VALUE_SQL))
SECTOR_MINUTE_BARS_SQL = sector_bars_sql(SECTOR_MARKET_VALUE_SQL, _MINUTE_CHAIN)

_SNAP_VALUES = market_value_sql(Q.STOCK_SNAPSHOTS_SQL)
_SNAP_BASES = f"""
SELECT d.sector_code, d.trade_date, p.level AS base
FROM (SELECT DISTINCT sector_code, trade_date FROM ({_SNAP_VALUES}) v) d
JOIN trade_calendar c USING (trade_date)
LEFT JOIN ({_MINUTE_CHAIN}) p ON p.sector_code = d.sector_code AND p.trade_date = c.last_trade_date
"""
SECTOR_SNAPSHOTS_SQL = sector_bars_sql(_SNAP_VALUES, _SNAP_BASES)

_DAY_VALUES = f"""
SELECT sector_code, trade_date, CAST(sum(open * nego_cap) AS DECIMAL(38,4)) AS open_value,
       CAST(sum(close * nego_cap) AS DECIMAL(38,4)) AS value,
       max(pre_sector_nego_cap) AS cap, count(*) AS member_count
FROM ({PK.STOCK_KLINE_DAY_SQL}) k JOIN {_WEIGHTING} m USING (code, trade_date)
GROUP BY sector_code, trade_date
"""
CHAIN_SECTOR_LEVELS_SQL = f"""
SELECT d.sector_code, d.trade_date, CAST(c.base AS DECIMAL(18,4)) AS base,
       CAST({ratio_sql('c.base * d.open_value', 'd.cap', unit=1_000_000)} AS DECIMAL(18,4)) AS level_open,
       CAST(c.level AS DECIMAL(18,4)) AS level, d.member_count
FROM (SELECT v.*, t.last_trade_date FROM ({_DAY_VALUES}) v JOIN trade_calendar t USING (trade_date)) d
JOIN ({_chain_sql(f"SELECT v.sector_code, v.trade_date, t.last_trade_date, v.value, v.cap FROM ({_DAY_VALUES}) v JOIN trade_calendar t USING (trade_date)")}) c
  ON c.sector_code = d.sector_code AND c.trade_date = d.trade_date
"""

_SECTOR_DAY = PK.day_klines_sql(SECTOR_MINUTE_BARS_SQL)
SECTOR_KLINES_SQL = (f"{_SECTOR_DAY} UNION ALL "
                     f"{PK.period_klines_sql(_SECTOR_DAY, '2', 'week_first_txdate')} UNION ALL "
                     f"{PK.period_klines_sql(_SECTOR_DAY, '3', 'month_first_txdate')}")

SECTOR_BASE_VALUES_SQL = f"""
WITH k AS ({PK.STOCK_KLINE_DAY_SQL}),
m AS (SELECT DISTINCT ON (sector_code, sec_code, trade_date) sector_code, sec_code, trade_date, nego_cap
      FROM sector_members WHERE sec_abbr = 'ss'),
p AS (SELECT m.sector_code, m.trade_date, m.nego_cap * k.close AS value
      FROM m ASOF LEFT JOIN k ON k.code = m.sec_code AND k.trade_date < m.trade_date)
SELECT sector_code, trade_date, CAST(sum(value) AS DECIMAL(38,4)) AS base_value, count(value) AS priced_count,
       count(*) AS member_count
FROM p GROUP BY sector_code, trade_date
"""
