"""Alert jobs over the stored quote feed, limits and membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.times import local_date

from quoteflow.operators import alerts as A
from quoteflow.operators.store import materialize
from quoteflow.plans import quotes as Q
from quoteflow.plans.sqltext import ratio_sql
from quoteflow.sources.tables import read_alert_limits, read_sector_members


def read_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_thresholds(read_alert_limits(spark, data_dir))


def _limits(spark, data_dir):
    return A.market_limits(read_alert_limits(spark, data_dir))


def amplitude_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lim = _limits(spark, data_dir)
    return A.amplitude_alerts(Q.price_range_job(spark, data_dir), lim["amplitude_limit"])


def price_change_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lim = _limits(spark, data_dir)
    return A.price_change_alerts(Q.stock_change_metrics_job(spark, data_dir),
                                 lim["change_lower"], lim["change_upper"])


def turnover_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lim = _limits(spark, data_dir)
    return A.turnover_alerts(Q.stock_change_metrics_job(spark, data_dir),
                             read_sector_members(spark, data_dir), lim["turnover_limit"])


def market_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three market alerts as one table (the batch form of the alert stream).

    Change metrics feed two alerts, so they are materialized once.
    """
    lim = _limits(spark, data_dir)
    changes = materialize(Q.stock_change_metrics_job(spark, data_dir))
    return A.market_alerts(
        A.amplitude_alerts(Q.price_range_job(spark, data_dir), lim["amplitude_limit"]),
        A.price_change_alerts(changes, lim["change_lower"], lim["change_upper"]),
        A.turnover_alerts(changes, read_sector_members(spark, data_dir), lim["turnover_limit"]))


def alert_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market alert as one outbox notification; a rerun adds nothing."""
    from quoteflow.operators import store as ST
    from quoteflow.session import run_folder
    from quoteflow.streaming.alert_jobs import ALERT_KEY, ALERT_PARTITIONS, read_outbox
    path = f"{run_folder(spark, 'alert_outbox')}/outbox"
    alerts = market_alerts_job(spark, data_dir)
    rows = A.alert_outbox(alerts).withColumn(
        "day", F.date_format(local_date("window_start"), "yyyyMMdd"))
    ST.merge_into(spark, path, rows, ALERT_KEY, ALERT_PARTITIONS, keep_existing=True)
    return read_outbox(spark, path)


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

READ_THRESHOLDS_SQL = """
SELECT CAST(max(value) FILTER (WHERE name = 'zf') AS DECIMAL(18,4)) AS amplitude_limit,
       CAST(max(value) FILTER (WHERE name = 'upDown1') AS DECIMAL(18,4)) AS change_lower,
       CAST(max(value) FILTER (WHERE name = 'upDown2') AS DECIMAL(18,4)) AS change_upper,
       CAST(max(value) FILTER (WHERE name = 'hsl') AS DECIMAL(18,4)) AS turnover_limit
FROM alert_limits WHERE scope = 'market'
"""

_LIM = f"(SELECT * FROM ({READ_THRESHOLDS_SQL}) t)"

AMPLITUDE_ALERTS_SQL = f"""
SELECT code, pre_close, window_start, window_end, high, low, value, l.amplitude_limit AS limit_value
FROM (SELECT *, {ratio_sql('high - low', 'pre_close')} AS value FROM ({Q.PRICE_RANGE_SQL}) r) r,
     {_LIM} l
WHERE value > l.amplitude_limit
"""

PRICE_CHANGE_ALERTS_SQL = f"""
SELECT code, pre_close, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       CASE WHEN increase < l.change_lower THEN 'down' ELSE 'up' END AS direction,
       increase AS value,
       CASE WHEN increase < l.change_lower THEN l.change_lower ELSE l.change_upper END AS limit_value
FROM ({Q.STOCK_CHANGE_METRICS_SQL}) c, {_LIM} l
WHERE increase < l.change_lower OR increase > l.change_upper
"""

TURNOVER_ALERTS_SQL = f"""
SELECT code, pre_close, window_start, window_start + INTERVAL 60 SECOND AS window_end, value,
       l.turnover_limit AS limit_value
FROM (SELECT c.*, {ratio_sql('c.vol_day', 's.shares', unit=1)} AS value
      FROM ({Q.STOCK_CHANGE_METRICS_SQL}) c
      JOIN (SELECT sec_code AS code, trade_date, max(nego_cap) AS shares FROM sector_members
            WHERE nego_cap IS NOT NULL GROUP BY sec_code, trade_date) s
        ON s.code = c.code AND s.trade_date = CAST(c.event_time + INTERVAL 8 HOUR AS DATE)) x,
     {_LIM} l
WHERE value > l.turnover_limit
"""

MARKET_ALERTS_SQL = f"""
SELECT 'amplitude' AS alert_type, code, pre_close, window_start, window_end, value, limit_value
FROM ({AMPLITUDE_ALERTS_SQL}) a
UNION ALL
SELECT 'price_change', code, pre_close, window_start, window_end, value, limit_value
FROM ({PRICE_CHANGE_ALERTS_SQL}) p
UNION ALL
SELECT 'turnover', code, pre_close, window_start, window_end, value, limit_value
FROM ({TURNOVER_ALERTS_SQL}) t
"""
