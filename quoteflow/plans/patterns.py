"""Event-pattern jobs over the stored login, chat, order, rack and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import patterns as P
from quoteflow.sources.products import parse_product_events
from quoteflow.sources.tables import read_alert_limits, read_table


def parse_product_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_product_events(read_table(spark, data_dir, "goods_messages"))


def flag_over_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_over_threshold(parse_product_events_job(spark, data_dir),
                                 read_alert_limits(spark, data_dir))


def price_breach_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_breach_pairs(flag_over_threshold_job(spark, data_dir))


def consecutive_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.consecutive_failures(read_table(spark, data_dir, "logins"))


def repeated_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repeated_messages(read_table(spark, data_dir, "chat_messages"))


def order_timeouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_timeouts(read_table(spark, data_dir, "order_events"))


def runs_until_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.runs_until(read_table(spark, data_dir, "logins"))


def bracketed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bracketed_sequences(read_table(spark, data_dir, "order_events"))


def temperature_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.temperature_warnings(read_table(spark, data_dir, "rack_events"))


def escalating_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.escalating_alerts(temperature_warnings_job(spark, data_dir))


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

_LOGIN_ORDER = "event_time, ip NULLS FIRST, fail_count, event_type"

CONSECUTIVE_FAILURES_SQL = f"""
SELECT user_id, ip, event_type, fail_count, event_time, prev_time FROM (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(event_time) OVER w AS prev_time
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY {_LOGIN_ORDER})) x
WHERE event_type = 'fail' AND prev_type = 'fail' AND event_time - prev_time < INTERVAL 2 SECOND
"""

REPEATED_MESSAGES_SQL = """
SELECT sender_id, first_time, second_time FROM (
  SELECT sender_id, lag(event_time) OVER (PARTITION BY sender_id ORDER BY event_time) AS first_time,
         event_time AS second_time
  FROM chat_messages WHERE msg = 'TMD') x
WHERE first_time IS NOT NULL AND second_time - first_time < INTERVAL 5 SECOND
"""

ORDER_TIMEOUTS_SQL = """
SELECT order_id, create_time,
       CASE WHEN first_pay - create_time < INTERVAL 15 MINUTE THEN first_pay END AS pay_time,
       CASE WHEN first_pay - create_time < INTERVAL 15 MINUTE THEN 'completed' ELSE 'timeout' END
         AS result
FROM (SELECT c.order_id, c.event_time AS create_time,
             (SELECT min(p.event_time) FROM order_events p WHERE p.order_id = c.order_id
                AND p.status = 'pay' AND p.event_time > c.event_time) AS first_pay
      FROM order_events c WHERE c.status = 'create') x
"""

RUNS_UNTIL_SQL = f"""
WITH e AS (
  SELECT *, sum(CASE WHEN fail_count > 8 THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY {_LOGIN_ORDER} ROWS UNBOUNDED PRECEDING) AS seg
  FROM logins),
f AS (
  SELECT user_id, seg, event_time,
         row_number() OVER (PARTITION BY user_id, seg ORDER BY {_LOGIN_ORDER}) AS pos
  FROM e WHERE event_type = 'fail' AND fail_count <= 8)
SELECT a.user_id, a.event_time AS start_time, b.event_time AS end_time,
       CAST(b.pos - a.pos + 1 AS INTEGER) AS n_events
FROM f a JOIN f b ON a.user_id = b.user_id AND a.seg = b.seg AND a.pos <= b.pos
"""

TEMPERATURE_WARNINGS_SQL = """
SELECT rack_id, prev_time AS first_time, event_time AS warning_time,
       (prev_temp + temperature) / 2 AS avg_temperature FROM (
  SELECT *, lag(kind) OVER w AS prev_kind, lag(temperature) OVER w AS prev_temp,
         lag(event_time) OVER w AS prev_time
  FROM rack_events WINDOW w AS (PARTITION BY rack_id ORDER BY event_time, kind,
                                temperature NULLS FIRST)) x
WHERE kind = 'temperature' AND temperature > 100 AND prev_kind = 'temperature'
  AND prev_temp > 100 AND event_time - prev_time < INTERVAL 10 SECOND
"""

ESCALATING_ALERTS_SQL = f"""
SELECT rack_id, prev_time AS first_warning_time, warning_time AS alert_time,
       prev_avg AS first_avg, avg_temperature AS second_avg FROM (
  SELECT *, lag(warning_time) OVER w AS prev_time, lag(avg_temperature) OVER w AS prev_avg
  FROM ({TEMPERATURE_WARNINGS_SQL}) t
  WINDOW w AS (PARTITION BY rack_id ORDER BY warning_time, first_time, avg_temperature)) x
WHERE prev_time IS NOT NULL AND warning_time - prev_time < INTERVAL 20 SECOND
  AND avg_temperature > prev_avg
"""


def _jt(path: str) -> str:
    return f"(CASE WHEN json_valid(payload) THEN json_type(payload, '{path}') END)"


PARSE_PRODUCT_EVENTS_SQL = f"""
SELECT msg_offset AS seq, CAST(json_extract(payload, '$.goodsId') AS BIGINT) AS goods_id,
       CAST(json_extract(payload, '$.goodsPrice') AS DOUBLE) AS goods_price,
       json_extract_string(payload, '$.goodsName') AS goods_name,
       json_extract_string(payload, '$.alias') AS alias,
       make_timestamp(CAST(json_extract(payload, '$.orderTime') AS BIGINT) * 1000) AS order_time
FROM goods_messages
WHERE json_valid(payload) AND {_jt('$')} = 'OBJECT'
  AND {_jt('$.goodsId')} IN ('BIGINT', 'UBIGINT') AND {_jt('$.orderTime')} IN ('BIGINT', 'UBIGINT')
  AND {_jt('$.goodsName')} = 'VARCHAR'
  AND {_jt('$.goodsPrice')} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""

FLAG_OVER_THRESHOLD_SQL = f"""
SELECT e.*, l.limit_value, coalesce(e.goods_price > l.limit_value, false) AS status
FROM ({PARSE_PRODUCT_EVENTS_SQL}) e
LEFT JOIN (SELECT name, CAST(value AS DECIMAL(18,4)) AS limit_value FROM alert_limits
           WHERE scope = 'goods') l ON l.name = e.goods_name
"""

PRICE_BREACH_PAIRS_SQL = f"""
SELECT seq, goods_id, goods_price, goods_name, order_time, first_seq, first_time FROM (
  SELECT *, lag(status) OVER w AS prev_status, lag(seq) OVER w AS first_seq,
         lag(order_time) OVER w AS first_time
  FROM ({FLAG_OVER_THRESHOLD_SQL}) f WINDOW w AS (PARTITION BY goods_id ORDER BY order_time, seq)) x
WHERE status AND prev_status AND order_time - first_time < INTERVAL 1 MINUTE
"""
