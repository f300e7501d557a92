"""Market alerts on stock quotes and their notification outbox.

Limits are named rows of a limits table. The market scope holds one
value per alert (amplitude 'zf', lower and upper change 'upDown1' and
'upDown2', turnover 'hsl'); they are read once per run as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numeric import ratio
from quoteflow.functions.times import archive_time_text, local_date

MARKET_LIMIT_NAMES = {"amplitude_limit": "zf", "change_lower": "upDown1",
                      "change_upper": "upDown2", "turnover_limit": "hsl"}
ALERT_COLUMNS = ["alert_type", "code", "pre_close", "window_start", "window_end", "value",
                 "limit_value"]
LIMIT = "decimal(18,4)"


def read_thresholds(limits: DataFrame, scope: str = "market") -> DataFrame:
    """The market limits as one typed row; a missing name gives null."""
    rows = limits.filter(F.col("scope") == scope)
    return rows.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).cast(LIMIT).alias(a)
                      for a, n in MARKET_LIMIT_NAMES.items()])


def market_limits(limits: DataFrame) -> dict:
    """The market limits as Python decimals, for use as literals in alert filters."""
    return read_thresholds(limits).first().asDict()


def _limit(v) -> F.Column:
    return F.lit(v).cast(LIMIT)


def alert_inputs(ticks: DataFrame) -> DataFrame:
    """Narrow ticks to the columns the alerts read."""
    return ticks.select("code", "pre_close", "high", "low", F.col("price").alias("close"),
                        "event_time")


def amplitude_alerts(ranges: DataFrame, limit) -> DataFrame:
    """Price range within a window relative to the previous close above the limit."""
    amp = ratio(F.col("high") - F.col("low"), "pre_close")
    out = ranges.withColumn("value", amp).filter(F.col("value") > _limit(limit))
    return out.withColumn("limit_value", _limit(limit))


def price_change_alerts(changes: DataFrame, lower, upper,
                        width_seconds: int = 60) -> DataFrame:
    """Change ratio strictly below the lower or above the upper limit."""
    inc = F.col("increase")
    direction = F.when(inc < _limit(lower), F.lit("down")).when(inc > _limit(upper), F.lit("up"))
    out = changes.withColumn("direction", direction).filter(F.col("direction").isNotNull())
    return out.select(
        "code", "pre_close", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {width_seconds} SECONDS")).alias("window_end"),
        "direction", F.col("increase").alias("value"),
        F.when(F.col("direction") == "down", _limit(lower)).otherwise(_limit(upper))
        .alias("limit_value"))


def float_shares(members: DataFrame) -> DataFrame:
    """A code's float shares per day: the greatest known value among its membership rows."""
    return (members.filter(F.col("nego_cap").isNotNull())
            .groupBy(F.col("sec_code").alias("code"), "trade_date")
            .agg(F.max("nego_cap").alias("shares")))


def turnover_alerts(changes: DataFrame, members: DataFrame, limit,
                    width_seconds: int = 60) -> DataFrame:
    """Day volume relative to float shares above the limit; codes without shares never alert."""
    c = changes.withColumn("trade_date", local_date("event_time"))
    j = c.join(float_shares(members), ["code", "trade_date"], "inner")
    out = j.withColumn("value", ratio("vol_day", "shares")).filter(F.col("value") > _limit(limit))
    return out.select(
        "code", "pre_close", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {width_seconds} SECONDS")).alias("window_end"),
        "value", _limit(limit).alias("limit_value"))


def market_alerts(amplitude: DataFrame, price_change: DataFrame,
                  turnover: DataFrame) -> DataFrame:
    """All market alerts in one shape, tagged by type."""
    parts = [amplitude.withColumn("alert_type", F.lit("amplitude")),
             price_change.withColumn("alert_type", F.lit("price_change")),
             turnover.withColumn("alert_type", F.lit("turnover"))]
    out = None
    for p in parts:
        p = p.select(*ALERT_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def alert_outbox(alerts: DataFrame) -> DataFrame:
    """One notification per alert with a stable id.

    The id hashes the alert's key (type, code, previous close, window start),
    so a rerun or a replay yields the same ids and an idempotent append adds
    nothing.
    """
    key = F.concat_ws("|", "alert_type", "code", F.coalesce(F.col("pre_close").cast("string"),
                                                            F.lit("")),
                      F.unix_micros("window_start").cast("string"))
    body = F.format_string(
        "%s alert for %s: window %s to %s (UTC+8), value %s, limit %s",
        "alert_type", "code", archive_time_text("window_start"), archive_time_text("window_end"),
        F.col("value").cast("string"), F.col("limit_value").cast("string"))
    return alerts.select(
        F.sha2(key, 256).alias("alert_id"), "alert_type", "code", "pre_close", "window_start",
        F.format_string("[%s] %s", "alert_type", "code").alias("subject"), body.alias("body"))
