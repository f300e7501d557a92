"""The shared front end: validate raw quotes and normalise them into typed ticks.

Raw messages from both exchange topics share one 13-field schema. A message
becomes a tick when it falls strictly inside the trading session (local
time), carries non-zero prices and a stock or index stream id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numeric import to_price
from quoteflow.functions.times import (
    DAY_MS, LOCAL_OFFSET_MS, local_clock_ms, local_date, local_time_of_day_ms)
from quoteflow.schemas import TICK_COLUMNS

STOCK_STREAM_IDS = ("MD002", "010")
INDEX_STREAM_IDS = ("MD001", "900")


def in_session(time_col: str = "quote_time", open_hhmm: str = "09:30", close_hhmm: str = "15:00") -> F.Column:
    """Whether epoch milliseconds lie strictly between open and close, local time."""
    tod = F.pmod(F.col(time_col) + F.lit(LOCAL_OFFSET_MS), F.lit(DAY_MS))
    return (tod > local_clock_ms(open_hhmm)) & (tod < local_clock_ms(close_hhmm))


def filter_session(raw: DataFrame, open_hhmm: str = "09:30", close_hhmm: str = "15:00",
                   date=None, time_col: str = "quote_time") -> DataFrame:
    """Keep messages whose local time of day lies strictly between open and close.

    `date` (a 'yyyy-MM-dd' string) restricts the rows to one local trading day.
    """
    cond = F.col(time_col).isNotNull() & in_session(time_col, open_hhmm, close_hhmm)
    if date is not None:
        cond = cond & (local_date(F.timestamp_millis(time_col)) == F.lit(date).cast("date"))
    return raw.filter(cond)


def filter_session_time(raw: DataFrame, time_col: str, open_hhmm: str = "09:30",
                        close_hhmm: str = "15:00") -> DataFrame:
    """The session filter on an event-time (timestamp) column, e.g. a stream's watermarked one."""
    tod = local_time_of_day_ms(time_col)
    return raw.filter(F.col(time_col).isNotNull() & (tod > local_clock_ms(open_hhmm))
                      & (tod < local_clock_ms(close_hhmm)))


def filter_kind(raw: DataFrame, kind: str | None) -> DataFrame:
    """Keep messages of one instrument kind ('stock', 'index') or of both (None)."""
    ids = {"stock": STOCK_STREAM_IDS, "index": INDEX_STREAM_IDS}.get(
        kind, STOCK_STREAM_IDS + INDEX_STREAM_IDS)
    return raw.filter(F.col("md_stream_id").isin(*ids))


def has_prices() -> F.Column:
    """Whether the last, high, low and open price are all given and not 0."""
    cond = F.lit(True)
    for c in ("trade_price", "high_price", "low_price", "open_price"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return cond


def filter_valid_prices(raw: DataFrame) -> DataFrame:
    """Drop a message whose last, high, low or open price is null or 0.

    Negative prices pass, and the previous close is not checked.
    """
    return raw.filter(has_prices())


def instrument_kind() -> F.Column:
    """'stock' or 'index' from the stream id; null for funds and unknown ids."""
    sid = F.col("md_stream_id")
    return (F.when(sid.isin(*STOCK_STREAM_IDS), F.lit("stock"))
            .when(sid.isin(*INDEX_STREAM_IDS), F.lit("index")))


def normalize_quotes(raw: DataFrame, time_col: str | None = None) -> DataFrame:
    """Rename, convert prices to decimals and tag exchange and kind.

    The closing price and the phase code are not carried. `time_col` names an
    existing event-time column (a stream's watermarked one); by default the
    event time is derived from quote_time.
    """
    event_time = F.col(time_col) if time_col else F.timestamp_millis("quote_time")
    return raw.select(
        F.col("msg_id").alias("seq"),
        instrument_kind().alias("kind"),
        F.col("security_id").alias("code"),
        F.col("symbol").alias("name"),
        F.col("topic").alias("source"),
        "md_stream_id",
        to_price("pre_close_px").alias("pre_close"),
        to_price("open_price").alias("open"),
        to_price("high_price").alias("high"),
        to_price("low_price").alias("low"),
        to_price("trade_price").alias("price"),
        F.col("trade_volume").alias("vol_day"),
        F.col("total_value_traded").alias("amt_day"),
        event_time.alias("event_time"),
        local_date(event_time).alias("trade_date"),
    )


def filter_stocks(ticks: DataFrame) -> DataFrame:
    """Keep stock ticks."""
    return ticks.filter(F.col("kind") == "stock")


def filter_indices(ticks: DataFrame) -> DataFrame:
    """Keep index ticks."""
    return ticks.filter(F.col("kind") == "index")


def merge_exchanges(*frames: DataFrame) -> DataFrame:
    """Union of several feeds, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_ticks(raw: DataFrame, kind: str | None = None, open_hhmm: str = "09:30",
                close_hhmm: str = "15:00") -> DataFrame:
    """Raw quote messages of both topics to typed ticks.

    Drops messages without a code or time, outside the session, with a null
    or zero price, or with a stream id that is neither stock nor index. One
    row per remaining message; redelivered copies stay. `kind` keeps only
    'stock' or 'index' ticks.
    """
    valid = filter_valid_prices(filter_session(raw.filter(F.col("security_id").isNotNull()),
                                               open_hhmm, close_hhmm))
    return normalize_quotes(filter_kind(valid, kind)).select(*TICK_COLUMNS)


OUTCOMES = ("no_key", "out_of_session", "bad_price", "other_stream", "stock_ticks", "index_ticks")


def feed_health(raw: DataFrame) -> DataFrame:
    """Per topic and local day, the messages delivered, redelivered and dropped, by reason.

    A message is redelivered when one that arrived earlier in the same topic
    has equal fields. Each message counts under the first check of clean_ticks
    that it fails, or under the kind of tick that it becomes. Copies are
    counted before the checks, so each distinct message is checked once.
    """
    same = [c for c in raw.columns if c != "msg_id"]
    # Copies can share an arrival number; those of the lowest one are not redelivered.
    copies = raw.groupBy(*same, "msg_id").agg(F.count(F.lit(1)).alias("n"))
    distinct = copies.groupBy(*same).agg(F.sum("n").alias("n"), F.min_by("n", "msg_id").alias("first_n"))
    outcome = (F.when(F.col("security_id").isNull() | F.col("quote_time").isNull(), "no_key")
               .when(~in_session(), "out_of_session").when(~has_prices(), "bad_price")
               .when(instrument_kind().isNull(), "other_stream")
               .otherwise(F.concat(instrument_kind(), F.lit("_ticks"))))
    day = local_date(F.timestamp_millis("quote_time"))
    return distinct.select("topic", day.alias("trade_date"), "n", "first_n", outcome.alias("outcome")) \
        .groupBy("topic", "trade_date").agg(
            F.sum("n").alias("messages"), F.sum(F.col("n") - F.col("first_n")).alias("redelivered"),
            *[F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(0)).alias(o) for o in OUTCOMES])


def clean_tick_stream(raw: DataFrame, kind: str | None = None, delay: str = "2 seconds",
                      open_hhmm: str = "09:30", close_hhmm: str = "15:00") -> DataFrame:
    """clean_ticks for a stream, with the event-time watermark set.

    The watermark trails the greatest event time seen by `delay` and is set
    on the raw messages. Spark moves the filters that do not read the event
    time below the watermark; the session filter reads it and stays above,
    so a message outside the session still advances event time.
    """
    timed = raw.withColumn("_event_time", F.timestamp_millis("quote_time")) \
        .withWatermark("_event_time", delay)
    valid = filter_session_time(timed, "_event_time", open_hhmm, close_hhmm)
    valid = filter_kind(filter_valid_prices(valid.filter(F.col("security_id").isNotNull())), kind)
    return normalize_quotes(valid, "_event_time").select(*TICK_COLUMNS)
