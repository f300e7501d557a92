"""Candlesticks (K-lines) for stocks, indices and sectors.

The day candle of a code is its last bar of the trading day. A period candle
(week, month, year) combines the code's day candles from the calendar's first
trading day of the period through the latest day: the first day's open and
previous close, the highest high, the lowest low, summed volume and amount,
and the latest day's close. Period starts come from the trading calendar,
which has one row per trading day, so it is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numeric import ratio
from quoteflow.operators.store import materialize
from quoteflow.schemas import KLINE_COLUMNS, KLINE_DAY, PERIOD_START_COLUMN


def avg_price(amt="amt", vol="vol") -> F.Column:
    """Volume-weighted average price: amount over volume, 0 when the volume is 0."""
    v = F.col(vol) if isinstance(vol, str) else vol
    a = F.col(amt) if isinstance(amt, str) else amt
    return F.when(v == 0, F.lit(0).cast("decimal(18,4)")) \
        .otherwise(ratio(a, v).cast("decimal(18,4)"))


def join_calendar(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the previous trading day and each period's first trading day.

    The calendar holds one row per trading day (a few hundred per year), a
    bound that does not grow with the quote volume, so it is broadcast.
    """
    return df.join(F.broadcast(calendar), "trade_date", how)


def day_klines(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """One day candle per code and trading day listed in the calendar.

    Built from the day's last bar (greatest window_start): its prices, its day
    totals as volume and amount, and its event time as updated_at, so replays
    give equal rows.
    """
    days = bars.join(F.broadcast(calendar.select("trade_date")), "trade_date", "left_semi")
    last = F.max_by(F.struct("name", "pre_close", "open", "high", "low", "close", "vol_day",
                             "amt_day", "event_time"), F.col("window_start"))
    out = days.groupBy("code", "trade_date").agg(last.alias("b"))
    return out.select(
        "code", F.lit(KLINE_DAY).alias("k_type"), F.col("trade_date").alias("period_start"),
        "trade_date", "b.name", "b.pre_close", "b.open", "b.high", "b.low", "b.close",
        F.col("b.vol_day").alias("vol"), F.col("b.amt_day").alias("amt"),
        avg_price("b.amt_day", "b.vol_day").alias("avg_price"),
        F.col("b.event_time").alias("updated_at"))


def fan_out_periods(day: DataFrame, calendar: DataFrame, periods=("2", "3")) -> DataFrame:
    """Copy each day candle once per period type, tagged with the period's start."""
    tagged = join_calendar(day.drop("k_type", "period_start"), calendar)
    choices = F.array(*[F.struct(F.lit(p).alias("k_type"),
                                 F.col(PERIOD_START_COLUMN[p]).alias("period_start"))
                        for p in periods])
    return tagged.withColumn("p", F.explode(choices)).select(
        "code", "p.k_type", "p.period_start", "trade_date", "name", "pre_close", "open", "high",
        "low", "close", "vol", "amt", "updated_at")


def period_klines(day: DataFrame, calendar: DataFrame, periods=("2", "3")) -> DataFrame:
    """Period-to-date candles as of each code's last day candle in the period.

    All requested periods are combined in one aggregation, so the day candles
    are shuffled once whatever the number of periods.
    """
    return combine_period(fan_out_periods(day, calendar, periods))


def combine_period(fanned: DataFrame) -> DataFrame:
    """Period candles from day candles already tagged with (k_type, period_start)."""
    first = F.min_by(F.struct("open", "pre_close"), F.col("trade_date"))
    last = F.max_by(F.struct("trade_date", "name", "close", "updated_at"), F.col("trade_date"))
    out = fanned.groupBy("code", "k_type", "period_start").agg(
        first.alias("f"), last.alias("l"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("vol").alias("vol"), F.sum("amt").alias("amt"))
    return out.select(
        "code", "k_type", "period_start", "l.trade_date", "l.name", "f.pre_close", "f.open",
        "high", "low", "l.close", "vol", "amt", avg_price().alias("avg_price"), "l.updated_at")


def period_to_date(day: DataFrame, calendar: DataFrame, periods=("2", "3")) -> DataFrame:
    """Backfill: each period's candle as of every trading day, for the whole history.

    Running aggregates over each code's day candles within the period; a
    period's last row equals its period candle.
    """
    fanned = fan_out_periods(day, calendar, periods)
    w = (Window.partitionBy("code", "k_type", "period_start").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = fanned.select(
        "code", "k_type", "period_start", "trade_date", "name",
        F.first("pre_close").over(w).alias("pre_close"), F.first("open").over(w).alias("open"),
        F.max("high").over(w).alias("high"), F.min("low").over(w).alias("low"), "close",
        F.sum("vol").over(w).alias("vol"), F.sum("amt").over(w).alias("amt"), "updated_at")
    return out.withColumn("avg_price", avg_price()).select(*KLINE_COLUMNS)


def period_history(day: DataFrame, start: str, end: str) -> DataFrame:
    """Per code: max high, min low, summed volume and amount of day candles in [start, end],
    and the first day's open and previous close."""
    rng = day.filter(F.col("trade_date").between(F.lit(start).cast("date"),
                                                 F.lit(end).cast("date")))
    return rng.groupBy("code").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("vol").alias("vol"),
        F.sum("amt").alias("amt"), F.count(F.lit(1)).alias("days"),
        F.min_by(F.struct("open", "pre_close"), "trade_date").alias("first")) \
        .select("code", "high", "low", "vol", "amt", "days", "first.open", "first.pre_close")


def merge_period_history(today: DataFrame, history: DataFrame) -> DataFrame:
    """Combine today's candle with the period's earlier days.

    `history` has one row per code over the period's days before today (from
    period_history). Open and previous close are the first day's, high and low widen,
    volume and amount add up, a null counting as 0 next to a number; a code without
    history keeps today's values.
    """
    h = history.select("code", F.col("high").alias("h_high"), F.col("low").alias("h_low"),
                       F.col("vol").alias("h_vol"), F.col("amt").alias("h_amt"),
                       F.col("open").alias("h_open"), F.col("pre_close").alias("h_pre_close"),
                       F.lit(True).alias("h_any"))
    out = today.join(h, "code", "left")
    out = (out.withColumn("high", F.greatest("high", "h_high"))
           .withColumn("low", F.least("low", "h_low"))
           .withColumn("vol", F.coalesce(F.col("vol") + F.col("h_vol"), "vol", "h_vol"))
           .withColumn("amt", F.coalesce(F.col("amt") + F.col("h_amt"), "amt", "h_amt"))
           .withColumn("open", F.when(F.col("h_any"), F.col("h_open")).otherwise(F.col("open")))
           .withColumn("pre_close", F.when(F.col("h_any"), F.col("h_pre_close")).otherwise(F.col("pre_close"))))
    return out.withColumn("avg_price", avg_price()).select(*KLINE_COLUMNS)


def all_klines(bars: DataFrame, calendar: DataFrame, periods=("2", "3")) -> DataFrame:
    """Day candles plus the requested period candles.

    The day candles feed both outputs; they are materialized once (one row
    per code and day) so the bars are not computed twice.
    """
    day = materialize(day_klines(bars, calendar))
    return day.select(*KLINE_COLUMNS).unionByName(
        period_klines(day, calendar, periods).select(*KLINE_COLUMNS))
