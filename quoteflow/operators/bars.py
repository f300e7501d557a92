"""Windowed quote bars: snapshots, minute bars, change metrics and price ranges.

A tick is a day-so-far snapshot: its high, low, volume and amount are running
day totals. So a bar is the *latest tick* of its window, and the volume traded
in a bar is a difference of day totals, never a sum over ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numeric import ratio
from quoteflow.functions.times import trade_time
from quoteflow.schemas import BAR_COLUMNS, CHANGE_COLUMNS, TICK_COLUMNS


def latest_per_window(ticks: DataFrame, width: str = "60 seconds",
                      keys: tuple[str, ...] = ("kind", "code")) -> DataFrame:
    """The latest tick per key and tumbling window.

    Windows are epoch-aligned and half-open. The latest tick has the greatest
    event_time; among equal times the earliest arrival (smallest seq) wins.
    The aggregate runs partially before the shuffle, so each task ships one
    row per key and window rather than its ticks. trade_date is constant
    within a window because local midnight falls on a window edge.
    """
    payload = [c for c in ticks.columns if c not in keys and c != "trade_date"]
    latest = F.max_by(F.struct(*payload), F.struct(F.col("event_time"), -F.col("seq")))
    out = (ticks.groupBy(*keys, "trade_date", F.window("event_time", width).alias("w"))
           .agg(latest.alias("t")))
    cols = [F.col(k) for k in keys] + [F.col(f"t.{c}").alias(c) for c in payload]
    return out.select(*cols, "trade_date", F.col("w.start").alias("window_start"))


def bar_from_latest(latest: DataFrame) -> DataFrame:
    """Bar columns (without interval amounts) from latest-tick rows."""
    return latest.select(
        "code", "window_start", "name", "source", "event_time", "trade_date",
        trade_time("event_time").alias("trade_time"), "pre_close", "open", "high", "low",
        F.col("price").alias("close"), "vol_day", "amt_day")


def cumulative_to_delta(bars: DataFrame, cols=(("vol_day", "vol"), ("amt_day", "amt")),
                        key: str = "code") -> DataFrame:
    """Interval amounts from day totals: the difference to the key's previous bar that day.

    The first bar of a key and day gets 0. Differences span empty windows, are
    not clamped, and are null when either total is null.
    """
    w = Window.partitionBy(key, "trade_date").orderBy("window_start")
    has_prev = F.lag("window_start").over(w).isNotNull()
    for total, delta in cols:
        bars = bars.withColumn(
            delta, F.when(has_prev, F.col(total) - F.lag(total).over(w)).otherwise(F.lit(0)))
    return bars


BAR_INPUT = ["seq", "code", "name", "source", "pre_close", "open", "high", "low", "price",
             "vol_day", "amt_day", "event_time", "trade_date"]


def latest_for_bars(ticks: DataFrame, width: str) -> DataFrame:
    """Latest tick per code and window, carrying only what a bar needs."""
    return latest_per_window(ticks.select(*BAR_INPUT), width, keys=("code",))


def minute_bars(ticks: DataFrame, width: str = "60 seconds") -> DataFrame:
    """Latest quote per code and window plus volume and amount since the previous bar."""
    bars = bar_from_latest(latest_for_bars(ticks, width))
    return cumulative_to_delta(bars).select(*BAR_COLUMNS)


def snapshots(ticks: DataFrame, width: str | None = "5 seconds") -> DataFrame:
    """Latest quote per code and window; interval volume and amount are 0.

    Without a width, `ticks` are the latest of their windows already.
    """
    bars = bar_from_latest(latest_for_bars(ticks, width) if width else ticks)
    return (bars.withColumn("vol", F.lit(0).cast("long")).withColumn("amt", F.lit(0).cast("long"))
            .select(*BAR_COLUMNS))


def stock_snapshots(stock_ticks: DataFrame, width: str | None = "5 seconds") -> DataFrame:
    """Five-second stock snapshots."""
    return snapshots(stock_ticks, width)


def index_snapshots(index_ticks: DataFrame, width: str | None = "5 seconds") -> DataFrame:
    """Five-second index snapshots."""
    return snapshots(index_ticks, width)


def stock_minute_bars(stock_ticks: DataFrame, width: str = "60 seconds") -> DataFrame:
    """One-minute stock bars."""
    return minute_bars(stock_ticks, width)


def index_minute_bars(index_ticks: DataFrame, width: str = "60 seconds") -> DataFrame:
    """One-minute index bars."""
    return minute_bars(index_ticks, width)


def change_metrics_from_latest(latest: DataFrame, scale: int = 2) -> DataFrame:
    """Price change, change ratio and amplitude of latest-tick rows.

    Ratios are fractions rounded to `scale` places, so a 0.4% move gives 0.00.
    """
    updown = F.col("price") - F.col("pre_close")
    return latest.select(
        "code", "window_start", "event_time", "name",
        ratio(updown, "pre_close", scale).alias("increase"),
        "price", updown.cast("decimal(18,4)").alias("updown"), "vol_day",
        ratio(F.col("high") - F.col("low"), "pre_close", scale).alias("amplitude"),
        "pre_close", "amt_day", trade_time("event_time").alias("trade_time"), "source",
    ).select(*CHANGE_COLUMNS)


def stock_change_metrics(stock_ticks: DataFrame, width: str = "60 seconds",
                         scale: int = 2) -> DataFrame:
    """Per stock and window, change against the previous close."""
    return change_metrics_from_latest(latest_for_bars(stock_ticks, width), scale)


def price_range(stock_ticks: DataFrame, width: str = "2 seconds") -> DataFrame:
    """Highest high and lowest low per code, previous close and window."""
    out = (stock_ticks.groupBy("code", "pre_close", F.window("event_time", width).alias("w"))
           .agg(F.max("high").alias("high"), F.min("low").alias("low")))
    return out.select("code", "pre_close", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "high", "low")


__all__ = [
    "TICK_COLUMNS", "change_metrics_from_latest", "cumulative_to_delta", "index_minute_bars",
    "index_snapshots", "latest_per_window", "minute_bars", "price_range", "snapshots",
    "stock_change_metrics", "stock_minute_bars", "stock_snapshots",
]
