"""Float-weighted sector indices.

A sector's level moves with the float market value of its member stocks:
open = pre_close x sum(open x float shares) / previous day's sector float
value, and close likewise. Only members with a bar in the window count, so a
silent member adds nothing. Each trading day's base (pre_close) is the
sector's last close on the previous trading day, or 1000, which makes the
level a day-to-day recurrence with rounding at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numeric import ratio
from quoteflow.functions.times import trade_time
from quoteflow.operators.bars import cumulative_to_delta
from quoteflow.operators.store import materialize
from quoteflow.schemas import BAR_COLUMNS

BASE_LEVEL = 1000
LEVEL = "decimal(18,2)"
VALUE = "decimal(38,4)"


def dedupe_members(members: DataFrame) -> DataFrame:
    """One row per sector, member and day; repeated rows are copies."""
    return members.dropDuplicates(["sector_code", "sec_code", "trade_date"])


def sector_member_lists(members: DataFrame) -> DataFrame:
    """One keyed row per sector and day with its sorted distinct member codes."""
    out = members.groupBy("sector_code", "trade_date").agg(
        F.max("sector_name").alias("sector_name"),
        F.array_sort(F.collect_set("sec_code")).alias("members"),
        F.size(F.collect_set(F.when(F.col("sec_abbr") == "ss", F.col("sec_code"))))
        .alias("ss_count"))
    return out.select("sector_code", "trade_date", "sector_name", "members",
                      F.size("members").alias("member_count"), "ss_count")


def weighting_members(members: DataFrame, market: str = "ss") -> DataFrame:
    """Members that carry weight: listed on `market`, with known float shares."""
    m = members.filter((F.col("sec_abbr") == market) & F.col("nego_cap").isNotNull())
    return dedupe_members(m).select(
        F.col("sec_code").alias("code"), "trade_date", "sector_code", "sector_name", "nego_cap",
        "pre_sector_nego_cap")


def member_codes(members: DataFrame, market: str = "ss") -> DataFrame:
    """Codes of all members listed on `market`: as many as there are listed stocks, so they can be broadcast."""
    return members.filter(F.col("sec_abbr") == market).select(F.col("sec_code").alias("code")).distinct()


def join_sector_members(bars: DataFrame, members: DataFrame, market: str = "ss") -> DataFrame:
    """Many-to-many join of stock bars to the sectors listing them that day.

    Membership grows with the number of days, so it is not broadcast by
    hint; adaptive execution broadcasts it only when its measured size is
    small, and otherwise joins on (code, trade_date), the key the bars are
    already partitioned by. The members' codes alone are as many as there are listed
    stocks; they are broadcast, so the bars of all other stocks are not shuffled.
    """
    weighting = weighting_members(members, market)
    return bars.join(F.broadcast(member_codes(members, market)), "code", "left_semi").join(weighting, ["code", "trade_date"], "inner")


def sector_market_value(bars: DataFrame, members: DataFrame, market: str = "ss") -> DataFrame:
    """Per sector and window: float-weighted open and close values and member day totals."""
    j = join_sector_members(bars, members, market)
    out = j.groupBy("sector_code", "window_start", "trade_date").agg(
        F.sum(F.col("open") * F.col("nego_cap")).cast(VALUE).alias("open_value"),
        F.sum(F.col("close") * F.col("nego_cap")).cast(VALUE).alias("close_value"),
        F.sum("vol_day").alias("vol_day"), F.sum("amt_day").alias("amt_day"),
        F.count(F.lit(1)).alias("member_count"), F.max("event_time").alias("event_time"),
        F.max("sector_name").alias("sector_name"),
        F.max("pre_sector_nego_cap").alias("pre_sector_nego_cap"))
    return out.select("sector_code", "window_start", "trade_date", "sector_name", "open_value",
                      "close_value", "vol_day", "amt_day", "member_count", "event_time",
                      "pre_sector_nego_cap")


def sector_base_values(day_klines: DataFrame, members: DataFrame, market: str = "ss") -> DataFrame:
    """Per sector and day, the members' float value at their last close before that day.

    A member's price is the close of its latest day candle before the date,
    however old. Members without one, or without float shares, add nothing;
    with no priced member at all base_value is null.
    """
    m = dedupe_members(members.filter(F.col("sec_abbr") == market)).select(
        F.col("sec_code").alias("code"), "trade_date", "sector_code", "nego_cap", F.lit(None).alias("close"),
        F.lit(True).alias("_member"))
    k = day_klines.select("code", "trade_date", F.lit(None).alias("sector_code"), F.lit(None).alias("nego_cap"),
                          "close", F.lit(False).alias("_member"))
    # Candles and memberships in one sequence per code; the range ends the day before.
    day = F.unix_date("trade_date")
    before = Window.partitionBy("code").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    value = F.last("close", ignorenulls=True).over(before) * F.col("nego_cap")
    return m.unionByName(k).withColumn("_value", value).filter("_member") \
        .groupBy("sector_code", "trade_date").agg(
            F.sum("_value").cast(VALUE).alias("base_value"), F.count("_value").alias("priced_count"),
            F.count(F.lit(1)).alias("member_count"))


def chain_levels(daily: DataFrame, base: int = BASE_LEVEL) -> DataFrame:
    """Fold each sector's days in order: a day's rounded level is the next day's base.

    `daily` has one row per sector and trading day with columns sector_code,
    trade_date, last_trade_date, value (the float value the day closes on)
    and cap (pre_sector_nego_cap). The base of a day is the level of the
    calendar's previous trading day if the sector has a row then, else `base`.
    The fold runs per sector over its list of days, which is bounded by the
    length of the calendar, not by the quote volume. An optional `given`
    column supplies a day's level directly (a close already stored).
    """
    if "given" not in daily.columns:
        daily = daily.withColumn("given", F.lit(None).cast(LEVEL))
    days = daily.groupBy("sector_code").agg(F.array_sort(F.collect_list(
        F.struct("trade_date", "last_trade_date", "value", "cap", "given"))).alias("days"))
    out_type = f"array<struct<trade_date:date,base:{LEVEL},level:{LEVEL}>>"
    zero = F.struct(F.lit(None).cast("date").alias("prev_date"),
                    F.lit(None).cast(LEVEL).alias("prev_level"),
                    F.array().cast(out_type).alias("out"))

    def step(acc, d):
        b = F.when(acc["prev_date"] == d["last_trade_date"], acc["prev_level"]) \
            .otherwise(F.lit(base).cast(LEVEL))
        level = F.coalesce(d["given"], ratio(b * d["value"], d["cap"]))
        row = F.struct(d["trade_date"].alias("trade_date"), b.alias("base"),
                       level.alias("level"))
        return F.struct(d["trade_date"].alias("prev_date"), level.alias("prev_level"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    folded = days.select("sector_code", F.explode(F.aggregate("days", zero, step)["out"])
                         .alias("d"))
    return folded.select("sector_code", "d.trade_date", "d.base", "d.level")


def _last_value_of_day(values: DataFrame, calendar: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("close_value", "pre_sector_nego_cap"), F.col("window_start"))
    per_day = values.groupBy("sector_code", "trade_date").agg(last.alias("l"))
    return per_day.join(F.broadcast(calendar.select("trade_date", "last_trade_date")),
                        "trade_date", "inner").select(
        "sector_code", "trade_date", "last_trade_date", F.col("l.close_value").alias("value"),
        F.col("l.pre_sector_nego_cap").alias("cap"))


def sector_bases(values: DataFrame, calendar: DataFrame, base: int = BASE_LEVEL) -> DataFrame:
    """Per sector and day: the base level (pre_close) and the day's last close."""
    return chain_levels(_last_value_of_day(values, calendar), base)


def running_high_low(bars: DataFrame, key: str = "code") -> DataFrame:
    """Carry a sector's extremes through the day."""
    w = (Window.partitionBy(key, "trade_date").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bars.withColumn("high", F.max(F.greatest("open", "close")).over(w))
            .withColumn("low", F.min(F.least("open", "close")).over(w)))


def sector_bars(values: DataFrame, bases: DataFrame, base: int = BASE_LEVEL) -> DataFrame:
    """Index bars from per-window sector values and each day's base level."""
    b = bases.select("sector_code", "trade_date", F.col("base").alias("pre_close"))
    j = values.join(b, ["sector_code", "trade_date"], "left")
    pre = F.coalesce(F.col("pre_close"), F.lit(base).cast(LEVEL))
    bars = j.select(
        F.col("sector_code").alias("code"), "window_start",
        F.col("sector_name").alias("name"), F.lit(None).cast("string").alias("source"),
        "event_time", "trade_date", trade_time("event_time").alias("trade_time"),
        pre.cast("decimal(18,4)").alias("pre_close"),
        ratio(pre * F.col("open_value"), "pre_sector_nego_cap").cast("decimal(18,4)").alias("open"),
        ratio(pre * F.col("close_value"), "pre_sector_nego_cap").cast("decimal(18,4)")
        .alias("close"),
        "vol_day", "amt_day")
    bars = cumulative_to_delta(running_high_low(bars))
    return bars.select(*BAR_COLUMNS)


def sector_minute_bars(stock_bars: DataFrame, members: DataFrame, calendar: DataFrame,
                       base: int = BASE_LEVEL) -> DataFrame:
    """One-minute sector index bars, chained day to day.

    The per-window sector values feed both the day chain and the bars; they
    are materialized once (one row per sector and window).
    """
    values = materialize(sector_market_value(stock_bars, members))
    return sector_bars(values, sector_bases(values, calendar, base), base)


def sector_snapshots(stock_snaps: DataFrame, stock_bars: DataFrame, members: DataFrame,
                     calendar: DataFrame, base: int = BASE_LEVEL) -> DataFrame:
    """Five-second sector snapshots, based on the previous day's last minute-bar close."""
    minute_values = materialize(sector_market_value(stock_bars, members))
    chained = sector_bases(minute_values, calendar, base)
    prev = chained.select("sector_code", F.col("trade_date").alias("last_trade_date"),
                          F.col("level").alias("base"))
    cal = F.broadcast(calendar.select("trade_date", "last_trade_date"))
    snap_values = materialize(sector_market_value(stock_snaps, members))
    days = snap_values.select("sector_code", "trade_date").distinct().join(cal, "trade_date")
    bases = days.join(prev, ["sector_code", "last_trade_date"], "left") \
        .select("sector_code", "trade_date", "base")
    return sector_bars(snap_values, bases, base)


def chain_sector_levels(day_klines: DataFrame, members: DataFrame, calendar: DataFrame,
                        base: int = BASE_LEVEL) -> DataFrame:
    """Daily sector levels where each day's rounded close becomes the next day's base."""
    j = day_klines.join(weighting_members(members), ["code", "trade_date"], "inner")
    daily = j.groupBy("sector_code", "trade_date").agg(
        F.sum(F.col("open") * F.col("nego_cap")).cast(VALUE).alias("open_value"),
        F.sum(F.col("close") * F.col("nego_cap")).cast(VALUE).alias("value"),
        F.max("pre_sector_nego_cap").alias("cap"), F.count(F.lit(1)).alias("member_count"))
    daily = materialize(daily.join(F.broadcast(calendar.select("trade_date", "last_trade_date")),
                                   "trade_date", "inner"))
    chained = chain_levels(daily.select("sector_code", "trade_date", "last_trade_date", "value",
                                        "cap"), base)
    out = daily.join(chained, ["sector_code", "trade_date"], "inner")
    return out.select(
        "sector_code", "trade_date", F.col("base").cast("decimal(18,4)").alias("base"),
        ratio(F.col("base") * F.col("open_value"), "cap").cast("decimal(18,4)")
        .alias("level_open"),
        F.col("level").cast("decimal(18,4)").alias("level"), "member_count")
