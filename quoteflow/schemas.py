"""Fixed schemas of the records that flow between operators."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
RATIO = T.DecimalType(18, 2)

# The 13 fields every exchange quote message carries, all nullable.
QUOTE_FIELDS = T.StructType([
    T.StructField("md_stream_id", T.StringType()),
    T.StructField("security_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_volume", T.LongType()),
    T.StructField("total_value_traded", T.LongType()),
    T.StructField("pre_close_px", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("trade_price", T.DoubleType()),
    T.StructField("close_px", T.DoubleType()),
    T.StructField("trading_phase_code", T.StringType()),
    T.StructField("quote_time", T.LongType()),
])

# A delivered message: arrival order and topic, then the quote fields.
RAW_QUOTE = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("topic", T.StringType())]
    + QUOTE_FIELDS.fields)

TICK_COLUMNS = ["seq", "kind", "code", "name", "source", "md_stream_id", "pre_close", "open",
                "high", "low", "price", "vol_day", "amt_day", "event_time", "trade_date"]

BAR_COLUMNS = ["code", "window_start", "name", "source", "event_time", "trade_date",
               "trade_time", "pre_close", "open", "high", "low", "close", "vol", "amt",
               "vol_day", "amt_day"]

CHANGE_COLUMNS = ["code", "window_start", "event_time", "name", "increase", "price", "updown",
                  "vol_day", "amplitude", "pre_close", "amt_day", "trade_time", "source"]

KLINE_COLUMNS = ["code", "k_type", "period_start", "trade_date", "name", "pre_close", "open",
                 "high", "low", "close", "vol", "amt", "avg_price", "updated_at"]

# K-line period codes and the calendar column that starts each period.
KLINE_DAY, KLINE_WEEK, KLINE_MONTH, KLINE_YEAR = "1", "2", "3", "4"
PERIOD_START_COLUMN = {
    KLINE_WEEK: "week_first_txdate",
    KLINE_MONTH: "month_first_txdate",
    KLINE_YEAR: "year_first_txdate",
}

STORE_COLUMNS = ["store", "row_key", "payload"]


BAR_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("name", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("trade_date", T.DateType()),
    T.StructField("trade_time", T.LongType()),
] + [T.StructField(c, PRICE) for c in ("pre_close", "open", "high", "low", "close")] + [
    T.StructField(c, T.LongType()) for c in ("vol", "amt", "vol_day", "amt_day")])

KLINE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("k_type", T.StringType()),
    T.StructField("period_start", T.DateType()), T.StructField("trade_date", T.DateType()),
    T.StructField("name", T.StringType()),
] + [T.StructField(c, PRICE) for c in ("pre_close", "open", "high", "low", "close")] + [
    T.StructField("vol", T.LongType()), T.StructField("amt", T.LongType()),
    T.StructField("avg_price", PRICE), T.StructField("updated_at", T.TimestampType())])

CHANGE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("name", T.StringType()),
    T.StructField("increase", RATIO), T.StructField("price", PRICE), T.StructField("updown", PRICE),
    T.StructField("vol_day", T.LongType()), T.StructField("amplitude", RATIO), T.StructField("pre_close", PRICE),
    T.StructField("amt_day", T.LongType()), T.StructField("trade_time", T.LongType()),
    T.StructField("source", T.StringType())])
