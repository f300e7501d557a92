"""Daily exchange snapshot text files: 13 pipe-separated, space/tab padded fields.

Fields in order: stream id, code, name, volume, amount (2 decimals),
pre-close, open, high, low, last, close, phase, time HH:mm:ss.SSS. The date
is the 8 digits yyyyMMdd in the file name. Lines that are empty or do not
have exactly 13 fields are set aside (quarantined); repeated lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.numeric import ratio
from quoteflow.functions.times import DAY_MS, LOCAL_OFFSET_MS

FIELD_NAMES = ["md_stream_id", "security_id", "symbol", "trade_volume", "total_value_traded",
               "pre_close_px", "open_price", "high_price", "low_price", "trade_price", "close_px",
               "trading_phase_code", "time"]
PRICE_FIELDS = ["pre_close_px", "open_price", "high_price", "low_price", "trade_price",
                "close_px"]
PAD = " \t"


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files as (file_name, line_no, line) rows, one per text line.

    Line numbers are 1-based within each file; files are read whole so that
    numbering follows the file's own order.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    lines = files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(F.decode("content", "UTF-8"), r"\r?\n")).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split and unpad every line; adds `fields` (trimmed strings) and `ok` (13 fields)."""
    parts = F.split(F.col("line"), r"\|", -1)
    fields = F.transform(parts, lambda x: F.btrim(x, F.lit(PAD)))
    ok = (F.btrim(F.col("line"), F.lit(PAD)) != "") & (F.size(parts) == 13)
    return lines.withColumn("fields", fields).withColumn("ok", ok)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines that are empty or lack 13 fields."""
    return split_lines(lines).filter(~F.col("ok")).select("file_name", "line_no", "line")


def _field(name: str):
    return F.get(F.col("fields"), FIELD_NAMES.index(name))


def _quote_time():
    day = F.try_to_timestamp(F.regexp_extract("file_name", r"(\d{8})", 1), F.lit("yyyyMMdd")).cast("date")
    m = r"^(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"
    t = _field("time")
    hms = [F.regexp_extract(t, m, i).try_cast("long") for i in range(1, 5)]
    tod = hms[0] * 3_600_000 + hms[1] * 60_000 + hms[2] * 1000 + hms[3]
    valid = t.rlike(m)
    return F.when(valid, F.unix_date(day).cast("long") * DAY_MS + tod - LOCAL_OFFSET_MS)


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Typed raw quote rows from snapshot lines; numbers that do not parse become null."""
    kept = split_lines(lines).filter("ok")
    amount = _field("total_value_traded").try_cast("decimal(38,10)").try_cast("long")
    cols = [
        "file_name", "line_no",
        _field("md_stream_id").alias("md_stream_id"), _field("security_id").alias("security_id"),
        _field("symbol").alias("symbol"),
        _field("trade_volume").try_cast("long").alias("trade_volume"),
        amount.alias("total_value_traded"),
    ] + [_field(p).try_cast("double").alias(p) for p in PRICE_FIELDS] + [
        _field("trading_phase_code").alias("trading_phase_code"),
        _quote_time().alias("quote_time"),
    ]
    return kept.select(*cols)


def snapshot_file_metrics(lines: DataFrame) -> DataFrame:
    """Each valid quote's change, change ratio, amplitude and average traded price.

    A quote is valid when its last, high, low and open prices parse and are
    non-zero. Prices are the decimals as written in the line.
    """
    kept = split_lines(lines).filter("ok")
    dec = {p: _field(p).try_cast("decimal(24,8)") for p in PRICE_FIELDS}
    valid = F.lit(True)
    for p in ("trade_price", "high_price", "low_price", "open_price"):
        d = _field(p).try_cast("double")
        valid = valid & d.isNotNull() & (d != 0)
    vol = _field("trade_volume").try_cast("long")
    amt = _field("total_value_traded").try_cast("decimal(38,10)").try_cast("long")
    updown = dec["trade_price"] - dec["pre_close_px"]
    avg = F.when(vol == 0, F.lit(0).cast("decimal(18,2)")).otherwise(ratio(amt, vol))
    return kept.filter(valid).select(
        "file_name", "line_no", _field("security_id").alias("security_id"),
        _field("symbol").alias("symbol"), updown.cast("decimal(18,4)").alias("updown"),
        ratio(updown, dec["pre_close_px"]).alias("increase"),
        ratio(dec["high_price"] - dec["low_price"], dec["pre_close_px"]).alias("amplitude"),
        avg.alias("avg_price"))
