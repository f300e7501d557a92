"""Outputs of the bar pipelines: keyed snapshots, topic messages and archive text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.times import archive_time_text, parse_time, trade_time
from quoteflow.schemas import BAR_COLUMNS, BAR_SCHEMA

SNAPSHOT_STORES = {"stock": "stock_store", "index": "index_store", "sector": "sector_store"}
JSON_OPTIONS = {"ignoreNullFields": "true"}
ARCHIVE_FILE_BYTES = 1 << 30


def row_json(df: DataFrame) -> F.Column:
    """The row as a JSON object named by its columns; nulls are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def snapshot_key(time_key: str = "formatted") -> F.Column:
    """A snapshot's code followed by the 14-digit local yyyyMMddHHmmss of its event time.

    `time_key='epoch'` uses epoch milliseconds instead.
    """
    t = (trade_time("event_time").cast("string") if time_key == "formatted"
         else F.unix_millis("event_time").cast("string"))
    return F.concat(F.col("code"), t)


def snapshot_rows(snapshots: DataFrame, store: str, time_key: str = "formatted") -> DataFrame:
    """Key each snapshot by code and time (see `snapshot_key`), with the snapshot as JSON."""
    return snapshots.select(F.lit(store).alias("store"), snapshot_key(time_key).alias("row_key"),
                            row_json(snapshots).alias("payload"))


def route_by_exchange(bars: DataFrame, subject: str) -> F.Column:
    """Topic per subject and exchange: '<subject>-szse' for Shenzhen, else '<subject>-sse'."""
    return F.when(F.col("source") == "szse", F.lit(f"{subject}-szse")) \
        .otherwise(F.lit(f"{subject}-sse"))


def topic_messages(rows: DataFrame, topic) -> DataFrame:
    """One message per row: topic, key = code, ts = window_start, value = the row as JSON."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return rows.select(topic_col.alias("topic"), F.col("code").alias("key"),
                       F.col("window_start").alias("ts"), row_json(rows).alias("value"))


def publish_messages(messages: DataFrame, path: str | None = None,
                     kafka_options: dict | None = None) -> None:
    """Write messages to their topics: Kafka when options are given, else JSON files per topic."""
    if kafka_options:
        (messages.select("topic", "key", F.col("value")).write.format("kafka")
         .options(**kafka_options).save())
        return
    (messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").json(path))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    schema = "key string, ts timestamp, value string, topic string"
    return spark.read.schema(schema).json(path)


# Fields of an archive line after its time and trade date; sectors have no source.
ARCHIVE_FIELDS = ("code", "name", "pre_close", "open", "high", "low", "close", "vol", "amt", "vol_day", "amt_day",
                  "source")


def _plain(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def archive_lines(bars: DataFrame, subject: str, with_source: bool = True) -> DataFrame:
    """Pipe-separated archive lines of bars, with the day folder each belongs to.

    Fields: local event time ('yyyy-MM-dd HH:mm:ss.f'), trade date, code,
    name, pre-close, open, high, low, close, vol, amt, day vol, day amt and,
    unless `with_source` is false (sectors), the source. Nulls become empty
    fields, so every line keeps its field count.
    """
    fields = [F.coalesce(archive_time_text("event_time"), F.lit("")),
              F.coalesce(F.date_format("trade_date", "yyyy-MM-dd"), F.lit(""))]
    fields += [_plain(c) for c in (ARCHIVE_FIELDS if with_source else ARCHIVE_FIELDS[:-1])]
    return bars.select(F.lit(subject).alias("subject"), "code", "window_start",
                       F.date_format("trade_date", "yyyyMMdd").alias("day"),
                       F.concat_ws("|", *fields).alias("line"))


def write_archive(lines: DataFrame, path: str, file_bytes: int = ARCHIVE_FILE_BYTES) -> None:
    """Write lines as text under <subject>/<yyyyMMdd> folders.

    A rerun of a day replaces that day's folder only. No file grows beyond
    `file_bytes`: it takes as many lines as fit if all were as long as the
    longest. Lines are dealt by range, so a large day is written by many tasks.
    """
    longest = lines.agg(F.max(F.octet_length("line"))).first()[0] or 0
    (lines.select("subject", "day", "line").repartitionByRange("subject", "day", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max(1, file_bytes // (longest + 1)))
     .partitionBy("subject", "day").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string, subject string, day string").text(path) \
        .select("subject", "day", F.col("value").alias("line"))


def archived_bars(lines: DataFrame) -> DataFrame:
    """Minute bars from archive lines; an empty or unreadable field is null."""
    part = F.split("line", r"\|", -1)

    def field(i: int) -> F.Column:
        return F.nullif(F.get(part, F.lit(i)), F.lit(""))
    types = {f.name: f.dataType for f in BAR_SCHEMA}
    bars = lines.select(parse_time(field(0), "yyyy-MM-dd HH:mm:ss.SSS").alias("event_time"),
                        field(1).try_cast("date").alias("trade_date"),
                        *[field(i).try_cast(types[c]).alias(c) for i, c in enumerate(ARCHIVE_FIELDS, 2)])
    return bars.withColumn("window_start", F.date_trunc("minute", "event_time")) \
        .withColumn("trade_time", trade_time("event_time")).select(*BAR_COLUMNS)
