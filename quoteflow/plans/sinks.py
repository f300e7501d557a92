"""Jobs that write the pipelines' outputs to their stores and read them back.

Each job writes below a fresh folder in the shared checkpoint folder and
returns what a reader of that store sees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators import bars as B
from quoteflow.operators import publish as PB
from quoteflow.operators import sectors as S
from quoteflow.operators import snapshot_store as SS
from quoteflow.operators import store as ST
from quoteflow.operators.clean import filter_indices, filter_stocks
from quoteflow.operators.klines import all_klines, join_calendar, period_to_date
from quoteflow.plans import klines as PK
from quoteflow.plans import quotes as Q
from quoteflow.plans import sectors as PS
from quoteflow.schemas import KLINE_COLUMNS, KLINE_SCHEMA, RAW_QUOTE
from quoteflow.session import run_folder
from quoteflow.sources.tables import read_calendar, read_quote_ticks, read_sector_members

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _all_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every 5 s snapshot of stocks, indices and sectors, by the name of its store."""
    ticks = Q.thinned_ticks(spark, data_dir, "5 seconds", by_day=True)
    stock = filter_stocks(ticks)
    snapshots = B.stock_snapshots(stock, None)
    sector = S.sector_snapshots(snapshots, B.stock_minute_bars(stock), read_sector_members(spark, data_dir),
                                read_calendar(spark, data_dir))
    return {"stock_store": snapshots, "index_store": B.index_snapshots(filter_indices(ticks), None), "sector_store": sector}


def _keyed(snapshots: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [PB.snapshot_rows(rows, store) for store, rows in snapshots.items()])


def snapshot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON rows of every stock, index and sector 5 s snapshot."""
    return _keyed(_all_snapshots(spark, data_dir))


def sector_snapshot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON rows of the sector snapshots alone, for the sector store."""
    return PB.snapshot_rows(PS.sector_snapshots_job(spark, data_dir), "sector_store").select("row_key", "payload")


def _stock_store(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{run_folder(spark, name)}/snapshots"
    SS.upsert_snapshots(spark, path, PB.snapshot_rows(Q.stock_snapshots_job(spark, data_dir),
                                                      "stock_store"))
    return path


def upsert_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot rows upserted into a store, one trading day after the other;
    the store's content is returned."""
    root = run_folder(spark, "upsert_snapshots")
    path, staged = f"{root}/snapshots", f"{root}/rows"
    # Staged by day, so that each batch reads its own day only, and as columns, which are much shorter than JSON.
    snapshots = _all_snapshots(spark, data_dir)
    for store, rows in snapshots.items():
        rows = rows.withColumn("day", SS.key_day(PB.snapshot_key()))
        # Only sectors are computed code by code; the others come day by day.
        (rows.hint("rebalance", "day") if store == "sector_store" else rows) \
            .write.partitionBy("day").option("compression", "zstd").parquet(f"{staged}/{store}")
    stored = {store: spark.read.schema(T.StructType([*rows.schema, T.StructField("day", T.StringType())]))
              .parquet(f"{staged}/{store}") for store, rows in snapshots.items()}
    days = reduce(DataFrame.union, [rows.select("day") for rows in stored.values()]).distinct().orderBy("day")
    for (day,) in days.collect():
        SS.upsert_snapshots(spark, path, _keyed({store: rows.filter(F.col("day") == day).drop("day")
                                                 for store, rows in stored.items()}))
    return SS.read_store(spark, path)


def lookup_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _stock_store(spark, data_dir, "lookup_snapshots")
    bars = Q.stock_minute_bars_job(spark, data_dir)
    keys = bars.select(F.concat("code", F.col("trade_time").cast("string")).alias("row_key")) \
        .unionByName(bars.select(F.concat("code", F.date_format("trade_date", "yyyyMMdd"),
                                          F.lit("150000")).alias("row_key")))
    return SS.lookup_snapshots(spark, path, keys)


def scan_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _stock_store(spark, data_dir, "scan_snapshots")
    return SS.scan_all_codes(spark, path, "20251215000000", "20251220000000")


def delete_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge every stock snapshot of 2025-12-31, plus keys never stored."""
    path = _stock_store(spark, data_dir, "delete_snapshots")
    stored = SS.read_store(spark, path, "stock_store")
    day_keys = stored.filter(F.substring("row_key", -14, 8) == "20251231").select("row_key")
    absent = stored.select(F.concat(F.expr("substring(row_key, 1, length(row_key) - 14)"),
                                    F.lit("20251231150000")).alias("row_key")).distinct()
    SS.delete_snapshots(spark, path, day_keys.unionByName(absent))
    return SS.read_store(spark, path)


def _minute_bars(spark: SparkSession, data_dir: str, ticks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Minute bars of stocks, indices and sectors from thinned ticks."""
    stock = B.stock_minute_bars(filter_stocks(ticks))
    sector = S.sector_minute_bars(stock, read_sector_members(spark, data_dir), read_calendar(spark, data_dir))
    return stock, B.index_minute_bars(filter_indices(ticks)), sector


def topic_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = Q.thinned_ticks(spark, data_dir, "60 seconds")
    stock, index, sector = _minute_bars(spark, data_dir, ticks)
    return (PB.topic_messages(stock, PB.route_by_exchange(stock, "stock"))
            .unionByName(PB.topic_messages(index, PB.route_by_exchange(index, "index")))
            .unionByName(PB.topic_messages(sector, "sector"))
            .unionByName(PB.topic_messages(B.stock_change_metrics(filter_stocks(ticks)), "stock-increase")))


def topic_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written to per-topic folders and read back."""
    path = f"{run_folder(spark, 'topic_messages')}/topics"
    PB.publish_messages(topic_message_rows(spark, data_dir), path)
    return PB.read_messages(spark, path).select("topic", "key", "ts", "value")


def archive_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stock, index, sector = _minute_bars(spark, data_dir, Q.thinned_ticks(spark, data_dir, "60 seconds"))
    return (PB.archive_lines(stock, "stock").unionByName(PB.archive_lines(index, "index"))
            .unionByName(PB.archive_lines(sector, "sector", with_source=False)))


def write_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written to subject/day folders (then one day rewritten) and read back."""
    path = f"{run_folder(spark, 'write_archive')}/archive"
    lines = archive_lines_job(spark, data_dir).persist()
    PB.write_archive(lines, path)
    first_day = lines.agg(F.min("day")).first()[0]
    if first_day is not None:
        PB.write_archive(lines.filter(F.col("day") == first_day), path)
    lines.unpersist()
    return PB.read_archive(spark, path)


KLINE_KEY = ["code", "k_type", "period_start"]
KLINE_PARTITIONS = ["k_type", "period_start"]


def upsert_klines(spark: SparkSession, path: str, candles: DataFrame) -> None:
    """Merge period-to-date candles into the K-line tables on (code, k_type, period_start).

    The newer candle (by trade date, then update time) replaces the stored
    one, so a repeated or replayed batch changes nothing.
    """
    ST.merge_into(spark, path, candles.select(*KLINE_COLUMNS), KLINE_KEY, KLINE_PARTITIONS,
                  version_cols=["trade_date", "updated_at"])


def upsert_klines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles as of every trading day merged into the K-line tables, week after week.

    Each week's month candles replace those that the week before has stored.
    """
    path = f"{run_folder(spark, 'upsert_klines')}/klines"
    calendar = read_calendar(spark, data_dir)
    day = ST.materialize(PK.stock_day_klines(spark, data_dir).select(*KLINE_COLUMNS))
    as_of = day.unionByName(period_to_date(day, calendar, ("2", "3")))
    as_of = ST.materialize(join_calendar(as_of, calendar).select(*KLINE_COLUMNS, "week_first_txdate"))
    for (week,) in as_of.select("week_first_txdate").distinct().orderBy("week_first_txdate").collect():
        upsert_klines(spark, path, as_of.where(F.col("week_first_txdate").eqNullSafe(F.lit(week))))
    return ST.read_live(spark, path, KLINE_SCHEMA).select(*KLINE_COLUMNS)


def rebuild_klines(spark: SparkSession, archive: str, path: str, calendar: DataFrame) -> DataFrame:
    """Rebuild the K-line tables of stocks, indices and sectors from archived minute bars alone.

    The candles replace those stored at `path`, whose content is returned.
    """
    lines = PB.read_archive(spark, archive)
    for subject in ("stock", "index", "sector"):
        candles = all_klines(PB.archived_bars(lines.where(F.col("subject") == subject)), calendar)
        ST.merge_into(spark, path, candles.select(F.lit(subject).alias("subject"), *KLINE_COLUMNS),
                      ["subject", *KLINE_KEY], ["subject", *KLINE_PARTITIONS])
    schema = T.StructType([T.StructField("subject", T.StringType()), *KLINE_SCHEMA])
    return ST.read_live(spark, path, schema).select("subject", *KLINE_COLUMNS)


def avro_quote_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes exported to Avro container files and loaded back with the same schema."""
    path = f"{run_folder(spark, 'avro_quote_files')}/avro"
    write_avro_quotes(read_quote_ticks(spark, data_dir), path)
    return read_avro_quotes(spark, path)


def write_avro_quotes(raw: DataFrame, path: str) -> None:
    """Avro container files whose record fields are unions of their type and null."""
    raw.write.format(AVRO_FORMAT).mode("overwrite").save(path)


def read_avro_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).schema(RAW_QUOTE).load(path)
