"""Dimension and fact tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import RAW_QUOTE


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered quote messages (both topics) with the fixed nullable quote schema."""
    df = read_table(spark, data_dir, "quote_ticks")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_QUOTE.fields])


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading calendar: one row per trading day with its previous day and period starts."""
    return read_table(spark, data_dir, "trade_calendar").select(
        "trade_date", "last_trade_date", "week_first_txdate", "month_first_txdate",
        "year_first_txdate")


def read_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sector membership; rows equal in (sec_code, sector_code, trade_date) are copies."""
    return read_table(spark, data_dir, "sector_members")


def read_alert_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_limits")
