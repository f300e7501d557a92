"""Properties of the bar and candle jobs on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.plans import klines as PK
from quoteflow.plans import quotes as Q
from tests.oracle import rows_of_spark


def test_day_volume_is_last_minus_first_total(spark, small_dir):
    """Interval volumes telescope over a day whose day totals are all known.

    A null day total makes its neighbouring differences null, so such days
    are left out.
    """
    bars = Q.stock_minute_bars_job(spark, small_dir)
    per_day = bars.groupBy("code", "trade_date").agg(
        F.sum("vol").alias("vol"), F.count_if(F.col("vol_day").isNull()).alias("nulls"),
        (F.max_by("vol_day", "window_start") - F.min_by("vol_day", "window_start"))
        .alias("span"))
    bad = per_day.filter((F.col("nulls") == 0) & (F.col("vol") != F.col("span")))
    assert per_day.count() > 0 and bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    jobs = [Q.stock_minute_bars_job, PK.stock_kline_week_job]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of_spark(j(spark, small_dir)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of_spark(j(spark, small_dir)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many
