"""Quote stream handlers, fed micro-batch by micro-batch, each one twice as after a failure. All quotes are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import bars as B
from quoteflow.operators.clean import clean_ticks
from quoteflow.schemas import RAW_QUOTE
from quoteflow.streaming.batches import start_batches

OPEN = dt.datetime(2025, 12, 1, 2, tzinfo=dt.timezone.utc)         # 10:00 local time


def quote(msg_id: int, code: str, day: int, second: float, price: float, topic: str = "sse"):
    ms = int((OPEN + dt.timedelta(days=day, seconds=second)).timestamp() * 1000)
    total = 1000 * day + msg_id * 10
    return (msg_id, topic, "MD002" if topic == "sse" else "010", code, f"n{code}", total, total * 7, 10.0, 10.0, price + 1.0, price - 1.0,
            float(price), 0.0, "T", ms)


@pytest.fixture(scope="module")
def ticks(spark):
    """Three trading days, the last of them a few seconds long; one stock is missing on the second day."""
    rows, n = [], 0
    for day, seconds in ((0, range(0, 400, 7)), (1, range(0, 400, 11)), (2, range(0, 12, 3))):
        for second in seconds:
            for code in ("600001", "600002") if day != 1 else ("600001",):
                n += 1
                rows.append(quote(n, code, day, second, 10 + (n * 7 % 13) / 4))
    return clean_ticks(spark.createDataFrame(rows, RAW_QUOTE), "stock").persist()


@pytest.fixture(scope="module")
def members(spark):
    days = [(OPEN + dt.timedelta(days=d)).date() for d in range(3)]
    return spark.createDataFrame([("s1", "one", c, "ss", cap, 5000, d) for d in days for c, cap in (("600001", 300), ("600002", 200))],
                                 "sector_code string, sector_name string, sec_code string, sec_abbr string, nego_cap int, "
                                 "pre_sector_nego_cap int, trade_date date")


@pytest.fixture(scope="module")
def calendar(spark):
    days = [(OPEN + dt.timedelta(days=d)).date() for d in range(-1, 3)]
    return spark.createDataFrame([(b, a, days[1], days[1], days[1]) for a, b in zip(days, days[1:])],
                                 "trade_date date, last_trade_date date, week_first_txdate date, month_first_txdate date, "
                                 "year_first_txdate date")


def feed(handler, ticks, width: str, seconds: list[int]) -> None:
    """Hand over windows as they close: those that start before each of the given seconds, with empty batches between."""
    latest, done = B.latest_for_bars(ticks, width), OPEN - dt.timedelta(days=1)
    for batch, second in enumerate(seconds):
        until = OPEN + dt.timedelta(seconds=second)
        rows = latest.where((F.col("window_start") >= F.lit(done)) & (F.col("window_start") < F.lit(until)))
        for _ in range(2):
            handler(rows, batch)
        done = until


DAY = 86400
STEPS = [60, 60, 600, DAY + 120, 2 * DAY + 3600]


def test_small_batches_run_few_tasks(spark, tmp_path):
    """Neither the state of a stream nor the queries of its handler take as many tasks as there are shuffle partitions."""
    spark.range(100).write.parquet(f"{tmp_path}/feed")
    counts = spark.readStream.schema("id long").parquet(f"{tmp_path}/feed").groupBy("id").count()
    seen, before = [], spark.conf.get("spark.sql.shuffle.partitions")

    def handler(batch, _):
        seen.append((batch.rdd.getNumPartitions(), batch.groupBy("count").count().rdd.getNumPartitions(), batch.count()))

    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        out = counts.writeStream.outputMode("update").option("checkpointLocation", f"{tmp_path}/checkpoint")
        start_batches(out.trigger(availableNow=True), handler, spark).awaitTermination(120)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen == [(spark.sparkContext.defaultParallelism, 1, 100)]
