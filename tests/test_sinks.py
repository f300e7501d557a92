"""Round trips and idempotency of the stores, topics and archives."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quoteflow.operators import publish as PB
from quoteflow.plans import klines as PK
from quoteflow.plans import quotes as Q
from quoteflow.plans import sinks as PSK
from quoteflow.session import run_folder
from tests.oracle import rows_of_spark


def test_snapshot_keys_unique_and_payload_round_trip(spark, small_dir):
    rows = PSK.snapshot_rows_job(spark, small_dir)
    n = rows.count()
    assert n > 0 and rows.select("store", "row_key").distinct().count() == n
    snap = Q.stock_snapshots_job(spark, small_dir).orderBy("code", "window_start").first()
    key = snap.code + str(snap.trade_time)
    payload = json.loads(rows.filter(F.col("row_key") == key).first().payload)
    assert payload["code"] == snap.code and payload["vol_day"] == snap.vol_day


def test_upserted_days_hold_every_snapshot(spark, small_dir):
    assert rows_of_spark(PSK.upsert_snapshots_job(spark, small_dir)) == \
        rows_of_spark(PSK.snapshot_rows_job(spark, small_dir))


def test_delete_then_lookup_and_scan(spark, small_dir):
    store = PSK.delete_snapshots_job(spark, small_dir)
    assert store.filter(F.substring("row_key", -14, 8) == "20251231").count() == 0
    lookup = PSK.lookup_snapshots_job(spark, small_dir)
    assert lookup.filter(F.col("row_key").endswith("150000")).count() == 0
    assert lookup.count() == Q.stock_minute_bars_job(spark, small_dir).count()
    scan = PSK.scan_snapshots_job(spark, small_dir)
    t = F.substring("row_key", -14, 14)
    assert scan.filter((t < "20251215000000") | (t >= "20251220000000")).count() == 0


def test_archive_round_trip(spark, small_dir):
    want = PSK.archive_lines_job(spark, small_dir).select("subject", "day", "line")
    got = PSK.write_archive_job(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(want)
    line = want.filter("subject = 'stock'").first().line
    assert len(line.split("|")) == 14


def test_archive_lines_and_file_size(spark):
    # Bars made up for the test, one with nulls.
    bars = spark.sql("""
        SELECT code, timestamp '2025-12-01 02:00:00' AS window_start, name,
               timestamp '2025-12-01 02:00:59.25' AS event_time, date '2025-12-01' AS trade_date,
               CAST(1 AS DECIMAL(18,4)) AS pre_close, CAST(2 AS DECIMAL(18,4)) AS open,
               CAST(3 AS DECIMAL(18,4)) AS high, CAST(0.5 AS DECIMAL(18,4)) AS low,
               CAST(2.5 AS DECIMAL(18,4)) AS close, 7L AS vol, 8L AS amt, 70L AS vol_day, 80L AS amt_day, source
        FROM VALUES ('600001', '甲乙', 'sse'), ('000002', NULL, NULL) AS t(code, name, source)""")
    lines = PB.archive_lines(bars, "stock")
    assert sorted(r.line for r in lines.collect()) == [
        "2025-12-01 10:00:59.25|2025-12-01|000002||1.0000|2.0000|3.0000|0.5000|2.5000|7|8|70|80|",
        "2025-12-01 10:00:59.25|2025-12-01|600001|甲乙|1.0000|2.0000|3.0000|0.5000|2.5000|7|8|70|80|sse"]
    path = f"{run_folder(spark, 'test_archive')}/a"
    many = lines.crossJoin(spark.range(40)).drop("id")
    PB.write_archive(many, path, file_bytes=500)
    sizes = [r.length for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("length").collect()]
    assert max(sizes) <= 500 and len(sizes) > 10
    assert rows_of_spark(PB.read_archive(spark, path)) == rows_of_spark(many.select("subject", "day", "line"))


def test_each_bar_goes_to_its_topic(spark):
    rows = spark.createDataFrame([("a", "szse"), ("b", "sse"), ("c", None)], "code string, source string")
    for subject in ("stock", "index"):
        got = {r.code: r.topic for r in rows.withColumn("topic", PB.route_by_exchange(rows, subject)).collect()}
        assert got == {"a": f"{subject}-szse", "b": f"{subject}-sse", "c": f"{subject}-sse"}


def test_outputs_of_thinned_ticks_equal_those_of_all(spark, small_dir):
    from quoteflow.plans import sectors as PS
    rows = PSK.snapshot_rows_job(spark, small_dir)
    for store, snapshots in (("stock_store", Q.stock_snapshots_job), ("index_store", Q.index_snapshots_job),
                             ("sector_store", PS.sector_snapshots_job)):
        want = PB.snapshot_rows(snapshots(spark, small_dir), store)
        assert rows_of_spark(rows.where(F.col("store") == store)) == rows_of_spark(want)
    messages = PSK.topic_message_rows(spark, small_dir)
    stock = Q.stock_minute_bars_job(spark, small_dir)
    want = PB.topic_messages(stock, PB.route_by_exchange(stock, "stock")) \
        .unionByName(PB.topic_messages(Q.stock_change_metrics_job(spark, small_dir), "stock-increase"))
    assert rows_of_spark(messages.where("topic LIKE 'stock%'")) == rows_of_spark(want)


def test_topic_messages_round_trip(spark, small_dir):
    want = PSK.topic_message_rows(spark, small_dir)
    got = PSK.topic_messages_job(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(want)
    topics = {r.topic for r in got.select("topic").distinct().collect()}
    assert topics <= {"stock-sse", "stock-szse", "index-sse", "index-szse", "sector",
                      "stock-increase"}


def test_upsert_klines_equals_candles(spark, small_dir):
    got = PSK.upsert_klines_job(spark, small_dir)
    want = (PK.stock_kline_day_job(spark, small_dir)
            .unionByName(PK.stock_kline_week_job(spark, small_dir))
            .unionByName(PK.stock_kline_month_job(spark, small_dir)))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_avro_round_trip(spark, odd_dir):
    from quoteflow.sources.tables import read_quote_ticks
    assert rows_of_spark(PSK.avro_quote_files_job(spark, odd_dir)) == \
        rows_of_spark(read_quote_ticks(spark, odd_dir))


def test_batch_appends_replay_and_compact(spark):
    from quoteflow.operators import store as ST
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                           T.StructField("day", T.StringType())])
    root = run_folder(spark, "test_append")
    a = spark.createDataFrame([("x", 1, "20251201"), ("y", 2, "20251201")], schema)
    b = spark.createDataFrame([("z", 3, "20251202")], schema)
    ST.append_batch(a, f"{root}/t", ["day"], 0)
    ST.append_batch(b, f"{root}/t", ["day"], 1)
    ST.append_batch(b, f"{root}/t", ["day"], 1)          # a replayed batch
    got = sorted(tuple(r) for r in ST.read_keyed(spark, f"{root}/t", schema)
                 .select("k", "v", "day").collect())
    assert got == [("x", 1, "20251201"), ("y", 2, "20251201"), ("z", 3, "20251202")]
    ST.fold_batches(spark, f"{root}/t", schema, ["k"], ["day"])
    ST.append_batch(b, f"{root}/t", ["day"], 1)          # replayed once more, after it was folded in
    assert not ST.KeyedTable(spark, f"{root}/t").waiting
    assert sorted(map(tuple, ST.read_keyed(spark, f"{root}/t", schema).collect())) == got
    ST.append_batch(spark.createDataFrame([("x", 9, "20251201")], schema), f"{root}/t", ["day"], 2)
    ST.merge_into(spark, f"{root}/t", spark.createDataFrame([("y", 8, "20251201")], schema), ["k"], ["day"])
    assert sorted(map(tuple, ST.read_keyed(spark, f"{root}/t", schema).collect())) == \
        [("x", 9, "20251201"), ("y", 8, "20251201"), ("z", 3, "20251202")]


def test_killed_merge_leaves_the_old_table(spark, monkeypatch):
    from quoteflow.operators import store as ST
    path = f"{run_folder(spark, 'test_killed')}/t"
    old = spark.range(50).selectExpr("id as k", "0 as v", "string(id % 3) as day")
    new = old.where("day <> '2'").withColumn("v", F.lit(1))
    ST.merge_into(spark, path, old, ["k"], ["day"])
    before = rows_of_spark(ST.read_keyed(spark, path, old.schema))
    reader = ST.read_keyed(spark, path, old.schema)

    def killed(*_):
        raise KeyboardInterrupt
    # Everything is written but the manifest.
    with monkeypatch.context() as m:
        m.setattr(ST._Files, "replace", killed)
        try:
            ST.merge_into(spark, path, new, ["k"], ["day"])
        except KeyboardInterrupt:
            pass
    assert rows_of_spark(ST.read_keyed(spark, path, old.schema)) == before
    ST.merge_into(spark, path, new, ["k"], ["day"])
    after = ST.read_keyed(spark, path, old.schema)
    assert after.groupBy("day").agg(F.max("v")).orderBy("day").collect() == [("0", 1), ("1", 1), ("2", 0)]
    # A reader that began before the merge still sees the old table.
    assert rows_of_spark(reader) == before


def test_unfinished_batch_is_not_read(spark):
    from quoteflow.operators import store as ST
    path = f"{run_folder(spark, 'test_unfinished')}/t"
    rows = spark.createDataFrame([("x", "1")], "k string, day string")
    ST.append_batch(rows, path, ["day"], 0)
    # A batch whose writer was lost has files, but no mark of success.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day") \
        .parquet(f"{path}/batches/batch=1")
    assert ST.read_keyed(spark, path, rows.schema).count() == 1


def test_null_keys_merge_and_delete_once(spark):
    from quoteflow.operators import store as ST
    path = f"{run_folder(spark, 'test_null_keys')}/t"
    schema = "code string, pre_close int, value int, day string"
    batch = spark.createDataFrame([("a", None, 1, "d"), ("a", 2, 1, "d")], schema)
    for _ in range(3):
        ST.merge_into(spark, path, batch, ["code", "pre_close"], ["day"])
    assert ST.read_keyed(spark, path, batch.schema).count() == 2
    for _ in range(2):
        ST.delete_keys(spark, path, batch.where("pre_close IS NULL"), ["code", "pre_close"], ["day"], batch.schema)
    assert [r.pre_close for r in ST.read_keyed(spark, path, batch.schema).collect()] == [2]
    # Nothing of the removed row is left in the files, old versions included.
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/merged")
    assert files.where("pre_close IS NULL").count() == 0


def test_sector_rows_are_those_of_the_sector_store(spark, small_dir):
    want = PSK.snapshot_rows_job(spark, small_dir).where("store = 'sector_store'").select("row_key", "payload")
    assert rows_of_spark(PSK.sector_snapshot_rows_job(spark, small_dir)) == rows_of_spark(want)


def test_merge_deals_rows_once(spark):
    """Finding the latest row of each key takes no shuffle besides the one that deals rows to files."""
    from quoteflow.operators import store as ST
    rows = spark.createDataFrame([("a", 1, "d"), ("a", 2, "d"), ("b", 1, None)], "k string, v int, day string")
    latest = ST.latest_per_key(ST.in_ranges(rows, ["day"], ["k"]), ["day", "k"], ["v"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r[:2] for r in latest.collect()) == [("a", 2), ("b", 1)]


def test_empty_partition_value_merges_once(spark):
    from quoteflow.operators import store as ST
    path = f"{run_folder(spark, 'test_empty_partition')}/t"
    batch = spark.createDataFrame([("a", 1, ""), ("b", 1, "d")], "k string, v int, day string")
    for v in (1, 2):
        ST.merge_into(spark, path, batch.withColumn("v", F.lit(v)), ["k"], ["day"])
    assert sorted(r[:2] for r in ST.read_keyed(spark, path, batch.schema).collect()) == [("a", 2), ("b", 2)]


def test_new_rows_are_shuffled_once_on_their_way_to_files(spark, monkeypatch):
    """An outbox's texts are long, so a merge into an empty table moves them once."""
    from quoteflow.operators import store as ST
    plans, write = [], ST.KeyedTable.replace

    def watched(table, rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(table, rows, *rest)
    monkeypatch.setattr(ST.KeyedTable, "replace", watched)
    batch = spark.createDataFrame([("a", "text", "d"), ("a", "text", "d")], "k string, body string, day string")
    path = f"{run_folder(spark, 'test_shuffled_once')}/t"
    ST.merge_into(spark, path, batch, ["k"], ["day"], keep_existing=True)
    assert ST.read_keyed(spark, path, batch.schema).count() == 1
    assert plans[0].count("RepartitionByExpression") == 1 and "Aggregate" not in plans[0]
