"""Keyed Parquet tables with merge (upsert), keyed delete, and batches added by streams.

A table is a folder, partitioned by a few low-cardinality columns (for
example store and day):

* `merged/` holds what merges write. A merge reads only the partitions that
  its rows fall in, and writes them anew beside the old ones: each partition
  has two slots, used in turn.
* `batches/` holds the micro-batches of streams as they came. The next merge folds
  them in.
* `_manifest` says which slot of each partition counts, and up to which
  batch the merged part reaches. It is replaced last, in one step. So readers,
  also those after a merge was killed half-way, see the old or the new
  table and never a mixture. A reader can finish while one merge runs, but not two.

Applying the same batch or purge twice leaves the content unchanged. One writer
merges into a table at a time; a stream may add batches meanwhile.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.session import checkpoint_root

NO_BATCH = -1
# Older than every batch, and newer.
_FIRST, _LAST = -2, 1 << 62


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint.

    The checkpoint is written to the shared checkpoint folder, so the result
    survives the loss of executors. Without the persist, writing the
    checkpoint would compute the plan a second time.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


class _Files:
    """The few file operations that a table needs besides reading and writing rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self.gateway = spark.sparkContext._gateway
        self.fs = self.path(path).getFileSystem(self.conf)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def read(self, name: str) -> str | None:
        path = self.path(name)
        if not self.fs.exists(path):
            return None
        stream = self.fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def replace(self, name: str, text: str) -> None:
        """Write a file beside the old one and put it in its place in one step."""
        new = self.path(f"{name}.new")
        stream = self.fs.create(new, True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        options = self.jvm.org.apache.hadoop.fs.Options
        choice = self.gateway.new_array(options.Rename, 1)
        choice[0] = options.Rename.OVERWRITE
        where = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf)
        where.rename(new, self.path(name), choice)

    def complete_batches(self, name: str) -> list[int]:
        """Numbers of the batches below a folder that were written to their end."""
        path = self.path(name)
        if not self.fs.exists(path):
            return []
        found = [s.getPath() for s in self.fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
        return [int(p.getName()[6:]) for p in found if self.fs.exists(self.path(f"{p}/_SUCCESS"))]

    def part(self, column: str, value: str | None) -> str:
        """The folder name that Spark gives to a partition value."""
        if value is None or value == "":
            return f"{column}=__HIVE_DEFAULT_PARTITION__"
        return f"{column}={self.jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)}"


class KeyedTable:
    """One state of a table: the manifest as it was when this object was made."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.files = spark, path.rstrip("/"), _Files(spark, path)
        state = json.loads(self.files.read(f"{self.path}/_manifest") or "{}")
        self.slots: dict[str, int] = state.get("slots", {})
        self.folded: int = state.get("folded", NO_BATCH)
        self.waiting = [b for b in self.files.complete_batches(f"{self.path}/batches") if b > self.folded]

    @property
    def exists(self) -> bool:
        return bool(self.slots or self.waiting or self.folded > NO_BATCH)

    def merged_rows(self, schema: T.StructType, parts: Collection[str]) -> DataFrame:
        """Rows of the given partitions, without waiting batches."""
        folders = [f"{self.path}/merged/slot={self.slots[p]}/{p}" for p in parts if p in self.slots]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", f"{self.path}/merged").schema(schema).parquet(*folders) \
            .select(*schema.fieldNames())

    def waiting_rows(self, schema: T.StructType) -> DataFrame:
        """Rows of batches that no merge has folded in, with their `batch`."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        if not self.waiting:
            return self.spark.createDataFrame([], full)
        return self.spark.read.option("basePath", f"{self.path}/batches").schema(full) \
            .parquet(*[f"{self.path}/batches/batch={b}" for b in self.waiting]).select(*full.fieldNames())

    def parts_of(self, rows: DataFrame, partition_cols: list[str]) -> dict[str, tuple]:
        """Folder names of the partitions that rows fall in (metadata: a few per store and day)."""
        values = rows.select(*[F.col(c).cast("string").alias(c) for c in partition_cols]).distinct().collect()
        return {"/".join(map(self.files.part, partition_cols, row)): tuple(row) for row in values}

    def replace(self, rows: DataFrame, touched: Collection[str], left: dict[str, tuple], partition_cols: list[str],
                sort_cols: list[str]) -> None:
        """Let `rows`, which fall in the partitions `left`, take the place of all `touched` partitions.

        The rows come in ranges (see `in_ranges`), and each file covers a sorted key range, so Parquet's
        statistics serve key-range scans.
        """
        def key(values):
            return F.concat_ws("\u0001", *[F.coalesce(v, F.lit("\u0000")) for v in values])

        used = [key(map(F.lit, values)) for part, values in left.items() if self.slots.get(part) == 0]
        slot = F.lit(0)
        if used:
            slot = F.when(key([F.col(c).cast("string") for c in partition_cols]).isin(used), 1).otherwise(0)
        (rows.withColumn("slot", slot).sortWithinPartitions("slot", *partition_cols, *sort_cols)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("slot", *partition_cols).parquet(f"{self.path}/merged"))
        slots = {p: s for p, s in self.slots.items() if p not in touched}
        slots |= {p: int(self.slots.get(p) == 0) for p in left}
        state = {"folded": max([self.folded, *self.waiting]), "slots": slots}
        self.files.replace(f"{self.path}/_manifest", json.dumps(state))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType,
               only: dict[str, Collection[str]] | None = None) -> DataFrame | None:
    """The rows of a keyed table, or None if it has never been written.

    `only` names partition columns with the values wanted (as text); no
    other merged partition is even listed.
    """
    table = KeyedTable(spark, path)
    if not table.exists:
        return None
    parts = table.slots
    for column, values in (only or {}).items():
        wanted = {table.files.part(column, v) for v in values}
        parts = [p for p in parts if not wanted.isdisjoint(p.split("/"))]
    rows = table.merged_rows(schema, parts)
    if table.waiting:
        waiting = table.waiting_rows(schema).drop("batch")
        for column, values in (only or {}).items():
            waiting = waiting.where(F.col(column).cast("string").isin(list(values)))
        rows = rows.unionByName(waiting)
    return rows


def read_live(spark: SparkSession, path: str, schema: T.StructType,
              only: dict[str, Collection[str]] | None = None) -> DataFrame:
    """The rows of a keyed table; none if it has never been written."""
    rows = read_keyed(spark, path, schema, only)
    return spark.createDataFrame([], schema) if rows is None else rows


def append_batch(df: DataFrame, path: str, partition_cols: list[str], batch_id: int) -> None:
    """Add a stream's micro-batch to a keyed table without reading or rewriting stored rows.

    In append-mode streaming each key (a closed window) is emitted once, so a
    batch only adds rows. They land in the batch's own folder, which counts once it is complete; a
    replay of the same batch after a failure overwrites exactly that folder,
    so the table never holds a batch twice. A partition with very many rows is written by several tasks.
    """
    df.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols) \
        .parquet(f"{path.rstrip('/')}/batches/batch={batch_id}")


def in_ranges(rows: DataFrame, partition_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Deal rows by ranges of partition and key: a large day is spread over several tasks.

    Rows of one key stay together, so grouping by these columns needs no further shuffle.
    """
    return rows.repartitionByRange(*dict.fromkeys([*partition_cols, *key_cols]))


def latest_per_key(df: DataFrame, key_cols: list[str], version_cols: list[str] | None):
    """One row per key: the greatest version (or any one row when there is no version)."""
    if not version_cols:
        return df.dropDuplicates(key_cols)
    w = Window.partitionBy(*key_cols).orderBy(*[F.col(c).desc() for c in version_cols])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _without(rows: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose key is not in `keys`; a null matches a null."""
    keys = keys.select(*[F.col(c).alias(f"_key_{c}") for c in key_cols]).distinct()
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key_cols], "left_anti")


def merge_into(spark: SparkSession, path: str, batch: DataFrame, key_cols: list[str],
               partition_cols: list[str], version_cols: list[str] | None = None,
               keep_existing: bool = False, gone: DataFrame | None = None) -> None:
    """Upsert `batch` into the keyed table at `path`, and fold in the batches of streams.

    A batch row replaces the stored row with the same key. With
    `version_cols`, the row with the greater version wins, so replaying an
    old batch cannot undo a newer one. With `keep_existing`, stored rows
    win and only new keys are added (an idempotent append, as for an outbox).
    Stored rows with a key in `gone` (key and partition columns) are dropped in the same step.
    Partition columns must be functions of the key. The rows are shuffled once: the ranges that
    they are written in also bring the versions of a key together.
    """
    table = KeyedTable(spark, path)
    # An empty text is stored as a null in a folder's name.
    texts = [f.name for f in batch.schema if f.name in partition_cols and isinstance(f.dataType, T.StringType)]
    batch = batch.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}).persist()
    touched, rows = table.parts_of(batch, partition_cols), []
    if gone is not None:
        touched |= {p: v for p, v in table.parts_of(gone, partition_cols).items() if p in table.slots}
    if table.waiting:
        waiting = table.waiting_rows(batch.schema)
        touched |= table.parts_of(waiting, partition_cols)
        rows.append(waiting)
    if touched:
        left, merged = touched, batch.withColumn("batch", F.lit(_FIRST if keep_existing else _LAST))
        if not table.slots.keys().isdisjoint(touched):
            rows.append(table.merged_rows(batch.schema, touched).withColumn("batch", F.lit(NO_BATCH)))
        if rows:
            stored = reduce(DataFrame.unionByName, rows)
            if gone is not None:
                stored = _without(stored, gone, key_cols)
            merged = stored.unionByName(merged)
        merged = latest_per_key(in_ranges(merged, partition_cols, key_cols), list(dict.fromkeys([*partition_cols, *key_cols])),
                                [*(version_cols or []), "batch"]).drop("batch")
        if rows and gone is not None:
            merged = merged.persist()
            left = table.parts_of(merged, partition_cols)
        table.replace(merged, touched, left, partition_cols, key_cols)
        merged.unpersist()
    batch.unpersist()


def fold_batches(spark: SparkSession, path: str, schema: T.StructType, key_cols: list[str],
                 partition_cols: list[str]) -> None:
    """Tidy a table that a stream adds to: its many small batches become part of the merged table.

    For each key the row of the latest batch wins. The stream can go on meanwhile.
    """
    merge_into(spark, path, spark.createDataFrame([], schema), key_cols, partition_cols)


def delete_keys(spark: SparkSession, path: str, keys: DataFrame, key_cols: list[str],
                partition_cols: list[str], schema: T.StructType) -> None:
    """Remove the rows whose key is in `keys`; absent keys do nothing.

    `keys` carries the partition columns too, so only the partitions that
    could hold the keys are rewritten. Their former contents are overwritten, so nothing
    of the removed rows stays behind.
    """
    fold_batches(spark, path, schema, key_cols, partition_cols)
    table = KeyedTable(spark, path)
    keys = materialize(keys.select(*key_cols, *partition_cols).distinct())
    touched = [p for p in table.parts_of(keys, partition_cols) if p in table.slots]
    if not touched:
        return
    left = in_ranges(_without(table.merged_rows(schema, touched), keys, key_cols), partition_cols, key_cols).persist()
    table.replace(left, touched, table.parts_of(left, partition_cols), partition_cols, key_cols)
    left.unpersist()
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_cols]))
    for part in touched:
        for slot in {0, 1} - {KeyedTable(spark, path).slots.get(part)}:
            nothing.write.mode("overwrite").parquet(f"{path}/merged/slot={slot}/{part}")
