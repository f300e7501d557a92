"""Starting streaming queries whose micro-batches run queries of their own."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ADAPTIVE = "spark.sql.adaptive.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _set(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def adaptively(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that plans its own queries adaptively.

    Spark turns adaptive execution off for a stream, since its state is kept in a fixed number of
    partitions. That holds for the handler's queries too: each of their shuffles would run as many
    tasks as the session has shuffle partitions, however few rows a micro-batch has.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        with _set(batch.sparkSession, ADAPTIVE, "true"):
            handler(batch, batch_id)
    return run


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes to different stores at the same time; returns when all have ended, and raises the first error."""
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in running:
        write.result()


def start_batches(stream: DataStreamWriter, handler: Callable[[DataFrame, int], None], spark: SparkSession) -> StreamingQuery:
    """Start a stream that hands its micro-batches to `handler`.

    Each micro-batch opens and commits every state store, one per shuffle partition, and that takes
    about as long for a few rows as for many. So a new stream gets no more of them than there are cores.
    """
    stores = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    with _set(spark, PARTITIONS, str(stores)):
        return stream.foreachBatch(adaptively(handler)).start()
