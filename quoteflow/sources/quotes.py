"""Quote feeds: the two exchange topics (Kafka + Avro) and file feeds of decoded messages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import QUOTE_FIELDS, RAW_QUOTE

TOPICS = ("sse", "szse")


def avro_quote_schema() -> str:
    """Avro schema of one quote record: each of the 13 fields a union of its type and null."""
    avro_types = {"string": "string", "long": "long", "double": "double"}
    fields = [{"name": f.name, "type": [avro_types[f.dataType.typeName()], "null"]}
              for f in QUOTE_FIELDS.fields]
    return json.dumps({"type": "record", "name": "Quote", "fields": fields})


def read_quote_topics(spark: SparkSession, bootstrap_servers: str, topics=TOPICS,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the exchange topics from the earliest, latest or committed offsets.

    Needs the Kafka connector on the classpath. The Kafka offset becomes the
    arrival order (one partition per topic keeps per-code order).
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets).load())


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Avro payloads to raw quote rows; the topic tags the exchange.

    Needs the Avro connector on the classpath.
    """
    from pyspark.sql.avro.functions import from_avro
    rec = from_avro(F.col("value"), avro_quote_schema())
    out = messages.select(F.col("offset").alias("msg_id"), F.col("topic"), rec.alias("q"))
    return out.select("msg_id", "topic", *[F.col(f"q.{f.name}").alias(f.name)
                                           for f in QUOTE_FIELDS.fields])


def read_quote_feed(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of decoded quote messages from Parquet files landing in a folder.

    Files are taken oldest first, `files_per_trigger` per micro-batch.
    """
    return (spark.readStream.schema(RAW_QUOTE).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))
