"""Product price events from a JSON message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_product_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to the product topic from its earliest offset: msg_offset and payload.

    Needs the Kafka connector on the classpath.
    """
    messages = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return messages.select(F.col("offset").alias("msg_offset"), F.col("value").cast("string").alias("payload"))


def _json_type(v, path: str):
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_product_events(messages: DataFrame) -> DataFrame:
    """Typed price events from raw JSON payloads.

    A message is kept when its payload is a JSON object whose goodsId and
    orderTime are integers, goodsPrice a number and goodsName a string; a
    price written as a JSON string, truncated JSON or a missing field drops
    it. alias may be missing or null; extra fields are ignored. Payloads are
    parsed once into Spark's VARIANT type, so field types are checked exactly
    as written rather than coerced.
    """
    v = F.try_parse_json(F.col("payload"))
    price_t = _json_type(v, "$.goodsPrice")
    ok = (F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
          & _json_type(v, "$.goodsId").isin(*INTEGER_TYPES)
          & _json_type(v, "$.orderTime").isin(*INTEGER_TYPES)
          & (_json_type(v, "$.goodsName") == "STRING")
          & (price_t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | F.startswith(price_t,
                                                                           F.lit("DECIMAL"))))
    parsed = messages.select(F.col("msg_offset").alias("seq"), v.alias("v"), ok.alias("ok")) \
        .filter(F.coalesce(F.col("ok"), F.lit(False)))
    return parsed.select(
        "seq",
        F.variant_get("v", "$.goodsId", "bigint").alias("goods_id"),
        F.variant_get("v", "$.goodsPrice", "double").alias("goods_price"),
        F.variant_get("v", "$.goodsName", "string").alias("goods_name"),
        F.try_variant_get("v", "$.alias", "string").alias("alias"),
        F.timestamp_millis(F.variant_get("v", "$.orderTime", "bigint")).alias("order_time"))
