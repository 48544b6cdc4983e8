"""Transaction messages from a Kafka topic or from a stored replay of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import schemas
from creditlake.sources.files import stream_files, table_path


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream a Kafka topic from its first (or latest) offset.

    Needs the ``spark-sql-kafka`` connector on the classpath.  Each row
    has the message log columns (key, value, topic, partition, offset,
    timestamp, timestampType).
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def stream_message_log(spark: SparkSession, source_dir: str, name: str = "transaction_messages") -> DataFrame:
    """Stream a stored message log that has the same columns as a Kafka source."""
    return stream_files(spark, table_path(source_dir, name), schemas.MESSAGE_LOG, fmt="parquet")


def decode_messages(messages: DataFrame, schema: T.StructType = schemas.TRANSACTION_MESSAGE) -> DataFrame:
    """One row per message: partition, offset and the typed fields of its JSON value.

    The value is read as UTF-8 text.  A null or malformed value gives null
    in every field; a missing, null or wrongly typed field (such as an
    amount written as quoted text) is null while the others keep their
    values.  Unknown fields are ignored and text is kept as sent.
    """
    text = F.col("value").cast("string")
    # Wrapped in an array with a mark behind it, a value with anything after its object no longer parses
    # to exactly two elements.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",1]")))
    only = (F.try_variant_get(whole, "$[1]", "int") == 1) & F.try_variant_get(whole, "$[2]", "variant").isNull()
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE"})
    checked = messages.select("partition", "offset", F.when(only, whole).alias("_whole"), F.when(only, parsed).alias("_msg"))
    return checked.select("partition", "offset", *[_of_kind(f).alias(f.name) for f in schema.fields])


def _of_kind(field: T.StructField) -> Column:
    """A decoded field, or null if its JSON value is not a number, or not text, as its type asks."""
    kind = F.schema_of_variant(F.try_variant_get("_whole", f"$[0].{field.name}", "variant"))
    numeric = isinstance(field.dataType, T.NumericType)
    right = kind.rlike("^(BIGINT|DECIMAL.*|DOUBLE)$") if numeric else kind == "STRING"
    return F.when(right, F.col(f"_msg.{field.name}"))
