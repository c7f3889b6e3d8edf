"""Message sinks: enriched records as outbound messages, in files or Kafka.

A message is the envelope Spark's Kafka sink takes: ``key`` (binary, null
here), ``value`` (the JSON document) and ``topic``. File output keeps the same
columns in Parquet, so a dump can later be replayed into a broker unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.functions.json_codec import encode
from pitenrich.sources.topics import OUTBOUND_TOPIC, KafkaSettings

ENVELOPE = ["key", "value", "topic"]


def to_messages(records: DataFrame, record: Column, topic: str = OUTBOUND_TOPIC,
                key: Column | None = None) -> DataFrame:
    """One outbound message per row: ``record`` encoded as JSON, null fields written."""
    return records.select(
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        encode(record).cast("binary").alias("value"),
        F.lit(topic).alias("topic"))


def write_message_files(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write messages as Parquet files in the envelope schema."""
    messages.select(*ENVELOPE).write.mode(mode).parquet(path)


def read_message_files(spark, path: str) -> DataFrame:
    """Read message files back as (topic, key, value as text)."""
    df = spark.read.parquet(path)
    return df.select("topic", "key", F.col("value").cast("string").alias("value"))


def write_kafka(messages: DataFrame, settings: KafkaSettings, topic: str = OUTBOUND_TOPIC) -> None:
    """Publish messages to Kafka (needs the Spark Kafka connector)."""
    (messages.select(*ENVELOPE).write.format("kafka")
     .options(**settings.sink_options(topic)).save())
