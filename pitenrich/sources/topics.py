"""Message sources: topic selection over message dumps or a Kafka cluster.

A source reads every topic whose *whole* name matches a regular expression
(as Kafka's ``subscribePattern`` does), from the earliest offset, and returns
the message envelope ``key, value, topic, partition, offset, timestamp``.
Offline, the same envelope is read from Parquet message dumps; the topic test
is a plain filter, so a dump partitioned by topic is pruned at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich import schemas

BET_TOPICS = "inbound-football-bets"
TEAM_TOPICS = "participant-data"
OUTBOUND_TOPIC = "outbound-football-bets"


def full_match(topic: Column, pattern: str) -> Column:
    """True when the whole topic name matches ``pattern``."""
    return topic.rlike(f"^(?:{pattern})$")


def select_topics(messages: DataFrame, pattern: str) -> DataFrame:
    return messages.filter(full_match(F.col("topic"), pattern))


@dataclass
class KafkaSettings:
    """Connection settings shared by both sources and the sink."""

    bootstrap_servers: str
    group_id_prefix: str = "pitenrich"
    starting_offsets: str = "earliest"
    extra: dict[str, str] = field(default_factory=dict)

    def source_options(self, pattern: str) -> dict[str, str]:
        """Options for ``spark.readStream.format("kafka")`` over a topic pattern.

        Offsets are tracked in the streaming checkpoint, so only a group id
        prefix is given; the broker-side group offsets are not used.
        """
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribePattern": pattern,
            "startingOffsets": self.starting_offsets,
            "groupIdPrefix": self.group_id_prefix,
            "failOnDataLoss": "true",
        }
        opts.update(self.extra)
        return opts

    def sink_options(self, topic: str) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": topic}
        opts.update({k: v for k, v in self.extra.items() if k.startswith("kafka.")})
        return opts


def read_kafka(spark: SparkSession, settings: KafkaSettings, pattern: str,
               streaming: bool = True) -> DataFrame:
    """Messages of the topics matching ``pattern`` from a Kafka cluster.

    Needs the Spark Kafka connector on the class path.
    """
    reader = spark.readStream if streaming else spark.read
    opts = settings.source_options(pattern)
    if not streaming:
        opts["endingOffsets"] = "latest"
    return reader.format("kafka").options(**opts).load()


def read_dump(spark: SparkSession, path: str, pattern: str | None = None,
              streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet dumps in the envelope schema, optionally as a stream."""
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
    else:
        df = spark.read.schema(schemas.MESSAGE).parquet(path)
    return select_topics(df, pattern) if pattern else df
