"""The whole enrichment job, run from one settings file over a lasting folder.

``EnrichmentJob`` reads bet and team messages from a broker or from message
dumps, and publishes every bet message once, enriched with both teams as of its
timestamp. It works in steps, each a streaming query of its own:

1. Both topics are decoded into tables under the folder (``messages/bets`` and
   ``messages/teams``). Malformed messages go to the partition ``malformed=true``
   of these tables with their bytes unchanged.
2. The decoded messages are read again as a stream. Bets are enriched and
   published, and what became of each message is counted by source partition.

The second step begins once the first has read all that was there, so bets see
team data that landed after them. In a continuous run both steps then go on, and a
bet takes what has landed by the time it is published.

Offsets, tables and counts live in the folder. A later run on it resumes where
the last one stopped, and neither publishes nor counts a message again. Against a
broker a batch that fails after sending is sent again, under the same keys.
"""

from __future__ import annotations

import threading
import tomllib
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitenrich import schemas
from pitenrich.operators.keyed_scan import restrict_to_keys
from pitenrich.plans import messages
from pitenrich.session import ensure_streaming_state, scratch_dir
from pitenrich.sources import sinks, topics
from pitenrich.streaming import sources

DEFAULT_SETTINGS = resources.files(__package__) / "enrichment.toml"
RECORDS = {"bets": schemas.BET, "teams": schemas.PARTICIPANT}
DUMPS = {"bets": "wager_messages", "teams": "team_messages"}
PARTITION = ["topic", "partition"]
PROGRESS = "topic string, partition int, next_offset long, messages long, malformed long, published long"


@dataclass(frozen=True)
class Source:
    topics: str
    offset_reset: str


@dataclass(frozen=True)
class Settings:
    """All that the job is told; each field is one entry of the settings file."""

    bets: Source
    teams: Source
    inbound_servers: str
    inbound_group_id: str
    outbound_servers: str
    outbound_topic: str
    checkpoint_interval_seconds: float
    max_batch_messages: int
    max_batch_files: int

    @classmethod
    def parse(cls, text: str) -> Settings:
        """Read the text of a settings file; a missing or unknown entry is an error."""
        tables = tomllib.loads(text)
        flat = {"bets": Source(**tables.pop("bets")), "teams": Source(**tables.pop("teams")), **tables.pop("run")}
        for name in "inbound", "outbound":
            flat |= {f"{name}_{key}": value for key, value in tables.pop(name).items()}
        return cls(**flat, **tables)

    def inbound(self, source: Source) -> topics.KafkaSettings:
        return topics.KafkaSettings(self.inbound_servers, self.inbound_group_id, source.offset_reset,
                                    {"maxOffsetsPerTrigger": str(self.max_batch_messages)})


class Run:
    """A started job: wait for it, stop it, and learn whether it failed."""

    def __init__(self, work):
        self.queries: list[StreamingQuery] = []
        self.failure: BaseException | None = None
        self._stopped = threading.Event()
        self._lock = threading.Lock()
        self._thread = threading.Thread(target=self._work, args=(work,), daemon=True)
        self._thread.start()

    def _work(self, work) -> None:
        try:
            work(self)
        except BaseException as error:  # noted for the caller, who may be in another thread
            if not self._stopped.is_set():
                self.failure = error
            for query in self.queries:
                query.stop()

    def finish(self, *writers) -> None:
        """Start queries and wait until all have ended; not begun once the run is stopped."""
        with self._lock:
            if self._stopped.is_set():
                return
            started = [writer.start() for writer in writers]
            self.queries = started
        while any(query.isActive for query in started):
            for query in started:
                query.awaitTermination(1)   # raises the query's failure
        for query in started:
            query.awaitTermination()

    def wait(self, seconds: float | None = None) -> bool:
        """Whether the run has ended within the time; raises its failure."""
        self._thread.join(seconds)
        if self.failure is not None:
            raise self.failure
        return not self._thread.is_alive()

    def stop(self) -> None:
        """Stop after what is committed; a later run goes on from there."""
        with self._lock:
            self._stopped.set()
            for query in self.queries:
                query.stop()
        self._thread.join()


class EnrichmentJob:
    """The job over ``root``, its lasting folder. ``dumps`` is a folder of message dumps; without it a broker is read."""

    def __init__(self, spark: SparkSession, settings: Settings, root: str, dumps: str | None = None):
        if dumps and {settings.bets.offset_reset, settings.teams.offset_reset} != {"earliest"}:
            raise ValueError("message dumps can only be read from the earliest offset")
        self.spark, self.settings, self.root, self.dumps = spark, settings, root.rstrip("/"), dumps

    def start(self, continuous: bool = False) -> Run:
        """Read and publish all there is; a continuous run then waits for more."""
        ensure_streaming_state(self.spark)
        all_there_is = {"availableNow": True}
        interval = {"processingTime": f"{self.settings.checkpoint_interval_seconds} seconds"}

        def work(run: Run) -> None:
            run.finish(*[self._decoding(name).trigger(**all_there_is) for name in RECORDS])
            run.finish(self._publishing().trigger(**all_there_is))
            if continuous:
                run.finish(*[self._decoding(name).trigger(**interval) for name in RECORDS], self._publishing().trigger(**interval))

        return Run(work)

    def _inbound(self, name: str) -> DataFrame:
        source: Source = getattr(self.settings, name)
        if not self.dumps:
            return topics.read_kafka(self.spark, self.settings.inbound(source), source.topics)
        return topics.select_topics(
            sources.table_stream(self.spark, self.dumps, DUMPS[name], self.settings.max_batch_files), source.topics)

    def _decoding(self, name: str):
        """Spark's file sink lists the files of finished batches only, so each message is in the table once."""
        return messages.decoded_with_raw(self._inbound(name), RECORDS[name]).writeStream.partitionBy("malformed").option(
            "checkpointLocation", f"{self.root}/checkpoints/{name}").format("parquet").option("path", f"{self.root}/messages/{name}")

    def decoded(self, name: str, stream: bool = False) -> DataFrame:
        """The decoded messages of ``bets`` or ``teams``; malformed ones have their bytes in ``value``."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", self.settings.max_batch_files) if stream else self.spark.read
        position = "topic string, partition int, offset long, timestamp timestamp, value binary"
        return reader.schema(T.StructType([*T.StructType.fromDDL(position), *RECORDS[name], T.StructField("malformed", T.BooleanType())])).parquet(
            f"{self.root}/messages/{name}")

    def _publishing(self):
        bets = self.decoded("bets", stream=True).withColumn("is_bet", F.lit(True))
        teams = self.decoded("teams", stream=True).select(*messages.POSITION, "malformed", F.lit(False).alias("is_bet"))
        return bets.unionByName(teams, allowMissingColumns=True).writeStream.foreachBatch(self._publish).option(
            "checkpointLocation", f"{self.root}/checkpoints/publish")

    def _publish(self, batch: DataFrame, number: int) -> None:
        """Publish a batch's bets and count its messages. A batch that runs again replaces what it wrote."""
        path = f"{self.root}/published/batch={number}"
        bets = batch.filter("is_bet AND NOT malformed")
        named = bets.select(F.explode(F.array("home.id", "away.id")).alias("team"))
        teams = restrict_to_keys(self.decoded("teams").filter("NOT malformed"), "id", named, "team")
        key = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
        messages.enrich_bet_messages(bets, teams).select(
            key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(self.settings.outbound_topic).alias("topic"),
            F.col("topic").alias("source_topic"), "partition", "offset").write.mode("overwrite").parquet(path)
        published = self.spark.read.parquet(path)
        if not self.dumps:
            sinks.write_kafka(published, topics.KafkaSettings(self.settings.outbound_servers), self.settings.outbound_topic)
        done = published.groupBy(F.col("source_topic").alias("topic"), "partition").agg(F.count("*").alias("published"))
        counts = batch.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset"), F.count("*").alias("messages"),
                                               F.count_if("malformed").alias("malformed"))
        counts.join(done, PARTITION, "left").fillna(0, ["published"]).write.mode("overwrite").parquet(f"{self.root}/progress/batch={number}")

    def published(self) -> DataFrame:
        """All published messages, with the topic, partition and offset of the bets they came from."""
        return self.spark.read.parquet(f"{self.root}/published").drop("batch")

    def progress(self) -> DataFrame:
        """How far each source partition was read, and what became of its messages."""
        counts = self.spark.read.schema(PROGRESS).parquet(f"{self.root}/progress")
        is_bet = topics.full_match(F.col("topic"), self.settings.bets.topics)
        valid = F.col("messages") - F.col("malformed") - F.col("published")
        return counts.groupBy(*PARTITION).agg(F.max("next_offset").alias("next_offset"), *[F.sum(c).alias(c) for c in ("messages", "malformed", "published")]).select(
            *PARTITION, "next_offset", "messages", "malformed", "published", F.when(is_bet, valid).otherwise(0).alias("unmatched"))


def run_enrichment_job(spark: SparkSession, folder: str, settings: str | None = None, root: str | None = None) -> DataFrame:
    """Run the job over a folder of message dumps until all is read, and report its progress.

    ``settings`` is the text of a settings file, by default the packaged one.
    """
    job = EnrichmentJob(spark, Settings.parse(settings or DEFAULT_SETTINGS.read_text()), root or scratch_dir(spark, "enrichment-job"), folder)
    job.start().wait()
    return job.progress()
