"""Streaming jobs and keyed upserts, each runnable over a folder of tables.

Every job here is a real Structured Streaming query (or a sequence of merge
runs) whose checkpoint, stores and sinks live in a fresh folder under the
session's shared checkpoint root. The ``*_job`` functions run the query until
the available input is consumed (``Trigger.AvailableNow``) and return the
sink read back as a batch DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from pitenrich import schemas
from pitenrich.functions import json_codec
from pitenrich.operators import changelog, keyed_scan
from pitenrich.plans import enrichment, messages, reports
from pitenrich.session import ensure_streaming_state, scratch_dir
from pitenrich.sources import tables, topics
from pitenrich.operators.roles import split_roles
from pitenrich.streaming import sources, stateful
from pitenrich.streaming.enrich import DECODED_TEAM, LegEnrichment, MessageEnrichment, tagged_histories, tagged_union
from pitenrich.streaming.keyed_log import BATCH, KeyedLog

RESTART_CUT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
BOOTSTRAP_CUT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


@dataclass
class StreamConfig:
    """One place for the sources, topics, sink and checkpoint of the enrichment job."""

    root: str
    bet_pattern: str = topics.BET_TOPICS
    team_pattern: str = topics.TEAM_TOPICS
    max_files_per_trigger: int | None = None
    timeout_s: int | None = None
    taps: bool = False
    options: dict[str, str] = field(default_factory=dict)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def run_until_consumed(stream: DataFrame, handler, checkpoint: str, timeout_s: int | None = None,
                       output_mode: str = "append") -> None:
    """Run ``stream`` through ``foreachBatch(handler)`` until its input is consumed."""
    ensure_streaming_state(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not consume its input within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


# --- the enrichment job over the message topics ------------------------------------------------


def message_streams(spark: SparkSession, folder: str, cfg: StreamConfig) -> DataFrame:
    bets = topics.select_topics(sources.table_stream(
        spark, folder, "wager_messages", cfg.max_files_per_trigger), cfg.bet_pattern)
    teams = topics.select_topics(sources.table_stream(
        spark, folder, "team_messages", cfg.max_files_per_trigger), cfg.team_pattern)
    return tagged_union(bets, teams)


def run_message_enrichment(spark: SparkSession, stream: DataFrame, cfg: StreamConfig,
                           handler: MessageEnrichment | None = None) -> MessageEnrichment:
    handler = handler or MessageEnrichment(cfg.root, taps=cfg.taps)
    run_until_consumed(stream, handler, cfg.checkpoint, cfg.timeout_s)
    return handler


def stream_enrich_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as streams, bets enriched as of their timestamp, keyed sink read back."""
    cfg = StreamConfig(scratch_dir(spark, "stream-enrich"))
    handler = run_message_enrichment(spark, message_streams(spark, folder, cfg), cfg)
    return handler.output(spark).select("topic", "partition", "offset", "value")


def stream_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job with decoded bets and team updates tapped to their own sinks."""
    cfg = StreamConfig(scratch_dir(spark, "stream-fanout"), taps=True)
    handler = run_message_enrichment(spark, message_streams(spark, folder, cfg), cfg)
    return handler.output(spark).select("topic", "partition", "offset", "value")


def stream_restart_job(spark: SparkSession, folder: str, cut: dt.datetime = RESTART_CUT) -> DataFrame:
    """Run on the messages before ``cut``, stop, land the rest, resume from the checkpoint."""
    cfg = StreamConfig(scratch_dir(spark, "stream-restart"))
    inbox = {name: f"{cfg.root}/inbox/{name}" for name in ("wager_messages", "team_messages")}
    dumps = {name: tables.read_table(spark, folder, name) for name in inbox}
    for name, df in dumps.items():
        df.filter(F.col("timestamp") < F.lit(cut)).write.mode("append").parquet(inbox[name])

    def stream():
        bets = topics.select_topics(sources.folder_stream(spark, inbox["wager_messages"],
                                                          "wager_messages"), cfg.bet_pattern)
        teams = topics.select_topics(sources.folder_stream(spark, inbox["team_messages"],
                                                           "team_messages"), cfg.team_pattern)
        return tagged_union(bets, teams)

    run_message_enrichment(spark, stream(), cfg)
    for name, df in dumps.items():
        df.filter(F.col("timestamp") >= F.lit(cut)).write.mode("append").parquet(inbox[name])
    handler = run_message_enrichment(spark, stream(), cfg)
    return handler.output(spark).select("topic", "partition", "offset", "value")


def stream_bootstrap_from_snapshot_job(spark: SparkSession, folder: str,
                                       cut: dt.datetime = BOOTSTRAP_CUT) -> DataFrame:
    """Seed team state from a compacted snapshot taken at ``cut``, stream the rest."""
    cfg = StreamConfig(scratch_dir(spark, "stream-bootstrap"))
    team_dump = tables.team_messages(spark, folder)
    snapshot = messages.compact_changelog(team_dump.filter(F.col("timestamp") < F.lit(cut)),
                                          cfg.team_pattern)
    seed = snapshot.select(F.lit(topics.TEAM_TOPICS).alias("topic"), "partition", "offset",
                           "timestamp", json_codec.decode(F.col("value").cast("binary"),
                                                          schemas.PARTICIPANT).alias("_d"))
    seed = seed.select("topic", "partition", "offset", "timestamp",
                       *[F.col("_d.record").getField(f.name).alias(f.name)
                         for f in schemas.PARTICIPANT.fields])
    handler = MessageEnrichment(cfg.root)
    handler.seed_teams(seed)
    stream = message_streams(spark, folder, cfg).filter(F.col("timestamp") >= F.lit(cut))
    run_message_enrichment(spark, stream, cfg, handler)
    return handler.output(spark).select("topic", "partition", "offset", "value")


# --- typed histories as streams ---------------------------------------------------------------


def _history_streams(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_histories(sources.table_stream(spark, folder, "wagers"),
                            sources.table_stream(spark, folder, "team_versions"))


def stream_enrich_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Legs enriched as of the bet's ts inside a streaming query over both histories."""
    root = scratch_dir(spark, "stream-legs")
    handler = LegEnrichment(root)
    run_until_consumed(_history_streams(spark, folder), handler, f"{root}/checkpoint")
    return handler.output(spark)


def stream_unmatched_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched legs per ten-minute window of bet time and reason, from the streamed histories."""
    root = scratch_dir(spark, "stream-alerts")
    handler = LegEnrichment(root, reasons=True)
    run_until_consumed(_history_streams(spark, folder), handler, f"{root}/checkpoint")
    return handler.alert_feed(spark)


def stream_latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version per team maintained by a streaming aggregate in update mode."""
    root = scratch_dir(spark, "stream-latest")
    fields = ["name", "players", "stats", "ts", "seq"]
    latest = (sources.table_stream(spark, folder, "team_versions")
              .filter(F.col("id").isNotNull())
              .groupBy("id")
              .agg(F.max_by(F.struct(*fields), F.struct("ts", "seq")).alias("v"))
              .select("id", *[F.col("v").getField(c).alias(c) for c in fields]))
    log = KeyedLog(f"{root}/sink", ["id"])
    run_until_consumed(latest, lambda df, bid: log.write(df, bid), f"{root}/checkpoint",
                       output_mode="update")
    return reports.flat_state(log.view(spark))


OCCURRENCE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("team_id", T.StringType()), T.StructField("stake", T.DoubleType()),
    T.StructField("ts", T.TimestampType()), T.StructField("day", T.DateType())])


class StakeWindows:
    """Hourly stake per home team from the bet stream, counting each occurrence once.

    Occurrences already counted are kept in a store partitioned by event day.
    A copy of an occurrence has the same ts, hence the same day, so each batch
    checks its occurrences only against the stored days it touches. Per-batch
    partial sums are added up when the result is read; late rows simply add to
    their window.
    """

    def __init__(self, root: str):
        self.occurrences = KeyedLog(f"{root}/state/occurrences", ["id", "seq"], OCCURRENCE, ["day"])
        self.partials = KeyedLog(f"{root}/partials", ["team_id", "window_start"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        occ = (batch.filter(F.col("home.id").isNotNull())
               .select("id", "seq", F.col("home.id").alias("team_id"), "stake", "ts",
                       changelog.utc_day(F.col("ts")).alias("day"))
               .dropDuplicates(["id", "seq"])).persist()
        try:
            days = [r["day"] for r in occ.select("day").distinct().collect()]
            seen = (self.occurrences.read_all(spark, below=batch_id)
                    .filter(F.col("day").isin(days)).select("id", "seq", "day"))
            self.occurrences.write(occ.join(seen, ["id", "seq", "day"], "left_anti"), batch_id)
        finally:
            occ.unpersist()
        new = self.occurrences.read_batch(spark, batch_id)
        w = F.window("ts", "1 hour")
        part = (new.groupBy("team_id", w.alias("w"))
                .agg(F.count(F.lit(1)).alias("bets"), F.sum("stake").alias("total_stake"))
                .select("team_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "bets", "total_stake"))
        self.partials.write(part, batch_id)

    def output(self, spark) -> DataFrame:
        return (self.partials.read_all(spark)
                .groupBy("team_id", "window_start", "window_end")
                .agg(F.sum("bets").alias("bets"),
                     F.coalesce(F.sum("total_stake"), F.lit(0.0)).alias("total_stake")))


def stream_stake_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_dir(spark, "stream-stake")
    handler = StakeWindows(root)
    run_until_consumed(sources.table_stream(spark, folder, "wagers"), handler,
                       f"{root}/checkpoint")
    return handler.output(spark)


RETRY_WINDOW_US = 10 * 60 * 1_000_000
LATEST_MESSAGE_US = 7 * DAY_US     # how late a message may land and still be compared with those of its time
MESSAGE_BUCKETS = 64


def retry_decisions(messages: DataFrame, window_us: int = RETRY_WINDOW_US, late_us: int = LATEST_MESSAGE_US,
                    buckets: int = MESSAGE_BUCKETS) -> DataFrame:
    """Each message of a stream, and again with ``_deleted`` if one that landed later makes it a retry.

    A retry is byte-identical to a message of the same topic that precedes it by
    (timestamp, partition, offset) and by at most ``window_us``.
    """
    copies = F.sha2(F.col("value"), 256)
    return (messages.filter(F.col("value").isNotNull()).withColumn("digest", F.concat_ws(" ", copies, "topic"))
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
            .select("bucket", "digest", "topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us"), "value").groupBy("bucket")
            .applyInPandasWithState(stateful.find_retries(window_us, late_us), stateful.DECIDED_MESSAGE, stateful.SEEN_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def stream_dedupe_retries_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bet topics without producer retries. State holds digests of recent messages only."""
    root = scratch_dir(spark, "stream-dedupe")
    log = KeyedLog(f"{root}/sink", ["topic", "partition", "offset"], T.StructType.fromDDL(stateful.DECIDED_MESSAGE))
    run_until_consumed(retry_decisions(sources.table_stream(spark, folder, "wager_messages")),
                       lambda df, bid: log.write(df, bid), f"{root}/checkpoint")
    return log.view(spark).select("topic", "partition", "offset", F.timestamp_micros("ts_us").alias("timestamp"), "value")


# --- keyed state over the stream of enriched legs -------------------------------------------


def _leg_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sources.table_stream(spark, folder, "leg_events").filter(F.col("visitingCondition").isNotNull())


PAIR_BUCKETS = 512  # keys of state for pairing; a task holds the new legs of one at a time


def paired_legs(legs: DataFrame, buckets: int = PAIR_BUCKETS) -> DataFrame:
    """Each bet occurrence of a stream of legs, once both roles have arrived.

    Python is called for each bucket, not for each occurrence, which would cost more than the pairing.
    """
    return legs.withColumn("bucket", F.pmod(F.xxhash64("betId", "bet_seq"), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        stateful.merge_pair(), stateful.MERGED_OUTPUT, stateful.MERGE_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_merge_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pair legs arriving as a stream in any order, holding the first leg in keyed state."""
    root = scratch_dir(spark, "stream-merge")
    log = KeyedLog(f"{root}/sink", ["id", "bet_seq"])
    run_until_consumed(paired_legs(_leg_stream(spark, folder)), lambda df, bid: log.write(df, bid), f"{root}/checkpoint")
    flat = log.view(spark)
    return messages_nested_pairs(flat)


def messages_nested_pairs(flat: DataFrame) -> DataFrame:
    from pitenrich.operators.roles import participant_struct

    def side(p: str):
        return participant_struct(F.col(f"{p}_id"), F.col(f"{p}_name"), F.col(f"{p}_players"),
                                  F.col(f"{p}_scored"), F.col(f"{p}_yellows"))
    return flat.select("id", "bet_seq", "stake", "outcome", side("home").alias("home"),
                       side("away").alias("away"))


LEG_BUCKETS = 64    # keys of state; each holds the waiting legs of many occurrences


def expired_legs(legs: DataFrame, wait_us: int = HOUR_US, remember_us: int = DAY_US, buckets: int = LEG_BUCKETS) -> DataFrame:
    """The legs of a stream that waited in vain, reported once event time has passed them by ``wait_us``."""
    return legs.withColumn("bucket", F.pmod(F.xxhash64("betId", "bet_seq"), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        stateful.expire_waiting(wait_us, remember_us), stateful.WAITING_LEG, stateful.WAITING_STATE, "append", GroupStateTimeout.NoTimeout)


def orphans(legs: DataFrame, wait_us: int = HOUR_US) -> DataFrame:
    """The first leg of each occurrence among reported legs, unless its partner was in time after all.

    A partner may be reported later than the leg that it belongs to, on its own.
    """
    role = lambda name: F.min(F.when(F.col("visitingCondition") == name, F.struct("ts_us", "participantId")))
    both = legs.groupBy("betId", "bet_seq").agg(role("HOME").alias("home"), role("AWAY").alias("away"))
    home_first = F.col("away").isNull() | (F.col("home.ts_us") <= F.col("away.ts_us"))
    late = F.col("home").isNotNull() & F.col("away").isNotNull()
    first = F.when(home_first, F.col("home")).otherwise(F.col("away"))
    return both.filter(~late | (F.abs(F.col("home.ts_us") - F.col("away.ts_us")) > wait_us)).select(
        "betId", "bet_seq", F.when(home_first, "HOME").otherwise("AWAY").alias("visitingCondition"),
        first["participantId"].alias("participantId"), F.timestamp_micros(first["ts_us"]).alias("ts"), late.alias("partner_late"))


def stream_orphan_timeout_job(spark: SparkSession, folder: str, wait_us: int = HOUR_US) -> DataFrame:
    """Expire waiting legs whose partner misses the one-hour event-time bound.

    Legs of the last hour are still waiting when the input ends. No more can come
    for them then, so they are added from the query's state.
    """
    root = scratch_dir(spark, "stream-orphans")
    log = KeyedLog(f"{root}/sink", ["betId", "bet_seq"], T.StructType.fromDDL(stateful.WAITING_LEG))
    run_until_consumed(expired_legs(_leg_stream(spark, folder), wait_us), lambda df, bid: log.write(df, bid), f"{root}/checkpoint")
    state = spark.read.format("statestore").load(f"{root}/checkpoint").select("value.groupState.legs")
    waiting = state.select(F.explode(F.from_json("legs", "array<string>")).alias("leg")).select(
        F.from_json("leg", "array<string>").alias("leg")).select(
        F.col("leg")[0].alias("betId"), F.col("leg")[1].cast("long").alias("bet_seq"),
        F.explode(F.from_json(F.col("leg")[2], "map<string,array<string>>")).alias("visitingCondition", "l")).select(
        "betId", "bet_seq", "visitingCondition", F.col("l")[1].alias("participantId"), F.col("l")[0].cast("long").alias("ts_us"))
    return orphans(log.read_all(spark).drop(BATCH).unionByName(waiting), wait_us)


def stream_enrich_arrival_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-order enrichment: each leg takes the team record that had arrived last, whatever its timestamp."""
    root = scratch_dir(spark, "stream-arrival")
    cfg = StreamConfig(root)
    handler = ArrivalOrder(root)
    run_until_consumed(message_streams(spark, folder, cfg), handler, cfg.checkpoint)
    return handler.output(spark)


def with_landing_time(messages: DataFrame) -> DataFrame:
    """Replace each message's timestamp by the newest one up to it in its partition.

    Partitions are in landing order, so a message landed no earlier than any before
    it was made. This puts the messages of all topics in one sequence.
    """
    log = messages.withColumn("_log", F.struct("topic", "partition"))
    plan = keyed_scan.plan_buckets([(log, "_log", F.col("offset"))])
    return keyed_scan.keyed_running(plan.assign(log, "_log", F.col("offset")), "_log", ["offset"], "timestamp", "_landed", how="max", plan=plan).withColumn(
        "timestamp", F.col("_landed")).drop("_log", "_landed", keyed_scan.BUCKET)


class ArrivalOrder(MessageEnrichment):
    """Enrichment by arrival: a team record counts for every bet that arrives after it, until the next one does.

    A micro-batch brings the messages of both topics into one sequence. What a team
    was before it comes from ``current``, which holds one record for each team.
    """

    def __post_init__(self):
        super().__post_init__()
        self.current = KeyedLog(f"{self.root}/state/current", ["id"], DECODED_TEAM)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bets, teams = (with_landing_time(new) for new in self.ingest(batch, batch_id))
        before = self.current.resolve(self.current.read_all(spark, below=batch_id)).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
        self.sink.write(messages.enrich_bet_messages(bets, teams.unionByName(before)), batch_id)
        self.current.write(changelog.latest_per_key(teams.withColumn("_at", F.struct("partition", "offset")), ts="timestamp", seq="_at").select(
            *DECODED_TEAM.fieldNames()), batch_id)

    def output(self, spark) -> DataFrame:
        return self.sink.view(spark).select("topic", "partition", "offset", "value")
