"""Jobs over the raw message dumps of the bet and team topics.

Decoding, topic selection, quarantine of unreadable messages, replay of both
topics into enriched outbound messages, and checks of the logs themselves
(offset gaps, out-of-order producer timestamps, retries, schema drift).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich import schemas
from pitenrich.functions import json_codec
from pitenrich.operators import keyed_scan
from pitenrich.operators.roles import participant_struct, split_roles
from pitenrich.plans import enrichment
from pitenrich.session import scratch_dir
from pitenrich.sources import sinks, tables, topics

POSITION = ("topic", "partition", "offset")
KNOWN_FIELDS = {
    "wager_messages": ["id", "stake", "outcome", "home", "away"],
    "team_messages": ["id", "name", "players", "stats"],
}


# --- decoding and sources ---------------------------------------------------------------


def valid_bets(messages: DataFrame, pattern: str | None = topics.BET_TOPICS) -> DataFrame:
    """Decoded bets of the topics fully matching ``pattern`` with their position."""
    if pattern:
        messages = topics.select_topics(messages, pattern)
    d = json_codec.decode_bets(messages, keep=POSITION + ("timestamp",))
    return d.filter(~F.col("malformed")).select(
        *POSITION, "timestamp", *[f.name for f in schemas.BET.fields])


def valid_participants(messages: DataFrame,
                       pattern: str | None = topics.TEAM_TOPICS) -> DataFrame:
    """Decoded team records of the topics fully matching ``pattern``."""
    if pattern:
        messages = topics.select_topics(messages, pattern)
    d = json_codec.decode_participants(messages, keep=POSITION + ("timestamp",))
    return d.filter(~F.col("malformed")).select(
        *POSITION, "timestamp", *[f.name for f in schemas.PARTICIPANT.fields])


def malformed_messages(messages: DataFrame, schema, source: str) -> DataFrame:
    """Messages whose value does not decode under ``schema``, copied unchanged."""
    flag = json_codec.decode(F.col("value"), schema).getField("malformed")
    return messages.filter(flag).select(F.lit(source).alias("source"), *POSITION, "value")


def quarantine(bet_messages: DataFrame, team_messages: DataFrame) -> DataFrame:
    """Unreadable messages of both dumps, tagged with the dump they came from."""
    return malformed_messages(bet_messages, schemas.BET, "wager_messages").unionByName(
        malformed_messages(team_messages, schemas.PARTICIPANT, "team_messages"))


# --- encoding -------------------------------------------------------------------------


def encode_bets(bets: DataFrame) -> DataFrame:
    """One JSON message value per bet occurrence: id, stake, outcome, home, away."""
    occ = tables.distinct_occurrences(bets)
    return occ.select("id", "seq", json_codec.encode(
        F.struct("id", "stake", "outcome", "home", "away")).alias("value"))


def nested_enriched(flat: DataFrame) -> DataFrame:
    """Rows of ``enrich_bets`` as the nested outbound record ``bet``."""
    def side(p: str):
        return participant_struct(F.col(f"{p}_id"), F.col(f"{p}_name"), F.col(f"{p}_players"),
                                  F.col(f"{p}_scored"), F.col(f"{p}_yellows"))
    return flat.select(F.struct("id", "stake", "outcome", side("home").alias("home"),
                                side("away").alias("away")).alias("bet"))


# --- replay ------------------------------------------------------------------------------


def enrich_bet_messages(bets: DataFrame, teams: DataFrame, **scan_options) -> DataFrame:
    """Enrich decoded bet messages as of their timestamp with decoded team messages.

    ``bets``/``teams`` are outputs of ``valid_bets``/``valid_participants``.
    Team versions are ordered by (timestamp, partition, offset). One row per
    bet message with both sides matched: (topic, partition, offset, value).
    """
    pos = F.struct(*[F.col(c) for c in POSITION])
    legs = split_roles(bets.withColumn("_pos", pos), id_col="id", seq_col="_pos",
                       ts_col="timestamp")
    versions = teams.select("id", "name", "players", "stats", F.col("timestamp").alias("ts"),
                            F.struct("partition", "offset").alias("seq"))
    enriched = enrichment.enrich_legs(legs, versions, **scan_options)
    merged = enrichment.merge_enriched(enriched).filter(
        F.col("home.version").isNotNull() & F.col("away.version").isNotNull())
    return encode_merged(merged)


def encode_merged(merged: DataFrame) -> DataFrame:
    """Merged enriched bets keyed by message position as (topic, partition, offset, value)."""

    def side(p: str):
        v = F.col(f"{p}.version")
        return participant_struct(F.col(f"{p}.id"), v.getField("name"), v.getField("players"),
                                  v.getField("stats").getField("scored"),
                                  v.getField("stats").getField("yellows"))
    record = F.struct("id", "stake", "outcome", side("home").alias("home"),
                      side("away").alias("away"))
    return merged.select(F.col("seq.topic").alias("topic"), F.col("seq.partition").alias("partition"),
                         F.col("seq.offset").alias("offset"),
                         json_codec.encode(record).alias("value"))


def decoded_with_raw(messages: DataFrame, schema) -> DataFrame:
    """Position, timestamp, ``malformed``, the record's fields, and the raw value of bad rows."""
    d = messages.select(*POSITION, "timestamp", "value",
                        json_codec.decode(F.col("value"), schema).alias("_d"))
    return d.select(*POSITION, "timestamp", F.col("_d.malformed").alias("malformed"),
                    F.when(F.col("_d.malformed"), F.col("value")).alias("value"),
                    *[F.col("_d.record").getField(f.name).alias(f.name) for f in schema.fields])


def replay(spark: SparkSession, bet_messages: DataFrame, team_messages: DataFrame,
           out_dir: str, bet_pattern: str = topics.BET_TOPICS,
           team_pattern: str = topics.TEAM_TOPICS) -> DataFrame:
    """Replay both topics from the earliest offset into ``out_dir``.

    Each selected message is decoded once, into ``decoded/<source>``
    partitioned by the malformed flag. ``quarantine/`` is then written from
    the (small) malformed partitions with the raw bytes, ``enriched/`` from the
    valid ones (one enriched message per valid, matched bet message), and the
    enriched output is returned read back.
    """
    parts = {
        "wager_messages": (topics.select_topics(bet_messages, bet_pattern), schemas.BET),
        "team_messages": (topics.select_topics(team_messages, team_pattern), schemas.PARTICIPANT),
    }
    decoded = {}
    for source, (msgs, schema) in parts.items():
        path = f"{out_dir}/decoded/{source}"
        decoded_with_raw(msgs, schema).write.mode("overwrite").partitionBy("malformed").parquet(path)
        decoded[source] = spark.read.parquet(path).withColumn(
            "malformed", F.col("malformed").cast("boolean"))
    bad = None
    for source, df in decoded.items():
        q = df.filter(F.col("malformed")).select(F.lit(source).alias("source"), *POSITION, "value")
        bad = q if bad is None else bad.unionByName(q)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bets = decoded["wager_messages"].filter(~F.col("malformed")).select(
        *POSITION, "timestamp", *[f.name for f in schemas.BET.fields])
    teams = decoded["team_messages"].filter(~F.col("malformed")).select(
        *POSITION, "timestamp", *[f.name for f in schemas.PARTICIPANT.fields])
    enrich_bet_messages(bets, teams).write.mode("overwrite").parquet(f"{out_dir}/enriched")
    return spark.read.parquet(f"{out_dir}/enriched")


def compact_changelog(team_messages: DataFrame, pattern: str = topics.TEAM_TOPICS) -> DataFrame:
    """Latest valid record per team id by (timestamp, partition, offset), as JSON.

    A keyed changelog that can seed team state without replaying the topic.
    """
    teams = valid_participants(team_messages, pattern)
    order = F.struct("timestamp", "partition", "offset")
    best = teams.groupBy("id").agg(F.max_by(F.struct(
        "timestamp", "partition", "offset", "name", "players", "stats"), order).alias("_m"))
    record = F.struct(F.col("id"), F.col("_m.name").alias("name"),
                      F.col("_m.players").alias("players"), F.col("_m.stats").alias("stats"))
    return best.select("id", F.col("_m.timestamp").alias("timestamp"),
                       F.col("_m.partition").alias("partition"),
                       F.col("_m.offset").alias("offset"),
                       json_codec.encode(record).alias("value"))


# --- log checks ----------------------------------------------------------------------------


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic and partition: offset range held, messages, offsets missing in it."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("messages"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1
                        - F.col("messages")))


def out_of_order(messages: DataFrame,
                 target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Messages with a producer timestamp older than an earlier offset's in the partition.

    A running maximum of the timestamp in offset order per (topic, partition).
    A partition is one ordered log, so it is scanned in offset ranges (see
    ``keyed_scan``) rather than by one task.
    """
    df = messages.select(F.struct("topic", "partition").alias("_tp"), "topic", "partition",
                         "offset", "timestamp")
    plan = keyed_scan.plan_buckets([(df, "_tp", F.col("offset"))], target_rows=target_rows)
    df = plan.assign(df, "_tp", F.col("offset"))
    res = keyed_scan.keyed_running(df, "_tp", ["offset"], "timestamp", "_max_before",
                                   how="max", inclusive=False, plan=plan)
    return (res.filter(F.col("_max_before") > F.col("timestamp"))
            .select("topic", "partition", "offset", "timestamp",
                    (F.unix_micros("_max_before") - F.unix_micros("timestamp")).alias("lag_us")))


def dedupe_retries(messages: DataFrame) -> DataFrame:
    """One message per (topic, identical value bytes): the first by (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset")
    first = (messages.filter(F.col("value").isNotNull())
             .groupBy("topic", "value")
             .agg(F.min_by(F.struct("partition", "offset", "timestamp"), order).alias("_m")))
    return first.select("topic", F.col("_m.partition").alias("partition"),
                        F.col("_m.offset").alias("offset"),
                        F.col("_m.timestamp").alias("timestamp"), "value")


def unknown_fields(messages: DataFrame, known: list[str]) -> DataFrame:
    """Per topic, top-level JSON field names outside ``known`` and how many messages send them."""
    keys = messages.select("topic", F.explode(json_codec.top_level_keys(F.col("value"))).alias("field"))
    return (keys.filter(~F.col("field").isin(known))
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages")))


# --- jobs ---------------------------------------------------------------------------------


def json_decode_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    return json_codec.decode_bets(tables.wager_messages(spark, folder))


def json_decode_participants_job(spark: SparkSession, folder: str) -> DataFrame:
    return json_codec.decode_participants(tables.team_messages(spark, folder))


def source_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid_bets(tables.wager_messages(spark, folder), topics.BET_TOPICS)


def source_participants_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid_participants(tables.team_messages(spark, folder), topics.TEAM_TOPICS)


def quarantine_bad_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the malformed messages of both dumps to a quarantine table and read it back."""
    out = scratch_dir(spark, "quarantine")
    quarantine(tables.wager_messages(spark, folder),
               tables.team_messages(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def json_encode_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    return encode_bets(tables.wagers(spark, folder))


def sink_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched bets as outbound message files, then read the files back."""
    flat = enrichment.enrich_bets_job(spark, folder)
    out = scratch_dir(spark, "outbound")
    sinks.write_message_files(sinks.to_messages(nested_enriched(flat), F.col("bet")), out)
    return sinks.read_message_files(spark, out)


def unknown_field_report_job(spark: SparkSession, folder: str) -> DataFrame:
    bets = unknown_fields(tables.wager_messages(spark, folder), KNOWN_FIELDS["wager_messages"])
    teams = unknown_fields(tables.team_messages(spark, folder), KNOWN_FIELDS["team_messages"])
    return bets.unionByName(teams)


def _both_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.wager_messages(spark, folder).unionByName(tables.team_messages(spark, folder))


def offset_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps(_both_dumps(spark, folder))


def out_of_order_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return out_of_order(_both_dumps(spark, folder))


def dedupe_retried_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_retries(tables.wager_messages(spark, folder))


def compact_team_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return compact_changelog(tables.team_messages(spark, folder))


def replay_enrich_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "replay")
    return replay(spark, tables.wager_messages(spark, folder), tables.team_messages(spark, folder),
                  out).select("topic", "partition", "offset", "value")
