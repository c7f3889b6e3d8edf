"""Jobs that put right what went wrong upstream: dead letters, faulty team data, a topic without keys."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitenrich import schemas
from pitenrich.operators import keyed_scan
from pitenrich.operators.asof import asof_join
from pitenrich.operators.roles import split_roles
from pitenrich.plans import enrichment, messages
from pitenrich.session import scratch_dir
from pitenrich.sources import sinks, tables, topics

DEAD_LETTERS = "inbound-football-bets-dlq"
PLACE = ["timestamp", "partition", "offset"]
# Team data of this week is withdrawn unless a caller names another span.
FAULTY_WEEK = dt.datetime(2026, 10, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 10, 19, tzinfo=dt.timezone.utc)


def judge_dead_letters(bet_messages: DataFrame, team_messages: DataFrame) -> DataFrame:
    """Each dead letter with its ``status``, and the enriched bet (``value``) if it is ``recovered``.

    ``malformed``: unreadable. ``already_published``: a bet of the same id went out
    from the bet topics. ``unmatched``: a team is missing as of the letter's
    timestamp. ``repeated``: an earlier dead letter of the same id is recovered.
    """
    letters = messages.decoded_with_raw(topics.select_topics(bet_messages, DEAD_LETTERS), schemas.BET)
    readable = letters.filter("NOT malformed")
    teams = messages.valid_participants(team_messages)
    # Only bets whose ids are among the dead letters need another look.
    same_ids = keyed_scan.restrict_to_keys(messages.valid_bets(bet_messages), "id", readable, "id")
    published = messages.enrich_bet_messages(same_ids, teams).select(F.get_json_object("value", "$.id").alias("published_id")).distinct()
    enriched = messages.enrich_bet_messages(readable, teams)
    judged = letters.drop("value").join(enriched, list(messages.POSITION), "left").join(published, F.col("id") == F.col("published_id"), "left")
    judged = judged.withColumn("status", F.when(F.col("malformed"), "malformed").when(F.col("published_id").isNotNull(), "already_published")
                               .when(F.col("value").isNull(), "unmatched").otherwise("recovered"))
    first = F.row_number().over(Window.partitionBy("id", "status").orderBy(*PLACE)) == 1
    return judged.withColumn("status", F.when((F.col("status") == "recovered") & ~first, "repeated").otherwise(F.col("status"))).select(
        *messages.POSITION, "id", "status", F.when(F.col("status") == "recovered", F.col("value")).alias("value"))


def recover_dead_letters(bet_messages: DataFrame, team_messages: DataFrame, root: str) -> DataFrame:
    """Publish recovered bets to the output topic under ``root``, a lasting folder, and return all judgements.

    Ids published there by earlier runs are not published again.
    """
    spark, outbox = bet_messages.sparkSession, f"{root}/outbox"
    path = scratch_dir(spark, "dead-letters")
    judge_dead_letters(bet_messages, team_messages).write.parquet(path)
    judged = spark.read.parquet(path)
    new = judged.filter("status = 'recovered'")
    try:
        done = spark.read.parquet(outbox).select(F.col("key").cast("string").alias("done"))
        new = new.join(done, F.col("id") == F.col("done"), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    sinks.write_message_files(new.select(F.col("id").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                         F.lit(topics.OUTBOUND_TOPIC).alias("topic")), outbox, "append")
    return judged


def recall_team_data(bets: DataFrame, versions: DataFrame, since: dt.datetime, until: dt.datetime, **scan_options) -> DataFrame:
    """Enriched bets that team data from ``since`` to before ``until`` changed, as they are without it.

    Which bets took a withdrawn version is found without carrying team data. Only
    those are enriched, once with all versions and once with the remaining ones.
    """
    withdrawn = lambda ts: (ts >= F.lit(since)) & (ts < F.lit(until))
    remaining = versions.filter(~withdrawn(F.col("ts")))
    as_it_was = lambda legs, payload: asof_join(legs, versions, left_key="participantId", left_time="ts", payload=payload, out="was", **scan_options)
    sides = split_roles(bets, carry=())
    hit = as_it_was(sides, []).filter(withdrawn(F.col("was.version_ts"))).select("seq").distinct()
    legs = split_roles(bets.join(hit, "seq", "left_semi"))
    again = enrichment.enrich_legs(as_it_was(legs, enrichment.TEAM_FIELDS), remaining, **scan_options)
    record = lambda v: F.struct(F.col(f"{v}.name"), F.col(f"{v}.players"), F.col(f"{v}.stats.scored"), F.col(f"{v}.stats.yellows"))
    changed = again.withColumn("_x_changed", ~record("was").eqNullSafe(record("version"))).drop("was")
    return enrichment.flatten_bet(enrichment.merge_enriched(changed).filter(F.col("home._x_changed") | F.col("away._x_changed")))


def rekey_team_topic(team_messages: DataFrame, partitions: int = 2, target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Valid team messages keyed by team id, with a ``partition`` chosen by the key and a new ``offset``.

    Each new partition is numbered from 0 by the messages' old order in time, so
    one team's updates stay in order. The numbering is split over many tasks.
    """
    decoded = messages.decoded_with_raw(topics.select_topics(team_messages, topics.TEAM_TOPICS), schemas.PARTICIPANT).filter("NOT malformed")
    keyed = decoded.select(*messages.POSITION, "timestamp", F.col("id").alias("key"), F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("target"))
    at = F.unix_micros("timestamp")
    plan = keyed_scan.plan_buckets([(keyed, "target", at)], target_rows=target_rows)
    numbered = keyed_scan.keyed_position(plan.assign(keyed, "target", at), "target", PLACE, "place", plan=plan)
    return numbered.join(team_messages.select(*messages.POSITION, "value"), list(messages.POSITION)).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key",
        F.col("target").alias("partition"), (F.col("place") - 1).alias("offset"), "timestamp", "value")


def recover_dead_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    return recover_dead_letters(tables.wager_messages(spark, folder), tables.team_messages(spark, folder), scratch_dir(spark, "recovered"))


def recall_team_data_job(spark: SparkSession, folder: str) -> DataFrame:
    return recall_team_data(tables.wagers(spark, folder), tables.team_versions(spark, folder), *FAULTY_WEEK)


def rekey_team_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keyed topic in the message envelope and the malformed messages beside it; return what was written."""
    dump, out = tables.team_messages(spark, folder), scratch_dir(spark, "keyed-topic")
    rekey_team_topic(dump).withColumn("topic", F.lit(f"{topics.TEAM_TOPICS}-keyed")).withColumn("key", F.col("key").cast("binary")).write.partitionBy(
        "partition").parquet(f"{out}/messages")
    messages.malformed_messages(topics.select_topics(dump, topics.TEAM_TOPICS), schemas.PARTICIPANT, "team_messages").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/messages").select(
        "source_partition", "source_offset", F.col("key").cast("string").alias("key"), "partition", "offset", "timestamp", "value")
