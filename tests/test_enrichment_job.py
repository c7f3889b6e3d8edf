"""The job that runs from a settings file: one record a bet, whatever the batches, and nothing twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from pitenrich.functions import json_codec
from pitenrich.plans import messages
from pitenrich.sources import tables, topics
from pitenrich.streaming.enrichment_job import DEFAULT_SETTINGS, EnrichmentJob, Settings, run_enrichment_job

SETTINGS = DEFAULT_SETTINGS.read_text()


def published(job):
    return rows_of_spark(job.published().select("source_topic", "partition", "offset", F.col("value").cast("string")))


def expected_progress(spark, folder):
    """The report counted from the replayed messages."""
    out = rows_of_spark(messages.replay_enrich_messages_job(spark, folder))
    done = {}
    for topic, partition, *_ in out.elements():
        done[topic, partition] = done.get((topic, partition), 0) + 1
    rows = set()
    for table, pattern, decode in (("wager_messages", topics.BET_TOPICS, json_codec.decode_bets),
                                   ("team_messages", topics.TEAM_TOPICS, json_codec.decode_participants)):
        dump = topics.select_topics(tables.read_table(spark, folder, table), pattern)
        for r in decode(dump).groupBy("topic", "partition").agg(
                F.max("offset").alias("last"), F.count("*").alias("n"), F.count_if("malformed").alias("bad")).collect():
            n_done = done.get((r.topic, r.partition), 0)
            rows.add((r.topic, r.partition, r["last"] + 1, r.n, r.bad, n_done, r.n - r.bad - n_done if table == "wager_messages" else 0))
    return out, rows


@pytest.fixture(scope="module")
def dumps(spark, sf0001, tmp_path_factory):
    """The message dumps of the small tables, cut into several files in offset order."""
    folder = tmp_path_factory.mktemp("dumps")
    for name in ("wager_messages", "team_messages"):
        tables.read_table(spark, sf0001, name).repartitionByRange(5, "offset").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("files", [1, 100])
def test_every_bet_once_whatever_the_batches(spark, dumps, tmp_path, files):
    settings = Settings.parse(SETTINGS.replace("max_batch_files = 100", f"max_batch_files = {files}"))
    job = EnrichmentJob(spark, settings, str(tmp_path), dumps)
    assert job.start().wait()
    want, progress = expected_progress(spark, dumps)
    assert published(job) == want, diff(published(job), want)
    first = {tuple(r) for r in job.progress().collect()}
    assert first == progress
    # Another run on the same folder publishes nothing more and reports the same.
    again = EnrichmentJob(spark, settings, str(tmp_path), dumps)
    assert again.start().wait()
    assert published(again) == want and {tuple(r) for r in again.progress().collect()} == first


def test_odd_messages(spark, odd):
    assert {tuple(r) for r in run_enrichment_job(spark, odd).collect()} == expected_progress(spark, odd)[1]


def test_continuous_run_takes_new_messages_and_can_be_stopped(spark, sf0001, tmp_path):
    inbox = str(tmp_path / "in")
    dump = {name: tables.read_table(spark, sf0001, name) for name in ("wager_messages", "team_messages")}
    dump["team_messages"].coalesce(1).write.parquet(f"{inbox}/team_messages.parquet")
    early = F.col("offset") < 100
    dump["wager_messages"].filter(early).coalesce(1).write.parquet(f"{inbox}/wager_messages.parquet")
    settings = Settings.parse(SETTINGS.replace("checkpoint_interval_seconds = 10", "checkpoint_interval_seconds = 0.5"))
    job = EnrichmentJob(spark, settings, str(tmp_path / "job"), inbox)
    run = job.start(continuous=True)
    assert not run.wait(1)
    dump["wager_messages"].filter(~early).coalesce(1).write.parquet(f"{inbox}/wager_messages_2.parquet")
    want = rows_of_spark(messages.replay_enrich_messages_job(spark, sf0001))
    for _ in range(120):
        if run.wait(1) or (len(list((tmp_path / "job").glob("published/*"))) > 0 and job.published().count() == want.total()):
            break
    run.stop()
    assert run.wait() and published(job) == want


def test_failures_reach_the_caller(spark, tmp_path):
    (tmp_path / "wager_messages.parquet").write_text("not a table")
    (tmp_path / "team_messages.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|file"):
        EnrichmentJob(spark, Settings.parse(SETTINGS), str(tmp_path / "job"), str(tmp_path)).start().wait()


def test_settings(spark):
    settings = Settings.parse(SETTINGS.replace('servers = "localhost:9092"\ntopic', 'servers = "out:1"\ntopic'))
    assert (settings.outbound_servers, settings.inbound_servers) == ("out:1", "localhost:9092")
    options = settings.inbound(settings.teams).source_options(settings.teams.topics)
    assert options["startingOffsets"] == "earliest" and options["subscribePattern"] == "participant-data"
    assert options["maxOffsetsPerTrigger"] == "1000000" and options["groupIdPrefix"] == "fbe"
    with pytest.raises(TypeError):
        Settings.parse(SETTINGS + "\nunknown = 1")
    late = SETTINGS.replace('"participant-data"\noffset_reset = "earliest"', '"participant-data"\noffset_reset = "latest"')
    with pytest.raises(ValueError, match="earliest"):
        EnrichmentJob(spark, Settings.parse(late), "x", "y")
