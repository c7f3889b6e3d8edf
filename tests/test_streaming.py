"""Streaming jobs and keyed upserts against their batch twins or reference SQL."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich.plans import enrichment, messages, reports, upserts
from pitenrich.plans.sql import reference_sql
from pitenrich.sources import tables
from pitenrich.streaming import jobs

TWINS = [
    (jobs.stream_latest_per_key_job, reports.latest_per_key_job),
    (upserts.team_state_upsert_job, reports.latest_per_key_job),
    (upserts.enrich_bets_upsert_job, enrichment.enrich_bets_keep_job),
    (jobs.stream_merge_roles_job, reports.merge_roles_job),
    (jobs.stream_enrich_legs_job, enrichment.asof_enrich_legs_job),
    (jobs.stream_enrich_bets_job, messages.replay_enrich_messages_job),
    (jobs.stream_fanout_job, messages.replay_enrich_messages_job),
    (jobs.stream_restart_job, messages.replay_enrich_messages_job),
]


@pytest.mark.parametrize("stream_job,batch_job", TWINS, ids=[s.__name__ for s, _ in TWINS])
@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_stream_equals_batch(spark, request, dataset, stream_job, batch_job):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(stream_job(spark, folder))
    want = rows_of_spark(batch_job(spark, folder))
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


SQL = [
    (jobs.stream_orphan_timeout_job, "orphan_occurrences"),
    (jobs.stream_stake_windows_job, "hourly_home_stake"),
    (jobs.stream_unmatched_alerts_job, "unmatched_leg_windows"),
    (jobs.stream_dedupe_retries_job, "first_copies_within_ten_minutes"),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[s for _, s in SQL])
@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_stream_equals_reference_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), reference_sql(sql))
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


def test_bootstrap_equals_replay_after_the_cut(spark, sf0001):
    from pyspark.sql import functions as F
    cut = jobs.BOOTSTRAP_CUT
    got = rows_of_spark(jobs.stream_bootstrap_from_snapshot_job(spark, sf0001))
    replayed = messages.replay_enrich_messages_job(spark, sf0001)
    times = tables.wager_messages(spark, sf0001).select("topic", "partition", "offset", "timestamp")
    want = rows_of_spark(replayed.join(times, ["topic", "partition", "offset"])
                         .filter(F.col("timestamp") >= F.lit(cut))
                         .select("topic", "partition", "offset", "value"))
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


def _land_in_chunks(spark, folder, root, names, order, chunks=4):
    from pyspark.sql import functions as F
    from pitenrich.streaming import sources
    paths = {}
    for name in names:
        paths[name] = f"{root}/in/{name}"
        sources.land(tables.read_table(spark, folder, name), paths[name], F.col(order[name]), chunks)
    return paths


def test_leg_enrichment_over_many_micro_batches(spark, sf0001, tmp_path):
    from pitenrich.streaming import sources
    from pitenrich.streaming.enrich import LegEnrichment, tagged_histories
    root = str(tmp_path)
    paths = _land_in_chunks(spark, sf0001, root, ["wagers", "team_versions"],
                            {"wagers": "seq", "team_versions": "seq"})
    stream = tagged_histories(sources.folder_stream(spark, paths["wagers"], "wagers", 1),
                              sources.folder_stream(spark, paths["team_versions"], "team_versions", 1))
    batches = []
    handler = LegEnrichment(root + "/job")

    def counting(df, bid):
        batches.append(bid)
        handler(df, bid)
    jobs.run_until_consumed(stream, counting, root + "/checkpoint")
    assert len(batches) >= 4
    got = rows_of_spark(handler.output(spark))
    want = rows_of_spark(enrichment.asof_enrich_legs_job(spark, sf0001))
    assert got == want, diff(got, want)


def test_message_enrichment_over_many_micro_batches(spark, sf0001, tmp_path):
    from pitenrich.sources import topics
    from pitenrich.streaming import sources
    from pitenrich.streaming.enrich import MessageEnrichment, tagged_union
    root = str(tmp_path)
    paths = _land_in_chunks(spark, sf0001, root, ["wager_messages", "team_messages"],
                            {"wager_messages": "offset", "team_messages": "offset"})
    bets = topics.select_topics(sources.folder_stream(spark, paths["wager_messages"],
                                                      "wager_messages", 1), topics.BET_TOPICS)
    teams = topics.select_topics(sources.folder_stream(spark, paths["team_messages"],
                                                       "team_messages", 1), topics.TEAM_TOPICS)
    handler = MessageEnrichment(root + "/job", compact_every=2)
    jobs.run_until_consumed(tagged_union(bets, teams), handler, root + "/checkpoint")
    got = rows_of_spark(handler.output(spark))
    want = rows_of_spark(messages.replay_enrich_messages_job(spark, sf0001))
    assert got == want, diff(got, want)


def test_alert_feed_over_many_micro_batches(spark, sf0001, tmp_path):
    from pitenrich.streaming import sources
    from pitenrich.streaming.enrich import LegEnrichment, tagged_histories
    root = str(tmp_path)
    paths = _land_in_chunks(spark, sf0001, root, ["wagers", "team_versions"],
                            {"wagers": "seq", "team_versions": "seq"})
    stream = tagged_histories(sources.folder_stream(spark, paths["wagers"], "wagers", 1),
                              sources.folder_stream(spark, paths["team_versions"], "team_versions", 1))
    handler = LegEnrichment(root + "/job", reasons=True)
    jobs.run_until_consumed(stream, handler, root + "/checkpoint")
    got = rows_of_spark(handler.alert_feed(spark))
    want = rows_of_duck(duck(sf0001), reference_sql("unmatched_leg_windows"))
    assert got == want, diff(got, want)


def arrival_answers(bets, teams):
    """Each bet with the goals that its teams had when it landed, replayed one message at a time."""
    sequence = []
    for is_bet, rows in ((True, bets), (False, teams)):
        newest = {}
        for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset)):
            log = r.topic, r.partition
            newest[log] = max(newest.get(log, r.timestamp), r.timestamp)
            sequence.append((newest[log], is_bet, r.partition, r.offset, r))
    current, answers = {}, set()
    for *_, is_bet, _, _, r in sorted(sequence, key=lambda s: s[:4]):
        if not is_bet:
            current[r.id] = r.stats and r.stats.scored
        elif r.home and r.away and r.home.id in current and r.away.id in current:
            answers.add((r.topic, r.partition, r.offset, current[r.home.id], current[r.away.id]))
    return answers


def test_arrival_order_sees_the_team_states_in_between(spark, sf0001):
    import json
    goals = lambda rows: {(r.topic, r.partition, r.offset, *(json.loads(r.value)[side]["stats"]["scored"] for side in ("home", "away"))) for r in rows}
    got = goals(jobs.stream_enrich_arrival_order_job(spark, sf0001).collect())
    want = arrival_answers(messages.source_bets_job(spark, sf0001).collect(), messages.source_participants_job(spark, sf0001).collect())
    assert got == want and want
    timed = goals(messages.replay_enrich_messages_job(spark, sf0001).collect())
    assert len(got & timed) > len(timed) / 2 and got != timed


def test_fanout_taps_hold_the_decoded_inputs(spark, sf0001, tmp_path):
    cfg = jobs.StreamConfig(str(tmp_path), taps=True)
    handler = jobs.run_message_enrichment(spark, jobs.message_streams(spark, sf0001, cfg), cfg)
    bet_tap = rows_of_spark(handler.bet_tap.view(spark))
    team_tap = rows_of_spark(handler.team_tap.view(spark))
    assert bet_tap == rows_of_spark(messages.source_bets_job(spark, sf0001))
    assert team_tap == rows_of_spark(messages.source_participants_job(spark, sf0001))
    assert rows_of_spark(handler.output(spark)) == rows_of_spark(
        messages.replay_enrich_messages_job(spark, sf0001))


def test_compacted_stores_give_the_same_results(spark, sf0001, tmp_path):
    from pitenrich.streaming import sources
    from pitenrich.streaming.enrich import LegEnrichment, tagged_histories
    root = str(tmp_path)
    paths = _land_in_chunks(spark, sf0001, root, ["wagers", "team_versions"],
                            {"wagers": "seq", "team_versions": "seq"}, chunks=5)
    stream = tagged_histories(sources.folder_stream(spark, paths["wagers"], "wagers", 1),
                              sources.folder_stream(spark, paths["team_versions"], "team_versions", 1))
    handler = LegEnrichment(root + "/job", reasons=True, compact_every=2)
    jobs.run_until_consumed(stream, handler, root + "/checkpoint")
    import os
    assert handler.bets._base_before(4) == 3
    assert os.path.isdir(f"{root}/job/state/bets/_base/upto=3")
    assert os.path.isdir(f"{root}/job/sink/_base/upto=3")
    got = rows_of_spark(handler.output(spark).drop("ts", "reason"))
    want = rows_of_spark(enrichment.asof_enrich_legs_job(spark, sf0001))
    assert got == want, diff(got, want)
    feed = rows_of_spark(handler.alert_feed(spark))
    assert feed == rows_of_duck(duck(sf0001), reference_sql("unmatched_leg_windows"))


def test_alerts_are_recounted_without_team_data(spark, sf0001, tmp_path, monkeypatch):
    from pitenrich.streaming.enrich import LegEnrichment
    handler = LegEnrichment(str(tmp_path / "job"), reasons=True)
    read, resolve = [], handler.sink.resolve
    monkeypatch.setattr(handler.sink, "resolve", lambda rows: read.append(set(rows.columns)) or resolve(rows))
    jobs.run_until_consumed(jobs._history_streams(spark, sf0001), handler, str(tmp_path / "checkpoint"))
    assert read and not any({"name", "players", "scored", "yellows"} & columns for columns in read)
    assert rows_of_spark(handler.alert_feed(spark)) == rows_of_duck(duck(sf0001), reference_sql("unmatched_leg_windows"))


def test_teams_of_a_batch_are_listed_once(spark, sf0001, tmp_path, monkeypatch):
    from pitenrich.streaming import enrich
    asked, versions_of = [], enrich.versions_of
    monkeypatch.setattr(enrich, "versions_of", lambda store, spark, ids, *more, **options: asked.append(ids.is_cached) or versions_of(
        store, spark, ids, *more, **options))
    handler = enrich.LegEnrichment(str(tmp_path / "job"))
    jobs.run_until_consumed(jobs._history_streams(spark, sf0001), handler, str(tmp_path / "checkpoint"))
    assert asked == [True] and handler.output(spark).count() > 0
