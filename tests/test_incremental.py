"""Micro-batch by micro-batch behaviour of the incremental jobs and upserts.

Bets and team records are made up for the tests; each handler call stands for
one micro-batch of a running stream.
"""

from __future__ import annotations

import datetime as dt

from pitenrich import schemas
from pitenrich.sources.topics import KafkaSettings, full_match
from pitenrich.streaming.enrich import LegEnrichment, tagged_histories
from pitenrich.plans.upserts import merge_enriched, merge_team_state
from pitenrich.streaming.keyed_log import KeyedLog

T0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def batch(spark, bets=(), teams=()):
    b = spark.createDataFrame([(i, 1.0, "1", (h,), (a,), at(m), q) for i, h, a, m, q in bets],
                              schemas.WAGER_HISTORY)
    t = spark.createDataFrame([(i, n, None, None, at(m), q) for i, n, m, q in teams],
                              schemas.TEAM_HISTORY)
    return tagged_histories(b, t)


def home_names(handler, spark):
    return {(r.betId, r.visitingCondition): r.name for r in handler.output(spark).collect()}


def test_reordered_updates_across_micro_batches(spark, tmp_path):
    h = LegEnrichment(str(tmp_path))
    h(batch(spark, teams=[("A", "A2", 2, 2), ("B", "B1", 0, 9)]), 0)
    h(batch(spark, teams=[("A", "A1", 1, 1)]), 1)
    h(batch(spark, bets=[("x", "A", "B", 3, 1)]), 2)
    assert home_names(h, spark)[("x", "HOME")] == "A2"


def test_late_version_corrects_an_emitted_bet(spark, tmp_path):
    h = LegEnrichment(str(tmp_path))
    h(batch(spark, teams=[("A", "A1", 1, 1), ("B", "B1", 0, 9)]), 0)
    h(batch(spark, bets=[("x", "A", "B", 4, 1), ("y", "A", "B", 0, 2)]), 1)
    first = home_names(h, spark)
    assert first[("x", "HOME")] == "A1" and first[("y", "HOME")] is None
    # A version with an earlier timestamp lands after the bets.
    h(batch(spark, teams=[("A", "A0", 0, 3), ("A", "A2", 2, 4)]), 2)
    now = home_names(h, spark)
    assert now[("x", "HOME")] == "A2" and now[("y", "HOME")] == "A0"
    assert len(h.output(spark).collect()) == 4


def test_rerun_of_a_micro_batch_replaces_its_output(spark, tmp_path):
    h = LegEnrichment(str(tmp_path))
    h(batch(spark, teams=[("A", "A1", 1, 1), ("B", "B1", 0, 9)]), 0)
    h(batch(spark, bets=[("x", "A", "B", 4, 1)]), 1)
    h(batch(spark, bets=[("x", "A", "B", 4, 1)]), 1)
    assert len(h.output(spark).collect()) == 2


def _versions(spark, rows):
    return spark.createDataFrame([(i, n, None, None, at(m), q) for i, n, m, q in rows],
                                 schemas.TEAM_HISTORY)


def test_team_state_upsert_ignores_stale_and_repeated_batches(spark, tmp_path):
    target = KeyedLog(str(tmp_path / "t"), ["id"], schemas.TEAM_HISTORY)
    newer = _versions(spark, [("A", "A2", 5, 2), ("B", "B1", 1, 3)])
    older = _versions(spark, [("A", "A1", 1, 1)])
    merge_team_state(target, spark, newer, 0)
    merge_team_state(target, spark, older, 1)
    merge_team_state(target, spark, newer, 2)
    assert target.read_batch(spark, 1).count() == 0
    assert target.read_batch(spark, 2).count() == 0
    assert {r.id: r.name for r in target.view(spark).collect()} == {"A": "A2", "B": "B1"}


def test_enriched_upsert_writes_only_changes(spark, tmp_path):
    target = KeyedLog(str(tmp_path / "e"), ["id", "seq"])
    rows = spark.createDataFrame([("x", 1, "A1"), ("y", 2, None)], "id string, seq long, name string")
    merge_enriched(target, spark, rows, 0)
    merge_enriched(target, spark, rows, 1)
    assert target.read_batch(spark, 1).count() == 0
    changed = spark.createDataFrame([("x", 1, "A1"), ("y", 2, "A0"), ("z", 3, None)],
                                    "id string, seq long, name string")
    merge_enriched(target, spark, changed, 2)
    assert sorted(r.id for r in target.read_batch(spark, 2).collect()) == ["y", "z"]
    assert sorted(tuple(r) for r in target.view(spark).collect()) == [
        ("x", 1, "A1"), ("y", 2, "A0"), ("z", 3, None)]


def test_kafka_options_and_full_match_topics(spark):
    s = KafkaSettings("broker:9092", group_id_prefix="enrich")
    opts = s.source_options("inbound-football-bets")
    assert opts["subscribePattern"] == "inbound-football-bets"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "enrich"
    assert s.sink_options("outbound-football-bets")["topic"] == "outbound-football-bets"
    df = spark.createDataFrame([("inbound-football-bets",), ("inbound-football-bets-dlq",),
                                ("inbound-tennis-bets",)], "topic string")
    kept = [r.topic for r in df.filter(full_match(df.topic, "inbound-football-bets")).collect()]
    assert kept == ["inbound-football-bets"]


def test_enrichment_writes_each_batch(spark, tmp_path):
    from pitenrich.streaming.enrich import MessageEnrichment, tagged_union
    h = MessageEnrichment(str(tmp_path))
    # Made-up messages: one team update each, then a bet naming both.
    team = [(None, b'{"id":"10","name":"N"}', "participant-data", 0, 0, at(0)),
            (None, b'{"id":"20","name":"M"}', "participant-data", 0, 1, at(0))]
    bet = [(None, b'{"id":"b1","home":{"id":"10"},"away":{"id":"20"}}', "inbound-football-bets", 0, 0, at(5))]
    env = schemas.MESSAGE
    h(tagged_union(spark.createDataFrame([], env), spark.createDataFrame(team, env)), 0)
    h(tagged_union(spark.createDataFrame(bet, env), spark.createDataFrame([], env)), 1)
    assert [h.sink.read_batch(spark, n).count() for n in (0, 1)] == [0, 1]


GOLDEN_TEAMS = [
    b'{"id":"10","name":"Benfica","players":["Cristiano Ronaldo","Messi","Mbappe","Neymar","Seferovic"],'
    b'"stats":{"scored":1354605,"yellows":2}}',
    '{"id":"20","name":"Porto","players":["Nanu","Carraça","Manafa","Zaidu","Claudio Ramos"],'
    '"stats":{"scored":0,"yellows":1303030}}'.encode("utf-8"),
]
GOLDEN_BET = b'{"id":"1234","stake":100.0,"outcome":"1","home":{"id":"10"},"away":{"id":"20"}}'
GOLDEN_OUT = {
    "id": "1234", "stake": 100.0, "outcome": "1",
    "home": {"id": "10", "name": "Benfica",
             "players": ["Cristiano Ronaldo", "Messi", "Mbappe", "Neymar", "Seferovic"],
             "stats": {"scored": 1354605, "yellows": 2}},
    "away": {"id": "20", "name": "Porto",
             "players": ["Nanu", "Carraça", "Manafa", "Zaidu", "Claudio Ramos"],
             "stats": {"scored": 0, "yellows": 1303030}},
}


def test_golden_scenario_through_the_streaming_job(spark, tmp_path):
    """Two team updates, then (in a later micro-batch) one bet: one exact record out."""
    import json

    from pitenrich.streaming.enrich import MessageEnrichment, tagged_union
    env = schemas.MESSAGE
    h = MessageEnrichment(str(tmp_path))
    teams = [(None, v, "participant-data", i, 0, at(0)) for i, v in enumerate(GOLDEN_TEAMS)]
    h(tagged_union(spark.createDataFrame([], env), spark.createDataFrame(teams, env)), 0)
    bet = [(None, GOLDEN_BET, "inbound-football-bets", 0, 7, at(0) + dt.timedelta(seconds=3))]
    h(tagged_union(spark.createDataFrame(bet, env), spark.createDataFrame([], env)), 1)
    out = h.output(spark).collect()
    assert len(out) == 1
    assert (out[0].topic, out[0].partition, out[0].offset) == ("inbound-football-bets", 0, 7)
    assert json.loads(out[0].value) == GOLDEN_OUT


def test_a_keyed_table_is_shuffled_before_it_is_sorted(spark, tmp_path):
    """A task that reads a large file does not have to sort all of it."""
    import contextlib
    import io
    log = KeyedLog(str(tmp_path), ["id"])
    log.write(spark.createDataFrame([(1, "a")], "id long, name string"), 0)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        log.view(spark).explain()
    plan = out.getvalue()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")
