"""Repairs against their definitions, worked out row by row."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from compare import diff, rows_of_spark
from pitenrich.functions import json_codec
from pitenrich.operators.asof import asof_join
from pitenrich.operators.roles import split_roles
from pitenrich.plans import enrichment, messages, repairs
from pitenrich.sources import tables, topics


@pytest.fixture(scope="module", params=["sf0001", "odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dead_letters(spark, folder, tmp_path):
    bets, teams = tables.wager_messages(spark, folder), tables.team_messages(spark, folder)
    got = {(r.partition, r.offset): r for r in repairs.recover_dead_letters(bets, teams, str(tmp_path)).collect()}
    published = {json.loads(r.value)["id"] for r in messages.replay_enrich_messages_job(spark, folder).collect()}
    letters = json_codec.decode_bets(topics.select_topics(bets, repairs.DEAD_LETTERS), keep=("partition", "offset", "timestamp")).collect()
    history = defaultdict(list)
    for t in messages.source_participants_job(spark, folder).collect():
        history[t.id].append((t.timestamp, t.partition, t.offset, t.name))
    current = lambda side, at: side and max((v for v in history[side.id] if v[0] <= at), key=lambda v: v[:3], default=None)
    recovered = set()
    assert len(got) == len(letters)
    for r in sorted(letters, key=lambda r: (r.timestamp, r.partition, r.offset)):
        row, sides = got[r.partition, r.offset], [current(s, r.timestamp) for s in (r.home, r.away)]
        status = ("malformed" if r.malformed else "already_published" if r.id in published else "unmatched" if not all(sides)
                  else "repeated" if r.id in recovered else "recovered")
        assert (row.status, row.id) == (status, r.id)
        if status == "recovered":
            recovered.add(r.id)
            value = json.loads(row.value)
            assert value["id"] == r.id and [value[s]["name"] for s in ("home", "away")] == [v[3] for v in sides]
        else:
            assert row.value is None
    outbox = lambda: sorted(bytes(r.key).decode() for r in spark.read.parquet(f"{tmp_path}/outbox").collect())
    assert outbox() == sorted(recovered)
    repairs.recover_dead_letters(bets, teams, str(tmp_path))    # a second run publishes nothing more
    assert outbox() == sorted(recovered)


def test_recalled_team_data(spark, folder):
    bets, versions = tables.wagers(spark, folder), tables.team_versions(spark, folder)
    since, until = repairs.FAULTY_WEEK
    remaining = versions.filter((versions.ts < since) | (versions.ts >= until))
    was, now = (rows_of_spark(enrichment.enrich_bets(bets, v, "keep")) for v in (versions, remaining))
    got, want = rows_of_spark(repairs.recall_team_data_job(spark, folder)), now - was
    assert want and got == want, diff(got, want)


def test_bets_are_found_without_team_data(spark, folder):
    """A join that asks for no columns of a version attaches its place only."""
    legs = split_roles(tables.wagers(spark, folder))
    found = asof_join(legs, tables.team_versions(spark, folder), left_key="participantId", left_time="ts", payload=[])
    assert found.schema["version"].dataType.fieldNames() == ["version_ts", "version_seq"]


def test_rekeyed_topic(spark, folder):
    rows = repairs.rekey_team_topic_job(spark, folder).collect()
    source = {(r.partition, r.offset): r for r in messages.source_participants_job(spark, folder).collect()}
    raw = {(r.partition, r.offset): bytes(r.value) for r in topics.select_topics(tables.team_messages(spark, folder), topics.TEAM_TOPICS).filter("value is not null").collect()}
    assert {(r.source_partition, r.source_offset): (r.key, r.timestamp) for r in rows} == {k: (r.id, r.timestamp) for k, r in source.items()}
    assert len(rows) == len(source) and all(bytes(r.value) == raw[r.source_partition, r.source_offset] for r in rows)
    homes, offsets, updates = defaultdict(set), defaultdict(list), defaultdict(list)
    for r in rows:
        homes[r.key].add(r.partition)
        offsets[r.partition].append(r.offset)
        updates[r.key].append((r.timestamp, r.source_partition, r.source_offset, r.offset))
    assert all(len(p) == 1 for p in homes.values()) and set(offsets) == {0, 1}
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert all([u[3] for u in sorted(us)] == sorted(u[3] for u in us) for us in updates.values())
