"""Message decoding, topic selection, quarantine and log checks."""

from __future__ import annotations

from collections import Counter

import pytest

import reference_decoder as ref
from compare import diff, norm, rows_of_spark
from pitenrich import schemas
from pitenrich.functions import json_codec
from pitenrich.plans import messages
from pitenrich.sources import tables


def _reference(spark, folder, table, decoder):
    rows = tables.read_table(spark, folder, table).select("topic", "partition", "offset", "value").collect()
    return Counter(tuple(norm(x) for x in (r.topic, r.partition, r.offset) + decoder(r.value))
                   for r in rows)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_decode_bets_matches_reference_decoder(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(messages.json_decode_bets_job(spark, folder))
    want = _reference(spark, folder, "wager_messages", ref.decode_bet)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_decode_participants_matches_reference_decoder(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(messages.json_decode_participants_job(spark, folder))
    want = _reference(spark, folder, "team_messages", ref.decode_participant)
    assert got == want, diff(got, want)


def _messages(spark, folder, table):
    return tables.read_table(spark, folder, table).collect()


def _full(topic, name):
    return topic == name


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_sources_keep_valid_messages_of_exact_topics(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(messages.source_bets_job(spark, folder))
    want = Counter()
    for r in _messages(spark, folder, "wager_messages"):
        d = ref.decode_bet(r.value)
        if _full(r.topic, "inbound-football-bets") and not d[0]:
            want[tuple(norm(x) for x in (r.topic, r.partition, r.offset, r.timestamp) + d[1:])] += 1
    assert got == want, diff(got, want)
    got = rows_of_spark(messages.source_participants_job(spark, folder))
    want = Counter()
    for r in _messages(spark, folder, "team_messages"):
        d = ref.decode_participant(r.value)
        if _full(r.topic, "participant-data") and not d[0]:
            want[tuple(norm(x) for x in (r.topic, r.partition, r.offset, r.timestamp) + d[1:])] += 1
    assert got == want, diff(got, want)


def test_quarantine_holds_every_malformed_message_unchanged(spark, odd):
    got = rows_of_spark(messages.quarantine_bad_messages_job(spark, odd))
    want = Counter()
    for table, decoder in (("wager_messages", ref.decode_bet), ("team_messages", ref.decode_participant)):
        for r in _messages(spark, odd, table):
            if decoder(r.value)[0]:
                want[tuple(norm(x) for x in (table, r.topic, r.partition, r.offset, r.value))] += 1
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


def test_encoded_bets_decode_back_exactly(spark, odd):
    import json
    enc = messages.json_encode_bets_job(spark, odd).collect()
    occ = {(r.id, r.seq): r for r in tables.distinct_occurrences(tables.wagers(spark, odd)).collect()}
    assert len(enc) == len(occ)
    for r in enc:
        o = json.loads(r.value)
        assert sorted(o) == ["away", "home", "id", "outcome", "stake"]
        d = ref.decode_bet(r.value.encode())
        src = occ[(r.id, r.seq)]
        assert d[0] is False
        assert d[1:] == (src.id, src.stake, src.outcome,
                         None if src.home is None else (src.home.id,),
                         None if src.away is None else (src.away.id,))


def test_unknown_field_report_matches_reference(spark, sf001):
    got = rows_of_spark(messages.unknown_field_report_job(spark, sf001))
    want = Counter()
    for table in ("wager_messages", "team_messages"):
        known = set(messages.KNOWN_FIELDS[table])
        counts = Counter()
        for r in _messages(spark, sf001, table):
            try:
                o = ref.parse_object(r.value)
            except ref.Bad:
                continue
            for k in set(o) - known:
                counts[(r.topic, k)] += 1
        for (topic, k), n in counts.items():
            want[(topic, k, n)] += 1
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


def _team_records(spark, folder):
    teams = {}
    for r in _messages(spark, folder, "team_messages"):
        d = ref.decode_participant(r.value)
        if r.topic == "participant-data" and not d[0]:
            teams.setdefault(d[1], []).append(((r.timestamp, r.partition, r.offset), d[1:]))
    for v in teams.values():
        v.sort(key=lambda x: x[0])
    return teams


def test_compacted_changelog_is_latest_valid_record(spark, odd):
    import json
    got = {r.id: r for r in messages.compact_team_changelog_job(spark, odd).collect()}
    teams = _team_records(spark, odd)
    assert set(got) == set(teams)
    for tid, versions in teams.items():
        (ts, p, o), rec = versions[-1]
        row = got[tid]
        assert (row.timestamp, row.partition, row.offset) == (ts, p, o)
        val = json.loads(row.value)
        assert sorted(val) == ["id", "name", "players", "stats"]
        stats = None if rec[3] is None else {"scored": rec[3][0], "yellows": rec[3][1]}
        assert val == {"id": rec[0], "name": rec[1],
                       "players": None if rec[2] is None else list(rec[2]), "stats": stats}


def replay_reference(spark, folder):
    """Brute-force replay: every valid football bet message with both sides matched."""
    import bisect
    teams = _team_records(spark, folder)
    keys = {t: [k for k, _ in v] for t, v in teams.items()}
    out = {}
    for r in _messages(spark, folder, "wager_messages"):
        d = ref.decode_bet(r.value)
        if r.topic != "inbound-football-bets" or d[0]:
            continue
        sides = []
        for side in (d[4], d[5]):
            tid = None if side is None else side[0]
            if tid is None or tid not in teams:
                break
            i = bisect.bisect_right(keys[tid], (r.timestamp, 1 << 40, 1 << 62)) - 1
            if i < 0:
                break
            rec = teams[tid][i][1]
            stats = rec[3] or (None, None)
            sides.append({"id": tid, "name": rec[1], "players": None if rec[2] is None else list(rec[2]),
                          "stats": {"scored": stats[0], "yellows": stats[1]}})
        if len(sides) == 2:
            out[(r.topic, r.partition, r.offset)] = {
                "id": d[1], "stake": d[2], "outcome": d[3], "home": sides[0], "away": sides[1]}
    return out


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_replay_matches_brute_force(spark, request, dataset):
    import json
    folder = request.getfixturevalue(dataset)
    got = {(r.topic, r.partition, r.offset): json.loads(r.value)
           for r in messages.replay_enrich_messages_job(spark, folder).collect()}
    want = replay_reference(spark, folder)
    assert len(want) > 0
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:2], [got[k] for k in bad[:2]], [want[k] for k in bad[:2]])


def test_sink_roundtrip_returns_the_enriched_bets(spark, sf0001):
    import json
    from pitenrich.plans import enrichment
    back = messages.sink_roundtrip_job(spark, sf0001).collect()
    flat = enrichment.enrich_bets_job(spark, sf0001).collect()
    assert {r.topic for r in back} == {"outbound-football-bets"}
    assert all(r.key is None for r in back)

    def nested(r):
        def side(p):
            return {"id": r[f"{p}_id"], "name": r[f"{p}_name"], "players": r[f"{p}_players"],
                    "stats": {"scored": r[f"{p}_scored"], "yellows": r[f"{p}_yellows"]}}
        return json.dumps({"id": r.id, "stake": r.stake, "outcome": r.outcome,
                           "home": side("home"), "away": side("away")}, sort_keys=True)
    assert Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in back) == Counter(
        nested(r) for r in flat)


def test_text_fields_reject_nested_values_whatever_keys_repeat(spark):
    """Made-up messages: a string may look like an array, but an array or object is no string."""
    bets = {b'{"id":["x"],"outcome":"a","outcome":"b"}': True, b'{"id":"[x]","outcome":"a","outcome":"b"}': False,
            b'{"id":"{}","home":{"id":{"a":1,"a":2}}}': True, b'{"id":"a","home":{"id":"[1]"}} tail': False}
    teams = {b'{"id":"1","players":["a",["b"]]}': True, b'{"id":"1","players":["a","[b]",null]}': False,
             b'{"id":"1","players":["a",{"b":1,"b":2}]}': True, b'{"id":"1","players":["[x",3]}': False, b'{"id":"1","players":[]}': False}
    for values, schema in ((bets, schemas.BET), (teams, schemas.PARTICIPANT)):
        df = spark.createDataFrame([(v,) for v in values], "value binary")
        got = {bytes(r.value): r.malformed for r in df.select("value", json_codec.decode(df.value, schema).malformed.alias("malformed")).collect()}
        assert got == values
