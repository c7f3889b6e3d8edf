"""Hand-built histories covering the enrichment rules one at a time.

All bets, teams and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitenrich import schemas
from pitenrich.functions import json_codec
from pitenrich.plans import enrichment, messages

T0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def teams(spark, rows):
    """rows: (id, name, players, stats, minute, seq)"""
    return spark.createDataFrame(
        [(i, n, p, s, at(m), q) for i, n, p, s, m, q in rows], schemas.TEAM_HISTORY)


def bets(spark, rows):
    """rows: (id, stake, outcome, home_id, away_id, minute, seq); a side id of ... means no side."""
    def side(x):
        return None if x is ... else (x,)
    return spark.createDataFrame(
        [(i, s, o, side(h), side(a), at(m), q) for i, s, o, h, a, m, q in rows],
        schemas.WAGER_HISTORY)


def names(df, col="home_name"):
    return sorted((r["id"], r["seq"], r[col]) for r in df.collect())


GOLDEN_TEAMS = [
    ("10", "Benfica", ["Cristiano Ronaldo", "Messi", "Mbappe", "Neymar", "Seferovic"], (1354605, 2), 0, 1),
    ("20", "Porto", ["Nanu", "Carraça", "Manafa", "Zaidu", "Claudio Ramos"], (0, 1303030), 0, 2),
]


def test_golden_bet(spark):
    out = enrichment.enrich_bets(bets(spark, [("1234", 100.0, "1", "10", "20", 1, 1)]),
                                 teams(spark, GOLDEN_TEAMS)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.stake, r.outcome) == ("1234", 100.0, "1")
    assert (r.home_id, r.home_name, r.home_scored, r.home_yellows) == ("10", "Benfica", 1354605, 2)
    assert r.home_players == ["Cristiano Ronaldo", "Messi", "Mbappe", "Neymar", "Seferovic"]
    assert (r.away_id, r.away_name, r.away_scored, r.away_yellows) == ("20", "Porto", 0, 1303030)
    assert r.away_players == ["Nanu", "Carraça", "Manafa", "Zaidu", "Claudio Ramos"]


B = ("B", "B1", None, (0, 0), 0, 100)


def test_point_in_time_and_ties(spark):
    t = teams(spark, [B, ("A", "A1", None, None, 1, 1), ("A", "A2", None, None, 3, 2),
                      ("A", "A3", None, None, 5, 3), ("A", "A4", None, None, 5, 4)])
    b = bets(spark, [("x", 1.0, "1", "A", "B", 2, 10), ("y", 1.0, "1", "A", "B", 4, 11),
                     ("z", 1.0, "1", "A", "B", 3, 12), ("w", 1.0, "1", "A", "B", 5, 13)])
    got = names(enrichment.enrich_bets(b, t))
    # A version at the bet's instant counts; between two versions at one instant seq decides.
    assert got == [("w", 13, "A4"), ("x", 10, "A1"), ("y", 11, "A2"), ("z", 12, "A2")]


def test_late_landing_version_still_counts_by_time(spark):
    t = teams(spark, [B, ("A", "A2", None, None, 2, 5), ("A", "A1", None, None, 1, 9)])
    got = names(enrichment.enrich_bets(bets(spark, [("x", 1.0, "1", "A", "B", 3, 1)]), t))
    assert got == [("x", 1, "A2")]


def test_missing_team_policies(spark):
    t = teams(spark, [B, ("A", "A1", None, None, 2, 1)])
    b = bets(spark, [("early", 1.0, "1", "A", "B", 1, 1), ("nohome", 1.0, "1", ..., "B", 3, 2),
                     ("unknown", 1.0, "1", "Q", "B", 3, 3), ("ok", 1.0, "1", "A", "B", 3, 4)])
    assert names(enrichment.enrich_bets(b, t, "drop")) == [("ok", 4, "A1")]
    keep = {r.id: r for r in enrichment.enrich_bets(b, t, "keep").collect()}
    assert keep["early"].home_id == "A" and keep["early"].home_name is None
    assert keep["nohome"].home_id is None and keep["nohome"].away_name == "B1"
    assert keep["unknown"].home_id == "Q" and keep["unknown"].home_players is None
    with pytest.raises(Exception, match="bet id early, role HOME"):
        enrichment.enrich_bets(b.filter("id = 'early'"), t, "error").collect()


def test_whole_record_replacement_and_null_stats(spark):
    t = teams(spark, [B, ("A", "A1", ["p"], (5, 6), 1, 1), ("A", None, None, None, 2, 2)])
    r = enrichment.enrich_bets(bets(spark, [("x", 1.0, "1", "A", "B", 3, 1)]), t).first()
    assert (r.home_name, r.home_players, r.home_scored, r.home_yellows) == (None, None, None, None)


def test_same_team_twice_and_repeated_ids(spark):
    t = teams(spark, [("A", "A1", None, None, 1, 1), ("A", "A2", None, None, 3, 2)])
    b = bets(spark, [("x", 1.0, "1", "A", "A", 2, 1), ("x", 1.0, "1", "A", "A", 2, 1),
                     ("x", 2.0, "2", "A", "A", 4, 2)])
    got = sorted((r.id, r.seq, r.home_name, r.away_name, r.stake)
                 for r in enrichment.enrich_bets(b, t).collect())
    assert got == [("x", 1, "A1", "A1", 1.0), ("x", 2, "A2", "A2", 2.0)]


def test_ids_compare_exactly(spark):
    t = teams(spark, [B, ("10", "ten", None, None, 0, 1), (" 10", "blank", None, None, 0, 2)])
    b = bets(spark, [("x", 1.0, "1", "010", "B", 1, 1), ("y", 1.0, "1", " 10", "B", 1, 2)])
    assert names(enrichment.enrich_bets(b, t)) == [("y", 2, "blank")]


BAD = [b'{"id":', b"", None, b"null", b'[{"id":"1"}]', b"{}", b"{'id': '5'}", b"\xff\xfe{}",
       b'{"id":"1","stake":"ten"}', b'{"ID":"1"}', b'{"id":null}']
GOOD = [
    (b'{"id":"1234","stake":100.0,"outcome":"1","home":{"id":"10","x":1},"away":{"id":"20"},"x":1}',
     ("1234", 100.0, "1", ("10",), ("20",))),
    (b'{"id":"1234","stake":"100.0","outcome":"1","home":{"id":"10"},"away":{"id":"20"}}',
     ("1234", 100.0, "1", ("10",), ("20",))),
    (b'{"id":1830,"stake":7,"home":{},"away":null} trailing', ("1830", 7.0, None, (None,), None)),
    (b'{"id":"a","id":"b","stake":1}', ("b", 1.0, None, None, None)),
    (b'{"id":"\\u00e7a"}', ("ça", None, None, None, None)),
]


def test_bet_decoding_rules(spark):
    rows = [(i, v) for i, v in enumerate(BAD + [g for g, _ in GOOD])]
    df = spark.createDataFrame(rows, "i int, value binary")
    out = {r.i: r for r in df.select("i", json_codec.decode(F.col("value"), schemas.BET).alias("d"))
           .select("i", "d.malformed", "d.record").collect()}
    for i in range(len(BAD)):
        assert out[i].malformed is True and out[i].record is None, BAD[i]
    for j, (_, want) in enumerate(GOOD):
        r = out[len(BAD) + j]
        assert r.malformed is False
        rec = r.record
        got = (rec.id, rec.stake, rec.outcome, None if rec.home is None else tuple(rec.home),
               None if rec.away is None else tuple(rec.away))
        assert got == want


def test_team_int_rules(spark):
    vals = [b'{"id":"1","stats":{"scored":"7","yellows":12.9}}',
            b'{"id":"1","stats":{"scored":-3.7,"yellows":null}}',
            b'{"id":"1","stats":{"scored":2147483648,"yellows":1}}',
            b'{"id":"1","players":["a",null,"a",3]}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, value binary")
    out = {r.i: r for r in df.select("i", json_codec.decode(F.col("value"), schemas.PARTICIPANT)
                                     .alias("d")).select("i", "d.*").collect()}
    assert tuple(out[0].record.stats) == (7, 12)
    assert tuple(out[1].record.stats) == (-3, None)
    assert out[2].malformed is True
    assert out[3].record.players == ["a", None, "a", "3"]


def test_encoded_values_keep_nulls(spark):
    b = bets(spark, [("x", None, None, ..., "B", 1, 1)])
    v = json.loads(messages.encode_bets(b).first().value)
    assert v == {"id": "x", "stake": None, "outcome": None, "home": None, "away": {"id": "B"}}


def test_strict_run_writes_nothing_when_it_fails(spark, tmp_path):
    import os
    t = teams(spark, [B, ("A", "A1", None, None, 2, 1)])
    b = bets(spark, [("ok", 1.0, "1", "A", "B", 3, 1), ("early", 1.0, "1", "A", "B", 1, 2)])
    out = str(tmp_path / "strict")
    with pytest.raises(Exception, match="bet id early"):
        enrichment.enrich_bets(b, t, "error").write.parquet(out)
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]
    assert written == []
    ok = enrichment.enrich_bets(b.filter("id = 'ok'"), t, "error")
    assert [r.id for r in ok.collect()] == ["ok"]
