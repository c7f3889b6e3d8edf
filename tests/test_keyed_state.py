"""What running streams report and what they keep."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pitenrich import schemas
from pitenrich.session import scratch_dir
from pitenrich.sources import tables
from pitenrich.streaming import jobs, stateful

START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def leg(bet, role, minutes):
    """A made-up leg, so many minutes after the start."""
    return {"betId": bet, "bet_seq": 1, "visitingCondition": role, "participantId": role[0], "ts": START + dt.timedelta(minutes=minutes)}


def run(spark, query, batches):
    """Rows that a query emits in each batch of legs, and its state at the end."""
    root, emitted = scratch_dir(spark, "legs"), []
    for legs in batches:
        spark.createDataFrame([{f.name: row.get(f.name) for f in schemas.LEG_EVENT.fields} for row in legs], schemas.LEG_EVENT).coalesce(1).write.mode(
            "append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schemas.LEG_EVENT).parquet(f"{root}/in")
        rows = []
        jobs.run_until_consumed(query(stream), lambda df, _: rows.extend(df.collect()), f"{root}/checkpoint")
        emitted.append(rows)
    return emitted, spark.read.format("statestore").load(f"{root}/checkpoint").select("value.groupState.*").collect()


def test_an_orphan_is_reported_once_event_time_is_an_hour_past_it(spark):
    emitted, state = run(spark, lambda legs: jobs.expired_legs(legs, buckets=1), [
        [leg("alone", "HOME", 0), leg("pair", "AWAY", 1)],
        [leg("pair", "HOME", 50), leg("later", "AWAY", 59)],
        [leg("clock", "HOME", 61)],
        [leg("alone", "AWAY", 90), leg("pair", "HOME", 95)],        # a late partner, and a leg delivered again
        [leg("clock", "AWAY", 300)]])
    assert [sorted(r.betId for r in rows) for rows in emitted] == [[], [], ["alone"], [], ["alone", "clock", "clock", "later"]]
    assert all("alone" not in row.legs for row in state)
    reported = spark.createDataFrame([r for rows in emitted for r in rows], stateful.WAITING_LEG)
    assert {(r.betId, r.visitingCondition, r.partner_late) for r in jobs.orphans(reported).collect()} == {
        ("alone", "HOME", True), ("later", "AWAY", False), ("clock", "HOME", True)}


def test_pairs_leave_the_state(spark, sf0001):
    legs = tables.leg_events(spark, sf0001).filter(F.col("visitingCondition").isNotNull())
    rows = [r.asDict() for r in legs.collect()]
    merge = lambda stream: stream.filter(F.col("visitingCondition").isNotNull()).groupBy("betId", "bet_seq").applyInPandasWithState(
        stateful.merge_pair(), stateful.MERGED_OUTPUT, stateful.MERGE_STATE, "append", GroupStateTimeout.NoTimeout)
    emitted, state = run(spark, merge, [rows])
    alone = legs.groupBy("betId", "bet_seq").agg(F.count_distinct("visitingCondition").alias("n")).filter("n = 1").count()
    assert len(state) == alone > 0 and len(emitted[0]) > 200


def test_pairing_calls_python_for_buckets_of_occurrences(spark):
    """Made-up legs; the earliest copy of a role counts, also if it comes last or has waited."""
    emitted, state = run(spark, lambda legs: jobs.paired_legs(legs, buckets=1), [
        [leg("a", "HOME", 5), leg("b", "AWAY", 6), leg("c", "HOME", 7), leg("c", "AWAY", 8)],
        [leg("a", "AWAY", 1), leg("a", "HOME", 9), leg("d", "HOME", 2)],
        [leg("b", "HOME", 0), leg("d", "AWAY", 3)]])
    assert [sorted((r.id, r.home_id, r.away_id) for r in rows) for rows in emitted if rows] == [
        [("c", "H", "A")], [("a", "H", "A")], [("b", "H", "A"), ("d", "H", "A")]]
    assert state == []
    held = run(spark, lambda legs: jobs.paired_legs(legs, buckets=1), [[leg(str(i), "HOME", i) for i in range(50)]])[1]
    assert len(held) == 1 and len(json.loads(held[0].legs)) == 50


def test_retries_are_found_late_and_old_messages_forgotten(spark):
    """Made-up messages, minute by minute; the third lands late and turns the second into a retry."""
    message = lambda offset, minutes, value="a": {"topic": "t", "partition": 0, "offset": offset, "value": value.encode(),
                                                  "timestamp": START + dt.timedelta(minutes=minutes)}
    root, emitted = scratch_dir(spark, "retries"), []
    for rows in [[message(0, 0), message(1, 15)], [message(2, 8)], [message(3, 100, "b")], [message(4, 101)]]:
        spark.createDataFrame([{"key": None, **row} for row in rows], schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{root}/in")
        decided = jobs.retry_decisions(spark.readStream.schema(schemas.MESSAGE).parquet(f"{root}/in"), late_us=30 * 60_000_000, buckets=1)
        jobs.run_until_consumed(decided, lambda df, _: emitted.append(sorted((r.offset, r._deleted) for r in df.collect())), f"{root}/checkpoint")
    assert [rows for rows in emitted if rows] == [[(0, False), (1, False)], [(1, True), (2, True)], [(3, False)], [(4, False)]]
    state = spark.read.format("statestore").load(f"{root}/checkpoint").select("value.groupState.messages").collect()
    assert [sum(map(len, json.loads(r.messages).values())) for r in state] == [2]
