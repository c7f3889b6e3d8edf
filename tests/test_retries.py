"""Repeated runs, missing bases, split streams and tables in part files lose no rows."""

from __future__ import annotations

import pytest

from compare import diff, rows_of_spark
from pitenrich import schemas
from pitenrich.functions import json_codec
from pitenrich.plans import enrichment, upserts
from pitenrich.session import scratch_dir
from pitenrich.sources import tables
from pitenrich.streaming import jobs
from pitenrich.streaming.keyed_log import KeyedLog


def test_a_run_applied_again_under_its_number_changes_nothing(spark, sf0001):
    versions, wagers = tables.team_versions(spark, sf0001).limit(200), tables.wagers(spark, sf0001).limit(200)
    teams = KeyedLog(scratch_dir(spark, "teams"), ["id"], schemas.TEAM_HISTORY)
    bets = KeyedLog(scratch_dir(spark, "bets"), ["id", "seq"])
    seen = []
    for _ in range(2):
        upserts.merge_team_state(teams, spark, versions, 0)
        upserts.merge_enriched(bets, spark, enrichment.enrich_bets(wagers, versions, "keep"), 0)
        seen.append((rows_of_spark(teams.view(spark)), rows_of_spark(bets.view(spark))))
    assert seen[0] == seen[1] and all(seen[0])


def test_a_missing_base_is_made_up_for_by_batches(spark):
    log = KeyedLog(scratch_dir(spark, "log"), ["id"], compact_every=2)
    for batch in range(5):
        log.write(spark.createDataFrame([(batch,)], "id long"), batch)
        if batch == 1:
            log.maybe_compact(spark, batch)
    assert sorted(r.id for r in log.read_all(spark, upto=4).collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("job", [jobs.stream_merge_roles_job, jobs.stream_orphan_timeout_job])
def test_legs_split_by_hash_give_the_same_rows(spark, sf0001, job):
    legs, split = tables.leg_events(spark, sf0001), scratch_dir(spark, "split")
    legs.repartition(4, "ts").write.parquet(f"{split}/leg_events.parquet")
    one_by_one = jobs.sources.table_stream
    try:
        jobs.sources.table_stream = lambda *a: one_by_one(*a, max_files_per_trigger=1)
        got = rows_of_spark(job(spark, split))
    finally:
        jobs.sources.table_stream = one_by_one
    want = rows_of_spark(job(spark, sf0001))
    assert want and got == want, diff(got, want)


def test_values_that_do_not_convert_are_malformed(spark):
    # Made-up messages: Java number suffixes, hexadecimal floats, containers where text belongs.
    values = ['{"id": "1", "stake": "12d"}', '{"id": "1", "stake": "0x1p3"}', '{"id": ["x"]}', '{"id": "1", "outcome": {"a": 1}}',
              '{"id": "1", "home": {"id": [1]}}', '{"id": "[\\"x\\"]", "stake": "12.5"}']
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = rows.select("i", json_codec.decode(rows.value, schemas.BET).alias("d")).orderBy("i").collect()
    assert [r.d.malformed for r in got] == [True] * 5 + [False]
