"""Enrichment in landing order against brute force, however the feed is cut into runs and buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich import schemas
from pitenrich.plans import landing
from pitenrich.plans.sql import reference_sql
from pitenrich.sources import tables


@pytest.fixture(scope="module", params=["sf0001", "odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_late_bet_report(spark, folder):
    want = rows_of_duck(duck(folder), reference_sql("late_landing_legs"))
    got = rows_of_spark(landing.late_bet_report_job(spark, folder))
    assert want and got == want, diff(got, want)


def test_corrections_in_two_runs(spark, folder):
    want = rows_of_duck(duck(folder), reference_sql("bet_revisions"))
    got = rows_of_spark(landing.publish_bet_corrections_job(spark, folder))
    assert max(row[2] for row in want) > 1 and got == want, diff(got, want)


def test_small_buckets_for_every_team(spark, sf0001):
    bets, teams = tables.feeds(spark, sf0001)
    con = duck(sf0001)
    got = rows_of_spark(landing.revisions(bets, teams, target_rows=4))
    want = rows_of_duck(con, reference_sql("bet_revisions"))
    assert got == want, diff(got, want)
    got = rows_of_spark(landing.late_bet_report(bets, teams, target_rows=4))
    want = rows_of_duck(con, reference_sql("late_landing_legs"))
    assert got == want, diff(got, want)


def test_runs_go_on_where_the_last_one_stopped(spark, sf0001, tmp_path):
    bets, teams = tables.feeds(spark, sf0001)
    stops = [r[0] for r in bets.select("seq").orderBy("seq").collect()][100::150]
    before = None
    for stop in [*stops, None]:
        published = landing.publish_corrections(bets, teams, str(tmp_path), stop)
        rows = rows_of_spark(published)
        assert before is None or not before - rows     # nothing published goes away or changes
        assert stop is None or all(row[3] <= stop for row in rows)
        before = rows
    want = rows_of_duck(duck(sf0001), reference_sql("bet_revisions"))
    assert before == want, diff(before, want)
    assert rows_of_spark(landing.publish_corrections(bets, teams, str(tmp_path))) == want   # nothing new


def test_the_last_revision_is_the_enrichment_by_time(spark, sf0001):
    from pitenrich.plans.enrichment import enrich_bets
    bets, teams = tables.feeds(spark, sf0001)
    found = landing.revisions(bets, teams)
    columns = [c for c in found.columns if c not in ("revision", "known_seq")]
    last = found.groupBy("seq").agg(F.max_by(F.struct(*columns), "revision").alias("r")).select("r.*")
    assert rows_of_spark(last) == rows_of_spark(enrich_bets(bets, teams, "keep").select(*columns))


def test_empty_feeds(spark, tmp_path):
    bets, teams = spark.createDataFrame([], schemas.WAGER_HISTORY), spark.createDataFrame([], schemas.TEAM_HISTORY)
    assert landing.late_bet_report(bets, teams).count() == 0 == landing.revisions(bets, teams).count()


def test_team_data_is_looked_up_once_for_each_order(spark, sf0001):
    plan = landing.revisions(*tables.feeds(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [last(") == 1  # the one left places versions out of order
