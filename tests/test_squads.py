"""Stake by squad against brute force, also when one team has most of the bets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich import schemas
from pitenrich.plans import squads
from pitenrich.plans.sql import reference_sql
from pitenrich.sources import tables

REPORTS = [squads.stake_around_squad_changes, squads.player_exposure]


@pytest.mark.parametrize("report", REPORTS)
@pytest.mark.parametrize("name,target_rows", [("sf0001", 50), ("odd", 2_000_000), ("sf001", 2_000_000)])
def test_against_brute_force(spark, request, report, name, target_rows):
    """The small buckets split every team over many tasks."""
    folder = request.getfixturevalue(name)
    got = rows_of_spark(report(tables.wagers(spark, folder), tables.team_versions(spark, folder), target_rows=target_rows))
    want = rows_of_duck(duck(folder), reference_sql(report.__name__))
    assert want and got == want, diff(got, want)


def test_sums_stay_exact_after_large_stakes(spark):
    """Made up for the test: a huge stake long before the change leaves no rounding error."""
    at = lambda day: F.timestamp_seconds(F.lit(86400 * day))
    bet = lambda seq, stake, day: spark.range(1).select(
        F.lit("b").alias("id"), F.lit(stake).alias("stake"), F.lit("1").alias("outcome"), F.struct(F.lit("t").alias("id")).alias("home"),
        F.lit(None).cast("struct<id:string>").alias("away"), at(day).alias("ts"), F.lit(seq).cast("long").alias("seq"))
    team = lambda seq, player, day: spark.range(1).select(
        F.lit("t").alias("id"), F.lit("n").alias("name"), F.array(F.lit(player)).alias("players"),
        F.lit(None).cast("struct<scored:int,yellows:int>").alias("stats"), at(day).alias("ts"), F.lit(seq).cast("long").alias("seq"))
    bets = bet(1, 1e15, 10).unionByName(bet(2, 0.01, 99.5)).unionByName(bet(3, 0.02, 100))
    row = squads.stake_around_squad_changes(bets, team(1, "a", 1).unionByName(team(2, "b", 100))).collect()
    assert [tuple(r)[3:] for r in row] == [(1, 0.01, 1, 0.02)]


def test_legs_are_added_up_without_their_squads(spark, sf0001, capsys):
    """With a list of players beside them, the legs of a task would have to be sorted first."""
    squads.player_exposure(tables.wagers(spark, sf0001), tables.team_versions(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[participantId" in plan and "SortAggregate(key=[participantId" not in plan


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables(spark, report):
    assert report(spark.createDataFrame([], schemas.WAGER_HISTORY), spark.createDataFrame([], schemas.TEAM_HISTORY)).count() == 0
