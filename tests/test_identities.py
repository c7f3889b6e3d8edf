"""Teams under several ids against brute force, and links against all pairs of small sets."""

from __future__ import annotations

import random

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich import schemas
from pitenrich.operators.similarity import connected_groups, similar_sets
from pitenrich.plans import identities
from pitenrich.plans.sql import reference_sql


@pytest.mark.parametrize("name", ["sf0001", "sf001", "odd"])
def test_against_brute_force(spark, request, name):
    folder = request.getfixturevalue(name)
    got = rows_of_spark(identities.resolve_team_ids_job(spark, folder))
    want = rows_of_duck(duck(folder), reference_sql("resolved_team_ids"))
    assert got == want, diff(got, want)
    assert want or name != "sf001"


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 1.0])
def test_links_equal_all_pairs(spark, similarity):
    pick = random.Random(7)
    sets = {i: frozenset(pick.sample("abcdefghij", pick.randrange(1, 9))) for i in range(80)}
    got = {tuple(r) for r in similar_sets(spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, members array<string>"), similarity).collect()}
    assert got == {(i, j) for i in sets for j in sets if i < j and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) - 1e-9}


def test_groups_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55)]
    got = {r.id: r.group for r in connected_groups(spark.createDataFrame(links, "id long, other long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 50 for i in (50, 55, 60)}


def test_empty_table(spark):
    assert identities.resolve_team_ids(spark.createDataFrame([], schemas.TEAM_HISTORY)).count() == 0
