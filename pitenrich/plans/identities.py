"""Teams that feeds record under several ids, whose updates an exact id match misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich.operators import changelog
from pitenrich.operators.similarity import connected_groups, similar_sets
from pitenrich.sources import tables

SHARED_SQUAD = 0.5  # part of two squads' players that must be in both


def resolve_team_ids(versions: DataFrame, similarity: float = SHARED_SQUAD) -> DataFrame:
    """Ids whose current squads show them to be one team, each with the team's main id.

    Ids are linked if enough of their players are the same, and all that are linked,
    also through others, are one team. Its main id is the one with the most versions,
    or the smallest of those. Ids without players are linked to none, and ids that
    stand alone are left out.
    """
    squads = changelog.latest_per_key(versions.select("id", "players", "ts", "seq")).select(
        "id", F.array_sort(changelog.squad_set(F.col("players"))).alias("members")).filter(F.size("members") > 0)
    # Ids with equal squads are linked to the first of them, and only that one is compared with others.
    first = squads.groupBy("members").agg(F.min("id").alias("first"))
    groups = connected_groups(similar_sets(first.select(F.col("first").alias("id"), "members"), similarity))
    teams = squads.join(first, "members").join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("group", "first").alias("team"))
    counted = teams.join(tables.distinct_versions(versions).groupBy("id").agg(F.count("*").alias("versions")), "id")
    main = counted.groupBy("team").agg(F.min(F.struct(-F.col("versions"), "id")).getField("id").alias("main_id"), F.count("*").alias("ids"))
    return counted.join(main.filter("ids > 1"), "team").select("id", "main_id", "versions")


def resolve_team_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_team_ids(tables.team_versions(spark, folder))
