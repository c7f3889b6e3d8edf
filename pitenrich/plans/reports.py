"""Reports over bets, team changelogs and enriched legs.

Each report is a pure DataFrame function plus a ``*_job(spark, folder)`` that
reads the tables. Totals use aggregates with a map-side partial step, so a hot
team is pre-reduced in every task before the shuffle; ordered per-team work
goes through the bucketed scans of ``changelog``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich.operators import changelog
from pitenrich.operators.roles import merge_roles, participant_struct, single_role_groups, split_roles
from pitenrich.sources import tables

# End of the season covered by the daily team report (a UTC calendar day).
SEASON_LAST_DAY = dt.date(2026, 12, 31)
# Instant of the default team snapshot.
SNAPSHOT_INSTANT = dt.datetime(2026, 10, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


# --- bets ----------------------------------------------------------------------------


def team_legs(bets: DataFrame) -> DataFrame:
    """Legs of distinct bet occurrences that name a team."""
    legs = split_roles(tables.distinct_occurrences(bets))
    return legs.filter(F.col("participantId").isNotNull())


def stake_exposure(bets: DataFrame) -> DataFrame:
    """Stake and leg count per team, role and picked outcome (as stored)."""
    return (team_legs(bets)
            .groupBy(F.col("participantId").alias("team_id"), "visitingCondition", "outcome")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.coalesce(F.sum("stake"), F.lit(0.0)).alias("total_stake")))


def top_teams_by_stake(bets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` teams carrying the most stake over both roles (ties by team id).

    The ranking is a top-k (``orderBy`` + ``limit``): each task keeps its best
    ``n`` and only those reach the final merge.
    """
    totals = (team_legs(bets).groupBy(F.col("participantId").alias("team_id"))
              .agg(F.coalesce(F.sum("stake"), F.lit(0.0)).alias("total_stake"),
                   F.count(F.lit(1)).alias("legs")))
    top = totals.orderBy(F.col("total_stake").desc(), F.col("team_id").asc()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("total_stake").desc(), F.col("team_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "team_id",
                      "total_stake", "legs")


def approx_distinct_bets(bets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct bet ids per team over both roles (HyperLogLog sketches).

    The sketch lists small sets exactly and has a standard error below 1% for large ones.

    Sketches merge map-side, so a hot team costs one small sketch per task.
    Copies and resent ids count once by construction, so no de-duplication
    shuffle is needed.
    """
    legs = split_roles(bets).filter(F.col("participantId").isNotNull())
    return (legs.groupBy(F.col("participantId").alias("team_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("betId", lg_k)).cast("double").alias("distinct_bets")))


def approx_stake_quantiles(bets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile stake per home team.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most n / ``accuracy``.
    """
    occ = tables.distinct_occurrences(bets).filter(
        F.col("home.id").isNotNull() & F.col("stake").isNotNull())
    q = F.percentile_approx("stake", [0.5, 0.99], accuracy)
    return (occ.groupBy(F.col("home.id").alias("team_id")).agg(q.alias("_q"))
            .select("team_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def repeated_bet_ids(bets: DataFrame) -> DataFrame:
    """Bet ids that landed as more than one occurrence, and whether they disagree."""
    occ = tables.distinct_occurrences(bets)
    body = F.struct("stake", "outcome", "home", "away")
    return (occ.groupBy("id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.countDistinct(body).alias("_bodies"))
            .filter(F.col("occurrences") > 1)
            .select("id", "occurrences", "first_seq", "last_seq",
                    (F.col("_bodies") > 1).alias("fields_differ")))


# --- team changelog ---------------------------------------------------------------------


def flat_state(df: DataFrame) -> DataFrame:
    """Team state columns: id, name, players, scored, yellows, version_ts, version_seq."""
    return df.select("id", "name", "players", F.col("stats.scored").alias("scored"),
                     F.col("stats.yellows").alias("yellows"), F.col("ts").alias("version_ts"),
                     F.col("seq").alias("version_seq"))


def latest_state(versions: DataFrame) -> DataFrame:
    return flat_state(changelog.latest_per_key(versions))


def state_at(versions: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    lit = instant if isinstance(instant, Column) else F.lit(instant)
    return flat_state(changelog.snapshot_at(versions, lit))


# --- enriched legs --------------------------------------------------------------------


def _roles_known(legs: DataFrame) -> DataFrame:
    return legs.filter(F.col("visitingCondition").isNotNull())


def merge_leg_events(legs: DataFrame) -> DataFrame:
    """One nested bet per (betId, bet_seq) with both roles; earliest leg per role wins."""
    side = participant_struct(F.col("participantId"), F.col("name"), F.col("players"),
                              F.col("scored"), F.col("yellows"))
    merged = merge_roles(_roles_known(legs), ["betId", "bet_seq"], side,
                         order=F.col("ts"))
    return merged.select(F.col("betId").alias("id"), "bet_seq", "stake", "outcome", "home", "away")


def orphan_legs(legs: DataFrame) -> DataFrame:
    """Every leg of an occurrence that has legs of only one role."""
    known = _roles_known(legs)
    lonely = single_role_groups(known, ["betId", "bet_seq"])
    return known.join(lonely, ["betId", "bet_seq"], "left_semi").select(
        "betId", "bet_seq", "visitingCondition", "participantId", "ts")


# --- jobs -------------------------------------------------------------------------------


def stake_exposure_by_team_job(spark: SparkSession, folder: str) -> DataFrame:
    return stake_exposure(tables.wagers(spark, folder))


def top_teams_by_stake_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_teams_by_stake(tables.wagers(spark, folder))


def approx_distinct_bets_per_team_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_bets(tables.wagers(spark, folder))


def approx_stake_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_stake_quantiles(tables.wagers(spark, folder))


def repeated_bet_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_bet_ids(tables.wagers(spark, folder))


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state(tables.team_versions(spark, folder))


def team_snapshot_at_job(spark: SparkSession, folder: str,
                         instant: dt.datetime = SNAPSHOT_INSTANT) -> DataFrame:
    return state_at(tables.team_versions(spark, folder), instant)


def team_version_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    versions = tables.distinct_versions(tables.team_versions(spark, folder))
    return changelog.validity_intervals(versions)


def late_team_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    versions = tables.distinct_versions(tables.team_versions(spark, folder))
    return changelog.late_versions(versions)


def stats_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.stats_changes(tables.distinct_versions(tables.team_versions(spark, folder)))


def roster_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.roster_changes(tables.distinct_versions(tables.team_versions(spark, folder)))


def team_name_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.name_history(tables.distinct_versions(tables.team_versions(spark, folder)))


def player_memberships_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.player_memberships(
        tables.distinct_versions(tables.team_versions(spark, folder)))


def daily_team_snapshots_job(spark: SparkSession, folder: str,
                             last_day: dt.date = SEASON_LAST_DAY) -> DataFrame:
    versions = tables.team_versions(spark, folder).filter(F.col("id").isNotNull())
    return changelog.daily_snapshots(versions, F.lit(last_day))


def merge_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_leg_events(tables.leg_events(spark, folder))


def orphan_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_legs(tables.leg_events(spark, folder))
