"""Reports that set bets against who was in a team's squad, for integrity inquiries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich.operators import changelog, keyed_scan
from pitenrich.operators.asof import asof_join
from pitenrich.operators.roles import split_roles
from pitenrich.schemas import HOME
from pitenrich.sources import tables

# Stakes are added up as decimals, so differences of long running totals stay exact.
STAKE = "decimal(38,10)"
DAY_US = 24 * 3_600_000_000


def squad_changes(versions: DataFrame, target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """The versions (id, seq, ts) whose set of players differs from that of the version before."""
    squads = tables.distinct_versions(versions).select("id", "seq", "ts", F.array_sort(changelog.squad_set(F.col("players"))).alias("squad"))
    before = changelog.with_neighbour(squads, F.struct("squad"), "before", target_rows=target_rows)
    return before.filter(F.col("before").isNotNull() & (F.col("before.squad") != F.col("squad"))).select("id", "seq", "ts")


def stake_around_squad_changes(bets: DataFrame, versions: DataFrame, width_us: int = DAY_US,
                               target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Bets and stake on a team's matches in the time before and after each change of its squad.

    Each change asks for the team's totals at three moments; bets between two of
    them are the difference. Totals run over bets and questions in one ordered
    scan, so no bet is joined to the changes that it lies near.
    """
    changes = squad_changes(versions, target_rows)
    at = F.unix_micros("ts")
    asked = changes.select("id", F.struct("seq", "ts").alias("change"), F.explode(F.array(*[
        F.struct((at + shift * width_us).alias("at"), F.lit(shift).alias("shift")) for shift in (-1, 0, 1)])).alias("q")).select("id", "change", "q.*")
    # A bet counts once for a team that is on both of its sides.
    legs = tables.distinct_occurrences(bets).select(
        F.explode(F.array_distinct(F.array("home.id", "away.id"))).alias("id"), at.alias("at"), F.col("stake").try_cast(STAKE).alias("stake"))
    rows = legs.filter(F.col("id").isNotNull()).withColumn("bets", F.lit(1).cast("long")).unionByName(asked, allowMissingColumns=True)
    # A question comes before the bets of its own moment, and the sums of earlier bets are what it needs.
    rows = rows.withColumn("is_bet", F.col("bets").isNotNull())
    plan = keyed_scan.plan_buckets([(rows, "id", F.col("at"))], target_rows=target_rows)
    rows = plan.assign(rows, "id", F.col("at"))
    for column in "bets", "stake":
        rows = keyed_scan.keyed_running(rows, "id", ["at", "is_bet"], column, f"{column}_so_far", how="sum", query=~F.col("is_bet"), plan=plan)
    totals = lambda column, shift: F.max(F.when(F.col("shift") == shift, F.coalesce(f"{column}_so_far", F.lit(0))))
    between = lambda column, start, kind: (totals(column, start + 1) - totals(column, start)).cast(kind)
    return rows.filter("NOT is_bet").groupBy("id", "change").agg(
        between("bets", -1, "long").alias("bets_before"), between("stake", -1, "double").alias("stake_before"),
        between("bets", 0, "long").alias("bets_after"), between("stake", 0, "double").alias("stake_after")).select(
        "id", "change.*", "bets_before", "stake_before", "bets_after", "stake_after")


def player_exposure(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Stake on the matches of every player while in a team's squad, and how much of it was against that team.

    Legs are added up by team version before the squads are looked up, so the work
    grows with the versions and their players, not with bets times players.
    """
    legs = asof_join(split_roles(tables.distinct_occurrences(bets)), versions, left_key="participantId", left_time="ts", payload=[], **scan_options).filter(
        F.col("version").isNotNull())
    against = F.coalesce(F.col("outcome") == F.when(F.col("visitingCondition") == HOME, "2").otherwise("1"), F.lit(False))
    stake = F.col("stake").try_cast(STAKE)
    squads = tables.distinct_versions(versions).select(F.col("id").alias("participantId"), F.col("seq").alias("version_seq"), "players")
    by_version = legs.groupBy("participantId", "version.version_seq").agg(
        F.count("*").alias("legs"), F.sum(stake).alias("stake"), F.sum(F.when(against, stake)).alias("against")).join(squads, ["participantId", "version_seq"])
    total = lambda column: F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
    return by_version.select(F.explode(changelog.squad_set(F.col("players"))).alias("player"), F.col("participantId").alias("team_id"), "legs", "stake", "against").groupBy(
        "player", "team_id").agg(F.sum("legs").alias("legs"), total("stake").alias("stake"), total("against").alias("stake_against"))


def stake_around_squad_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return stake_around_squad_changes(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def player_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    return player_exposure(tables.wagers(spark, folder), tables.team_versions(spark, folder))
