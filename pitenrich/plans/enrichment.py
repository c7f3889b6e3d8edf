"""The enrichment flow: split bets into legs, attach team state as of each bet,
merge the legs back into one nested record per bet occurrence.

The pure functions take DataFrames (bets with ``id, stake, outcome, home,
away, ts, seq``; team versions with ``id, name, players, stats, ts, seq``) and
return DataFrames; the ``*_job`` functions read the tables of a folder.

Physical shape of the flagship: the legs and the team versions meet in one
shuffle keyed by (team, time bucket) for the as-of scan; the legs of one bet
meet again in a second shuffle keyed by (bet id, seq) for the merge. The merge
also removes exact copies of a bet, so no separate de-duplication pass runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich.operators import changelog
from pitenrich.operators.asof import asof_join
from pitenrich.operators.roles import merge_roles, split_roles
from pitenrich.sources import tables

TEAM_FIELDS = ["name", "players", "stats"]

ON_MISSING = ("drop", "keep", "error")

ENRICHED_COLUMNS = [
    "id", "seq", "stake", "outcome",
    "home_id", "home_name", "home_players", "home_scored", "home_yellows",
    "away_id", "away_name", "away_players", "away_scored", "away_yellows",
]


def enrich_legs(legs: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Attach to every leg the team version current at the leg's ts (column ``version``)."""
    return asof_join(legs, versions, left_key="participantId", left_time="ts",
                     payload=TEAM_FIELDS, out="version", **scan_options)


def fail_on_unmatched(legs: DataFrame) -> DataFrame:
    """Fail the job on the first leg without a team version, naming bet and role.

    The check is a filter, so the optimizer cannot prune it away, and Spark
    aborts the whole job (and any write it feeds) on the first failing task.
    """
    message = F.concat(F.lit("bet leg without a team version at the bet's time: bet id "),
                       F.coalesce(F.col("betId"), F.lit("null")), F.lit(", role "),
                       F.coalesce(F.col("visitingCondition"), F.lit("null")),
                       F.lit(", team id "), F.coalesce(F.col("participantId"), F.lit("null")))
    return legs.filter(F.when(F.col("version").isNull(), F.raise_error(message))
                       .otherwise(F.lit(True)))


def merge_enriched(legs: DataFrame) -> DataFrame:
    """One row per bet occurrence with ``home`` and ``away`` = {id, version, ...}."""
    side = F.struct(F.col("participantId").alias("id"), F.col("version").alias("version"),
                    *[F.col(c) for c in legs.columns if c.startswith("_x_")])
    return merge_roles(legs, ["betId", "seq"], side).withColumnRenamed("betId", "id")


def flatten_bet(merged: DataFrame) -> DataFrame:
    """Flat columns ``X_id, X_name, X_players, X_scored, X_yellows`` for both sides."""
    cols = [F.col("id"), F.col("seq"), F.col("stake"), F.col("outcome")]
    for side in ("home", "away"):
        v = F.col(f"{side}.version")
        cols += [F.col(f"{side}.id").alias(f"{side}_id"),
                 v.getField("name").alias(f"{side}_name"),
                 v.getField("players").alias(f"{side}_players"),
                 v.getField("stats").getField("scored").alias(f"{side}_scored"),
                 v.getField("stats").getField("yellows").alias(f"{side}_yellows")]
    return merged.select(*cols)


def enrich_bets(bets: DataFrame, versions: DataFrame, on_missing: str = "drop",
                **scan_options) -> DataFrame:
    """For every bet occurrence, both teams as they stood when the bet was placed.

    ``on_missing`` decides what happens to a bet with a side that is null, has
    a null id or has no team version at or before the bet: ``"drop"`` removes
    the bet, ``"keep"`` keeps it with null team attributes, ``"error"`` fails
    the job naming the first such bet and role.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    legs = enrich_legs(split_roles(bets), versions, **scan_options)
    if on_missing == "error":
        legs = fail_on_unmatched(legs)
    merged = merge_enriched(legs)
    if on_missing == "drop":
        merged = merged.filter(F.col("home.version").isNotNull()
                               & F.col("away.version").isNotNull())
    return flatten_bet(merged)


def asof_enriched_legs(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Every leg of every bet occurrence with its as-of team version, flattened."""
    legs = enrich_legs(split_roles(tables.distinct_occurrences(bets)), versions, **scan_options)
    v = F.col("version")
    return legs.select(
        "betId", "seq", "visitingCondition", "participantId", "stake", "outcome",
        v.isNotNull().alias("matched"), v.getField("name").alias("name"),
        v.getField("players").alias("players"),
        v.getField("stats").getField("scored").alias("scored"),
        v.getField("stats").getField("yellows").alias("yellows"),
        v.getField("version_ts").alias("version_ts"),
        v.getField("version_seq").alias("version_seq"))


def unmatched_legs(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Legs with no team version at the bet's time, with the reason.

    ``no_team_id``: the side or its id is null; ``unknown_team``: no version
    carries the id; ``before_first_version``: the team's versions all come
    later. Only unmatched legs are joined to the set of known ids.
    """
    legs = enrich_legs(split_roles(tables.distinct_occurrences(bets)), versions, **scan_options)
    missing = legs.filter(F.col("version").isNull())
    known = versions.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_known")).distinct()
    tagged = missing.join(known, missing["participantId"] == known["_known"], "left")
    reason = (F.when(F.col("participantId").isNull(), F.lit("no_team_id"))
              .when(F.col("_known").isNull(), F.lit("unknown_team"))
              .otherwise(F.lit("before_first_version")))
    return tagged.select("betId", "seq", "visitingCondition", "participantId", "ts",
                         reason.alias("reason"))


def asof_vs_final(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Matched legs whose as-of version is not the team's latest version.

    The latest version comes from the as-of scan itself (no second shuffle of
    the legs by team).
    """
    legs = enrich_legs(split_roles(tables.distinct_occurrences(bets)), versions,
                       latest="_latest", **scan_options)
    legs = legs.filter(F.col("version").isNotNull())
    v, last = F.col("version"), F.col("_latest")
    differ = ~(v.getField("name").eqNullSafe(last.getField("name"))
               & v.getField("players").eqNullSafe(last.getField("players"))
               & v.getField("stats").getField("scored").eqNullSafe(last.getField("stats").getField("scored"))
               & v.getField("stats").getField("yellows").eqNullSafe(last.getField("stats").getField("yellows")))
    return (legs.filter(v.getField("version_seq") != last.getField("version_seq"))
            .select("betId", "seq", "visitingCondition", "participantId",
                    v.getField("version_seq").alias("asof_seq"),
                    last.getField("version_seq").alias("latest_seq"),
                    differ.alias("fields_differ")))


def run_summary(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """One-row health report of an enrichment run (rules of ``on_missing="keep"``)."""
    legs = enrich_legs(split_roles(bets), versions, latest="_latest", **scan_options)
    legs = legs.withColumn(
        "_x_final", F.col("version").isNotNull()
        & (F.col("version.version_seq") == F.col("_latest.version_seq")))
    merged = merge_enriched(legs.drop("_latest"))
    h = F.col("home.version").isNotNull()
    a = F.col("away.version").isNotNull()

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return merged.agg(
        F.count(F.lit(1)).alias("bets"),
        count_if(h & a).alias("enriched"),
        count_if(h != a).alias("one_side_unmatched"),
        count_if(~h & ~a).alias("both_sides_unmatched"),
        (count_if(~h) + count_if(~a)).alias("unmatched_legs"),
        count_if(F.col("home.id").isNotNull() & (F.col("home.id") == F.col("away.id"))).alias("same_team"),
        count_if(h & a & F.col("home._x_final") & F.col("away._x_final")).alias("both_final"),
    )


def daily_summary(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Per UTC day of bet time: bets, enriched bets and unmatched legs (keep rules).

    One row per day with at least one bet occurrence, so a day where team data
    was missing or late stands out.
    """
    legs = enrich_legs(split_roles(bets), versions, **scan_options)
    merged = merge_enriched(legs.withColumn("_x_ts", F.col("ts")))
    h = F.col("home.version").isNotNull()
    a = F.col("away.version").isNotNull()
    day = changelog.utc_day(F.col("home._x_ts")).alias("day")
    return (merged.groupBy(day)
            .agg(F.count(F.lit(1)).alias("bets"),
                 F.sum(F.when(h & a, 1).otherwise(0)).cast("long").alias("enriched"),
                 (F.sum(F.when(h, 0).otherwise(1)) + F.sum(F.when(a, 0).otherwise(1)))
                 .cast("long").alias("unmatched_legs")))


def keyed_timeline(bets: DataFrame, versions: DataFrame) -> DataFrame:
    """Each team's versions and the legs that reference it, numbered in one order.

    Order: ts, then updates before legs, then seq, then HOME before AWAY.
    Numbering uses the bucketed running count, so a hot team is spread over
    many tasks.
    """
    from pitenrich.operators import keyed_scan

    updates = tables.distinct_versions(versions).select(
        F.col("id").alias("team_id"), F.lit("UPDATE").alias("kind"), "ts", "seq",
        F.lit(None).cast("string").alias("bet_id"),
        F.lit(None).cast("string").alias("visitingCondition"), F.lit(0).alias("_kind"),
        F.lit(0).alias("_role"))
    legs = split_roles(tables.distinct_occurrences(bets)).filter(
        F.col("participantId").isNotNull()).select(
        F.col("participantId").alias("team_id"), F.lit("LEG").alias("kind"), "ts", "seq",
        F.col("betId").alias("bet_id"), "visitingCondition", F.lit(1).alias("_kind"),
        F.when(F.col("visitingCondition") == "HOME", 0).otherwise(1).alias("_role"))
    rows = updates.unionByName(legs)
    plan = keyed_scan.plan_buckets([(rows, "team_id", F.unix_micros("ts"))])
    rows = plan.assign(rows, "team_id", F.unix_micros("ts"))
    numbered = keyed_scan.keyed_position(rows, "team_id", ["ts", "_kind", "seq", "_role"], "pos",
                                         plan=plan)
    return numbered.select("team_id", "pos", "kind", "ts", "seq", "bet_id", "visitingCondition")


def stake_by_team_version(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """Stake and legs priced against each team version (matched legs only).

    Shows which state of a team (squad, figures) carried how much stake. A
    partial aggregate, so a hot team is pre-reduced before the shuffle.
    """
    legs = enrich_legs(split_roles(tables.distinct_occurrences(bets)), versions, **scan_options)
    return (legs.filter(F.col("version").isNotNull())
            .groupBy(F.col("participantId").alias("team_id"),
                     F.col("version.version_seq").alias("version_seq"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.coalesce(F.sum("stake"), F.lit(0.0)).alias("total_stake")))


def version_staleness(bets: DataFrame, versions: DataFrame, **scan_options) -> DataFrame:
    """How old the team data was when each team's bets were placed.

    Per team, over matched legs: the number of legs, and the mean and largest
    time between the version's ts and the bet's ts, in microseconds.
    """
    legs = enrich_legs(split_roles(tables.distinct_occurrences(bets)), versions, **scan_options)
    age = F.unix_micros("ts") - F.unix_micros("version.version_ts")
    return (legs.filter(F.col("version").isNotNull())
            .groupBy(F.col("participantId").alias("team_id"))
            .agg(F.count(F.lit(1)).alias("legs"), F.avg(age).alias("mean_age_us"),
                 F.max(age).alias("max_age_us")))


# --- jobs over a folder of tables -------------------------------------------------


def enrich_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: enriched bets, dropping bets missing either team."""
    return enrich_bets(tables.wagers(spark, folder), tables.team_versions(spark, folder), "drop")


def enrich_bets_keep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched bets, keeping bets whose team is unknown or not yet known."""
    return enrich_bets(tables.wagers(spark, folder), tables.team_versions(spark, folder), "keep")


def enrich_bets_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched bets; evaluating the result fails on the first unmatched leg."""
    return enrich_bets(tables.wagers(spark, folder), tables.team_versions(spark, folder), "error")


def asof_enrich_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    return asof_enriched_legs(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def unmatched_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_legs(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def asof_vs_final_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return asof_vs_final(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def enrichment_run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_summary(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def keyed_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_timeline(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def split_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two legs per bet occurrence."""
    return split_roles(tables.distinct_occurrences(tables.wagers(spark, folder)))


def stake_by_team_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return stake_by_team_version(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def version_staleness_job(spark: SparkSession, folder: str) -> DataFrame:
    return version_staleness(tables.wagers(spark, folder), tables.team_versions(spark, folder))


def daily_enrichment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_summary(tables.wagers(spark, folder), tables.team_versions(spark, folder))
