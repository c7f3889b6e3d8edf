"""Enrichment seen in two orders at once: when things happened, and when they landed.

Bets and team versions of a feed draw ``seq`` from one landing order. A job that
answers as data lands can't know a version that lands later, so its answer may
have to be corrected. ``late_bet_report`` lists where the answers differ;
``revisions`` says what was known of each bet, and from when.

A team's versions are *in order* if none with a later ``ts`` landed before them. These
rise in both orders, so they are numbered once and a bet finds its place
among them by either. A version out of order, of which there are few, only
matters to bets placed before the next one in order took effect.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitenrich.operators import keyed_scan
from pitenrich.operators.asof import asof_join
from pitenrich.operators.roles import split_roles
from pitenrich.plans.enrichment import TEAM_FIELDS
from pitenrich.session import scratch_dir
from pitenrich.sources import tables


# --- where the answers of the two orders differ ------------------------------------------------


def late_bet_report(bets: DataFrame, teams: DataFrame, **scan_options) -> DataFrame:
    """Legs for which the version current at the bet's time isn't the last one that had landed.

    ``newer_seen``: the landed version took effect after the bet. ``landed_late``:
    the version current at the bet's time landed after it. ``differing`` lists the
    fields that differ, which may be none.
    """
    legs = split_roles(tables.distinct_occurrences(bets))
    landed = teams.withColumn("landed", F.col("seq"))
    legs = asof_join(legs, teams, left_key="participantId", left_time="ts", payload=TEAM_FIELDS, out="timed", **scan_options)
    legs = asof_join(legs, landed, left_key="participantId", left_time="seq", right_time="landed",
                     payload=[*TEAM_FIELDS, "ts"], out="arrival", **scan_options)
    timed, arrival = F.col("timed"), F.col("arrival")
    values = {"name": "name", "players": "players", "scored": "stats.scored", "yellows": "stats.yellows"}
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"timed.{path}").eqNullSafe(F.col(f"arrival.{path}")), F.lit(name)) for name, path in values.items()]))
    return legs.filter(~timed["version_seq"].eqNullSafe(arrival["version_seq"])).select(
        "betId", "seq", "visitingCondition", "participantId", timed["version_seq"].alias("timed_seq"), arrival["version_seq"].alias("arrival_seq"),
        F.coalesce(arrival["ts"] > F.col("ts"), F.lit(False)).alias("newer_seen"),
        F.coalesce(timed["version_seq"] > F.col("seq"), F.lit(False)).alias("landed_late"), differing.alias("differing"))


# --- what was known of each bet, and from when ----------------------------------------------------


def numbered_in_order(teams: DataFrame, target_rows: int) -> DataFrame:
    """Versions with ``n``, which counts the team's versions in order that had landed, and ``in_order``."""
    teams = tables.distinct_versions(teams)
    plan = keyed_scan.plan_buckets([(teams, "id", F.col("seq"))], target_rows=target_rows)
    scan = {"key": "id", "order": ["seq"], "plan": plan}
    seen = keyed_scan.keyed_running(plan.assign(teams, "id", F.col("seq")), value="ts", out="newest", how="max", inclusive=False, **scan)
    seen = seen.withColumn("in_order", F.coalesce(F.col("newest") <= F.col("ts"), F.lit(True))).withColumn("_one", F.col("in_order").cast("long"))
    return keyed_scan.keyed_running(seen, value="_one", out="n", how="sum", **scan).drop("_one", "newest", keyed_scan.BUCKET)


def _version(prefix: str = "") -> Column:
    """A version as a struct that sorts by time and then by landing."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ("ts", "seq", *TEAM_FIELDS)])


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, worked out once and read back."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def revisions(bets: DataFrame, teams: DataFrame, target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Every record that was right for a bet at some time after it landed, in order.

    The record takes for each side the last version by (ts, seq) with ts at or
    before the bet's, of those landed so far. ``known_seq`` is what made it right:
    the bet itself for revision 1, else a team version. Versions that change no
    value make no revision.
    """
    legs = split_roles(tables.distinct_occurrences(bets))
    numbered = _kept(numbered_in_order(teams, target_rows), "numbered-versions").withColumn("landed", F.col("seq"))
    steady, late = numbered.filter("in_order"), numbered.filter("NOT in_order").select("id", "ts", "seq", *TEAM_FIELDS)
    scan = {"payload": ["n", "ts", "seq", *TEAM_FIELDS], "target_rows": target_rows}
    legs = asof_join(legs, steady, left_key="participantId", left_time="ts", out="timed", **scan)
    legs = asof_join(legs, steady, left_key="participantId", left_time="seq", right_time="landed", out="known", **scan)
    number = lambda version: F.coalesce(F.col(f"{version}.n"), F.lit(0))
    legs = _kept(legs.withColumn("n", number("timed")).withColumn("n_known", number("known")), "placed-legs")
    leg = ["betId", "seq", "visitingCondition", "participantId", "stake", "outcome"]

    first = legs.select(*leg, F.col("seq").alias("known_seq"), F.when(F.col("n_known") >= F.col("n"), F.when(F.col("n") > 0, _version("timed."))).otherwise(
        F.when(F.col("n_known") > 0, _version("known."))).alias("version"))
    # Versions in order that landed after the bet but took effect before it; each corrects it.
    later = legs.filter("n > n_known").select(*leg, F.explode(F.sequence(F.col("n_known") + 1, "n")).alias("n")).join(
        steady.select(F.col("id").alias("participantId"), "n", F.col("landed").alias("known_seq"), _version().alias("version")), ["participantId", "n"])
    # Versions out of order, between the bet's place among those in order and the next.
    between = asof_join(late, steady, left_key="id", left_time="ts", payload=["n"], out="before").select(
        F.col("id").alias("participantId"), number("before").alias("n"), F.col("ts").alias("since"), _version().alias("version"))
    late_ones = legs.select(*leg, "ts", "n").join(between, ["participantId", "n"]).filter("since <= ts").withColumn(
        "known_seq", F.greatest("seq", "version.seq"))

    columns = [*leg, "known_seq", "version"]
    events = first.unionByName(later.select(*columns)).unionByName(late_ones.select(*columns))
    role = lambda name, value: F.when(F.col("visitingCondition") == name, F.col(value))
    steps = events.groupBy("betId", "seq", "known_seq").agg(
        F.first("stake").alias("stake"), F.first("outcome").alias("outcome"),
        *[F.max(role(name, value)).alias(f"{name}_{value}") for name in ("HOME", "AWAY") for value in ("participantId", "version")])
    # The rows of one bet: one when it landed, and one for each version that may correct it.
    so_far = Window.partitionBy("betId", "seq").orderBy("known_seq")
    record = ["stake", "outcome"]
    for side in "home", "away":
        best = F.max(f"{side.upper()}_version").over(so_far)
        steps = steps.withColumn(f"{side}_id", F.max(f"{side.upper()}_participantId").over(so_far)).withColumn("_v", best).select(
            "*", F.col("_v.name").alias(f"{side}_name"), F.col("_v.players").alias(f"{side}_players"),
            F.col("_v.stats.scored").alias(f"{side}_scored"), F.col("_v.stats.yellows").alias(f"{side}_yellows")).drop("_v")
        record += [f"{side}_{field}" for field in ("id", "name", "players", "scored", "yellows")]
    steps = steps.withColumn("_record", F.struct(*record[2:]))
    changed = ~F.col("_record").eqNullSafe(F.lag("_record").over(so_far))
    return steps.withColumn("_changed", changed).withColumn("revision", F.count_if("_changed").over(so_far).cast("int")).filter("_changed").select(
        F.col("betId").alias("id"), "seq", "revision", "known_seq", *record)


def publish_corrections(bets: DataFrame, teams: DataFrame, root: str, upto: int | None = None) -> DataFrame:
    """Publish each bet of a feed when it lands, and again whenever its record changes.

    ``root`` is a lasting folder. A run goes on from where the last one stopped, up
    to ``upto`` in landing order (by default to the end), and adds what became known
    in between; what was published stays. Only new bets and those that
    new team versions can change are looked at. Returns all that is published.
    """
    spark = bets.sparkSession
    try:
        done = spark.read.schema("upto long").parquet(f"{root}/progress").agg(F.max("upto")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = None
    if upto is None:
        upto = bets.select("seq").unionByName(teams.select("seq")).agg(F.max("seq")).first()[0]
    if upto is not None and (done is None or upto > done):
        landed, known = bets.filter(F.col("seq") <= upto), teams.filter(F.col("seq") <= upto)
        if done is not None:
            since = known.filter((F.col("seq") > done) & F.col("id").isNotNull()).groupBy(F.col("id").alias("_team")).agg(F.min("ts").alias("_since"))
            old = landed.filter(F.col("seq") <= done)
            changed = old.select("seq", "ts", F.explode(F.array("home.id", "away.id")).alias("_side")).join(
                since, (F.col("_side") == F.col("_team")) & (F.col("ts") >= F.col("_since"))).select("seq").distinct()
            landed = landed.filter(F.col("seq") > done).unionByName(old.join(changed, "seq", "left_semi"))
        found = revisions(landed, known)
        if done is not None:
            found = found.filter(F.col("known_seq") > done)
        # A run that failed before it noted its progress left a folder of the same name, which is replaced.
        found.write.mode("overwrite").parquet(f"{root}/published/after={'start' if done is None else done}")
        spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{root}/progress")
    return spark.read.parquet(f"{root}/published").drop("after")


# --- jobs -------------------------------------------------------------------------------------------


def late_bet_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_bet_report(*tables.feeds(spark, folder))


def publish_bet_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a whole feed in two runs, the second of which resumes from the first."""
    bets, teams = tables.feeds(spark, folder)
    root = scratch_dir(spark, "corrections")
    first, last = bets.agg(F.min("seq"), F.max("seq")).first()
    if first is not None:
        publish_corrections(bets, teams, root, (first + last) // 2)
    return publish_corrections(bets, teams, root)
