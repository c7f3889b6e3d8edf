"""Incremental point-in-time enrichment inside ``foreachBatch``.

A bet must see the team version current at its own timestamp, even when that
version lands after the bet (late data), and team state never expires. Each
micro-batch therefore:

1. writes its decoded input to append-only stores (``state/bets``,
   ``state/teams``, one folder per batch, so a re-run batch rewrites the same
   folder) and its malformed messages to the quarantine sink;
2. picks the bets to (re-)enrich: the new ones, plus stored bets naming a team
   that received a version in this batch at or before the bet's time - only
   those can change;
3. runs the batch as-of join of those bets against every stored team version
   and writes the result to the keyed sink (``KeyedLog``); a corrected bet
   supersedes its earlier row.

The stream's offsets and the stores live under one checkpoint root, so a
restarted query resumes after the last committed batch with all team state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitenrich import schemas
from pitenrich.operators import changelog, keyed_scan
from pitenrich.plans import enrichment, messages
from pitenrich.operators.roles import split_roles
from pitenrich.streaming.keyed_log import BATCH, KeyedLog

POSITION = ["topic", "partition", "offset"]


def _decoded_schema(record):
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    ] + record.fields)


DECODED_BET = _decoded_schema(schemas.BET)
DECODED_TEAM = _decoded_schema(schemas.PARTICIPANT)
DAY = "day"


def _with_day(schema):
    from pyspark.sql import types as T
    return T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])


# Micro-batches between compactions of the stores (see KeyedLog).
COMPACT_EVERY = 100

TEAM_BUCKET = "tb"
TEAM_BUCKETS = 32


def team_bucket(team_id) -> "F.Column":
    """Hash bucket of a team id; team stores are partitioned by it."""
    return F.pmod(F.xxhash64(team_id), F.lit(TEAM_BUCKETS)).cast("int")


def _with_bucket(schema):
    from pyspark.sql import types as T
    return T.StructType(schema.fields + [T.StructField(TEAM_BUCKET, T.IntegerType())])


def versions_of(store: KeyedLog, spark, ids: DataFrame, id_col: str, upto=None) -> DataFrame:
    """Stored versions of the teams named in ``ids``, reading only their hash buckets.

    The bucket list is bounded by ``TEAM_BUCKETS``, so collecting it is cheap;
    filtering on the partition column prunes every other bucket's files.
    """
    buckets = [r[0] for r in ids.select(team_bucket(F.col(id_col))).distinct().collect()]
    rows = store.read_all(spark, upto=upto).filter(F.col(TEAM_BUCKET).isin(buckets))
    return keyed_scan.restrict_to_keys(rows.drop(BATCH, TEAM_BUCKET), "id", ids, id_col)


def stored_since(store: KeyedLog, spark, touched: DataFrame, time_col: str,
                 below: int) -> DataFrame:
    """Stored rows (earlier batches) of event days at or after the earliest touched time.

    Stores are partitioned by event day, so a late team version only reads the
    days it can affect instead of the whole history.
    """
    earliest = touched.agg(F.min("_since")).first()[0]
    rows = store.read_all(spark, below=below).drop(BATCH)
    if earliest is None:
        return rows.limit(0).drop(DAY)
    return rows.filter(F.col(DAY) >= changelog.utc_day(F.lit(earliest))).drop(DAY)


@dataclass
class MessageEnrichment:
    """``foreachBatch`` handler for the message-topic enrichment job.

    The batch holds both topics' messages tagged by ``_src`` ("bet"/"team").
    With ``taps`` the decoded bets and team updates of every batch are also
    published as tap sinks (the stores double as the taps' contents).
    """

    root: str
    taps: bool = False
    compact_every: int = COMPACT_EVERY

    def __post_init__(self):
        self.bets = KeyedLog(f"{self.root}/state/bets", POSITION, _with_day(DECODED_BET), [DAY],
                             compact_every=self.compact_every)
        self.teams = KeyedLog(f"{self.root}/state/teams", POSITION,
                              _with_bucket(DECODED_TEAM), [TEAM_BUCKET],
                              compact_every=self.compact_every)
        self.seed = KeyedLog(f"{self.root}/state/seed", POSITION,
                             _with_bucket(DECODED_TEAM), [TEAM_BUCKET])
        self.quarantine = KeyedLog(f"{self.root}/quarantine", ["source"] + POSITION)
        self.sink = KeyedLog(f"{self.root}/sink", POSITION)
        self.bet_tap = KeyedLog(f"{self.root}/taps/bets", POSITION, DECODED_BET)
        self.team_tap = KeyedLog(f"{self.root}/taps/teams", POSITION, DECODED_TEAM)

    def seed_teams(self, teams: DataFrame) -> None:
        """Start from a team-state snapshot (decoded team rows) instead of the full topic."""
        self.seed.write(teams.select(*DECODED_TEAM.fieldNames(),
                                     team_bucket(F.col("id")).alias(TEAM_BUCKET)), 0)

    def ingest(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Quarantine bad messages and store the decoded ones; return this batch's rows.

        Each message is decoded once; the decoded micro-batch (bounded by the
        trigger) is persisted for the quarantine and store writes.
        """
        spark = batch.sparkSession
        bets = messages.decoded_with_raw(
            batch.filter(F.col("_src") == "bet"), schemas.BET).persist()
        teams = messages.decoded_with_raw(
            batch.filter(F.col("_src") == "team"), schemas.PARTICIPANT).persist()
        try:
            bad = bets.filter(F.col("malformed")).select(
                F.lit("wager_messages").alias("source"), *POSITION, "value").unionByName(
                teams.filter(F.col("malformed")).select(
                    F.lit("team_messages").alias("source"), *POSITION, "value"))
            self.quarantine.write(bad, batch_id)
            self.bets.write(bets.filter(~F.col("malformed")).select(
                *DECODED_BET.fieldNames(), changelog.utc_day(F.col("timestamp")).alias(DAY)),
                batch_id)
            self.teams.write(teams.filter(~F.col("malformed")).select(
                *DECODED_TEAM.fieldNames(), team_bucket(F.col("id")).alias(TEAM_BUCKET)),
                batch_id)
        finally:
            bets.unpersist()
            teams.unpersist()
        return (self.bets.read_batch(spark, batch_id).drop(DAY),
                self.teams.read_batch(spark, batch_id).drop(TEAM_BUCKET))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_bets, new_teams = self.ingest(batch, batch_id)
        if self.taps:
            self.bet_tap.write(new_bets, batch_id)
            self.team_tap.write(new_teams, batch_id)

        touched = new_teams.groupBy(F.col("id").alias("_tid")).agg(
            F.min("timestamp").alias("_since"))
        old_bets = stored_since(self.bets, spark, touched, "timestamp", batch_id)
        sides = old_bets.select(*POSITION, "timestamp",
                                F.explode(F.array("home.id", "away.id")).alias("_sid"))
        hit = sides.join(touched, (F.col("_sid") == F.col("_tid"))
                         & (F.col("timestamp") >= F.col("_since")), "left_semi")
        affected = old_bets.join(hit.select(*POSITION).distinct(), POSITION, "left_semi")
        redo = new_bets.unionByName(affected).persist()
        try:
            # Kept, since every pass over the versions asks for them.
            named = redo.select(F.explode(F.array("home.id", "away.id")).alias("_nid")).filter(
                F.col("_nid").isNotNull()).distinct().persist()
            teams = versions_of(self.teams, spark, named, "_nid", upto=batch_id).unionByName(
                versions_of(self.seed, spark, named, "_nid"))
            self.sink.write(messages.enrich_bet_messages(redo, teams), batch_id)
            named.unpersist()
        finally:
            redo.unpersist()
        self.bets.maybe_compact(spark, batch_id)
        self.teams.maybe_compact(spark, batch_id)

    def output(self, spark) -> DataFrame:
        return self.sink.view(spark)


LEG_KEY = ["betId", "seq", "visitingCondition"]
REASONS = ("no_team_id", "unknown_team", "before_first_version")
WINDOW_US = 600_000_000


def ten_minute_start(ts):
    """Start of the ten-minute window (aligned to the hour) holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(WINDOW_US)).cast("long")
                              * F.lit(WINDOW_US))


@dataclass
class LegEnrichment:
    """``foreachBatch`` handler enriching legs of the typed bet history.

    The batch holds wagers and team versions tagged by ``_src``. The sink is
    keyed by leg and holds every leg, matched or not. With ``reasons`` the alert
    feed counts unmatched legs by why they are (no team id, unknown team, or before
    the team's first version), and every stored leg of a team that received its first
    version is re-evaluated, since its reason can change.
    """

    root: str
    reasons: bool = False
    compact_every: int = COMPACT_EVERY

    def __post_init__(self):
        self.bets = KeyedLog(f"{self.root}/state/bets", ["id", "seq"],
                             _with_day(schemas.WAGER_HISTORY), [DAY],
                             compact_every=self.compact_every)
        self.teams = KeyedLog(f"{self.root}/state/teams", ["id", "seq"],
                              _with_bucket(schemas.TEAM_HISTORY), [TEAM_BUCKET],
                              compact_every=self.compact_every)
        self.sink = KeyedLog(f"{self.root}/sink", LEG_KEY, compact_every=self.compact_every)
        self.alerts = KeyedLog(f"{self.root}/alerts", ["window_start", "reason"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._enrich(batch, batch_id)
        if self.reasons:
            self._alert(spark, batch_id)
        for log in (self.bets, self.teams, self.sink):
            log.maybe_compact(spark, batch_id)

    def _alert(self, spark, batch_id: int) -> None:
        """Recount unmatched legs for the ten-minute windows this batch touched.

        Only legs written by this batch can change a count, so only their
        windows are re-read; a window and reason whose count drops to zero is
        deleted from the feed. Team data stays where it is: only what tells a
        leg's state is read, and only unmatched legs are looked up among the teams.
        """
        touched = self.sink.read_batch(spark, batch_id).select(
            ten_minute_start(F.col("ts")).alias("window_start")).distinct()
        recent = (self.sink.read_all(spark, upto=batch_id)
                  .select(*LEG_KEY, "participantId", "ts", "matched", BATCH)
                  .withColumn("_w", ten_minute_start(F.col("ts")))
                  .join(touched, F.col("_w") == touched["window_start"], "left_semi")
                  .drop("_w"))
        current = self.sink.resolve(recent).filter(~F.col("matched"))
        known = self.teams.read_all(spark, upto=batch_id).filter(F.col("id").isNotNull()).select(
            F.col("id").alias("_known")).distinct()
        reason = (F.when(F.col("participantId").isNull(), F.lit("no_team_id"))
                  .when(F.col("_known").isNull(), F.lit("unknown_team"))
                  .otherwise(F.lit("before_first_version")))
        counts = current.groupBy("participantId", ten_minute_start(F.col("ts")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("legs")).join(
            known, F.col("participantId") == F.col("_known"), "left").withColumn("reason", reason)
        counts = counts.groupBy("window_start", "reason").agg(F.sum("legs").alias("legs"))
        grid = touched.select("window_start", F.explode(F.array(*[F.lit(r) for r in REASONS]))
                              .alias("reason"))
        feed = grid.join(counts, ["window_start", "reason"], "left").select(
            "window_start", "reason",
            (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
            F.coalesce(F.col("legs"), F.lit(0)).cast("long").alias("legs"),
            (F.coalesce(F.col("legs"), F.lit(0)) == 0).alias("_deleted"))
        self.alerts.write(feed, batch_id)

    def alert_feed(self, spark) -> DataFrame:
        return self.alerts.view(spark).select("window_start", "window_end", "reason", "legs")

    def _enrich(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            wager_cols = [f.name for f in schemas.WAGER_HISTORY.fields]
            team_cols = [f.name for f in schemas.TEAM_HISTORY.fields]
            self.bets.write(batch.filter(F.col("_src") == "bet").select(
                *[F.col("bet").getField(c).alias(c) for c in wager_cols],
                changelog.utc_day(F.col("bet.ts")).alias(DAY)), batch_id)
            self.teams.write(batch.filter(F.col("_src") == "team").select(
                *[F.col("team").getField(c).alias(c) for c in team_cols],
                team_bucket(F.col("team.id")).alias(TEAM_BUCKET)), batch_id)
        finally:
            batch.unpersist()
        new_bets = self.bets.read_batch(spark, batch_id).drop(DAY)
        new_teams = self.teams.read_batch(spark, batch_id).drop(TEAM_BUCKET)

        touched = new_teams.filter(F.col("id").isNotNull()).groupBy(
            F.col("id").alias("_tid")).agg(F.min("ts").alias("_since"))
        # A new version can only change legs of its team at or after its time.
        recent = split_roles(stored_since(self.bets, spark, touched, "ts", batch_id))
        affected = recent.join(touched, (F.col("participantId") == F.col("_tid"))
                               & (F.col("ts") >= F.col("_since")), "left_semi")
        if self.reasons:
            # A team seen for the first time also turns the reason of its earlier
            # unmatched legs from unknown_team into before_first_version. That
            # happens once per team, so reading every stored day then is rare.
            before = versions_of(self.teams, spark, touched, "_tid", upto=batch_id - 1)
            fresh = touched.join(before.select(F.col("id").alias("_kid")).distinct(),
                                 F.col("_tid") == F.col("_kid"), "left_anti")
            if fresh.count() > 0:
                every = split_roles(self.bets.read_all(spark, below=batch_id).drop(BATCH, DAY))
                affected = affected.unionByName(every.join(
                    fresh, F.col("participantId") == F.col("_tid"), "left_semi"))
        legs = split_roles(new_bets).unionByName(affected).dropDuplicates(LEG_KEY).persist()
        # Kept, since every pass over the versions asks for them.
        named = legs.select("participantId").filter(F.col("participantId").isNotNull()).distinct().persist()
        all_teams = versions_of(self.teams, spark, named, "participantId", upto=batch_id)
        out = enrichment.enrich_legs(legs, all_teams)
        v = F.col("version")
        cols = [
            "betId", "seq", "visitingCondition", "participantId", "stake", "outcome",
            v.isNotNull().alias("matched"), v.getField("name").alias("name"),
            v.getField("players").alias("players"),
            v.getField("stats").getField("scored").alias("scored"),
            v.getField("stats").getField("yellows").alias("yellows"),
            v.getField("version_ts").alias("version_ts"),
            v.getField("version_seq").alias("version_seq")]
        if self.reasons:
            cols.append("ts")
        self.sink.write(out.select(*cols), batch_id)
        named.unpersist()
        legs.unpersist()

    def output(self, spark) -> DataFrame:
        return self.sink.view(spark)


def tagged_union(bets: DataFrame, teams: DataFrame) -> DataFrame:
    """One stream of both inputs: raw message columns plus ``_src``."""
    return bets.withColumn("_src", F.lit("bet")).unionByName(teams.withColumn("_src", F.lit("team")))


def tagged_histories(wagers: DataFrame, versions: DataFrame) -> DataFrame:
    """One stream of both typed histories, each row packed into its own struct."""
    w = wagers.select(F.lit("bet").alias("_src"), F.struct(*wagers.columns).alias("bet"),
                      F.lit(None).cast(schemas.TEAM_HISTORY).alias("team"))
    t = versions.select(F.lit("team").alias("_src"),
                        F.lit(None).cast(schemas.WAGER_HISTORY).alias("bet"),
                        F.struct(*versions.columns).alias("team"))
    return w.unionByName(t)
