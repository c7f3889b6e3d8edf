"""Operators over a keyed changelog of full-record replacements.

A changelog row replaces the whole record of its key as of its event time
``ts``; ``seq`` (landing order) breaks ties between versions at the same
instant. "Latest" therefore means last by ``(ts, seq)``, not last to land.

Per-key ordered work (previous version, next version, running maxima) goes
through ``keyed_scan`` so that a key with very many versions is split over
many tasks; per-key totals use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.operators import keyed_scan

MICROS_PER_DAY = 86_400_000_000


def version_order(ts: str = "ts", seq: str = "seq") -> Column:
    return F.struct(F.col(ts), F.col(seq))


def latest_per_key(versions: DataFrame, key: str = "id", ts: str = "ts",
                   seq: str = "seq") -> DataFrame:
    """One row per non-null key: its last version by (ts, seq), taken whole.

    ``max_by`` is an aggregate with a map-side partial step, so a hot key is
    pre-reduced in every task before the shuffle.
    """
    fields = [c for c in versions.columns if c != key]
    best = (versions.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in fields]), version_order(ts, seq)).alias("_v")))
    return best.select(key, *[F.col("_v").getField(c).alias(c) for c in fields])


def snapshot_at(versions: DataFrame, instant: Column, key: str = "id", ts: str = "ts",
                seq: str = "seq") -> DataFrame:
    """The state of every key as it stood at ``instant`` (versions with ts <= instant)."""
    return latest_per_key(versions.filter(F.col(ts) <= instant), key, ts, seq)


def _bucketed(versions: DataFrame, key: str, pos: Column,
              target_rows: int) -> tuple[DataFrame, keyed_scan.BucketPlan]:
    plan = keyed_scan.plan_buckets([(versions, key, pos)], target_rows=target_rows)
    return plan.assign(versions, key, pos), plan


def with_neighbour(versions: DataFrame, value: Column, out: str, key: str = "id",
                   ts: str = "ts", seq: str = "seq", nxt: bool = False,
                   target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Attach ``value`` of the previous (or next) version of the same key.

    ``versions`` must have non-null keys and no exact copies.
    """
    b, plan = _bucketed(versions.withColumn("_nv", value), key, F.unix_micros(ts), target_rows)
    res = keyed_scan.keyed_running(b, key, [ts, seq], "_nv", out, how="last",
                                   inclusive=False, reverse=nxt, plan=plan)
    return res.drop("_nv", keyed_scan.BUCKET)


def validity_intervals(versions: DataFrame, key: str = "id", ts: str = "ts",
                       seq: str = "seq") -> DataFrame:
    """One interval [valid_from, valid_to) per version; valid_to is the next version's ts.

    The last version of a key has a null valid_to and is current. Two versions
    at the same ts give the earlier an empty interval.
    """
    res = with_neighbour(versions, F.col(ts), "_next_ts", key, ts, seq, nxt=True)
    return res.select(
        key, seq, F.col(ts).alias("valid_from"), F.col("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"))


def late_versions(versions: DataFrame, key: str = "id", ts: str = "ts", seq: str = "seq",
                  target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Versions that landed after a version of the same key with a later ts.

    For each version, ``max_earlier_ts`` is the largest ts among same-key
    versions that landed earlier (smaller seq); the version is late when that
    is after its own ts. The running maximum is scanned in landing order.
    """
    b, plan = _bucketed(versions, key, F.col(seq), target_rows)
    res = keyed_scan.keyed_running(b, key, [seq], ts, "max_earlier_ts", how="max",
                                   inclusive=False, plan=plan)
    return (res.filter(F.col("max_earlier_ts") > F.col(ts))
            .select(key, seq, ts, "max_earlier_ts",
                    (F.unix_micros("max_earlier_ts") - F.unix_micros(ts)).alias("lateness_us")))


def stats_changes(versions: DataFrame, key: str = "id") -> DataFrame:
    """Change of season figures between consecutive versions of each key."""
    prev = F.struct(F.col("seq").alias("seq"), F.col("stats.scored").alias("scored"),
                    F.col("stats.yellows").alias("yellows"))
    res = with_neighbour(versions, prev, "_prev", key)
    return (res.filter(F.col("_prev").isNotNull())
            .select(key, "seq", "ts", F.col("_prev.seq").alias("prev_seq"),
                    (F.col("stats.scored").cast("long") - F.col("_prev.scored").cast("long"))
                    .alias("delta_scored"),
                    (F.col("stats.yellows").cast("long") - F.col("_prev.yellows").cast("long"))
                    .alias("delta_yellows")))


def squad_set(players: Column) -> Column:
    """A squad as a set of exact non-null names; a null list is the empty set."""
    return F.array_distinct(F.filter(F.coalesce(players, F.array().cast("array<string>")),
                                     lambda p: p.isNotNull()))


def roster_changes(versions: DataFrame, key: str = "id") -> DataFrame:
    """Players added to or removed from each key's squad between consecutive versions."""
    res = with_neighbour(versions.withColumn("_set", squad_set(F.col("players"))),
                         F.struct(F.col("_set").alias("s")), "_prev", key)
    res = res.filter(F.col("_prev").isNotNull())
    added = F.transform(F.array_except("_set", "_prev.s"),
                        lambda p: F.struct(p.alias("player"), F.lit("added").alias("change")))
    removed = F.transform(F.array_except("_prev.s", "_set"),
                          lambda p: F.struct(p.alias("player"), F.lit("removed").alias("change")))
    return res.select(key, "seq", "ts", F.inline(F.concat(added, removed)))


def name_history(versions: DataFrame, key: str = "id") -> DataFrame:
    """Every name each key carried, first and last seen, and how many versions."""
    return (versions.filter(F.col("name").isNotNull())
            .groupBy(key, "name")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("versions")))


def player_memberships(versions: DataFrame, key: str = "id") -> DataFrame:
    """Which keys list each player, over what span and in how many versions."""
    listed = versions.select(key, "ts", F.explode(squad_set(F.col("players"))).alias("player"))
    return (listed.groupBy("player", F.col(key).alias("team_id"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("versions")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_snapshots(versions: DataFrame, last_day: Column, key: str = "id") -> DataFrame:
    """End-of-day state of every key from its first version's day through ``last_day``.

    The last version per (key, day) is a partial aggregate; each daily state
    then covers the days up to the next change. The per-key window runs over
    one row per changed day, which the calendar bounds.
    """
    from pyspark.sql import Window

    state = F.struct(F.col("seq").alias("version_seq"), F.col("name").alias("name"),
                     F.col("stats.scored").alias("scored"), F.col("stats.yellows").alias("yellows"))
    daily = (versions.withColumn("_day", utc_day(F.col("ts")))
             .groupBy(key, "_day")
             .agg(F.max_by(state, version_order()).alias("_s")))
    w = Window.partitionBy(key).orderBy("_day")
    daily = daily.withColumn("_next", F.lead("_day").over(w))
    until = F.least(F.coalesce(F.date_sub("_next", 1), last_day), last_day)
    spans = daily.filter(F.col("_day") <= until)
    days = spans.select(key, F.explode(F.sequence("_day", until)).alias("day"), "_s")
    return days.select(key, "day", "_s.version_seq", "_s.name", "_s.scored", "_s.yellows")
