"""Point-in-time (backward as-of) join of facts to a keyed changelog.

For every left row the join finds, among the right rows with exactly the same
key and a time at or before the left row's time, the last one by
``(time, seq)``, and attaches its payload *whole*: a null field of the chosen
version stays null and older versions never fill it. A version at the same
instant as the fact counts as earlier. A null key never matches.

Spark has no as-of join, and a range join (``r.ts <= l.ts`` then rank) costs
facts times versions per key. Instead both sides are tagged, unioned and
scanned once in ``(key, time, side, seq)`` order, carrying the last version
forward (a forward fill). The scan is partitioned by key and time bucket, with
hot keys split into many buckets (see ``keyed_scan``), so one popular team does
not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pitenrich.operators import keyed_scan

# Buckets over which facts without a key are spread.
NULL_KEY_BUCKETS = 256


def asof_join(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
              right_key: str = "id", right_time: str = "ts", right_seq: str = "seq",
              payload: list[str] | None = None, out: str = "version",
              target_rows: int = keyed_scan.DEFAULT_TARGET_ROWS,
              max_hot_keys: int = keyed_scan.DEFAULT_MAX_HOT_KEYS,
              latest: str | None = None) -> DataFrame:
    """Attach to each ``left`` row the ``right`` version current at its time.

    ``out`` is a struct of the ``payload`` columns of the chosen right row plus
    ``version_ts`` and ``version_seq``; it is null when no version qualifies.
    With ``latest``, a column of that name holds the key's last version
    overall, in the same form, taken from the same scan instead of a second
    join on the key. All left rows are kept, in no particular order. Times may be
    timestamps or whole numbers, such as places in the order of landing.
    """
    if payload is None:
        payload = [c for c in right.columns if c not in (right_key, right_time, right_seq)]
    vfields = [F.col(c) for c in payload] + [
        F.col(right_time).alias("version_ts"), F.col(right_seq).alias("version_seq")]

    lt = left.withColumn("_k", F.col(left_key)).withColumn("_t", F.col(left_time))
    rt = (right.filter(F.col(right_key).isNotNull())
          .select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"),
                  F.col(right_seq).alias("_s"), F.struct(*vfields).alias("_v")))
    vtype = rt.schema["_v"].dataType

    timed = isinstance(lt.schema["_t"].dataType, TimestampType)
    position = F.unix_micros("_t") if timed else F.col("_t")
    plan = keyed_scan.plan_buckets([(lt, "_k", position), (rt, "_k", position)],
                                   target_rows=target_rows, max_hot_keys=max_hot_keys)
    # Facts without a key never match. They stay in the one scan (no second
    # pass over the facts) but are spread over hash buckets, so they do not
    # pile up in a single (null, bucket) partition.
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_BUCKETS))
    facts = (plan.assign(lt, "_k", position)
             .withColumn(keyed_scan.BUCKET, F.when(F.col("_k").isNull(), spread)
                         .otherwise(F.col(keyed_scan.BUCKET)))
             .withColumn("_side", F.lit(1)).withColumn("_v", F.lit(None).cast(vtype))
             .withColumn("_s", F.lit(None).cast(rt.schema["_s"].dataType)))
    versions = plan.assign(rt, "_k", position).withColumn("_side", F.lit(0))

    both = facts.unionByName(versions, allowMissingColumns=True)
    scanned = keyed_scan.keyed_running(
        both, "_k", ["_t", "_side", "_s"], "_v", out, how="last", inclusive=True,
        query=F.col("_side") == 1, plan=plan)
    if latest is not None:
        scanned = _with_latest(scanned, rt, plan, latest)
    return scanned.filter(F.col("_side") == 1).drop(
        "_side", "_v", "_s", keyed_scan.BUCKET, "_k", "_t")


def _newest(when: Column) -> Column:
    return F.max(F.when(when, F.struct(F.col("_t").alias("_lt"), F.col("_s").alias("_ls"),
                                       F.col("_v").alias("_lv"))))


def _with_latest(scanned: DataFrame, versions: DataFrame, plan: keyed_scan.BucketPlan,
                 name: str) -> DataFrame:
    """Attach each key's last version to the rows of the scan.

    A key kept in one bucket has all its versions in its window partition, so
    a window maximum over that partition is exact and costs no shuffle. Keys
    split into buckets (hot keys) take theirs from a per-key aggregate of the
    versions of the hot keys only, which the hot-key list bounds, so it is
    broadcast. When every key is bucketed uniformly, the per-key aggregate is
    joined on the key instead.
    """
    local = _newest(F.col("_side") == 0).over(Window.partitionBy("_k", keyed_scan.BUCKET))
    scanned = scanned.withColumn("_local", local)
    if plan.mode == "single":
        return scanned.withColumn(name, F.col("_local._lv")).drop("_local")
    split = versions
    if plan.mode == "hot":
        split = versions.join(F.broadcast(plan.hot.select("_hk")),
                              F.col("_k") == F.col("_hk"), "left_semi")
    per_key = (split.withColumn("_side", F.lit(0)).groupBy(F.col("_k").alias("_lk"))
               .agg(_newest(F.lit(True)).alias("_keyed")))
    if plan.mode == "hot":
        per_key = F.broadcast(per_key)
    joined = scanned.join(per_key, F.col("_k") == F.col("_lk"), "left")
    return (joined.withColumn(name, F.coalesce(F.col("_keyed._lv"), F.col("_local._lv")))
            .drop("_local", "_keyed", "_lk"))
