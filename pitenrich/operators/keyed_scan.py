"""Ordered scans within a key that stay balanced when one key is hot.

Many jobs here need, for every row, something computed over the earlier rows
of the same key: the team version current at a bet (as-of join), the previous
version of a team, a running maximum, a running position. The direct Spark
form is a window ``partitionBy(key).orderBy(...)``. Spark never splits a window
partition, so a team carrying a third of all bets would be scanned by a single
task.

The scans here partition by ``(key, bucket)`` instead, where the bucket is a
range of the ordering position (event time or landing order):

1. ``plan_buckets`` counts rows per key with a partial (map-side) aggregate.
   Keys above ``target_rows`` are *hot*; quantiles of a hot key's positions cut it
   into buckets of about ``target_rows`` rows each, however its rows are spread
   over time. Cold keys keep a single bucket. The hot keys have at most
   ``total_rows / target_rows`` buckets together and are broadcast only while there
   are at most ``max_hot_keys`` of them; otherwise every key is cut into buckets
   of one width and nothing is broadcast.
2. ``keyed_running`` summarises the buckets of hot keys with a partial
   aggregate, turns the summaries into per-bucket seeds with a small window
   per key (one row per bucket, bounded by the number of buckets, not by the
   data), unions the seed in front of its bucket and runs the real window
   over ``(key, bucket)``.

Every row goes through exactly one shuffle keyed by ``(key, bucket)``. Its tasks are
chosen by rows, not by Spark from compressed bytes: narrow rows compress so well that
one task would get millions of them to sort. Only rows
of hot keys that carry a value are read again for the seeds: in an as-of join
these are versions, never facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TARGET_ROWS = 200_000
DEFAULT_MAX_HOT_KEYS = 100_000

BUCKET = "_bucket"

# Edges are looked up in two steps, first among every 32nd one.
EDGE_STEP = 32
# Quantiles are off by at most this part of a bucket.
EDGE_ERROR = 0.1


@dataclass
class BucketPlan:
    """How to map (key, position) to a bucket; built by ``plan_buckets``."""

    mode: str  # "single", "hot" or "uniform"
    hot: DataFrame | None = None  # columns _hk, _edges and _coarse (hot mode)
    lo: int = 0  # uniform mode origin
    width: int = 1  # uniform mode width
    tasks: int = 1  # that share the scan, each with about as many rows as a bucket may hold

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Deal rows with a bucket to the tasks of a scan; a scan of few rows is left to Spark.

        The session's number of shuffle partitions is the limit, since more of them
        would make Spark hold back what it writes to them.
        """
        if self.tasks == 1:
            return df
        spark = df.sparkSession
        most = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(min(most, max(self.tasks, spark.sparkContext.defaultParallelism)), key, BUCKET)

    def assign(self, df: DataFrame, key: str, pos: Column) -> DataFrame:
        """Add the ``_bucket`` column to ``df`` (rows keyed by ``key``)."""
        if self.mode == "single":
            return df.withColumn(BUCKET, F.lit(0).cast("long"))
        if self.mode == "uniform":
            return df.withColumn(
                BUCKET, F.floor((pos - F.lit(self.lo)) / F.lit(self.width)).cast("long"))
        joined = df.join(F.broadcast(self.hot), df[key] == F.col("_hk"), "left").withColumn("_pos", pos)
        passed = lambda edges: F.size(F.filter(edges, lambda e: e <= F.col("_pos")))
        coarse = passed(F.col("_coarse")) * EDGE_STEP
        bucket = F.when(F.col("_hk").isNull() | F.col("_pos").isNull(), 0).otherwise(
            coarse + passed(F.slice("_edges", coarse + 1, F.lit(EDGE_STEP))))
        return joined.withColumn(BUCKET, bucket.cast("long")).drop("_hk", "_edges", "_coarse", "_pos")

    def buckets(self, key: str) -> DataFrame:
        """Every bucket of every hot key (hot mode)."""
        return self.hot.select(F.col("_hk").alias(key), F.explode(F.sequence(F.lit(0).cast("long"), F.size("_edges").cast("long"))).alias(BUCKET))


def plan_buckets(parts: list[tuple[DataFrame, str, Column]],
                 target_rows: int = DEFAULT_TARGET_ROWS,
                 max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> BucketPlan:
    """Choose bucket widths from row counts per key over all ``parts``.

    ``parts`` lists (frame, key column, numeric position) triples whose rows
    will later share one scan. Runs one small aggregation job.
    """
    spark = parts[0][0].sparkSession
    sample = None
    for df, key, pos in parts:
        s = df.select(F.col(key).alias("_hk"), pos.cast("long").alias("_p"))
        sample = s if sample is None else sample.unionByName(s)
    stats = sample.groupBy("_hk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    # Null stands for all other keys and for rows without one; it comes first.
    sizes = stats.groupBy(F.when(F.col("_n") > F.lit(target_rows), F.col("_hk")).alias("_hk")).agg(F.sum("_n").alias("_n"))
    # At most total_rows / target_rows keys can be hot; fetch one more than the
    # broadcast limit to learn whether the list fits.
    rows = sizes.orderBy(F.col("_hk").isNotNull()).limit(max_hot_keys + 2).collect()
    tasks = max(1, -(-sum(int(r["_n"]) for r in rows) // target_rows))
    rows = [r for r in rows if r["_hk"] is not None]
    if not rows:
        return BucketPlan("single", tasks=tasks)
    if len(rows) <= max_hot_keys:
        key_type = sample.schema["_hk"].dataType
        counts = spark.createDataFrame([(r["_hk"], -(-int(r["_n"]) // target_rows)) for r in rows], T.StructType(
            [T.StructField("_hk", key_type), T.StructField("_parts", T.LongType())]))
        most = max(-(-int(r["_n"]) // target_rows) for r in rows)
        grid = [i / most for i in range(1, most)]
        # Edges of the hottest key; a less hot one takes some of its own quantiles from the same grid.
        quantiles = F.percentile_approx("_p", grid, int(most / EDGE_ERROR)).alias("_q")
        edges = F.transform(F.sequence(F.lit(1).cast("long"), F.col("_parts") - 1), lambda i: F.get("_q", F.round(i * most / F.col("_parts")).cast("int") - 1))
        found = (sample.join(F.broadcast(counts.select("_hk")), "_hk", "left_semi").groupBy("_hk").agg(quantiles)
                 .join(F.broadcast(counts), "_hk").select("_hk", edges.alias("_edges")).collect())
        return BucketPlan("hot", tasks=tasks, hot=spark.createDataFrame(
            [(r["_hk"], r["_edges"], r["_edges"][EDGE_STEP - 1::EDGE_STEP]) for r in found],
            T.StructType([T.StructField("_hk", key_type), T.StructField("_edges", T.ArrayType(T.LongType())), T.StructField("_coarse", T.ArrayType(T.LongType()))])))
    g = stats.filter(F.col("_hk").isNotNull()).agg(
        F.max("_n").alias("n"), F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
    width = max(1, -(-(int(g["hi"]) - int(g["lo"]) + 1) * target_rows // int(g["n"])))
    return BucketPlan("uniform", lo=int(g["lo"]), width=width, tasks=tasks)


def keyed_running(df: DataFrame, key: str, order: list[str], value: str, out: str,
                  how: str = "last", inclusive: bool = True, reverse: bool = False,
                  query: Column | None = None, plan: BucketPlan | None = None) -> DataFrame:
    """Running aggregate of ``value`` over the earlier rows of each key.

    For every row, ``out`` is computed over the rows of the same key that come
    before it in ``order`` (and the row itself when ``inclusive``):

    * ``how="last"`` - the last non-null ``value`` (a forward fill);
    * ``how="max"``  - the largest ``value``;
    * ``how="sum"``  - the sum of ``value``.

    ``reverse`` scans from the end, so "last" becomes "next". ``df`` must carry the
    bucket column that ``plan`` assigned; without a plan, any long column of that
    name which is non-decreasing in ``order`` within a key. Rows with a null key
    form their own groups; callers spread them over buckets when they carry no values
    that must be scanned in order. ``query`` optionally marks the rows that need
    ``out``, so that a plan without a list of hot keys makes seeds only for them.
    """
    if how not in ("last", "max", "sum"):
        raise ValueError(f"unknown running aggregate {how!r}")
    bucket, vtype = BUCKET, df.schema[value].dataType
    ordering = F.struct(*[F.col(c) for c in order])
    ocols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    frame_end = Window.currentRow if inclusive else -1
    if plan is not None and plan.mode == "single":
        w = Window.partitionBy(key, bucket).orderBy(*ocols).rowsBetween(
            Window.unboundedPreceding, frame_end)
        return plan.spread(df, key).withColumn(out, _running(how, value, w))

    hot = plan is not None and plan.mode == "hot"
    vals = df.filter(F.col(value).isNotNull())
    if hot:
        vals = vals.join(F.broadcast(plan.hot.select("_hk")), F.col(key) == F.col("_hk"), "left_semi")
    if how == "last":
        summary_agg = (F.min_by if reverse else F.max_by)(F.col(value), ordering)
    elif how == "max":
        summary_agg = F.max(value)
    else:
        summary_agg = F.sum(value)
    summary = vals.groupBy(key, bucket).agg(summary_agg.alias("_cv"))
    vtype_summary = summary.schema["_cv"].dataType

    need = plan.buckets(key) if hot else (df if query is None else df.filter(query)).select(key, bucket).distinct()
    seeds = need.withColumn("_tag", F.lit(0)).withColumn(
        "_cv", F.lit(None).cast(vtype_summary)).unionByName(
        summary.withColumn("_tag", F.lit(1)))
    border = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    wseed = Window.partitionBy(key).orderBy(border, F.col("_tag")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if how == "last":
        seed_val = F.last("_cv", ignorenulls=True).over(wseed)
    elif how == "max":
        seed_val = F.max("_cv").over(wseed)
    else:
        seed_val = F.sum("_cv").over(wseed)
    seeds = (seeds.withColumn("_seed", seed_val)
             .filter((F.col("_tag") == 0) & F.col("_seed").isNotNull())
             .select(key, bucket, F.col("_seed").cast(vtype).alias(value),
                     F.lit(0).alias("_src")))

    body = df.withColumn("_src", F.lit(1))
    both = body.unionByName(seeds, allowMissingColumns=True)
    if plan is not None:
        both = plan.spread(both, key)
    w = Window.partitionBy(key, bucket).orderBy(F.col("_src"), *ocols).rowsBetween(
        Window.unboundedPreceding, frame_end)
    return both.withColumn(out, _running(how, value, w)).filter(F.col("_src") == 1).drop("_src")


def _running(how: str, value: str, w) -> Column:
    if how == "last":
        return F.last(value, ignorenulls=True).over(w)
    if how == "max":
        return F.max(value).over(w)
    return F.sum(value).over(w)


def keyed_position(df: DataFrame, key: str, order: list[str], out: str,
                   plan: BucketPlan | None = None) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``, without one task per key.

    ``order`` must break all ties, as in ``row_number``.
    """
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    res = keyed_running(ones, key, order, "_one", out, how="sum", inclusive=True, plan=plan)
    return res.drop("_one")


def restrict_to_keys(df: DataFrame, key: str, keys: DataFrame, key_col: str,
                     max_broadcast_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys[key_col]``.

    The distinct key set is counted first; when it holds at most
    ``max_broadcast_keys`` keys it is broadcast, so ``df`` is filtered where it
    is read and never shuffled. Larger sets fall back to a shuffled semi-join.
    """
    wanted = keys.select(F.col(key_col).alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
    n = wanted.count()
    if n <= max_broadcast_keys:
        wanted = F.broadcast(wanted)
    return df.join(wanted, df[key] == F.col("_rk"), "left_semi")
