"""Keyed upserts: keep a table current across repeated runs over growing inputs.

Each run merges into a table keyed by its key columns (a ``KeyedLog``: one
folder per run, the latest row per key wins). Only rows that are new or
changed are written, so re-running over the same input writes nothing new and
a stale version never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich import schemas
from pitenrich.operators import changelog
from pitenrich.plans import enrichment, reports
from pitenrich.session import scratch_dir
from pitenrich.sources import tables
from pitenrich.streaming.keyed_log import BATCH, KeyedLog


def landing_cuts(df: DataFrame, col: str, parts: int) -> list[float]:
    """Cut points splitting ``df`` into ``parts`` landing batches of similar size."""
    probs = [i / parts for i in range(1, parts)]
    return df.approxQuantile(col, probs, 0.001)


def merge_team_state(target: KeyedLog, spark: SparkSession, batch: DataFrame, run: int) -> None:
    """Apply a batch of team versions: a version replaces the stored row only if newer.

    The batch is compared with what earlier runs left, so applying it again,
    under its own run number or a new one, leaves the table as it is.
    """
    best = changelog.latest_per_key(batch.filter(F.col("id").isNotNull()))
    current = target.view(spark, upto=run - 1).select("id", F.struct("ts", "seq").alias("_cur"))
    winners = best.join(current, "id", "left").filter(
        F.col("_cur").isNull() | (F.struct("ts", "seq") > F.col("_cur"))).drop("_cur")
    target.write(winners, run)


def team_state_upsert_job(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the team changelog in landing-order batches into a table keyed by team id."""
    root = scratch_dir(spark, "team-state")
    target = KeyedLog(f"{root}/table", ["id"], schemas.TEAM_HISTORY)
    versions = tables.team_versions(spark, folder)
    edges = [None] + landing_cuts(versions, "seq", batches) + [None]
    for run, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        part = versions
        if lo is not None:
            part = part.filter(F.col("seq") > F.lit(int(lo)))
        if hi is not None:
            part = part.filter(F.col("seq") <= F.lit(int(hi)))
        merge_team_state(target, spark, part, run)
    return reports.flat_state(target.view(spark))


def changed_rows(target: KeyedLog, spark: SparkSession, rows: DataFrame, run: int) -> DataFrame:
    """The rows that the table lacks or holds with other values.

    Stored rows are compared by digest, so only keys and digests of the table are
    shuffled, and rows that come grouped by key stay where they are.
    """
    if target.schema is None:
        target.schema = rows.schema
    digest = F.md5(F.to_json(F.struct(*rows.columns))).alias("_digest")
    stored = target.read_all(spark, upto=run - 1).select(*target.keys, BATCH, digest)  # a repeated run replaces its own rows
    current = target.resolve(stored).select(*[F.col(k).alias(f"_{k}") for k in target.keys], F.col("_digest").alias("_current"))
    found = rows.join(current, [F.col(k) == F.col(f"_{k}") for k in target.keys], "left")
    return found.filter(F.col("_current").isNull() | (F.col("_current") != F.md5(F.to_json(F.struct(*rows.columns))))).select(*rows.columns)


def merge_enriched(target: KeyedLog, spark: SparkSession, rows: DataFrame, run: int) -> None:
    """Upsert enriched bets by (id, seq): insert new, replace changed, never delete."""
    target.write(changed_rows(target, spark, rows, run), run)


def enrich_bets_upsert_job(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Re-run keep-mode enrichment over growing cuts of both histories and upsert each result."""
    root = scratch_dir(spark, "enriched-table")
    target = KeyedLog(f"{root}/table", ["id", "seq"])
    wagers = tables.wagers(spark, folder)
    versions = tables.team_versions(spark, folder)
    low_bits = (1 << 38) - 1
    fractions = [(i + 1) / runs for i in range(runs)]
    w_max = wagers.agg(F.max(F.col("seq").bitwiseAND(low_bits))).first()[0]
    v_max = versions.agg(F.max(F.col("seq").bitwiseAND(low_bits))).first()[0]
    for run, frac in enumerate(fractions):
        w = wagers.filter(F.col("seq").bitwiseAND(low_bits) <= F.lit(int(w_max * frac)))
        v = versions.filter(F.col("seq").bitwiseAND(low_bits) <= F.lit(int(v_max * frac)))
        merge_enriched(target, spark, enrichment.enrich_bets(w, v, "keep"), run)
    return target.view(spark).select(*enrichment.ENRICHED_COLUMNS)
