"""Splitting hot keys into time buckets must never change a result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from pitenrich.operators import changelog, keyed_scan
from pitenrich.operators.roles import merge_roles, split_roles
from pitenrich.plans import enrichment
from pitenrich.sources import tables

PLANS = [dict(target_rows=25), dict(target_rows=3), dict(target_rows=25, max_hot_keys=2)]


@pytest.mark.parametrize("options", PLANS, ids=["hot", "tiny", "uniform"])
def test_enrichment_is_the_same_with_hot_key_buckets(spark, sf001, options):
    bets, versions = tables.wagers(spark, sf001), tables.team_versions(spark, sf001)
    base = rows_of_spark(enrichment.enrich_bets(bets, versions, "keep"))
    split = rows_of_spark(enrichment.enrich_bets(bets, versions, "keep", **options))
    assert split == base, diff(split, base)


@pytest.mark.parametrize("options", PLANS[:2], ids=["hot", "tiny"])
def test_changelog_scans_are_the_same_with_hot_key_buckets(spark, sf001, options):
    versions = tables.distinct_versions(tables.team_versions(spark, sf001))
    for build in (lambda **o: changelog.with_neighbour(versions, versions["ts"], "n", nxt=True, **o),
                  lambda **o: changelog.with_neighbour(versions, versions["seq"], "p", **o),
                  lambda **o: changelog.late_versions(versions, **o)):
        base = rows_of_spark(build())
        split = rows_of_spark(build(**options))
        assert split == base, diff(split, base)


def test_a_hot_key_is_split_into_bounded_buckets(spark):
    """Made-up rows: key "hot" holds ~90% of 20,000 rows spread over a day."""
    from pyspark.sql import functions as F

    from pitenrich.operators import keyed_scan
    df = (spark.range(20_000)
          .select(F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 7).cast("string")))
                  .otherwise(F.lit("hot")).alias("k"),
                  F.timestamp_seconds(F.lit(1_785_000_000) + (F.col("id") * 86_400 / 20_000)
                                      .cast("long")).alias("ts")))
    plan = keyed_scan.plan_buckets([(df, "k", F.unix_micros("ts"))], target_rows=500)
    assert plan.mode == "hot"
    sizes = plan.assign(df, "k", F.unix_micros("ts")).groupBy("k", keyed_scan.BUCKET).count()
    hot = [r["count"] for r in sizes.filter("k = 'hot'").collect()]
    assert len(hot) >= 18_000 // 500
    assert max(hot) <= 2 * 500
    cold = [r["count"] for r in sizes.filter("k != 'hot'").collect()]
    assert all(c <= 500 for c in cold)


@pytest.mark.parametrize("options", PLANS, ids=["hot", "tiny", "uniform"])
def test_latest_version_from_the_scan_is_the_same_with_hot_key_buckets(spark, sf001, options):
    bets, versions = tables.wagers(spark, sf001), tables.team_versions(spark, sf001)
    for build in (enrichment.asof_vs_final, enrichment.run_summary):
        base = rows_of_spark(build(bets, versions))
        split = rows_of_spark(build(bets, versions, **options))
        assert split == base, diff(split, base)


def test_a_burst_is_split_by_its_rows(spark):
    """Made-up rows: half of a hot key's rows fall in one minute of a year."""
    from pyspark.sql import functions as F

    from pitenrich.operators import keyed_scan
    year, row = 365 * 86_400_000_000, F.col("id")
    df = spark.range(40_000).select(F.when(row % 50 == 0, "cold").otherwise("hot").alias("k"), F.when(
        row % 2 == 0, row * (year // 40_000)).otherwise(year // 3 + row * 1500).alias("at"))
    plan = keyed_scan.plan_buckets([(df, "k", F.col("at"))], target_rows=500)
    sizes = [r["count"] for r in plan.assign(df, "k", F.col("at")).groupBy("k", keyed_scan.BUCKET).count().collect()]
    assert max(sizes) <= 2 * 500 and len(sizes) <= 2 * 40_000 // 500


def test_seeds_of_hot_keys_read_versions_only(spark, sf0001):
    """The facts of an as-of join are scanned once, whether or not a team is hot."""
    import contextlib
    import io
    bets, versions = tables.wagers(spark, sf0001), tables.team_versions(spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        enrichment.enrich_bets(bets, versions, target_rows=25).explain("formatted")
    plan = out.getvalue()
    assert plan.count("wagers.parquet") == 1 and plan.count("team_versions.parquet") == 2


def test_a_key_of_some_hundred_thousand_rows_is_split(spark):
    """The default keeps what one task sorts and buffers for a key well below its share of memory."""
    df = spark.range(300_000).select(F.lit("k").alias("k"), F.col("id").alias("at"))
    plan = keyed_scan.plan_buckets([(df, "k", F.col("at"))])
    sizes = [r["count"] for r in plan.assign(df, "k", F.col("at")).groupBy(keyed_scan.BUCKET).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 200_000


def test_legs_are_shuffled_before_they_are_sorted_for_the_merge(spark, sf0001):
    import contextlib
    import io
    legs = split_roles(tables.wagers(spark, sf0001))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merge_roles(legs, ["betId", "seq"], F.struct("participantId")).explain()
    plan = out.getvalue()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")


def test_a_scan_is_dealt_to_tasks_by_its_rows(spark):
    """Made-up rows that compress to next to nothing; by their bytes one task would sort them all."""
    at = F.col("id")
    df = spark.range(20_000).select((at % 50).cast("string").alias("k"), at.alias("at"), F.lit(1).cast("long").alias("one"))
    plan = keyed_scan.plan_buckets([(df, "k", F.col("at"))], target_rows=1000)
    assert plan.mode == "single"
    scanned = keyed_scan.keyed_running(plan.assign(df, "k", F.col("at")), "k", ["at"], "one", "n", how="sum", plan=plan)
    sizes = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 20_000 / 2
