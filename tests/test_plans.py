"""Physical plan shape of the flagship: what a cluster would actually run."""

from __future__ import annotations

import contextlib
import io
import re

from pitenrich.plans import enrichment, reports, upserts
from pitenrich.sources import tables
from pitenrich.streaming.keyed_log import KeyedLog


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(plan: str) -> str:
    """The operator tree at the top of a formatted plan."""
    return plan.split("\n\n", 1)[0]


def test_flagship_has_two_shuffles_no_python_no_nested_loops(spark, sf001):
    plan = formatted_plan(enrichment.enrich_bets_job(spark, sf001))
    ops = tree(plan)
    shuffles = re.findall(r"(?<!Broadcast)Exchange \(\d+\)", ops)
    assert len(shuffles) == 2, ops
    for slow in ("BatchEvalPython", "ArrowEvalPython", "Pandas", "NestedLoopJoin", "Cartesian"):
        assert slow not in plan
    # Each table is read once.
    assert len(re.findall(r"Scan parquet", ops)) == 2, ops
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_latest_state_prunes_and_pre_aggregates(spark, sf001):
    plan = formatted_plan(reports.latest_per_key_job(spark, sf001))
    ops = tree(plan)
    assert len(re.findall(r"(?<!Broadcast)Exchange \(\d+\)", ops)) == 1
    # Partial aggregation before the shuffle, final after it.
    assert ops.count("Aggregate") >= 2


def test_an_upsert_does_not_shuffle_team_data_to_compare_it(spark, sf0001, tmp_path):
    bets, versions = tables.wagers(spark, sf0001), tables.team_versions(spark, sf0001)
    target = KeyedLog(str(tmp_path / "t"), ["id", "seq"])
    rows = enrichment.enrich_bets(bets, versions, "keep")
    upserts.merge_enriched(target, spark, rows, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted_plan(upserts.changed_rows(target, spark, rows, 1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Team rows and legs, legs by bet, and digests by bet.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 3
