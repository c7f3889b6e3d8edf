"""Each exact report equals its brute-force reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from pitenrich.plans import enrichment, messages, reports
from pitenrich.plans.sql import reference_sql

CASES = [
    (enrichment.enrich_bets_job, "enriched_bets"),
    (enrichment.enrich_bets_keep_job, "enriched_bets_keep"),
    (enrichment.split_roles_job, "bet_legs"),
    (enrichment.asof_enrich_legs_job, "asof_legs"),
    (enrichment.unmatched_legs_job, "unmatched_legs"),
    (enrichment.asof_vs_final_diff_job, "asof_vs_final_diff"),
    (enrichment.enrichment_run_summary_job, "enrichment_run_summary"),
    (enrichment.keyed_timeline_job, "keyed_timeline"),
    (enrichment.stake_by_team_version_job, "stake_by_team_version"),
    (enrichment.version_staleness_job, "version_staleness"),
    (enrichment.daily_enrichment_summary_job, "daily_enrichment_summary"),
    (reports.stake_exposure_by_team_job, "stake_exposure"),
    (reports.top_teams_by_stake_job, "top_teams_by_stake"),
    (reports.repeated_bet_ids_job, "repeated_bet_ids"),
    (reports.latest_per_key_job, "latest_team_state"),
    (reports.team_snapshot_at_job, "team_state_at"),
    (reports.team_version_intervals_job, "team_version_intervals"),
    (reports.late_team_versions_job, "late_team_versions"),
    (reports.stats_changes_job, "stats_changes"),
    (reports.roster_changes_job, "roster_changes"),
    (reports.team_name_history_job, "team_name_history"),
    (reports.player_memberships_job, "player_memberships"),
    (reports.daily_team_snapshots_job, "daily_team_snapshots"),
    (reports.merge_roles_job, "merged_leg_events"),
    (reports.orphan_legs_job, "orphan_legs"),
]


MESSAGE_CASES = [
    (messages.offset_gaps_job, "offset_gaps"),
    (messages.out_of_order_messages_job, "out_of_order_messages"),
    (messages.dedupe_retried_messages_job, "deduped_bet_messages"),
]


@pytest.mark.parametrize("job,sql", MESSAGE_CASES, ids=[s for _, s in MESSAGE_CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_log_check_equals_reference_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), reference_sql(sql))
    assert got == want, diff(got, want)
