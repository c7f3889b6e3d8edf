"""Approximate reports stay inside their stated error bounds (checked by brute force)."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from pitenrich.plans import reports
from pitenrich.sources import tables


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_bets_per_team_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    exact = defaultdict(set)
    for r in tables.wagers(spark, folder).collect():
        for side in (r.home, r.away):
            if side is not None and side.id is not None:
                exact[side.id].add(r.id)
    got = {r.team_id: r.distinct_bets for r in reports.approx_distinct_bets_per_team_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for team, ids in exact.items():
        assert abs(got[team] - len(ids)) <= 0.05 * len(ids), (team, got[team], len(ids))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_stake_quantiles_within_one_percent_rank(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    stakes = defaultdict(list)
    for r in tables.distinct_occurrences(tables.wagers(spark, folder)).collect():
        if r.home is not None and r.home.id is not None and r.stake is not None:
            stakes[r.home.id].append(r.stake)
    got = {r.team_id: (r.p50, r.p99) for r in reports.approx_stake_quantiles_job(spark, folder).collect()}
    assert set(got) == set(stakes)
    for team, values in stakes.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.99), got[team]):
            assert v in values
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            # Some rank the value occupies lies within 0.01 * n of q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (team, q, v, lo, hi, n)
