"""Randomised check of the as-of join against a brute-force search.

Inputs are generated: few keys, few distinct times (many ties), null keys and
copies, so every tie-breaking rule and the hot-key bucketing are exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitenrich.operators.asof import asof_join

T0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from(["a", "b", "c", None])
MINUTE = st.integers(min_value=0, max_value=6)

facts_st = st.lists(st.tuples(KEYS, MINUTE), min_size=1, max_size=30)
versions_st = st.lists(st.tuples(KEYS, MINUTE, st.integers(min_value=0, max_value=1000)),
                       max_size=25, unique_by=lambda v: v[2])


def brute_force(facts, versions):
    out = {}
    for i, (k, m) in enumerate(facts):
        best = None
        for vk, vm, seq in versions:
            if k is not None and vk == k and vm <= m and (best is None or (vm, seq) > best):
                best = (vm, seq)
        out[i] = None if best is None else best[1]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=facts_st, versions=versions_st, target=st.sampled_from([1, 2, 4, 1000]))
def test_asof_join_matches_brute_force(spark, facts, versions, target):
    left = spark.createDataFrame(
        [(i, k, T0 + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(facts)],
        "i int, k string, ts timestamp")
    right = spark.createDataFrame(
        [(k, T0 + dt.timedelta(minutes=m), seq, f"v{seq}") for k, m, seq in versions],
        "id string, ts timestamp, seq long, name string")
    got = {r.i: (None if r.version is None else r.version.version_seq)
           for r in asof_join(left, right, left_key="k", left_time="ts", payload=["name"],
                              target_rows=target, max_hot_keys=2).collect()}
    assert got == brute_force(facts, versions)


rows_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), MINUTE, st.integers(0, 500)),
                   min_size=1, max_size=30, unique_by=lambda r: r[2])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_st, target=st.sampled_from([1, 3, 1000]))
def test_positions_and_running_max_match_brute_force(spark, rows, target):
    from pyspark.sql import functions as F

    from pitenrich.operators import keyed_scan
    df = spark.createDataFrame(
        [(k, T0 + dt.timedelta(minutes=m), seq) for k, m, seq in rows],
        "k string, ts timestamp, seq long")
    plan = keyed_scan.plan_buckets([(df, "k", F.unix_micros("ts"))], target_rows=target)
    b = plan.assign(df, "k", F.unix_micros("ts"))
    pos = {(r.k, r.seq): r.pos for r in keyed_scan.keyed_position(
        b, "k", ["ts", "seq"], "pos", plan=plan).collect()}
    top = {(r.k, r.seq): r.m for r in keyed_scan.keyed_running(
        b, "k", ["ts", "seq"], "seq", "m", how="max", inclusive=False,
        plan=plan).collect()}
    for k, m, seq in rows:
        earlier = [s for k2, m2, s in rows if k2 == k and (m2, s) < (m, seq)]
        assert pos[(k, seq)] == len(earlier) + 1
        assert top[(k, seq)] == (max(earlier) if earlier else None)
