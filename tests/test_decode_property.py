"""Randomised check: the Spark decoder agrees with the row-at-a-time reference decoder.

Values are generated (made up for the test): objects with known and unknown
fields of mixed types, wrong-case names, repeated keys, numeric strings,
fractional and out-of-range numbers, nested junk and trailing text.
"""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import reference_decoder as ref
from compare import diff, norm
from pitenrich import schemas
from pitenrich.functions import json_codec

# Fractional numbers stay within 0.01 <= |x| < 1e6, where the text Spark gives a
# number read into a string field (Java double formatting) equals Python's; far
# outside it Spark writes e.g. 1.0E7, a corner the message format leaves open.
scalar = st.one_of(
    st.none(), st.booleans(), st.integers(-2**33, 2**33),
    st.integers(-10**8, 10**8).map(lambda x: x / 100),
    st.text(alphabet="0123456789.-eE xyzç", max_size=6))
side = st.one_of(st.none(), scalar, st.fixed_dictionaries({}, optional={"id": scalar, "x": scalar}))
stats = st.one_of(st.none(), scalar,
                  st.fixed_dictionaries({}, optional={"scored": scalar, "yellows": scalar, "z": scalar}))
players = st.one_of(st.none(), scalar, st.lists(st.one_of(st.none(), st.text(max_size=4), st.integers()),
                                                 max_size=4))
bet_obj = st.fixed_dictionaries({}, optional={
    "id": scalar, "stake": scalar, "outcome": scalar, "home": side, "away": side,
    "ID": scalar, "extra": scalar})
team_obj = st.fixed_dictionaries({}, optional={
    "id": scalar, "name": scalar, "players": players, "stats": stats, "Name": scalar})


def render(obj, trailing):
    text = json.dumps(obj, ensure_ascii=False)
    if trailing and text.startswith("{") and len(obj) > 0:
        # Repeat the first key with another value, then add trailing text.
        k = next(iter(obj))
        text = text[:-1] + f', "{k}": ' + json.dumps(obj[k]) + "}" + " tail"
    return text.encode("utf-8")


def run(spark, values, schema, decoder):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    d = df.select("i", json_codec.decode(F.col("value"), schema).alias("d"))
    got = Counter()
    for r in d.collect():
        rec = r.d.record
        fields = (None,) * len(schema.fields) if rec is None else tuple(rec)
        got[(r.i, r.d.malformed) + tuple(norm(x) for x in fields)] += 1
    want = Counter()
    for i, v in enumerate(values):
        out = decoder(v)
        want[(i, out[0]) + tuple(norm(x) for x in out[1:])] += 1
    return got, want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(objs=st.lists(st.tuples(bet_obj, st.booleans()), min_size=1, max_size=40))
def test_bet_decoder_agrees_with_reference(spark, objs):
    got, want = run(spark, [render(o, t) for o, t in objs], schemas.BET, ref.decode_bet)
    assert got == want, diff(got, want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(objs=st.lists(st.tuples(team_obj, st.booleans()), min_size=1, max_size=40))
def test_team_decoder_agrees_with_reference(spark, objs):
    got, want = run(spark, [render(o, t) for o, t in objs], schemas.PARTICIPANT, ref.decode_participant)
    assert got == want, diff(got, want)
