"""Hard negatives equal those found by scoring every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitenrich.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def expected(rows, positives=5, negatives=5):
    good = {i: (np.floor(np.array(v, np.float32).astype(float) * 256), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for a, (vector, label) in good.items():
        if a % 10:
            continue
        scored = sorted((-int(vector @ w), i, other == label) for i, (w, other) in good.items() if i != a and len(w) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:negatives]
            result |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return result


@pytest.mark.parametrize("blocks", [(8192, 4096), (40, 7)])
def test_against_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.8).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[3][1], i % 3) for i in range(60)]   # one vector many times, under several labels
    rows += [(500, None, 1), (501, [1.0] * 6, None), (510, [1.0, None] * 3, 1), (511, [math.nan] * 6, 1), (512, [math.inf] * 6, 2),
             (520, [0.0] * 6, 1), (521, [0.0] * 6, 2), (530, [-1.0] * 6, 1), (540, [1.0, 2.0], 1), (541, [1.0, 2.1], 1), (542, [1.0, 1.9], 2),
             (550, [], 1), (551, [], 1), (552, [], 3), (-10, [1e3] * 6, 3)]
    table = spark.createDataFrame([(*r, "other", 1) for r in [*rows, *rows[:5]]], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    want = expected(rows)
    assert set(got) == want and len(want) > 300


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_walks_end_early(monkeypatch):
    """Members of a tight cluster look at few of the rows."""
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(20000, 8)) * 256)
    anchor = np.floor(np.array([[300.0] * 8]))
    looked = []
    monkeypatch.setattr(np, "nonzero", lambda fits, real=np.nonzero: looked.append(fits.shape[1] if fits.ndim == 2 else 0) or real(fits))
    one = np.zeros(1, np.int64)
    _, rows, scores = hard_negatives.walk(np.arange(20000), np.zeros(20000), vectors, one - 1, one, anchor, one, np.array([-np.inf]), np.array([np.inf]), True, 5)
    assert rows.tolist() == np.lexsort((np.arange(20000), -(vectors @ anchor[0])))[:5].tolist()
    assert sum(looked) < 5000
