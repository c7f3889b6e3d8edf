"""Groups equal the components of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from pitenrich.llm import near_duplicates as nd
from pitenrich.llm.jobs import near_duplicates_job


def shingle_counts(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def brute_force(texts: dict) -> dict:
    """{id: smallest id of its component} at a Jaccard similarity of 0.8 on five-word shingles."""
    sets, group = {i: shingle_counts(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    by_shingle = {}
    for i, s in sets.items():
        for g in s:
            by_shingle.setdefault(g, []).append(i)
    for i, j in {(i, j) for ids in by_shingle.values() for i in ids for j in ids if i < j}:
        shared = (sets[i] & sets[j]).total()
        if shared >= 0.8 * (sets[i].total() + sets[j].total() - shared):
            a, b = sorted((top(i), top(j)))
            group[b] = a
    for i in texts:
        if not texts[i].split():
            group[i] = min(j for j, t in texts.items() if t == texts[i])
    return {i: top(i) for i in texts}


def test_groups_equal_brute_force(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in near_duplicates_job(spark, sf001).collect()}
    want = brute_force(texts)
    assert len(set(want.values())) < len(texts)
    assert {i: (got[i], g) for i, g in want.items() if got[i] != g} == {}


def test_odd_rows(spark):
    # Made-up texts: a chain of small edits, copies, short, empty and null ones, repeated rows.
    base = [f"w{i}" for i in range(200)]
    edit = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    rows = [(1, edit(), 0), (2, edit(50), 0), (3, edit(50, 100), 0), (3, edit(50, 100), 0), (4, " ".join(base[::-1]), 0), (5, "a b", 0),
            (6, "a  b", 0), (7, "", 0), (8, "", 0), (9, None, 0), (10, None, 0), (None, edit(), 0), (11, "a b c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` int")
    kept = nd.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 7, 9, 10, None, 11])
    assert nd.drop_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_share_a_difference_from_a_pivot_that_one_of_them_is_far_from():
    rng = random.Random(5)
    origin = [f"w{i}" for i in range(90)]

    def edited(words: list[str], edits: int) -> list[str]:
        words = list(words)
        for _ in range(edits):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 2)] = [f"x{rng.randrange(10**6)}"] * rng.randint(0, 2)
        return words

    checked = 0
    for _ in range(3000):
        near = edited(origin, rng.randint(0, 4))
        pivot, a, b = (nd.shingles(" ".join(w)) for w in (origin, near, edited(near, rng.randint(0, 2))))
        differ = len(np.setxor1d(a, b))
        prints = nd.parity(a).view(np.uint64) ^ nd.parity(b).view(np.uint64)
        assert np.bitwise_count(prints).sum() <= differ
        (a_same, a_keys), (b_same, b_keys) = nd.compare(a, pivot), nd.compare(b, pivot)
        if nd.alignment(a, b) >= nd.SIMILARITY and not (a_same and b_same):
            checked += 1
            assert len(np.intersect1d(a_keys, b_keys))
    assert checked > 100


def test_many_far_edits_of_one_text_are_grouped_as_all_pairs_would(spark):
    rng = random.Random(8)
    origin = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(250):
        words = list(rng.choice(texts[-40:]).split() if texts and rng.random() < 0.4 else origin)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["id"]: r["group"] for r in nd.near_duplicate_groups(docs).collect()}
    assert groups == brute_force(dict(enumerate(texts)))
