"""Removed bytes equal those of a brute-force set of all earlier strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pitenrich.llm import repeats
from pitenrich.llm.jobs import repeats_job


def brute_force(texts):
    """{id: (kept bytes, number of removed runs)} by remembering every 100-byte string."""
    seen, kept = set(), {}
    for doc, text in sorted(texts.items()):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            s = hash(data[i:i + 100])
            if s in seen:
                gone.update(range(i, i + 100))
            seen.add(s)
        kept[doc] = bytes(b for i, b in enumerate(data) if i not in gone), sum(i - 1 not in gone for i in gone)
    return kept


def test_ranks_sort_strings():
    data = np.random.default_rng(1).integers(0, 2, 400)
    ranks = repeats.string_ranks(data, 6)
    strings = [tuple(data[i:i + 6]) for i in range(395)]
    assert all((ranks[i] < ranks[j]) == (strings[i] < strings[j]) for i in range(395) for j in range(0, 395, 7))


@pytest.mark.parametrize("texts_at_once", [repeats.TEXTS, 3])
def test_made_up_texts(spark, texts_at_once):
    """With few texts at once nearly every anchor is spread over several shards."""
    pick = random.Random(3)  # copied passages, periodic text, empty and null ones
    passages = ["".join(pick.choices("abcdé ", k=pick.randrange(60, 400))) for _ in range(12)]
    texts = {i: "".join(pick.choice(passages) + "xyz"[:pick.randrange(3)] for _ in range(pick.randrange(6))) for i in range(60)}
    texts |= {60: "ab" * 400, 61: "ab" * 300, 62: None, 63: "", 64: "short"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    got = {r.doc.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs, texts=texts_at_once).collect()}
    assert got == brute_force(texts)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    """Made-up texts: a repeated row is one document; another text under its id, or without one, is its own."""
    pick = random.Random(5)
    one, two, three = ("".join(pick.choices("abcdef ", k=300)) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (1, one), (1, two), (None, two + three), (None, three)], "doc_id long, text string")
    got = sorted((r.doc.doc_id or 9, len(r.doc.text), r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got[:3] == [(1, 300, 0)] * 3
    assert sorted(r[2] for r in got[3:]) in ([0, 600], [300, 300])


def test_long_text_in_blocks(monkeypatch):
    data = np.random.default_rng(2).integers(0, 3, 5000).astype(np.uint8)
    anchors = lambda: np.concatenate([np.repeat(a, e - s) for s, e, a, _ in repeats.runs(data)])
    whole = anchors()
    monkeypatch.setattr(repeats, "BLOCK", 700)
    assert len(whole) == 4901 and (anchors() == whole).all()


def test_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = brute_force(texts)
    for r in repeats_job(spark, sf0001).collect():
        kept, n_spans = want[r.doc_id]
        assert (r.kept_sha256, r.n_spans) == (hashlib.sha256(kept).hexdigest(), n_spans)
        assert r.n_bytes - r.n_removed == len(kept)


def test_ranks_of_a_shard_take_little_memory():
    """Made-up passages that all repeat, so that every round sorts all of them."""
    import tracemalloc
    passage = np.random.default_rng(0).integers(98, 124, 169).astype(np.int16)
    passage[0] = 0
    data = np.tile(passage, 2000)
    tracemalloc.start()
    repeats.string_ranks(data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(data)
