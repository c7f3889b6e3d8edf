"""Benchmark hits equal a brute-force scan; made-up rows cover the odd cases."""

from __future__ import annotations

import hashlib
import re

import pytest

from pitenrich.llm import decontamination as dc
from pitenrich.llm.jobs import benchmark_contamination_job

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, window=13):
    """{id: (words, hit words, item ids, contaminated)} by comparing every window."""
    index = {}
    for item, text in items:
        w = tokens(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            index.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    lengths = {len(g) for g in index}
    out = []
    for doc, text in docs:
        w, hit, found = tokens(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in index:
                    hit.update(range(i, i + n))
                    found |= index[g]
        out.append((doc, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return out


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_equals_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = sorted((d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), c)
                  for d, n, h, i, c in brute_force(docs, items))
    assert sorted(map(tuple, benchmark_contamination_job(spark, folder).collect())) == want
    assert any(r[-1] for r in want)


# Made-up documents and items: short items, mixed case, repeated rows, nulls, no words.
DOCS = [(1, "x Alpha-beta gamma y", "k"), (1, "x Alpha-beta gamma y", "k"), (1, "other text", "k"), (2, None, "k"),
        (3, "", "k"), (4, "... !!", "k"), (None, "ALPHA beta GAMMA", "k"), (5, "É one é two", "k"),
        (6, "a b c d a b c d e f g h i j k l m n", "k"), (7, "alpha beta", "k")]
ITEMS = [(10, "alpha beta gamma"), (11, None), (12, "--"), (13, "c d a b c d e f g h i j k l"), (13, "É one")]


@pytest.mark.parametrize("block", [1, 1000])
def test_odd_rows(spark, block):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, spans string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = dc.contamination_report(docs, items, block_windows=block).collect()
    want = brute_force([d[:2] for d in DOCS], ITEMS)
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got))) == sorted(map(repr, want))
    kept = dc.decontaminate(docs, items, block_windows=block)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
        repr(d) for d, w in zip(DOCS, want, strict=True) if not w[-1])
    cut = {r.doc_id: r.text for r in dc.decontaminate(docs, items, remove="spans").filter("text not like 'other%'").collect()}
    assert cut[1] == "x -  y" and cut[5] == "  é two" and cut[7] == "alpha beta" and cut[6] == "a b" + " " * 15 + "m n"


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, spans string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert dc.decontaminate(docs, items.limit(0)).count() == len(DOCS)
    assert dc.contamination_report(docs, items.limit(0)).filter("contaminated").count() == 0
    assert dc.contamination_report(docs.limit(0), items).count() == 0
