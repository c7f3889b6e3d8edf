"""Secrets equal those of a plain search of every text with every rule."""

from __future__ import annotations

import hashlib
import re

import pytest

from pitenrich.llm import secrets
from pitenrich.llm.jobs import secrets_job

# Made-up credentials and lookalikes.
ODD = [(1, "Token: 'abcdefgh' é🙂 API_KEY=12345678 token: secret: abcdefghij", 0), (2, "AKIA" + "A1" * 6 + " AKIAAKIAAKIA", 0),
       (3, "0" * 31 + " " + "af" * 20 + "\n" + "0" * 32 + "g", 0), (4, None, 0), (5, "", 0), (None, "password = \"longenough\"", 0),
       (6, "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a" * 36, 0), (1, "passwd:x secret=12345678", 0), (6, "plain", 0), (6, "plain", 0)]


def search(text):
    spans = []
    for i, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.min_length:
                spans.append((m.start(), i, m.end(), rule.kind))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def test_queries():
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("ab(cd|e?f)x*") == [[frozenset({"abc", "bcd"}), frozenset({"abe", "bef"}), frozenset({"abf"})]]
    assert frozenset({"tok", "oke", "ken"}) in secrets.trigram_query(secrets.RULES[0].pattern)[0]


def test_repeats_inside_alternatives(spark):
    assert secrets.trigram_query("(foo[0-9]+|barbaz)") == []
    assert secrets.trigram_query("key(?:abc[0-9])?") == secrets.trigram_query("key(a[0-9]+|b)") == [[frozenset({"key"})]]
    texts = spark.createDataFrame([("barbaz",), ("foo12",), ("foo",)], "text string")
    found = secrets.find_secrets(texts, rules=[secrets.Rule("either", "(foo[0-9]+|barbaz)"), secrets.Rule("tail", "bar(?:b[0-9]+x)?")])
    assert {r.doc["text"]: [s["kind"] for s in r.secrets] for r in found.collect()} == {"barbaz": ["either", "tail"], "foo12": ["either"], "foo": []}


@pytest.mark.parametrize("index", [True, False])
def test_spans_equal_plain_search(spark, odd, index):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, secrets int")
    if index:
        rows = secrets.find_secrets(docs).select("doc.text", secrets.joined_spans(secrets.F.col("secrets")).alias("spans")).collect()
        assert sorted((r.text or "", r.spans) for r in rows) == sorted((t or "", search(t)) for _, t, _ in ODD)
        assert secrets.find_secrets(docs.limit(0)).count() == 0
    else:
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
        for r in secrets_job(spark, odd).collect():
            assert r.spans == search(texts[r.doc_id])
            basic = ",".join(s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex"))
            assert r.base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
