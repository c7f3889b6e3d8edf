"""Measures equal a plain Python count; good and bad labelled texts are told apart."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitenrich.llm import quality
from pitenrich.llm.jobs import quality_job
from pitenrich.llm.text import split_words


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases, again = {}, set()
    for i in range(len(words) - 2):
        phrases.setdefault(tuple(words[i:i + 3]), []).append(i)
    for starts in phrases.values():
        if len(starts) > 1:
            again.update(i + k for i in starts for k in range(3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_measures_and_verdicts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = quality_job(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:7] == measures(texts[r.doc_id]), r.doc_id
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in got if labels.get(r.doc_id) is not None and not r.base_failed]
    assert sum(q == k for q, k in judged) >= 0.97 * len(judged)


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (3, "a b a b a b", 7), (3, "a b a b a b", 7), (None, "x " * 60, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    trusted = spark.createDataFrame([(1,), (None,)], "doc_id long")
    got = sorted((r.doc["text"] or "", *tuple(r)[1:6]) for r in quality.quality_report(docs, trusted, buckets=64).collect())
    assert got == sorted((t or "", *measures(t)[:5]) for _, t, _ in rows)
    assert quality.keep_good(docs, trusted.limit(0), min_words=1, max_repeated=100).columns == docs.columns
    assert quality.keep_good(docs.limit(0), trusted).count() == 0


@pytest.mark.parametrize("share", [8, 1])
def test_unseen_documents_of_every_language(spark, sf001, share):
    """Good documents that are not in the trusted set pass, also if it is small or has little of a language."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(docs.select("doc_id", "lang"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(16))
    rare = (F.col("lang") != "es") | (part < 4)
    trusted = labels.filter((F.col("quality") == 1) & (part < 8) & rare & (F.crc32(F.col("doc_id").cast("string")) % share == 0))
    unseen = {r.doc_id: (r.lang, r.quality) for r in labels.filter(part >= 8).collect()}
    judged = [(*unseen[r.doc["doc_id"]], r.kept) for r in quality.quality_report(docs, trusted).collect()
              if r.doc["doc_id"] in unseen and not r.base_failed]
    for lang in ("en", "es", "fr", "de"):
        good = [kept for own, label, kept in judged if own == lang and label == 1]
        assert good and sum(good) >= 0.9 * len(good), lang
    bad = [kept for _, label, kept in judged if label == 0]
    assert sum(bad) <= 0.5 * len(bad)


def test_long_texts_without_repeats_have_none(spark):
    """Two million different words, then one phrase twice."""
    text = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2_000_000)), lambda i: F.hex(i)), " "), F.lit(" x y z x y z"))
    tokens = spark.range(1).select(split_words(text).alias("tokens")).withColumn("bits", F.lit(40))   # leaves 24 bits of each hash
    row = tokens.withColumn("keys", quality._phrase_keys(F.col("tokens"), F.col("bits"))).select(
        quality._repeated_words(F.col("keys"), F.col("bits"), F.col("tokens"))).first()
    assert row[0] == 6


def test_every_trusted_document_counts(spark):
    """More made-up trusted documents than a fixed number would hold, each in the model or among those that set the limits."""
    trusted = spark.range(50_000).withColumnRenamed("id", "doc_id")
    ids = [quality._trusted_ids(trusted, "doc_id", held_out) for held_out in (False, True)]
    assert ids[0].unionByName(ids[1]).distinct().count() == 50_000
