"""Held-out texts get their language; the model's probabilities sum to one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitenrich.llm import languages as lg
from pitenrich.llm.jobs import languages_job


def test_held_out_accuracy(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    got = languages_job(spark, sf001).collect()
    assert len(got) == len(langs)
    held_out = [(langs[r.doc_id], r.lang_pred) for r in got if r.held_out]
    assert len(held_out) > 100 and sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got)


def test_probabilities_sum_to_one():
    codes = np.concatenate([lg.symbols(t) for t in ("abracadabra", "a banana and a cab", "bad cad")])
    found, count = np.unique(lg.grams(codes, lg.ORDER), return_counts=True)
    model = lg.kneser_ney(["x"], found, count[:, None])
    letters = model.keys[1]
    for context in (lg.grams(lg.symbols("aban"), 3)[1], lg.grams(lg.symbols("zzz"), 3)[1]):
        total = np.exp(model._log_probability((context << np.uint64(16)) | letters)).sum()
        assert abs(total - 1) < 0.02


def test_odd_rows(spark):
    # Made-up texts, some without letters, language or text.
    rows = [(1, "the cat sat on the mat", "en", "x"), (2, "le chat est sur la table", "fr", "x"), (3, None, "en", "x"), (4, "12 !!", "en", "x"),
            (5, "", None, "x"), (None, "the mat", None, "x"), (1, "the cat sat on the mat", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = lg.identify(docs, lg.train(docs, min_count=1)).collect()
    assert sorted((r.doc["text"] or "", r.lang_pred) for r in got) == sorted(
        (t or "", "fr" if t and "chat" in t else "en" if t and "the" in t else "und") for _, t, _, _ in rows)
    assert {r.lang_pred for r in lg.identify(docs, lg.train(docs.limit(0))).collect()} == {"und"}


def test_texts_of_an_unknown_language_are_unsure(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = lg.train(docs.filter((F.col("lang") != "es") & ~unseen))
    got = [(r.doc["lang"], r.unsure) for r in lg.identify(docs.filter(unseen), model).collect()]
    spanish, others = [u for lang, u in got if lang == "es"], [u for lang, u in got if lang != "es"]
    assert spanish and sum(spanish) >= 0.9 * len(spanish)
    assert sum(others) <= 0.05 * len(others)


def test_rare_languages_are_learned(spark):
    """Made-up sentences: two Finnish texts among 300 English ones."""
    english = [f"the {a} cat and the {b} dog went over the hill to see number {i}" for i in range(75) for a, b in (("old", "big"), ("red", "new")) * 2]
    finnish = ["tämä on suomen kieltä ja siinä on paljon pitkiä sanoja", "minä en ymmärrä mitä sinä sanot tästä asiasta"]
    rows = [(i, t, "en") for i, t in enumerate(english)] + [(1000 + i, t, "fi") for i, t in enumerate(finnish)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = lg.identify(docs, lg.train(docs)).collect()
    assert all(r.lang_pred == r.doc["lang"] for r in got)
