"""Quality rules: heuristic limits and a language-model likelihood ratio.

A document passes if it meets the heuristic limits (enough words, not mostly
repeated phrases) and reads more like a trusted target set than like the raw
corpus. Both sets are multinomials over hashed words and word pairs; a
document's score is the mean log-likelihood ratio of its words and pairs, so
length does not matter. Raw counts cover every document given. How trusted
texts score depends on how many there are and on their languages, so a part of
them is left out of the model, and their scores set the limit for each language.

Null or empty text has no words and fails. In a language without such trusted
documents only the heuristic limits decide.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.llm.text import split_words

BUCKETS = 1 << 16       # hashed words and word pairs; also the size of the model
BROADCAST_IDS = 1_000_000   # with more trusted documents than this, their ids are joined by a shuffle
HELD_OUT = 4            # one of so many trusted documents is left out of the model
MARGIN = 2              # times the distance from the median trusted score to the lowest 5 percent
MIN_WORDS = 50
MAX_REPEATED = 50       # percent of words inside repeated three-word phrases


def _phrase(tokens: Column, first: Column, i: Column) -> Column:
    return F.xxhash64(first, F.get(tokens, i + 1), F.get(tokens, i + 2))


def _phrase_keys(tokens: Column, bits: Column) -> Column:
    """For each three-word phrase its hash in the high bits and its position in the low ones, sorted.

    Only as many low bits are used as the text needs; what the hash loses by them
    is compared again for phrases that seem equal. The last two entries stand for
    shorter phrases, which equal no other.
    """
    key = lambda w, i: F.call_function("shiftleft", _phrase(tokens, w, i), bits).bitwiseOR(i.cast("long"))
    # Without nulls the keys sort as plain numbers, several times as fast.
    return F.sort_array(F.transform(tokens, lambda w, i: F.coalesce(key(w, i), F.lit(0).cast("long"))))


def _repeated_words(keys: Column, bits: Column, tokens: Column) -> Column:
    """Words inside three-word phrases that occur more than once."""
    high = lambda key: F.call_function("shiftright", key, bits)
    size = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    place = lambda key: F.pmod(key, size).cast("int")
    whole = lambda key: _phrase(tokens, F.get(tokens, place(key)), place(key))
    same = lambda key, other: (high(key) == high(other)) & (whole(key) == whole(other))
    again = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
    starts = F.sort_array(F.transform(again, lambda key: F.pmod(key, size)))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(starts, none, lambda a, start: F.struct(
        (start + 3).alias("end"), (a["n"] + start + 3 - F.greatest(a["end"], start)).alias("n")), lambda a: a["n"])


def _features(tokens: Column) -> Column:
    """Hashes of all words and of each word with its successor (the last has none)."""
    return F.concat(F.transform(tokens, lambda w: F.xxhash64(w)),
                    F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1))))


def _trusted_ids(trusted: DataFrame, doc_id: str, held_out: bool) -> DataFrame:
    """The ids of all trusted documents that are left out of the model, or of all others."""
    left_out = F.pmod(F.xxhash64("good_id"), F.lit(HELD_OUT)) == 0
    ids = trusted.select(F.col(doc_id).alias("good_id")).filter("good_id is not null").distinct().filter(left_out if held_out else ~left_out)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def log_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
               buckets: int = BUCKETS) -> list[float]:
    """The model: a log ratio for each bucket.

    ``trusted`` lists ids of good documents. The target counts come from those
    that are not left out; the raw counts come from all documents. Target counts
    are smoothed towards the raw distribution, so words that few trusted texts
    could show count neither for nor against a document.
    """
    fitted = _trusted_ids(trusted, doc_id, held_out=False)
    tokens = docs.select(F.col(doc_id).alias("id"), split_words(F.col(text)).alias("tokens")).join(
        fitted, F.col("id") == F.col("good_id"), "left")
    counts = (tokens.select(F.col("good_id").isNotNull().cast("long").alias("good"),
                            F.explode(_features(F.col("tokens"))).alias("feature"))
              .groupBy(F.pmod("feature", F.lit(buckets)).cast("int").alias("bucket")).agg(F.count("*").alias("raw"), F.sum("good").alias("target")))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    whole = every.agg(F.array_sort(F.collect_list(F.struct(
        "bucket", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("target", F.lit(0)).alias("target")))).alias("counts"),
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    share = lambda c: (c["raw"] + 1) / (F.col("raw") + buckets)
    ratio = lambda c: F.log((c["target"] / share(c) + buckets) / (F.col("target") + buckets))
    weights = F.when(F.col("target") > 0, F.transform("counts", lambda c: F.round(ratio(c), 4)))
    return whole.select(weights).first()[0] or [0.0] * buckets


def _score(features: Column, weights: Column, buckets: int) -> Column:
    """Mean log ratio of a document's words and pairs."""
    total = F.aggregate(features, F.lit(0.0), lambda a, f: a + F.get(weights, F.pmod(f, F.lit(buckets)).cast("int")))
    return F.when(F.size(features) > 0, total / F.size(features)).otherwise(0.0)


def _language(docs: DataFrame, lang: str, column: str) -> Column:
    """The language as a text, empty if it is null or the documents have none."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")) if lang in docs.columns else F.lit("")


def lowest_scores(docs: DataFrame, trusted: DataFrame, weights: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  buckets: int = BUCKETS, min_words: int = MIN_WORDS) -> dict[str, float]:
    """For each language the score that a document needs, from trusted documents that the model has not seen.

    The limit lies below their median by ``MARGIN`` times their usual spread, and
    lower where few of them tell the median.
    """
    held_out = _trusted_ids(trusted, doc_id, held_out=True)
    scores = (docs.select(F.col(doc_id).alias("id"), _language(docs, lang, lang).alias("lang"), split_words(F.col(text)).alias("tokens"))
              .join(held_out, F.col("id") == F.col("good_id"))
              .filter(F.size("tokens") >= min_words).select("lang", _features(F.col("tokens")).alias("features"))
              .select("lang", F.round(_score(F.col("features"), weights, buckets), 4).alias("score")))
    # Rounded scores repeat, so their counts stay few however many documents there are.
    counts = scores.groupBy("lang", "score").agg(F.count("*").alias("n")).persist()
    try:
        medians = counts.groupBy("lang").agg(F.percentile("score", 0.5, F.col("n")).alias("median"), F.sum("n").alias("size"))
        below = counts.join(medians, "lang").withColumn("below", F.col("median") - F.col("score"))
        spread = F.percentile("below", 0.95, F.col("n")).alias("spread")
        every = below.agg(spread).first()["spread"]
        found = below.groupBy("lang", "median", "size").agg(spread).collect()
    finally:
        counts.unpersist()
    # Few documents of a language may lie close together by chance.
    return {r["lang"]: r["median"] - MARGIN * max(r["spread"], every) * (1 + r["size"] ** -0.5) for r in found}


def quality_report(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   buckets: int = BUCKETS,
                   min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED) -> DataFrame:
    """Each document row as struct ``doc``, with its measures and verdict.

    Columns: ``doc``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word phrases that recur in the text), ``base_failed``, ``score`` and
    ``kept``. No shuffle: each row is judged on its own.
    """
    ratios = log_ratios(docs, trusted, doc_id, text, buckets)
    weights = F.from_json(F.lit(json.dumps(ratios)), "array<double>")  # folded into one constant
    limits = F.from_json(F.lit(json.dumps(lowest_scores(
        docs, trusted, weights, doc_id, text, lang, buckets, min_words))), "map<string,double>")
    body = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokens = docs.select(F.struct("*").alias("doc")).select("doc", split_words(F.col(f"doc.{text}")).alias("tokens"))
    tokens = tokens.withColumn("bits", F.length(F.bin(F.size("tokens"))))
    features = tokens.select(
        "doc", "tokens", "bits", _phrase_keys(F.col("tokens"), F.col("bits")).alias("keys"),
        _features(F.col("tokens")).alias("features"), lines.alias("lines"))
    measured = features.select(
        "doc", F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("keys"), F.col("bits"), F.col("tokens")).alias("n_repeat_words"),
        _score(F.col("features"), weights, buckets).alias("score"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    good = F.coalesce(F.col("score") >= F.try_element_at(limits, _language(docs, lang, f"doc.{lang}")), F.lit(True))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & good)


def keep_good(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    # Not a filter: the optimizer would push it down and compute all measures twice, some of them word by word.
    return quality_report(docs, trusted, **options).select(F.inline(F.when(F.col("kept"), F.array("doc"))))
