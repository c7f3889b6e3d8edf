"""Find and remove benchmark passages in training documents.

Both sides are reduced to words: ``A``-``Z`` is lower-cased and a word is a run
of ASCII letters, digits and non-ASCII characters. Every benchmark item yields
its windows of ``window`` consecutive words; a shorter item is one window. The
windows form a hash set that is broadcast in blocks of bounded size, every
window of every document is looked up in it, and a hit counts only if the words
themselves are equal.

Null or empty text has no words: such a document is never contaminated, and
such an item matches nothing.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.llm.text import split_words, whole_windows, with_window_hashes, word_hashes

WINDOW = 13
# Windows broadcast at once: about 150 bytes each, so at most some 30 MB. A
# larger benchmark is broadcast in several blocks.
BLOCK_WINDOWS = 200_000

SEPARATORS = r"[\W_&&\p{ASCII}]+"  # all ASCII characters but letters and digits
WORD_RUNS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` gives the same wherever all other characters are known to have no
    upper case; elsewhere each letter is replaced in turn, which is several
    times as fast as ``translate``.
    """
    each = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c.lower())), ascii_uppercase, text)
    return F.when(text.rlike(r"[^\x00-\x7Fß-ÿ]"), each).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The normalised words of a text, in order; none for null."""
    return split_words(lower_ascii(text), SEPARATORS)


def _hashed(table: DataFrame, text: str) -> DataFrame:
    """Add the ``tokens`` of a text and their ``token_hashes``."""
    return table.withColumn("tokens", words(F.col(text))).withColumn("token_hashes", word_hashes(F.col("tokens")))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> dict[int, DataFrame]:
    """Distinct windows of the benchmark by length: hash, words (``gram``) and the ``items`` they occur in."""
    items = _hashed(benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")), "text").withColumn(
        "length", F.least(F.size("tokens"), F.lit(window)))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect() if r["length"])
    return {length: with_window_hashes(items.filter(F.col("length") == length), "token_hashes", length, "windows")
            .select("item", "tokens", F.posexplode(whole_windows("windows", length)).alias("start", "hash"))
            .groupBy("hash", F.slice("tokens", F.col("start") + 1, length).alias("gram"))
            .agg(F.collect_set("item").alias("items")) for length in lengths}


def _merged(hits: Column) -> Column:
    """Word spans [start, end) covered by sorted (start, length) hits, overlaps and neighbours joined."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(spans: Column, hit: Column) -> Column:
        last, end = F.element_at(spans, -1), hit["start"] + hit["length"]
        joins = (F.size(spans) > 0) & (hit["start"] <= F.try_element_at(spans, F.lit(-1))["end"])
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        return F.when(joins, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(
            F.concat(spans, F.array(F.struct(hit["start"].alias("start"), end.alias("end")))))

    return F.aggregate(hits, empty, add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Benchmark hits per distinct (document id, text) that has any.

    Returns ``id``, ``text_hash``, ``spans`` (word positions [start, end) inside
    any benchmark window) and ``items`` (ids, as sorted strings, of the items
    whose windows occur). Repeated rows of a document share one result row.
    """
    tokens = _hashed(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text").withColumn(
        "text_hash", F.xxhash64("text")).drop("text")
    hits = None
    for length, grams in benchmark_windows(benchmark, item_id, item_text, window).items():
        blocks = math.ceil(grams.count() / block_windows)
        looked_up = with_window_hashes(tokens, "token_hashes", length, "windows").select(
            "id", "text_hash", "tokens", F.posexplode(whole_windows("windows", length)).alias("start", "window_hash"))
        for block in range(blocks):
            some = grams.filter(F.pmod("hash", F.lit(blocks)) == block)
            # Compared after the join, not in it: the join's key stays one number.
            same = F.slice("tokens", F.col("start") + 1, length) == F.col("gram")
            found = looked_up.join(F.broadcast(some), F.col("window_hash") == F.col("hash")).select(
                "id", "text_hash", F.when(same, F.struct("start", F.lit(length).alias("length"))).alias("hit"),
                F.when(same, F.col("items")).alias("items"))
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:  # a benchmark without words
        return tokens.limit(0).select("id", "text_hash", _merged(F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
                                      F.array().cast("array<string>").alias("items"))
    return (hits.groupBy("id", "text_hash")
            .agg(F.array_sort(F.collect_set("hit")).alias("hits"), F.collect_set("items").alias("items"))
            .select("id", "text_hash", _merged(F.col("hits")).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         one_in: int = 20, **options) -> DataFrame:
    """One row per document row: its words, those inside benchmark windows, the items, and a verdict.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans`` and
    ``contaminated`` (at least one word in ``one_in`` is hit).
    """
    found = find_contamination(docs, benchmark, doc_id, text, **options)
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("own_hash"),
                        F.size(split_words(F.col(text), SEPARATORS)).cast("long").alias("n_words"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    joined = sizes.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words at the given word positions; separators stay."""
    kept, gaps = F.array_remove(F.split(text, SEPARATORS), ""), F.split(text, WORD_RUNS)
    pieces = F.transform(kept, lambda word, i: F.concat(
        F.when(F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])), F.lit("")).otherwise(word),
        F.get(gaps, i + 1)))
    return F.concat(F.get(gaps, F.lit(0)), F.array_join(pieces, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  remove: str = "documents", one_in: int = 20, **options) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    ``remove="documents"`` drops every contaminated document (see
    ``contamination_report``) and leaves all others as they are;
    ``remove="spans"`` keeps all documents and cuts the hit words out.
    """
    found = find_contamination(docs, benchmark, doc_id, text, **options).select(
        F.col("id").alias("_hit_id"), F.col("text_hash").alias("_hit_hash"), F.col("spans").alias("_hit_spans"))
    same = docs[doc_id].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text]) == F.col("_hit_hash"))
    if remove == "spans":
        cleaned = F.when(F.col("_hit_spans").isNull(), docs[text]).otherwise(without_spans(docs[text], F.col("_hit_spans")))
        return docs.join(found, same, "left").select(
            *[cleaned.alias(c) if c == text else docs[c] for c in docs.columns])
    if remove != "documents":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    n_hit = F.aggregate("_hit_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    few = one_in * n_hit < F.size(split_words(docs[text], SEPARATORS))
    return docs.join(found, same, "left").filter(F.col("_hit_id").isNull() & F.col("_hit_hash").isNull() | few).select(
        *[docs[c] for c in docs.columns])
