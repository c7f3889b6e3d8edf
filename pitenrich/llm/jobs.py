"""Queries over a folder of corpus tables, one per operator.

Every job takes (spark, folder), reads whole tables and whole texts, and
returns one row per document (or conversation) with counts and digests of what
its operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitenrich.llm import alignment, byte_bpe, decontamination, languages, lines, near_duplicates, packing, quality, repeats, secrets, token_counts
from pitenrich.sources.tables import read_table


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside 13-word windows of the benchmark."""
    report = decontamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules; documents labelled good are the trusted set."""
    trusted = read_table(spark, folder, "labels").filter("quality = 1")
    return quality.quality_report(read_table(spark, folder, "documents"), trusted).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def boilerplate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return lines.without_boilerplate(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.col("cleaned").alias("text"))


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document for the word BPE, and whether they exceed 2,048."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), path).select(
        "doc.doc_id", "n_bytes", "n_tokens", "over_limit")


def byte_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as counts and digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs, path).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(path)("ids"), 256).alias("decoded_sha256"))


def byte_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """``byte_tokens`` of the documents table."""
    return byte_tokens(read_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its smallest id."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicates.near_duplicate_groups(docs).select("id", F.col("group").alias("class_id")).distinct()
    return docs.select("doc_id").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, and where all kinds lie."""
    basic = [rule.kind for rule in secrets.BASE_RULES]
    found = secrets.find_secrets(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "secrets", F.filter("secrets", lambda s: s["kind"].isin(basic)).alias("basic"))
    count = lambda kind: F.size(F.filter("basic", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic], F.sha2(secrets.joined_spans(F.col("basic")), 256).alias("base_sha256"),
                        secrets.joined_spans(F.col("secrets")).alias("spans"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a checksum of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.train(docs.filter(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "lang_pred", "score", "unsure").withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "unsure")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 100-byte strings from earlier in the corpus."""
    return repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc.doc_id", F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def packing_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"), path).select(
        "doc.doc_id", "start", F.col("n_tokens").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common those links are."""
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), *paths).select(
        "doc.doc_id", "n_a", "n_b", "links", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    n_links = F.size("links").cast("long")
    return alignment.score_links(aligned, *paths).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
