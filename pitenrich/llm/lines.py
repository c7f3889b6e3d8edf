"""Drop boilerplate lines that recur across documents, even with varying fields.

Lines are parsed like log messages, by a template tree of fixed depth: first by
their number of tokens, then by their leading tokens, then by what stays
constant in the rest. What follows a token's first digit (dates, numbers, ids)
is variable from the start. In each branch the lines are counted that agree at a
place; places where few agree with a line, such as names and titles, are
variable too, up to half of them. Equal lines always share a template. One that
occurs in enough documents is boilerplate: only the document with the smallest
id keeps its line, so no text is lost altogether. The longer a line, the less
likely it recurs by chance: ten documents are enough for ten tokens, two for
fifty or more. With variable words chance is likelier, so ten tokens need fifty
documents.

Lines of fewer than ``min_tokens`` tokens always stay, as do null and empty
texts. A document that loses all its lines is left with empty text or, in
``drop_boilerplate``, left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.session import scratch_dir

MIN_DOCS = 2, 10    # documents that share a template before it counts as boilerplate: for long and for short lines
PASSAGE = 50        # tokens of a line for which the lower limit is enough
MIN_TOKENS = 5      # shorter lines say too little to be told apart
LEADING = 2         # leading tokens that choose the branch of the tree
TOGETHER = 0.75     # part of the lines agreeing at a template's places that must have the whole template

VARIABLE = r"[0-9]\S*"  # from a token's first digit to its end


def _needed(n: Column, min_docs: int | None) -> tuple[Column, Column]:
    """Documents that make a template of ``n`` tokens boilerplate: for equal lines, and with variable words."""
    if min_docs:
        return F.lit(min_docs), F.lit(min_docs)
    low, high = map(F.lit, MIN_DOCS)
    return (F.greatest(low, F.least(high, F.ceil(low * PASSAGE / n))).cast("int"),
            F.greatest(low, F.ceil(low * PASSAGE * PASSAGE / (n * n))).cast("int"))


def _varying(lines: DataFrame, path: str) -> DataFrame:
    """Per ``line_id`` the ``template`` with wildcards, for lines that have one in common with others."""
    # Where all lines of a branch are equal, nothing varies.
    crowded = (lines.groupBy("branch", "if_varying").agg(F.count("*").alias("lines"), F.min("template").alias("a"), F.max("template").alias("b"))
               .filter((F.col("lines") >= F.col("if_varying")) & (F.col("a") != F.col("b"))).select("branch"))
    places = (lines.select("line_id", "branch", "rest").join(crowded, "branch", "left_semi")
              .select("line_id", "branch", F.size("rest").alias("n"), F.posexplode("rest").alias("at", "value"))
              .select("line_id", "n", F.xxhash64("branch", "at", "value").alias("place")))
    agreeing = places.groupBy("place").agg(F.count("*").alias("lines")).filter(F.col("lines") > 1)
    counted = (places.join(agreeing, "place").groupBy("line_id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("lines", "place")), asc=False).alias("places")))
    # Places that at least as many lines agree on as on the middle one are constant; the others are variable.
    middle = F.get("places", F.floor((F.col("n") - 1) / 2).cast("int"))["lines"]
    constant = F.filter("places", lambda p: p["lines"] >= F.col("middle"))
    (counted.withColumn("middle", middle).filter("middle is not null").select(
        "line_id", "middle", F.xxhash64(F.array_sort(F.transform(constant, lambda p: p["place"]))).alias("template")).write.option("compression", "zstd").parquet(path))
    found = lines.sparkSession.read.parquet(path)
    # In prose, words that are frequent at their places seldom come together.
    together = (found.groupBy("template").agg(F.count("*").alias("lines"), F.min("middle").alias("middle"))
                .filter(F.col("lines") >= TOGETHER * F.col("middle")).select("template"))
    return found.select("line_id", "template").join(together, "template", "left_semi")


def boilerplate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_docs: int | None = None, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Per distinct (document id, text) with such lines: ``id``, ``text_hash`` and line numbers ``dropped``.

    ``min_docs`` sets one number of documents for lines of every length.
    """
    path = scratch_dir(docs.sparkSession, "lines")
    lines = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(
        F.split(F.regexp_replace(text, VARIABLE, "<*>"), "\n")).alias("line", "body"))
    # Counting the tokens here would split every line twice.
    tokens = lines.filter(F.col("body").rlike(rf"^(?:[^ ]* ){{{min_tokens - 1}}}")).select("id", "text_hash", "line", F.split("body", " ").alias("tokens"))
    equal, varying = _needed(F.col("n"), min_docs)
    (tokens.select("*", F.size("tokens").alias("n"), F.monotonically_increasing_id().alias("line_id"))
     .select("id", "text_hash", "line", "line_id", equal.alias("needed"), varying.alias("if_varying"),
             F.xxhash64("n", "tokens").alias("template"),
             F.xxhash64("n", F.slice("tokens", 1, LEADING)).alias("branch"),
             F.transform(F.slice("tokens", LEADING + 1, F.col("n")), lambda w: F.shiftright(F.hash(w), 16).cast("short")).alias("rest"))
     .write.option("compression", "zstd").parquet(f"{path}/lines"))
    stored = docs.sparkSession.read.parquet(f"{path}/lines")
    names = ["id", "text_hash", "line", "needed", "template"]
    keyed = stored.select(names).unionByName(
        stored.drop("template", "needed").withColumnRenamed("if_varying", "needed").join(_varying(stored, f"{path}/varying"), "line_id").select(names))
    # Two steps of counting, so that a template found everywhere is summed up before it meets.
    common = (keyed.groupBy("template", "needed", "id").agg(F.lit(1).alias("one"))
              .groupBy("template", "needed").agg(F.count("*").alias("docs"), F.min("id").alias("first_id"))
              .filter(F.col("docs") >= F.col("needed")).select(F.col("template").alias("common"), "first_id"))
    return (keyed.join(common, F.col("template") == F.col("common"))
            .filter(~F.col("id").eqNullSafe(F.col("first_id")))
            .groupBy("id", "text_hash").agg(F.collect_set("line").alias("dropped")))


def without_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """All documents as struct ``doc`` with ``cleaned`` text, ``n_lines`` and ``n_dropped``."""
    found = boilerplate_lines(docs, doc_id, text, **options)
    whole = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    joined = whole.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    body = F.col(f"doc.{text}")
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return joined.select(
        "doc", F.when(F.col("dropped").isNull(), body).otherwise(kept).alias("cleaned"),
        F.coalesce(F.size(F.split(body, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with cleaned text and the columns they came with.

    A document whose every word was boilerplate is left out; the others all stay.
    """
    cleaned = without_boilerplate(docs, doc_id, text, **options)
    emptied = (F.col("n_dropped") > 0) & ~F.col("cleaned").rlike(r"\S")
    return cleaned.filter(~emptied).select(
        *[F.col("cleaned").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
