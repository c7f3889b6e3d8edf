"""Find credentials in documents with a trigram index over regular expressions.

Each rule is a regular expression. From it follows which three-letter strings a
match must contain, as a Boolean query. An inverted index lists the texts that
contain each of these trigrams; intersecting and uniting its postings leaves
few candidates, and only these are searched with the rule. A rule without
mandatory trigrams (a run of hex digits) is searched for in every text.

The index is kept in shards of bounded size, so no list grows with the corpus.
Null and empty texts have no secrets.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from re import _constants as op  # the parse tree of a pattern has no public names
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_TEXTS = 50_000    # texts in one shard of the index


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have a least length."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

Query = list[list[frozenset[str]]]  # all of: any of: all of these trigrams


def trigram_query(pattern: str) -> Query:
    """What a text must contain, in lower case, to match the pattern; empty if nothing is sure."""
    clauses: list[set[str]] = []

    def read(nodes, heads: set[str]) -> set[str]:
        """Literal strings that may stand at the end of what was read; what is cut off becomes a clause."""
        for kind, value in nodes:
            if kind is op.LITERAL:
                heads = {h + chr(value).lower() for h in heads}
            elif kind is op.SUBPATTERN:
                heads = read(value[-1], heads)
            elif kind is op.BRANCH:
                heads = read_any(value[1], heads)
            elif kind is op.IN and len(value) <= 5 and all(k is op.LITERAL for k, _ in value):
                heads = {h + chr(c).lower() for h in heads for _, c in value}
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and all(k in (op.LITERAL, op.IN) for k, _ in value[2]):
                heads = read_any([[], value[2]], heads)
            else:
                clauses.append(heads)
                heads = {""}
        return heads

    def read_any(branches, heads: set[str]) -> set[str]:
        """Like ``read`` for alternatives; a clause that only one of them asks for is not sure, what stands before them is."""
        before = len(clauses)
        ends = set().union(*(read(branch, heads) for branch in branches))
        if len(clauses) > before:
            clauses[before:] = [heads]
        return ends

    clauses.append(read(parser.parse(pattern), {""}))
    grams = lambda s: frozenset(s[i:i + 3] for i in range(len(s) - 2))
    query = []
    for clause in clauses:
        options = {grams(s) for s in clause}
        if frozenset() not in options:  # an option that asks for more than another one adds nothing
            query.append(sorted((a for a in options if not any(b < a for b in options)), key=sorted))
    return query


def candidates(texts: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per text (``key``, ``body``) that may match: the ``kinds`` whose query its trigrams meet."""
    grams = sorted({g for query in queries.values() for clause in query for grams in clause for g in grams})
    shards = max(1, math.ceil(texts.count() / SHARD_TEXTS))
    lower = texts.select("key", F.lower("body").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in grams]))
    postings = (lower.select("key", F.explode(present).alias("gram"))
                .groupBy(F.pmod("key", F.lit(shards)).alias("shard"), "gram").agg(F.collect_set("key").alias("keys")))
    index = postings.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("gram", "keys"))).alias("index"))
    none = F.array().cast("array<bigint>")
    having = lambda gram: F.coalesce(F.try_element_at("index", F.lit(gram)), none)
    every = lambda lists: reduce(F.array_intersect, lists)
    found = [F.struct(F.lit(kind).alias("kind"), every(
        [reduce(F.array_union, [every([having(g) for g in sorted(grams)]) for grams in clause]) for clause in query]).alias("keys"))
        for kind, query in queries.items()]
    return (index.select(F.explode(F.array(*found)).alias("found"))
            .select("found.kind", F.explode("found.keys").alias("match_key"))
            .groupBy("match_key").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches in code points, as (start, order, end, kind)."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    spans = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,length:int>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["before"])
        end = start + F.char_length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        F.char_length(match["value"]).alias("length"))
        return F.when(match["whole"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    every = F.aggregate(found, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(re.sub(r"\{(\d+),\}$", r"{\1}", rule.pattern)), F.filter(
        every, lambda s: s["length"] >= rule.min_length)).otherwise(spans)


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Every document row as struct ``doc`` with its ``secrets``: spans by start, then by order of the rules."""
    rules = RULES if rules is None else rules
    queries = {r.kind: query for r in rules if (query := trigram_query(r.pattern))}
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("body"))
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    if queries:
        whole = whole.join(candidates(texts, queries), F.col("key") == F.col("match_key"), "left")
    else:
        whole = whole.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,length:int>>")
    spans = [F.when(F.array_contains("kinds", rule.kind), _matches(F.col("body"), rule, i)).otherwise(none)
             if rule.kind in queries else _matches(F.col("body"), rule, i) for i, rule in enumerate(rules)]
    return whole.select("doc", F.array_sort(F.concat(*spans)).alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
