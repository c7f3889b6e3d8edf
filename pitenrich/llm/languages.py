"""Tell the language of texts with interpolated Kneser-Ney character models.

Every language gets a model over letters and word gaps, with contexts of up to
``ORDER - 1`` characters. n-grams are 64-bit numbers in one sorted array, with a
log probability per language beside each, so a text is scored by binary search.
The language with the lowest cross-entropy per character wins. How far ahead it
is becomes a score from 0 to 1. A text that fits its language worse than nearly
all labelled texts fit a model that has not seen them is marked ``unsure``.

Every n-gram counts, however many there are. What a text costs is a sum over its
n-grams, so a model too large for one task is split into parts that each price the
n-grams with some of the letters in last place but one.

Null texts and texts without letters are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.session import scratch_dir

ORDER = 4
DISCOUNT = 0.75
PART = 4_000_000        # n-grams times languages that a task holds at once, unless one letter has more
LETTERS = 1 << 16
BLOCK = 1_000_000       # characters handled at once
CERTAIN = 50            # characters' worth of evidence that the score counts at most
HELD_OUT = 8            # one of so many labelled texts tells what unseen texts cost
USUAL = 0.99            # part of these texts that cost no more than the limit for being sure
FEW = 20                # with fewer such texts a language's limit is at least that of all languages

_LETTERS: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter as a 16-bit number; 1 for all that are no letters."""
    if not _LETTERS:
        codes = np.ones(0x110000, np.uint64)
        for point in range(0x110000):
            if (c := chr(point)).isalpha():
                codes[point] = 2 + ord(c.lower()[0]) % 65_500
        _LETTERS.append(codes)
    return _LETTERS[0]


def symbols(text: str) -> np.ndarray:
    """Letters of a text as numbers, with one gap (1) at either end and between words."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[np.uint64(1)], _letter_codes()[points], [np.uint64(1)]])
    return codes[np.append(True, (codes[1:] != 1) | (codes[:-1] != 1))]


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Every run of ``order`` symbols as one number, the last symbol lowest."""
    count = max(len(codes) - order + 1, 0)
    found = np.zeros(count, np.uint64)
    for i in range(order):
        found = (found << np.uint64(16)) | codes[i:i + count]
    return found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the longest n-grams by language, summed up over some text before they leave the task."""
    waiting: dict[tuple[str, bool], list[np.ndarray]] = {}
    size = 0

    def counted():
        for (lang, held_out), parts in waiting.items():
            found, count = np.unique(np.concatenate(parts), return_counts=True)
            yield pd.DataFrame({"lang": lang, "held_out": held_out, "gram": found.view(np.int64), "count": count})
        waiting.clear()

    for batch in batches:
        for lang, text, held_out in zip(batch["lang"], batch["text"], batch["held_out"], strict=True):
            for start in range(0, len(text), BLOCK):
                codes = symbols(text[start:start + BLOCK])
                waiting.setdefault((lang, held_out), []).append(grams(np.concatenate([np.ones(ORDER - 2, np.uint64), codes]), ORDER))
                size += len(codes)
            if size > 4 * BLOCK:
                yield from counted()
                size = 0
    yield from counted()


class Model(NamedTuple):
    """Per order the sorted n-grams with log probabilities, and the contexts with log weights of shorter ones."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]

    def costs(self, text: str, first: int = 0, end: int = LETTERS) -> tuple[np.ndarray, int]:
        """Nats for each language of the n-grams whose last letter but one is in the range, and the number of all."""
        total, size = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), BLOCK):
            codes = np.concatenate([np.ones(ORDER - 2, np.uint64), symbols(text[start:start + BLOCK])])
            longest, count = np.unique(grams(codes, ORDER), return_counts=True)
            size += int(count.sum())
            if end - first < LETTERS:
                letter = _before_last(longest)
                own = (letter >= first) & (letter < end)
                longest, count = longest[own], count[own]
            total -= count @ self._log_probability(longest)
        return total, size

    def _log_probability(self, wanted: np.ndarray) -> np.ndarray:
        """From the longest known end of each n-gram, less the weights of the contexts passed over."""
        result, open_ = np.zeros((len(wanted), len(self.languages))), np.arange(len(wanted))
        for order in range(ORDER, 0, -1):
            ends = wanted[open_] & np.uint64((1 << 16 * order) - 1)
            at, known = _find(self.keys[order], ends)
            result[open_[known]] += self.logs[order][at[known]]
            open_, ends = open_[~known], ends[~known]
            at, seen = _find(self.contexts[order - 1], ends >> np.uint64(16))
            result[open_[seen]] += self.backoffs[order - 1][at[seen]]
        result[open_] += self.logs[0][0]
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number is among sorted ones, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _before_last(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(16)) & np.uint64(LETTERS - 1)


def kneser_ney(languages: list[str], found: np.ndarray, counts: np.ndarray, letters: tuple[np.ndarray, np.ndarray] | None = None) -> Model:
    """The model for sorted n-grams of the full order and their counts, one column per language.

    All n-grams with the same last letter but one must be there. If others are missing,
    ``letters`` has every letter and how many different ones come before it.
    """
    keys, logs, contexts, backoffs = [None] * (ORDER + 1), [None] * (ORDER + 1), [None] * ORDER, [None] * ORDER
    tables = {ORDER: (found, counts.astype(float))}
    for order in range(ORDER - 1, -1, -1):  # a shorter n-gram counts the different symbols that come before it
        longer, count = tables[order + 1]
        ends, where = np.unique(longer & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        before = np.zeros((len(ends), len(languages)))
        np.add.at(before, where, count > 0)
        tables[order] = letters if order == 1 and letters else (ends, before)
    size = max(len(tables[1][0]), 1)
    keys[0], logs[0] = np.zeros(1, np.uint64), np.full((1, len(languages)), -np.log(size))
    for order in range(1, ORDER + 1):
        own, count = tables[order]
        context, where = np.unique(own >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((len(context), len(languages))), np.zeros((len(context), len(languages)))
        np.add.at(total, where, count)
        np.add.at(kinds, where, count > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shorter = np.searchsorted(keys[order - 1], own & np.uint64((1 << 16 * (order - 1)) - 1))
        lower = np.exp(logs[order - 1][shorter])
        keys[order] = own
        logs[order] = np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total[where], 1) + weight[where] * lower)
        contexts[order - 1], backoffs[order - 1] = context, np.log(weight)
    return Model(languages, keys, logs, contexts, backoffs)


def _letter() -> Column:
    """The last letter but one of the n-grams in column ``gram``."""
    return F.shiftright("gram", 16).bitwiseAND(F.lit(LETTERS - 1))


class Languages(NamedTuple):
    """What was learned: the counts of all n-grams by language, and where the parts of the model begin.

    ``limits`` has for each language the nats per character above which a text is unsure.
    """

    names: list[str]
    counts: DataFrame
    letters: tuple[np.ndarray, np.ndarray]
    bounds: list[int]
    limits: list[float] | None = None

    def part(self, number: int) -> Model:
        first, end = self.bounds[number:number + 2]
        rows = self.counts.filter(_letter().between(first, end - 1)).toPandas()
        return kneser_ney(self.names, *_table(self.names, rows), self.letters)


def _table(names: list[str], rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of some rows, sorted, and their counts by language."""
    found, where = np.unique(rows["gram"].to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(found), len(names)))
    table[where, np.searchsorted(names, rows["lang"])] = rows["count"]
    return found, table


def _learned(counts: DataFrame, part: int) -> Languages | None:
    """Cut the n-grams into parts; the driver gets numbers by letter only."""
    pairs = counts.select("lang", F.col("gram").bitwiseAND(F.lit((1 << 32) - 1)).alias("pair")).distinct()
    letters = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit(LETTERS - 1)).alias("gram")).agg(F.count("*").alias("count")).toPandas()
    if letters.empty:
        return None
    names = sorted(letters["lang"].unique())
    sizes = counts.select("gram").distinct().groupBy(_letter().alias("letter")).agg(F.count("*").alias("n")).orderBy("letter").collect()
    bounds, size = [0], 0
    for letter, n in sizes:
        if size and (size + n) * len(names) > part:
            bounds.append(letter)
            size = 0
        size += n
    return Languages(names, counts, _table(names, letters), [*bounds, LETTERS])


def _costed(docs: DataFrame, text: str, model: Languages) -> DataFrame:
    """Every document row as struct ``doc`` with ``costs``, nats for each language, and ``size`` in characters.

    Both are null for texts that are null or have no letter.
    """
    def cost(number: int):
        part, (first, end) = model.part(number), model.bounds[number:number + 2]

        @F.pandas_udf("costs array<double>, size long")
        def costs(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([part.costs(t, first, end) if t is not None and any(map(str.isalpha, t)) else (None, None) for t in texts],
                                columns=["costs", "size"]).astype({"size": "Int64"})
        return costs(text)

    if len(model.bounds) == 2:
        return docs.select(F.struct("*").alias("doc"), cost(0).alias("found")).select("doc", "found.*")
    path = scratch_dir(docs.sparkSession, "language-costs")
    for number in range(len(model.bounds) - 1):  # one after the other, so that driver and tasks hold one part at a time
        docs.select(F.sha2(F.col(text), 256).alias("digest"), cost(number).alias("found")).select("digest", "found.*").filter(
            "costs is not null").write.parquet(f"{path}/part={number}")
    each = docs.sparkSession.read.parquet(path).dropDuplicates(["digest", "part"]).select("digest", "size", F.posexplode("costs").alias("at", "cost"))
    total = each.groupBy("digest", "at").agg(F.sum("cost").alias("cost"), F.first("size").alias("size")).groupBy("digest").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "cost"))), lambda c: c["cost"]).alias("costs"), F.first("size").alias("size"))
    return docs.select(F.struct("*").alias("doc"), F.sha2(F.col(text), 256).alias("digest")).join(total, "digest", "left").select("doc", "costs", "size")


def _limits(held_out: DataFrame, model: Languages) -> dict[str, float]:
    """What texts that the model has not seen cost at most, but for a few, by language."""
    own = F.get("costs", F.array_position(F.lit(model.names), F.col("doc.lang")).cast("int") - 1) / F.col("size")
    costs = _costed(held_out, "text", model).select("doc.lang", own.alias("cost")).filter("cost is not null")
    found = costs.groupBy("lang").agg(F.percentile_approx("cost", USUAL).alias("limit"), F.count("*").alias("n")).collect()
    # Without any such text, what random letters cost.
    every = np.average([r.limit for r in found], weights=[r.n for r in found]) if found else np.log(len(model.letters[0]) + 1)
    own = {r.lang: r.limit if r.n >= FEW else max(r.limit, every) for r in found}
    return {lang: float(own.get(lang, every)) for lang in model.names}


def train(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 1, part: int = PART) -> Languages | None:
    """Fit the models on all documents that have a text and a language; None if there are none.

    Counting runs in Spark over whole texts. n-grams seen less than ``min_count`` times
    are left to shorter contexts; by default there are none. The limits for being sure
    come from a second model that lacks a part of the texts.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null").withColumn(
        "held_out", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)  # copies of a text stay together
    counts = (labelled.mapInPandas(_count, "lang string, held_out boolean, gram long, count long").groupBy("lang", "gram")
              .agg(F.sum("count").alias("count"), F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("count"))).alias("fitted")))
    path = scratch_dir(docs.sparkSession, "n-grams")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    model = _learned(counts.filter(F.col("count") >= min_count).select("lang", "gram", "count"), part)
    if model is None:
        return None
    unseen = _learned(counts.filter(F.col("fitted") >= min_count).select("lang", "gram", F.col("fitted").alias("count")), part)
    limits = _limits(labelled.filter("held_out"), unseen) if unseen else {}
    most = max(limits.values(), default=float(np.log(len(model.letters[0]) + 1)))
    return model._replace(limits=[limits.get(name, most) for name in model.names])


def identify(docs: DataFrame, model: Languages | None, text: str = "text") -> DataFrame:
    """Every document row as struct ``doc`` with ``lang_pred``, ``score`` and ``unsure``."""
    if model is None:
        return docs.select(F.struct("*").alias("doc"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("unsure"))
    costs = _costed(docs, text, model).withColumn("costs", F.transform("costs", lambda c: c / F.col("size"))).withColumn("least", F.array_min("costs"))
    evidence = F.least("size", F.lit(CERTAIN))
    chances = F.aggregate("costs", F.lit(0.0), lambda total, c: total + F.exp((F.col("least") - c) * evidence))
    best = F.array_position("costs", F.col("least")).cast("int") - 1
    return costs.select("doc", F.coalesce(F.get(F.lit(model.names), best), F.lit("und")).alias("lang_pred"), F.coalesce(1 / chances, F.lit(0.0)).alias("score"),
                        F.coalesce(F.col("least") > F.get(F.lit(model.limits), best), F.lit(True)).alias("unsure"))
