"""Group near-duplicate documents by order MinHash and banded alignment.

Each text becomes a sequence of five-word shingles, repeated ones numbered by
occurrence. A sketch takes the ``PICKED`` shingles that are smallest under one
hash function and keeps them in text order, so texts share a sketch when they
have much in common in the same order. Texts that share any of ``SKETCHES``
sketches lie in a common bucket, where each is aligned with the most connected
text, the pivot. The alignment counts shingles shared in order within a band; at
a similarity of ``SIMILARITY`` or more two texts are linked. Groups are the
connected components of the links.

Two similar texts need not both be similar to a pivot. Then they differ from it in
much the same way. So each text is also compared with its hub, the most connected
pivot around, and texts that are not in one group yet meet again only where they
share one of their rarer differences from the same hub and a small fingerprint
does not rule the pair out. Neither step loses a pair, and none makes all pairs of a bucket.

Exact copies are found first and take part as one text. A text of fewer than
five words is one shingle. Documents with null id or null text are duplicates
of nothing. Rows that repeat both id and text are one document.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from pitenrich.llm.hashing import RangeHasher, mix
from pitenrich.session import checkpoint_root

WORDS = 5           # words of a shingle
SIMILARITY = 0.8    # shared shingles over all shingles of two texts
BITS = 512          # of a fingerprint
SKETCHES = 20       # a pair at 0.8 shares none of them once in 40,000 times
PICKED = 4          # shingles of a sketch

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)[:, None]
_REORDERED = np.zeros(1, np.uint64)  # marks texts that have the pivot's shingles, perhaps in another order
_COMPARED = StructType([StructField("same", BooleanType()), StructField("differences", ArrayType(LongType())),
                        StructField("length", LongType()), StructField("parity", ArrayType(LongType()))])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(text: str) -> np.ndarray:
    """One hash for each five-word shingle in order; equal ones differ by their occurrence number."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    words = RangeHasher(data)(edges[::2], edges[1::2])
    count = max(len(words) - WORDS + 1, min(len(words), 1))
    found = np.zeros(count, np.uint64)
    for i in range(min(WORDS, len(words))):
        found = mix(found + words[i:i + count])
    order = np.argsort(found, kind="stable")
    new = np.diff(found[order], prepend=found[order[:1]] + np.uint64(1)) != 0 if count else np.empty(0, bool)
    runs = np.flatnonzero(new)
    occurrence = np.empty(count, np.uint64)
    occurrence[order] = np.arange(count) - np.repeat(runs, np.diff(runs, append=count))
    return mix(found + occurrence)


def order_sketches(found: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a sequence of distinct shingles."""
    if len(found) <= PICKED:
        picked = np.broadcast_to(np.arange(len(found)), (SKETCHES, len(found)))
    else:
        some = max(1, 2_000_000 // len(found))  # hash functions applied at once
        picked = np.concatenate([np.argpartition(mix(found ^ _SEEDS[i:i + some]), PICKED - 1, axis=1)[:, :PICKED]
                                 for i in range(0, SKETCHES, some)])
        picked = np.sort(picked, axis=1)
    sketch = _SEEDS[:, 0].copy()
    for column in picked.T:
        sketch = mix(sketch * np.uint64(3) + found[column])
    return sketch


def alignment(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shingles aligned in order over all shingles of both sequences.

    Partners lie in a band: texts this similar shift against each other by no
    more than the shingles that they may differ in.
    """
    band = (1 - similarity) * (len(a) + len(b)) + WORDS
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    aligned = len(j)
    if (np.diff(j) <= 0).any():
        tails: list[int] = []  # smallest end of an increasing run of each length
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        aligned = len(tails)
    return aligned / max(len(a) + len(b) - aligned, 1)


def compare(found: np.ndarray, pivot: np.ndarray, similarity: float = SIMILARITY) -> tuple[bool, np.ndarray]:
    """Whether a text is similar to a pivot, and the differences that lead to its other partners.

    Two texts this similar, one of them not similar to the pivot, share at least
    one of the differences returned for each. Shingles that the pivot lacks come
    first, as few texts share those.
    """
    new, missing = np.setdiff1d(found, pivot, assume_unique=True), np.setdiff1d(pivot, found, assume_unique=True)
    differences = np.sort(new), np.sort(missing)
    size = len(new) + len(missing)
    if len(found) - len(new) < similarity * (len(found) + len(missing)):
        # A partner differs from this text in at most so many shingles; one more must be shared.
        return False, np.concatenate(differences)[:int((1 - similarity) / similarity * len(found) + 1e-6) + 1]
    same = alignment(found, pivot, similarity) >= similarity
    if same:
        # A partner far from the pivot shares more than half of the differences, but for unequal lengths.
        spare = (1 - similarity) / (1 + similarity) * (len(found) - len(pivot))
        size -= max(int((size - spare) / 2 - 1e-6), 0)
    return same, np.concatenate([_REORDERED, *differences])[:size + 1]


@F.arrow_udf(ArrayType(LongType()))
def _sketches(texts: pa.Array) -> pa.Array:
    return pa.array([order_sketches(shingles(t.as_py())).view(np.int64) for t in texts], pa.list_(pa.int64()))


def parity(found: np.ndarray) -> np.ndarray:
    """Whether each of ``BITS`` hash slots has an odd number of shingles.

    Two texts differ in at least as many shingles as their fingerprints in bits.
    """
    odd = np.bincount((found % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@F.arrow_udf(_COMPARED)
def _compare(texts: pa.Array, pivots: pa.Array) -> pa.Array:
    known = (None, None)  # pairs come sorted by their pivot
    rows = []
    for text, pivot in zip(texts, pivots, strict=True):
        pivot = pivot.as_py()
        known = known if known[0] == pivot else (pivot, shingles(pivot))
        found = shingles(text.as_py())
        same, differences = compare(found, known[1])
        rows.append((same, differences.view(np.int64), len(found), parity(found)))
    kinds = pa.bool_(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], _COMPARED.names)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of pairs (id, other)."""
    return (pairs.join(texts, "id").withColumnRenamed("body", "own_body")
            .join(texts.select(F.col("id").alias("other"), "body"), "other")
            .select("id", "other", _compare("own_body", "body").alias("result")).select("id", "other", "result.*")).checkpoint()


def _links(texts: DataFrame, sketched: DataFrame) -> DataFrame:
    """Links (id, other) that connect all different texts that are similar enough."""
    entries = sketched.select("id", F.explode("sketches").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = entries.join(sizes, "bucket").select("bucket", "id", "size").checkpoint()
    # Only these texts can be near-duplicates.
    texts = texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    pivots = members.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("pivot"))
    around = members.join(pivots, "bucket").groupBy("id").agg(F.max("pivot").alias("pivot"))
    hubs = members.join(around, "id").groupBy("bucket").agg(F.max("pivot").alias("hub"))
    pairs = (members.join(pivots, "bucket").join(hubs, "bucket")
             .select("id", F.explode(F.array(F.struct(F.col("pivot.id").alias("other"), F.lit(False).alias("is_hub")),
                                             F.struct(F.col("hub.id").alias("other"), F.lit(True).alias("is_hub")))).alias("pair"))
             .select("id", "pair.*").filter("id != other").groupBy("id", "other").agg(F.bool_or("is_hub").alias("is_hub"))).checkpoint()
    compared = _compared(pairs.select("id", "other"), texts)
    links = compared.filter("same").select("id", "other")
    return links.unionByName(_links_between_groups(compared.join(pairs.filter("is_hub"), ["id", "other"], "left_semi"), links, texts))


def _links_between_groups(compared: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of different groups that were compared with the same hub ``other``."""
    grouped = compared.join(components(links), "id", "left").withColumn("group", F.coalesce("group", "id"))
    several = lambda rows, key: rows.groupBy(key).agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    entries = grouped.join(several(grouped, "other"), "other", "left_semi").select(
        "id", "group", "other", F.explode("differences").alias("difference")).select(
        "id", "group", F.xxhash64("other", "difference").alias("bucket"))
    prints = compared.groupBy("id").agg(F.first("length").alias("length"), F.first("parity").alias("parity"))
    met = entries.join(several(entries, "bucket"), "bucket", "left_semi").join(prints, "id").checkpoint()
    left, right = met.alias("a"), met.alias("b")
    differing = F.aggregate(F.zip_with("a.parity", "b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    possible = differing <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("a.length") + F.col("b.length")) + 1e-6
    pairs = left.join(right, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.id") < F.col("b.id"))
                      & (F.col("a.group") != F.col("b.group")) & possible).select("a.id", F.col("b.id").alias("other")).distinct()
    return _compared(pairs, texts).filter("same").select("id", "other")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` is connected to, as ``group``."""
    both = links.select("id", "other").unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct().checkpoint()
    groups = both.groupBy("id").agg(F.least("id", F.min("other")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.select(F.col("id").alias("other"), "group"), "other").groupBy("id").agg(F.min("group").alias("near"))
        closer = groups.join(near, "id").select("id", F.least("group", "near").alias("next"), "group")
        # A group's own smallest neighbour is followed too, which halves long chains.
        jumped = closer.join(groups.select(F.col("id").alias("next"), F.col("group").alias("jump")), "next").select(
            "id", F.least("next", "jump").alias("group"), (F.least("next", "jump") < F.col("group")).alias("changed")).checkpoint()
        groups = jumped.select("id", "group")
        if jumped.filter("changed").isEmpty():
            return groups


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash`` and ``group``, the smallest id of its group."""
    checkpoint_root(docs.sparkSession)
    whole = docs.filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.md5(text).alias("text_hash"), F.col(text).alias("body"))
    copies = whole.groupBy("text_hash").agg(F.min("id").alias("first_id"))
    sketched = (whole.select("id", "text_hash", _sketches("body").alias("sketches"))
                .groupBy("text_hash").agg(F.min("id").alias("id"), F.first("sketches").alias("sketches"))).checkpoint()
    groups = components(_links(whole.select("id", "body"), sketched))
    firsts = copies.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "text_hash", F.coalesce("group", "first_id").alias("group"))
    return whole.select("id", "text_hash").join(firsts, "text_hash").select("id", "text_hash", "group")


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group the smallest id stays, with its columns."""
    others = near_duplicate_groups(docs, doc_id, text).filter("id != group").select(
        F.col("id").alias("_other_id"), F.col("text_hash").alias("_other_hash")).distinct()
    return docs.join(others, (docs[doc_id] == F.col("_other_id")) & (F.md5(docs[text]) == F.col("_other_hash")), "left_anti")
