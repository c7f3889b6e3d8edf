"""Remove byte strings that already occurred earlier in the corpus.

Every byte covered by a ``LENGTH``-byte string that also starts earlier (in a
document with a smaller id, or before in the same one) goes. Strings never
cross documents and are judged on the input.

1. Each string is assigned to an anchor, the smallest hash of the short strings
   inside it. Neighbouring strings with the same anchor form a run, so equal
   strings have equal anchors wherever they are. Runs are sorted by anchor and
   text; those whose whole text occurred before are removed at once, and those
   whose anchor is found nowhere else are forgotten.
2. What is left are runs with a common anchor but different text: the ends of
   copied passages. Their bytes are gathered by anchor into shards of bounded
   size. Each shard gets a suffix array, refined by prefix doubling up to
   ``LENGTH`` bytes, in which equal strings are neighbours.
3. An anchor with very many texts is spread over several shards. The first of
   each of its strings in every shard is looked up among those of the others by
   binary search; all but the earliest are removed.

Null text is empty. Null ids come after all others. Rows that repeat an id with
another text are documents of their own, in a fixed order; rows that repeat both
are one document, and each of them gets the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from pitenrich.llm.hashing import RangeHasher
from pitenrich.session import scratch_dir

LENGTH = 100
GRAM = 32               # bytes of the short strings that anchors are chosen from
SHARD = 2_000_000       # bytes sorted at once
TEXTS = 10_000          # texts of one anchor that are compared in one shard
BLOCK = 1 << 22         # string starts handled at once in a long text
PACKED = 7              # symbols below 257 that fit into a signed 64-bit number

# A place is one number: 24 bits that tell texts with one id apart, 32 for the first
# string's start in the text, and 7 for the number of strings (at most LENGTH - GRAM + 1).
TEXT_BITS, START_BITS, SIZE_BITS = 24, 32, 7
OF_TEXT = START_BITS + SIZE_BITS

_LOW = np.uint64((1 << 23) - 1)
_RUN = ArrayType(StructType([StructField(n, LongType()) for n in ("place", "anchor", "content")]))
_CUT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def _strings(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings of each place start, and how many there are."""
    return (places >> SIZE_BITS) & ((1 << START_BITS) - 1), places & ((1 << SIZE_BITS) - 1)


def runs(data: np.ndarray) -> np.ndarray:
    """Rows (start, end, anchor, content): strings starting in [start, end) share an anchor."""
    found = []
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[begin:begin + BLOCK + LENGTH - 1]
        hasher, at = RangeHasher(part), np.arange(len(part) - GRAM + 1)
        hashes = hasher(at, at + GRAM)
        least = (hashes & ~_LOW) | at.astype(np.uint64)  # of equal hashes the first one counts
        span, width = 1, LENGTH - GRAM + 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        ends = np.append(starts[1:], len(least))
        anchors = hashes[(least[starts] & _LOW).astype(np.int64)]
        found.append(np.stack([starts + begin, ends + begin, anchors.view(np.int64), hasher(starts, ends + LENGTH - 1).view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def string_ranks(symbols: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each position the place of its ``length`` symbols in sorted order; equal strings share it.

    A rank is the index of the first member of its group in the suffix array.
    The first sort takes as many symbols as fit into one number. Each round after it
    looks twice as far and sorts only groups that are not yet split. Ranks take 32 bits
    where they fit, as several workers of a machine do this at once.
    """
    depth, total = min(PACKED, length), len(symbols)
    padded, key = np.append(symbols, np.zeros(depth, symbols.dtype)), np.zeros(total, np.int64)
    for i in range(depth):
        key *= 257
        key += padded[i:i + total]
    order = np.argsort(key)
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    rank = np.empty(total, np.int32 if total < 1 << 31 else np.int64)
    rank[order] = np.repeat(new.astype(rank.dtype), np.diff(new, append=total))
    del padded, key, order
    while depth < length:
        step = min(depth, length - depth)
        left = np.flatnonzero(np.bincount(rank, minlength=total)[rank] > 1).astype(rank.dtype)
        if not len(left):
            break
        further = np.where(left + step < total, rank[np.minimum(left + step, total - 1)] + 1, 0)
        key = rank[left].astype(np.int64) * (total + 1) + further
        order = np.argsort(key)
        left, key = left[order], key[order]
        del order, further
        group = key // (total + 1)
        new = np.flatnonzero(np.diff(key, prepend=-1))
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        offset = new - heads[np.searchsorted(heads, new, "right") - 1]
        rank[left] = np.repeat(group[new] + offset, np.diff(new, append=len(left)))
        depth += step
    return rank


def _copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From runs sorted by anchor, text and place: copies, and runs to compare string by string.

    Copies of a run in the same batch have no ``anchor``. An anchor at the edge of a
    batch may go on in the next, even in another task, so its runs are always compared.
    """
    for rows in batches:
        if not len(rows):
            continue
        differs = {name: np.append(True, np.diff(rows[name].to_numpy()) != 0) for name in rows}
        text = differs["anchor"] | differs["content"]
        group = np.cumsum(differs["anchor"]) - 1
        several = np.bincount(group, text) > 1
        several[[0, -1]] = True
        compare, copy = text & several[group], ~text & (differs["id"] | differs["place"])
        rows = rows.assign(anchor=rows["anchor"].astype("Int64").where(compare))
        yield rows.loc[compare | copy, ["id", "place", "anchor"]]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort the strings of each shard; give all but the first of equal ones.

    The pieces of one anchor and part follow each other and stay in one shard. If the
    anchor has several parts, the first strings are given too, each with its hash.
    """
    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "place"]).drop_duplicates(["id", "place"])
        sizes = rows["piece"].map(len).to_numpy()
        data = np.frombuffer(b"\0".join(rows["piece"]) + b"\0", np.uint8)
        begins = np.cumsum(sizes + 1) - sizes - 1
        symbols = data.astype(np.int16) + 1
        symbols[begins + sizes] = 0
        count = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(rows), dtype=np.int32), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = begins[row] + inside
        ranks, order, first = string_ranks(symbols)[at], np.arange(len(at)), np.empty(len(symbols), np.int64)
        first[ranks[::-1]] = order[::-1]  # the last one written for a rank is its first string
        later = first[ranks] != order
        ids, places = rows["id"].to_numpy(), rows["place"].to_numpy() >> SIZE_BITS
        # Neighbouring strings of one piece that go are given as one place.
        begin = np.flatnonzero(later & ~(np.append(False, later[:-1]) & (inside > 0)))
        size = np.add.reduceat(later, begin, dtype=np.int64) if len(begin) else begin
        removed = pd.DataFrame({"id": ids[row[begin]], "place": (places[row[begin]] + inside[begin] << SIZE_BITS) + size})
        open_ = np.flatnonzero(~later & (rows["parts"].to_numpy() > 1)[row])
        firsts = pd.DataFrame({"id": ids[row[open_]], "place": (places[row[open_]] + inside[open_] << SIZE_BITS) + 1,
                               "string": RangeHasher(data)(at[open_], at[open_] + LENGTH).view(np.int64)})
        return pd.concat([removed.assign(string=None), firsts]).astype({"string": "Int64"})

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch["piece"].map(len).sum()
        if size >= SHARD:
            rows = pd.concat(waiting)
            last = ((rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])).to_numpy()
            if not last.all():
                yield shard(rows[~last])
            waiting = [rows[last]]
            size = 0 if not last.all() else size
    if waiting:
        yield shard(pd.concat(waiting))


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From strings sorted by hash and place, all but the earliest of each."""
    last = None
    for batch in batches:
        strings = batch["string"].to_numpy()
        later = np.searchsorted(strings, strings) != np.arange(len(strings))
        if len(strings) and last is not None:
            later |= strings == last
        last = strings[-1] if len(strings) else last
        yield batch.loc[later, ["id", "place"]]


@F.arrow_udf(_RUN)
def _runs(texts: pa.Array) -> pa.Array:
    found = [runs(np.frombuffer(t.as_py().encode(), np.uint8)) for t in texts]
    start, end, anchor, content = np.concatenate(found).T
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.StructArray.from_arrays(
        [pa.array(column) for column in ((start << SIZE_BITS) + end - start, anchor, content)], ["place", "anchor", "content"]))


@F.arrow_udf(ArrayType(BinaryType()))
def _pieces(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes of all strings at each place."""
    found = []
    for text, wanted in zip(texts, places, strict=True):
        data = text.as_py().encode()
        found.append([data[s:s + n + LENGTH - 1] for s, n in zip(*_strings(np.array(wanted.as_py())), strict=True)])
    return pa.array(found, pa.list_(pa.binary()))


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts, places, strict=True):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        starts, sizes = _strings(np.array(removed.as_py() or [], np.int64))
        gone = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + sizes + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(gone)[:-1] > 0
        out.append({"kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def repeated_places(docs: DataFrame, texts: int = TEXTS) -> DataFrame:
    """Per document (``id``, ``copy``, ``body``) with repeats: ``places`` of the strings to remove."""
    root, read = scratch_dir(docs.sparkSession, "repeats"), docs.sparkSession.read
    run = docs.select("id", "copy", F.explode(_runs("body")).alias("r")).select(
        "id", (F.shiftleft("copy", OF_TEXT) + F.col("r.place")).alias("place"), "r.anchor", "r.content")
    # A range of all four columns also splits an anchor that most documents share.
    order = ["anchor", "content", "id", "place"]
    run.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _copies, "id long, place long, anchor long").write.parquet(f"{root}/runs")
    found = read.parquet(f"{root}/runs")

    ends, copy = found.filter("anchor IS NOT NULL"), F.shiftright("place", OF_TEXT).alias("copy")
    wide = ends.groupBy("anchor").agg(F.ceil(F.count("*") / texts).alias("parts")).filter("parts > 1")
    ends = ends.join(wide, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).groupBy("id", copy).agg(
        F.collect_list(F.struct("place", "anchor", "parts", F.pmod(F.xxhash64("id", "place"), "parts").alias("part"))).alias("ends"))
    pieces = docs.join(ends, ["id", "copy"]).select("id", F.explode(F.arrays_zip("ends", _pieces("body", "ends.place").alias("piece"))).alias("p"))
    pieces.select("id", "p.ends.*", "p.piece").repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInPandas(
        _compare, "id long, place long, string long").write.parquet(f"{root}/strings")
    strings = read.parquet(f"{root}/strings")
    merged = strings.filter("string IS NOT NULL").repartition("string").sortWithinPartitions("string", "id", "place").mapInPandas(
        _merge, "id long, place long")
    removed = found.filter("anchor IS NULL").select("id", "place").unionByName(
        strings.filter("string IS NULL").select("id", "place")).unionByName(merged)
    return removed.groupBy("id", copy).agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", texts: int = TEXTS) -> DataFrame:
    """Every document row as struct ``doc`` with ``kept`` bytes, ``n_removed`` and ``n_spans``."""
    body = F.col(text)
    last = F.lit((1 << 63) - 1) - F.pmod(F.xxhash64(body), F.lit(1 << 40))
    key = [F.coalesce(F.col(doc_id).cast("long"), last).alias("id"), F.shiftrightunsigned(F.xxhash64(body), 64 - TEXT_BITS).alias("copy")]
    places = repeated_places(docs.filter(body.isNotNull()).select(*key, body.alias("body")), texts)
    rows = docs.select(F.struct("*").alias("doc"), *key).join(places, ["id", "copy"], "left")
    return rows.select("doc", _cut(F.col("doc").getField(text), "places").alias("cut")).select("doc", "cut.*")
