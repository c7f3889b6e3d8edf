"""Byte-level BPE: whole texts to token ids and back.

A text is first split into pre-tokens by a fixed pattern, then each pre-token
is encoded by itself. Texts longer than ``CHUNK`` characters are cut into
overlapping chunks that are split in parallel. A chunk may begin inside a
pre-token, so its first boundaries can be wrong; from the first boundary that
it shares with the chunk before it, both agree. The text is stitched there, and
the segments between the seams are encoded in parallel too. Where an overlap
has no shared boundary (one pre-token fills it), the rest of the text stays one
segment.

Decoding concatenates the bytes of the tokens, so it returns exactly the UTF-8
bytes of the text. A null text is treated as empty and has no tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's \s is the Unicode property; the regex module's has four more control characters.
PRE_TOKEN = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(
    r"\S", r"\P{White_Space}"))

CHUNK = 50_000      # characters split by one task before stitching
OVERLAP = 1_000     # characters that a chunk shares with the next one
CACHED = 500_000    # distinct pre-tokens that a worker remembers
TOKEN_IDS = ArrayType(IntegerType())


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pieces(dict):
    """Ids of each pre-token as 32-bit numbers in one byte string, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.encoding.encode_ordinary(piece)).tobytes()
        return ids


def _encoder(ranks: dict[bytes, int]):
    """Column function: (text, its last characters that are context only) to ids."""

    @F.arrow_udf(TOKEN_IDS)
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = _Pieces(ranks)
        for texts, contexts in batches:
            if len(pieces) > CACHED:
                pieces.clear()
            values, ends = [], [0]
            for text, context in zip(texts, contexts, strict=True):
                text = text.as_py() or ""
                found = PRE_TOKEN.findall(text)
                if context.as_py():  # the last pre-token is the next segment's first
                    found.pop()
                values.append(b"".join(map(pieces.__getitem__, found)))
                ends.append(ends[-1] + len(values[-1]) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(values), np.int32)))

    return encode


def decoder(ranks_path: str):
    """Column function from token ids to the bytes they stand for."""
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}
        for ids in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, x.values.to_pylist())) if x.is_valid else None for x in ids], pa.binary())

    return decode


@F.arrow_udf(TOKEN_IDS)
def _piece_starts(texts: pa.Array) -> pa.Array:
    """Where pre-tokens start, but for those after white space: how that splits depends on what follows."""
    seams = lambda t: [i for m in PRE_TOKEN.finditer(t) if not (i := m.start()) or not t[i - 1].isspace()]
    return pa.array([seams(t.as_py()) for t in texts], pa.list_(pa.int32()))


def segments(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cut long texts (``key``, ``body``) where pre-tokens begin.

    Returns ``key``, ``segment`` (its number), ``part`` (its text and, unless it
    is the last, one more character) and ``context`` (that character is there).
    """
    size = F.char_length("body")
    chunks = texts.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int")),
        lambda i: F.struct(i.alias("i"), F.substring("body", i * chunk + 1, chunk + overlap).alias("part")))).alias("c"))
    starts = chunks.repartition("key", "c.i").select("key", "c.i", _piece_starts("c.part").alias("starts"))
    # Seam i lies between chunks i - 1 and i; both say where pre-tokens begin there.
    seams = starts.select("key", F.explode(F.array(
        F.struct(F.col("i").alias("seam"), F.filter("starts", lambda s: s < overlap).alias("after"), F.lit(None).cast("array<int>").alias("before")),
        F.struct((F.col("i") + 1).alias("seam"), F.lit(None).cast("array<int>").alias("after"),
                 F.transform(F.filter("starts", lambda s: s >= chunk), lambda s: s - chunk).alias("before")))).alias("s"))
    shared = seams.groupBy("key", "s.seam").agg(F.array_min(F.array_intersect(F.max("s.before"), F.max("s.after"))).alias("at"))
    cuts = (shared.filter("seam > 0").groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "seam", (F.col("seam") * chunk + F.col("at")).alias("at")))).alias("seams")))
    # Boundaries are sure only as far as every seam before was found.
    lost = F.coalesce(F.array_position(F.transform("seams", lambda s: s["at"].isNull()), True), F.lit(0))
    sure = F.when(lost > 0, F.slice("seams", 1, (lost - 1).cast("int"))).otherwise(F.col("seams"))
    from_to = cuts.select(F.col("key").alias("cut_key"), F.concat(F.array(F.lit(0)), F.transform(sure, lambda s: s["at"])).alias("cuts"))
    return (texts.join(from_to, F.col("key") == F.col("cut_key"))
            .select("key", "body", "cuts", F.posexplode("cuts").alias("segment", "start"))
            .select("key", "segment", F.get("cuts", F.col("segment") + 1).alias("end"), "start", "body")
            .select("key", "segment", F.col("end").isNotNull().alias("context"), F.when(
                F.col("end").isNull(), F.expr("substring(body, start + 1)")).otherwise(
                F.expr("substring(body, start + 1, end - start + 1)")).alias("part")))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Every document row as struct ``doc`` with its token ``ids``.

    Short texts are encoded where they are read; only long ones are moved.
    """
    ids = _encoder(read_ranks(ranks_path))
    body = F.coalesce(F.col(text), F.lit(""))
    is_long = F.char_length(body) > chunk + overlap
    short = docs.filter(~is_long).select(F.struct("*").alias("doc"), ids(body, F.lit(False)).alias("ids"))
    long = docs.filter(is_long).select(F.struct("*").alias("doc"), F.sha2(text, 256).alias("doc_key"))
    texts = docs.filter(is_long).select(F.sha2(text, 256).alias("key"), F.col(text).alias("body")).dropDuplicates(["key"])
    encoded = (segments(texts, chunk, overlap).repartition("key", "segment")
               .select("key", F.struct("segment", ids("part", "context").alias("ids")).alias("part"))
               .groupBy("key").agg(F.array_sort(F.collect_list("part")).alias("parts")))
    stitched = long.join(encoded, F.col("doc_key") == F.col("key")).select("doc", F.flatten("parts.ids").alias("ids"))
    return short.unionByName(stitched)


def digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by blanks."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
