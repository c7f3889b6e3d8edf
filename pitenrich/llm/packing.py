"""Pack documents into training sequences of one length: concatenate and cut.

All documents form one long row of tokens, each ended by an end token. The row
is cut into windows of ``length`` tokens, whatever lies at the cut, so nothing
is padded; what is left at the end is cut into windows of 2,048, 1,024, ...
tokens. Where a token lies follows from prefix sums in two passes: every task
counts the tokens before each of its documents, then the totals of all tasks
are summed up in order. Documents are tokenised once and never sorted or
shuffled.

A null or empty text is its end token alone. Repeated rows are packed once each.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitenrich.llm.token_counts import NOT_LATIN, byte_symbols, latin_pattern
from pitenrich.session import scratch_dir

REMEMBERED = 600_000    # words whose tokens a worker remembers
LONGEST_WORD = 100      # characters; longer ones are merged each time
BLOCK = 1_000_000       # characters split into words at once
ID_BYTES = 4
BREAK = "\0"
BREAK_IDS = b"\xff" * ID_BYTES     # no token: ids stay below 2**31


class WordEncoder:
    """Encodes texts by a tokenizer whose words hold no white space and end in a mark of their own.

    Many texts are normalised and split into words together; only words not seen
    before are merged.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"[^\s", rf"[^{BREAK}\p{{White_Space}}") + "|" + BREAK
        self.words = regex.compile(pattern)
        self.latin_words = latin_pattern(pattern)
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}

    def _merge(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
        return np.array([token.id for token in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()

    def _encode_plain(self, texts: list[str], normalise, words_of) -> list[bytes]:
        """Tokens of texts without special tokens."""
        if not texts:
            return []
        words = words_of(normalise(BREAK.join(texts)))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(words) - self.known.keys()
        self.known.update((word, self._merge(word)) for word in new)
        self.known[BREAK] = BREAK_IDS
        ids = b"".join(map(self.known.__getitem__, words)).split(BREAK_IDS)
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        return ids

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        latin, others, result = [], [], [b""] * len(texts)
        for i, text in enumerate(texts):
            if BREAK in text or any(token in text for token in self.special):
                result[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                (others if NOT_LATIN.search(text) else latin).append(i)
        for places, *how in ((latin, str.lower, self.latin_words.findall),
                             (others, self.tokenizer.normalizer.normalize_str, self.words.findall)):
            for i, ids in zip(places, self._encode_plain([texts[i] for i in places], *how), strict=True):
                result[i] = ids
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        result = [[] for _ in texts]
        places, block, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in cut_at_spaces(text):
                places.append(i)
                block.append(piece)
                size += len(piece)
                if size > BLOCK:
                    for place, ids in zip(places, self._encode_block(block), strict=True):
                        result[place].append(ids)
                    places, block, size = [], [], 0
        for place, ids in zip(places, self._encode_block(block), strict=True):
            result[place].append(ids)
        return [b"".join(ids) for ids in result]


def cut_at_spaces(text: str, size: int = BLOCK) -> Iterator[str]:
    """A text in pieces of ``size`` characters or little more, each begun by a space but for the first."""
    start = 0
    while 0 <= (end := text.find(" ", start + size)):
        yield text[start:end]
        start = end
    yield text[start:]


@functools.lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """A worker keeps its encoder, and with it the words it has seen, from task to task."""
    return WordEncoder(definition)


def stream_encoder(tokenizer_path: str, end_id: int):
    """Column function from a text to its ids with the end token, and the number of tokens before it in its partition."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("ids binary, before long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, total = word_encoder(definition), 0
        for texts in batches:
            ids = [e + end for e in encoder.encode(texts.to_pylist())]
            sizes = np.fromiter((len(i) // ID_BYTES for i in ids), np.int64, len(ids))
            ends = total + np.cumsum(sizes)
            total += int(sizes.sum())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(ends - sizes)], ["ids", "before"])

    return encode


def token_stream(docs: DataFrame, tokenizer_path: str, text: str = "text", end_id: int = 2) -> tuple[DataFrame, int]:
    """All documents as one row of tokens, and its length.

    Each document comes as ``doc`` (its columns but for the text), ``ids`` (binary,
    four bytes a token) and ``at``, the tokens before it. The result is a written
    table, so a lost executor can't change what lies where.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-stream")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    docs.select(others.alias("doc"), F.spark_partition_id().alias("part"),
                stream_encoder(tokenizer_path, end_id)(F.coalesce(F.col(text), F.lit(""))).alias("t")).write.option(
        "compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path).select("doc", "part", "t.*").withColumn(
        "n", (F.octet_length("ids") / ID_BYTES).cast("long"))
    # One number for each task that wrote the table, whatever the number of documents.
    ends = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [row.n for row in ends]).tolist()
    bases = spark.createDataFrame([(row.part, start) for row, start in zip(ends, starts, strict=False)], "part int, base long")
    return tokens.join(F.broadcast(bases), "part").select(
        "doc", "ids", "n", (F.col("base") + F.col("before")).alias("at")), starts[-1]


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, text: str = "text", end_id: int = 2) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    ``sequence_id`` and ``offset`` say where the piece lies, ``start`` how many
    tokens of its document come before it, ``n_tokens`` how many it has itself
    and ``doc_tokens`` how many the document has; ``ids`` holds four bytes a token.
    """
    tokens, total = token_stream(docs, tokenizer_path, text, end_id)
    full, rest = divmod(total, length)
    tail = [full * length]
    while rest:
        tail.append(tail[-1] + (1 << (rest.bit_length() - 1)))
        rest -= tail[-1] - tail[-2]
    tail_starts = F.array(*[F.lit(t).cast("long") for t in tail])
    end = F.col("at") + F.col("n")
    inside = F.filter(F.concat(
        F.transform(F.sequence(F.floor(F.col("at") / length), F.floor(F.least(end, F.lit(tail[0])) / length)), lambda w: w * length),
        tail_starts), lambda cut: (cut > F.col("at")) & (cut < end))
    starts = F.array_distinct(F.concat(F.array("at"), inside))
    # The window that a piece starts in: all before the tail have the same length.
    in_tail = lambda at: F.filter(tail_starts, lambda t: t <= at)
    piece = lambda at, i: F.struct(
        F.when(at < tail[0], F.floor(at / length)).otherwise(full - 1 + F.size(in_tail(at))).cast("long").alias("sequence_id"),
        F.when(at < tail[0], at % length).otherwise(at - F.array_max(in_tail(at))).cast("long").alias("offset"),
        (at - F.col("at")).alias("start"), (F.coalesce(F.get("starts", i + 1), end) - at).alias("n_tokens"))
    return tokens.withColumn("starts", starts).select(
        "doc", "n", F.explode(F.transform(F.transform("starts", piece), lambda p: F.struct(
            p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"), p["start"].alias("start"), p["n_tokens"].alias("n_tokens"),
            F.substring("ids", (p["start"] * ID_BYTES + 1).cast("int"), (p["n_tokens"] * ID_BYTES).cast("int")).alias("ids")))).alias("p")).select(
        "doc", "p.*", F.col("n").alias("doc_tokens"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``ids`` in order and ``pieces``, which say what document begins where."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "n_tokens", "start", "doc", "ids")))
    # No sequence holds more pieces than tokens, so groups are small.
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.unhex(F.array_join(F.transform("p", lambda x: F.hex(x["ids"])), "")).alias("ids"),
        F.transform("p", lambda x: x.dropFields("ids")).alias("pieces"))
