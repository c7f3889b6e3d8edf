"""Align the tokens of two tokenizers over the same text, through the bytes they cover.

Both tokenizations cut one byte string: a space and the text. Each is an incidence matrix
of tokens by bytes, held as compressed sparse rows. The product of one with the
other's transpose says which tokens overlap and by how many bytes. Where an
overlapping pair ends together, both tokenizations may be cut, which gives the
groups: the smallest runs of tokens that cover the same bytes. A product of the
group incidences links all tokens of a group.

Two tokens can only end together if the bytes of one end with those of the
other. So the pairs of ids that can ever be linked are few, whatever the corpus
(``linkable_pairs``), and corpus-wide counts of them fit in every task.

Both tokenizers always cut before a single space. So a word is aligned by itself, and
once for all the places where it occurs.

A text that is null or empty, or that a tokenizer doesn't give back unchanged
(such as one holding U+2581, which stands for a space), has no tokens.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitenrich.llm.token_counts import byte_symbols
from pitenrich.session import scratch_dir

BLOCK = 400_000     # characters aligned at once
KEPT = 1_000_000    # characters of words whose alignment a worker remembers
RUN = 64            # words given to the tokenizers as one text
# A single space between other characters: no token of either tokenizer goes across its left side.
CUT = re.compile(r" (?<=\S )(?=\S)")


@dataclass
class Csr:
    """A sparse 0/1 or count matrix by rows; ``columns`` of row i lie at starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None    # all ones if missing

    @staticmethod
    def runs(ends: np.ndarray) -> Csr:
        """Row i holds the columns from ends[i - 1] to just before ends[i]."""
        return Csr(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Csr(starts, self.rows()[order])


def row_product(left: Csr, right: Csr) -> Csr:
    """Gustavson's product of 0/1 matrices: row i adds up the right rows that row i of the left one names."""
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(left.rows(), sizes)
    first = np.repeat(right.starts[left.columns] - (np.cumsum(sizes) - sizes), sizes)
    columns = right.columns[first + np.arange(len(first))]
    step = (np.diff(rows, prepend=-1) < 0) | ((np.diff(rows, prepend=-1) == 0) & (np.diff(columns, prepend=-1) < 0))
    if step.any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
    starts = np.searchsorted(rows[new], np.arange(len(left.starts)))
    return Csr(starts, columns[new], np.diff(new, append=len(rows)))


@dataclass
class Alignment:
    """Tokens a and b of one byte string, given where each ends."""

    ends_a: np.ndarray
    ends_b: np.ndarray

    @functools.cached_property
    def overlaps(self) -> Csr:
        """Tokens of a by tokens of b, with the number of bytes that both cover."""
        width = int(self.ends_a[-1]) if len(self.ends_a) else 0
        return row_product(Csr.runs(self.ends_a), Csr.runs(self.ends_b).transposed(width))

    @functools.cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The overlapping pairs that end together; each is the end of a group."""
        a, b = self.overlaps.rows(), self.overlaps.columns
        together = self.ends_a[a] == self.ends_b[b]
        return a[together], b[together]

    @property
    def group_links(self) -> Csr:
        """Tokens of a by tokens of b: all pairs within a group."""
        last_a, last_b = self.links
        groups_a, groups_b = Csr.runs(last_a + 1), Csr.runs(last_b + 1)
        return row_product(groups_a.transposed(len(self.ends_a)), groups_b)


def token_bytes_a(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer."""
    back = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    result = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in back for c in token):
            result[i] = bytes(back[c] for c in token)
    return result


def token_bytes_b(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentence-piece tokenizer with byte fallback."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else b"" if pieces.is_control(i) or pieces.is_unknown(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All a * len(b) + b of ids that can end together, sorted; at most one for each byte of the vocabularies."""
    def suffixes(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        places: dict[bytes, list[int]] = {}
        for i, other in enumerate(others):
            places.setdefault(other, []).append(i)
        for i, token in enumerate(tokens):
            for start in range(len(token)):
                for j in places.get(token[start:], ()):
                    yield i, j
    pairs = {i * len(b) + j for i, j in suffixes(a, b)} | {i * len(b) + j for j, i in suffixes(b, a)}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Tokenises texts both ways and aligns them."""

    def __init__(self, definition_a: str, model_b: bytes):
        self.a = Tokenizer.from_str(definition_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a, self.bytes_b = token_bytes_a(definition_a), token_bytes_b(self.b)
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.pairs = linkable_pairs(self.bytes_a, self.bytes_b)
        # Every id with the sign that follows it in the text form of the groups.
        self.text_a = [f"{i}{sign}" for i in range(len(self.bytes_a)) for sign in ",|"]
        self.text_b = [f"{i}{sign}" for i in range(len(self.bytes_b)) for sign in ",;"]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}    # of each known word in the facts and groups
        self.kept = 0
        self.facts = np.zeros((0, 4), np.int64)  # whether a word is not given back whole, its tokens a and b, and links
        self.links, self.groups = np.zeros(0, np.int32), []

    def _learn(self, words: list[str]) -> None:
        """Align words that aren't known yet. Those with spaces at an end can't be joined to others."""
        inner = [word for word in words if word == word.strip()]
        outer = [[word] for word in words if word != word.strip()]
        changed = self._align_runs([inner[i:i + RUN] for i in range(0, len(inner), RUN)] + outer)
        changed = self._align_runs([[word] for run in changed for word in run])
        self._remember([word for run in changed for word in run], np.tile([1, 0, 0, 0], (len(changed), 1)), np.zeros(0, np.int32), [""] * len(changed))

    def _remember(self, words: list[str], facts: np.ndarray, links: np.ndarray, groups: list[str]) -> None:
        self.places.update(zip(words, itertools.count(len(self.places))))
        self.kept += sum(map(len, words))
        self.facts, self.links = np.concatenate([self.facts, facts]), np.concatenate([self.links, links])
        self.groups += groups

    def _align_runs(self, runs: list[list[str]]) -> list[list[str]]:
        """Align the words of each run; returns the runs that a tokenizer doesn't give back unchanged."""
        texts = [" ".join(run) for run in runs]
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
        ids_b = self.b.encode(texts, num_threads=1)
        good = [b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == b" " + text.encode()
                for text, x, y in zip(texts, ids_a, ids_b, strict=True)]
        words = list(itertools.chain.from_iterable(itertools.compress(runs, good)))
        if words:
            a, b = (np.fromiter(itertools.chain.from_iterable(itertools.compress(ids, good)), np.int64) for ids in (ids_a, ids_b))
            ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
            last_a, last_b = Alignment(ends_a, ends_b).links
            links = np.searchsorted(self.pairs, a[last_a] * len(self.bytes_b) + b[last_b]).astype(np.int32)
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            tokens_a, tokens_b, bounds = (np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, ends_a[last_a]))
            counts = [np.diff(x, prepend=0) for x in (tokens_a, tokens_b, bounds)]
            self._remember(words, np.stack([np.zeros(len(words), np.int64), *counts], 1), links, self._groups(a, b, last_a, last_b, np.concatenate([[0], bounds])))
        return [run for run, whole in zip(runs, good, strict=True) if not whole]

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3;``."""
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a] = sign_b[last_b] = 1
        # A group's tokens a come after all tokens b of earlier groups, its tokens b after its tokens a.
        before_a = np.repeat(np.concatenate([[0], last_b + 1])[:-1], np.diff(last_a, prepend=-1))
        before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + before_a] = list(map(self.text_a.__getitem__, (a * 2 + sign_a).tolist()))
        out[np.arange(len(b)) + before_b] = list(map(self.text_b.__getitem__, (b * 2 + sign_b).tolist()))
        ends = np.concatenate([[0], last_a + last_b + 2])[bounds].tolist()
        out = out.tolist()
        return ["".join(out[x:y]) for x, y in zip(ends[:-1], ends[1:], strict=True)]

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Counts, links and groups of each text."""
        if self.kept > KEPT:
            self._forget()
        words = [pieces_of(text) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(itertools.chain.from_iterable(words)) if word not in self.places]
        for start, end in _runs([len(word) for word in new], BLOCK):
            self._learn(new[start:end])
        bounds = np.cumsum([0, *map(len, words)])
        at = np.fromiter(map(self.places.__getitem__, itertools.chain.from_iterable(words)), np.int64, bounds[-1])
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.facts[at], axis=0)])[bounds]
        bad, n_a, n_b, _ = np.diff(totals, axis=0).T
        # The links of all words in a row.
        sizes = self.facts[at, 3]
        first = (np.cumsum(self.facts[:, 3]) - self.facts[:, 3])[at]
        links = self.links[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(totals[-1, 3])]
        places, whole = at.tolist(), bad == 0
        return {"n_a": np.where(whole, n_a, 0).tolist(), "n_b": np.where(whole, n_b, 0).tolist(),
                "links": [links[x:y] if good else [] for good, x, y in zip(whole, totals[:-1, 3], totals[1:, 3], strict=True)],
                "groups": ["".join(map(self.groups.__getitem__, places[x:y]))[:-1] if good else "" for good, x, y in zip(whole, bounds[:-1], bounds[1:], strict=True)]}


def pieces_of(text: str, size: int = 0) -> list[str]:
    """A text cut at single spaces, which are left out, into words or into pieces of little more than ``size`` characters."""
    if not size:
        return CUT.split(text)
    pieces, start = [], 0
    while gap := CUT.search(text, start + size):
        pieces.append(text[start:gap.start()])
        start = gap.end()
    return [*pieces, text[start:]]


@functools.lru_cache(1)
def aligner(definition_a: str, model_b: bytes) -> Aligner:
    """A worker keeps its tokenizers from task to task."""
    return Aligner(definition_a, model_b)


def _runs(sizes: list[int], limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``limit``."""
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held > limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, text: str = "text") -> DataFrame:
    """Every document row as ``doc`` (its columns but for the text) with its tokens aligned.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the sentence-piece
    tokenizer. ``links`` holds the pairs of tokens that end together, as places in
    ``linkable_pairs``; each ends a group. ``groups`` lists the ids of every group.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_tokenizer, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, end in _runs(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                found = aligner(definition, model).align(texts.slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(start, end - start), pa.array(found["n_a"], pa.int64()), pa.array(found["n_b"], pa.int64()),
                     pa.array(found["links"], pa.list_(pa.int32())), pa.array(found["groups"], pa.string())], ["doc", *found])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc"]]).add("n_a", "long").add("n_b", "long").add("links", T.ArrayType(T.IntegerType())).add("groups", "string")
    return rows.mapInArrow(align, schema)


def score_links(aligned: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Add how common the links of each row are in the whole table.

    A pair's count is how often the table links its two ids. ``count_sum`` adds up
    the counts of a row's links; ``n_best`` is how many of them have the highest
    count that their second id has with any first one. The table is written once,
    as it is read twice; leave out the columns that aren't needed.
    """
    spark = aligned.sparkSession
    path = scratch_dir(spark, "token-links")
    aligned.write.option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        known = Aligner(a.read(), b.read())
    counts, best = np.zeros(len(known.pairs), np.int64), np.zeros(len(known.bytes_b), np.int64)
    # At most one row for each linkable pair, whatever the corpus.
    for row in table.select(F.explode("links").alias("link")).groupBy("link").count().collect():
        counts[row["link"]] = row["count"]
    second = known.pairs % len(known.bytes_b)
    np.maximum.at(best, second, counts)
    is_best = counts == best[second]

    @F.arrow_udf("n_best long, count_sum long")
    def score(links: pa.Array) -> pa.Array:
        ends = np.cumsum(np.concatenate([[0], pc.list_value_length(links).to_numpy(zero_copy_only=False)])).astype(np.int64)
        at = links.flatten().to_numpy(zero_copy_only=False)
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]) for values in (is_best, counts)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return table.withColumn("_score", score("links")).select(*table.columns, "_score.*")
