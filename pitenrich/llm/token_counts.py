"""Count the tokens of whole texts for a BPE tokenizer with word ends.

The tokenizer comes as a JSON file. Its special strings count as one token
each; the rest is normalised and split into words. Distinct words are then
merged together, many at a time: all their symbols lie in one flat array, and
each step applies to every word the pair of lowest rank that the word still
has. What counts is how many symbols survive.

A null or empty text has no tokens.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 500_000     # characters normalised and split at once
CACHED = 500_000    # distinct words that a worker remembers
NO_RANK = np.iinfo(np.int64).max
# These characters are in composed form, and their lower case depends on no neighbour.
LATIN = range(0x180)
NOT_LATIN = re.compile(f"[^\0-{chr(LATIN[-1])}]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def latin_pattern(pattern: str) -> re.Pattern:
    """A pattern of Unicode classes that matches the same within ``LATIN``, for the faster standard module."""
    for name in r"\p{L}", r"\p{N}", r"\p{White_Space}":
        pattern = pattern.replace(name, "".join(rf"\x{c:02x}" if c < 256 else chr(c) for c in LATIN if regex.match(name, chr(c))))
    return re.compile(pattern)


class WordMerger:
    """Token counts of words, merged in step as ragged arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, made = (np.array([vocabulary[x] for x in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.base = max(vocabulary.values()) + 1
        keys = left * self.base + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.ranks], made
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.final = np.array([vocabulary[s + word_end] for s in symbols], np.int64)
        # All occurrences of a pair may merge at once if what they make only merges later.
        born = np.full(self.base, -1)
        np.maximum.at(born, made, np.arange(len(made)))
        self.all_at_once = bool((np.maximum(born[left], born[right]) < np.arange(len(made))).all())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def counts(self, words: list[str]) -> np.ndarray:
        """How many tokens each (non-empty) word has."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, last = self.inner[data], np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        result = lengths.copy()
        while len(symbols) > 1:
            rank = self._rank(symbols[:-1], symbols[1:])
            rank[word[:-1] != word[1:]] = NO_RANK
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, NO_RANK), first)
            sizes = np.diff(first, append=len(word))
            hits = np.flatnonzero((rank == np.repeat(lowest, sizes)[:-1]) & (rank != NO_RANK))
            if not len(hits):
                break
            if self.all_at_once:  # in a run such as "aaa" every second pair merges, from the left
                starts = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                hits = hits[(np.arange(len(hits)) - np.repeat(starts, np.diff(starts, append=len(hits)))) % 2 == 0]
            else:
                hits = hits[np.diff(word[hits], prepend=-1) != 0]
            symbols[hits] = self.made[rank[hits]]
            np.subtract.at(result, word[hits], 1)
            stays = np.repeat(lowest != NO_RANK, sizes)  # words without a pair are done
            stays[hits + 1] = False
            symbols, word = symbols[stays], word[stays]
        return result


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in a JSON file does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.normalise = Tokenizer.from_str(definition).normalizer.normalize_str
        self.merger = WordMerger(spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"] or "")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"[^\s", r"[^\p{White_Space}")
        self.word, self.latin_word = regex.compile(pattern), latin_pattern(pattern)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) if special else r"(?!)")
        self.known: dict[str, int] = {}

    def _words(self, text: str):
        """Lists of words, block by block; blocks end before white space, which no word spans."""
        start = 0
        while start < len(text):
            gap = regex.compile(r"\p{White_Space}").search(text, start + BLOCK)
            end = gap.start() if gap else len(text)
            block = text[start:end]
            yield self.word.findall(self.normalise(block)) if NOT_LATIN.search(block) else self.latin_word.findall(block.lower())
            start = end

    def count(self, text: str) -> int:
        total = len(self.special.findall(text))
        for part in self.special.split(text) if total else [text]:
            for words in self._words(part):
                new = [w for w in set(words) if w not in self.known]
                if new:
                    if len(self.known) > CACHED:
                        self.known.clear()
                        new = list(set(words))
                    self.known.update(zip(new, self.merger.counts(new).tolist(), strict=True))
                total += sum(map(self.known.__getitem__, words))
        return total


@functools.lru_cache(1)
def shared_counter(definition: str) -> TokenCounter:
    """A worker keeps its counter, and with it the words it has seen, from task to task."""
    return TokenCounter(definition)


def token_counter(tokenizer_path: str):
    """Column function from a text to its number of tokens."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = shared_counter(definition)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Every document row as struct ``doc`` with ``n_bytes``, ``n_tokens`` and ``over_limit``."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct("*").alias("doc"), F.octet_length(body).cast("long").alias("n_bytes"),
                       token_counter(tokenizer_path)(body).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
