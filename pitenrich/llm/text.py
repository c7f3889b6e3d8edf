"""Small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str = SPACE) -> Column:
    """The pieces between separators, in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def word_hashes(tokens: Column) -> Column:
    """A 64-bit hash for each token."""
    return F.transform(tokens, lambda w: F.xxhash64(w))


def joined_hashes(hashes: Column, shift: int) -> Column:
    """For each position i, one hash of entries i and ``i + shift``; past the end there is no second one."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + shift)))


def with_window_hashes(table: DataFrame, hashes: str, length: int, name: str) -> DataFrame:
    """Add ``name``: a hash for each run of ``length`` tokens, given the tokens' hashes.

    Runs of 2, 4, 8, ... tokens are each hashed from two shorter ones, so the
    cost grows with the logarithm of the length. The last ``length - 1`` entries
    stand for no whole run; ``whole_windows`` leaves them out.
    """
    table, span = table.withColumn(name, F.col(hashes)), 1
    while span * 2 <= length:
        table = table.withColumn(name, joined_hashes(F.col(name), span))
        span *= 2
    if span < length:
        table = table.withColumn(name, joined_hashes(F.col(name), length - span))
    return table


def whole_windows(name: str, length: int) -> Column:
    """The hashes in ``name`` that stand for ``length`` tokens.

    Explode this expression rather than a column that holds it: for a column the
    optimizer adds a filter on its size, which would compute all hashes again.
    """
    return F.slice(name, 1, F.greatest(F.size(name) - (length - 1), F.lit(0)))
