"""Alignments of two tokenizers are those found by comparing every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitenrich.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


# Made-up texts: several scripts, odd spaces, special strings, a sign that stands for a space, a long text, repeated rows.
TEXTS = [None, "", " ", "Hello world, hello there", "a  b   c ", "naïve café 東京 🎉🎉", "<|endoftext|> and </s>", "has ▁ inside",
         "tab\tand\nlines\r\n", "same text", "same text", "\x00\x1c", " ".join(["thus unaligned internationalisation"] * 40)]


def expected(paths, texts):
    """Tokens, groups and links of each text from the tokenizers' own output, pair by pair."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    bytes_a, bytes_b = alignment.token_bytes_a(open(paths[0], encoding="utf-8").read()), alignment.token_bytes_b(b)
    rows = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(bytes_a[i] for i in ids_a) != whole or b"".join(bytes_b[i] for i in ids_b) != whole:
            ids_a, ids_b = [], []
        ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in ids_a]), np.cumsum([len(bytes_b[i]) for i in ids_b])
        links = [(i, j) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y]
        groups, last = [], (-1, -1)
        for i, j in links:
            groups.append(",".join(map(str, ids_a[last[0] + 1:i + 1])) + "|" + ",".join(map(str, ids_b[last[1] + 1:j + 1])))
            last = (i, j)
        rows.append((len(ids_a), len(ids_b), [(ids_a[i], ids_b[j]) for i, j in links], ";".join(groups)))
    return rows


@pytest.mark.parametrize("block", [10, alignment.BLOCK])
def test_alignment_and_counts(spark, paths, monkeypatch, block):
    want = expected(paths, TEXTS)
    docs = spark.createDataFrame([(i, t, "kept", i % 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, n_a int").repartition(3)
    if block != alignment.BLOCK:    # short blocks are tried without Spark, whose workers have their own module
        definition, model = open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read()
        monkeypatch.setattr(alignment, "BLOCK", block)
        monkeypatch.setattr(alignment, "pieces_of", lambda text, cut=alignment.pieces_of: cut(text, block))
        got = alignment.Aligner(definition, model).align(TEXTS)
        assert list(zip(got["n_a"], got["n_b"], map(len, got["links"]), got["groups"])) == [(a, b, len(links), g) for a, b, links, g in want]
        return
    rows = {r.doc.doc_id: r for r in alignment.score_links(alignment.align_tokens(docs, *paths), *paths).collect()}
    counts = Counter(link for _, _, links, _ in want for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, links, groups) in enumerate(want):
        row = rows[i]
        assert (row.doc["links"], row.doc["n_a"]) == ("kept", i % 3)
        assert (row.n_a, row.n_b, len(row.links), row.groups) == (n_a, n_b, len(links), groups)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_known_words_are_not_tokenised_again(paths, monkeypatch):
    """Made-up words; one holds the sign that stands for a space."""
    definition, model = open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read()
    aligner, seen = alignment.Aligner(definition, model), []
    encode = aligner.b.encode
    monkeypatch.setattr(aligner.b, "encode", lambda texts, **options: seen.extend(texts) or encode(texts, **options))
    texts = ["the cat saw the other cat ", "other the saw", "an ▁ odd cat"]
    first = aligner.align(texts * 50)
    assert sum(map(len, seen)) < 2 * sum(map(len, texts))
    seen.clear()
    again = aligner.align(texts)
    assert not seen and again["groups"] == first["groups"][:3] == [row[3] for row in expected(paths, texts)]
    monkeypatch.setattr(alignment, "KEPT", 0)   # all words are forgotten between calls
    assert aligner.align(texts)["groups"] == again["groups"] and seen


def test_no_documents(spark, paths):
    assert alignment.score_links(alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths), *paths).count() == 0


SIZES = st.lists(st.integers(1, 5), min_size=1, max_size=12)


@settings(deadline=None)
@given(SIZES, SIZES)
def test_products_match_every_pair(a, b):
    a, b = a + [max(0, sum(b) - sum(a)) or 1], b + [max(0, sum(a) - sum(b)) or 1]
    a[-1] += max(0, sum(b) - sum(a))
    b[-1] += max(0, sum(a) - sum(b))
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    found = alignment.Alignment(ends_a, ends_b)
    ranges = lambda ends: [set(range(x, y)) for x, y in zip([0, *ends[:-1]], ends)]
    shared = {(i, j): len(x & y) for i, x in enumerate(ranges(ends_a)) for j, y in enumerate(ranges(ends_b)) if x & y}
    got = found.overlaps
    assert dict(zip(zip(got.rows().tolist(), got.columns.tolist()), got.values.tolist())) == shared
    group = lambda end: sum(x < end for x in set(ends_a.tolist()) & set(ends_b.tolist()))
    pairs = {(i, j) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if group(x) == group(y)}
    got = found.group_links
    assert set(zip(got.rows().tolist(), got.columns.tolist())) == pairs
