"""Packed sequences hold every token of every document once, in order, as the tokenizer gives them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitenrich.llm import packing

SCHEMA = "doc_id long, text string, ids string, n long, `odd name.` string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def unpack(data: bytes) -> list[int]:
    return np.frombuffer(bytes(data), "<u4").tolist()


@pytest.mark.parametrize("partitions", [1, 5])
def test_pieces_make_up_the_documents_and_fill_the_sequences(spark, path, partitions):
    # Made-up texts: odd white space, special strings, accents, one long text, repeated rows.
    texts = [None, "", " ", "One two  three\nfour", "a<|endoftext|>b", "<|startoftext|>", "É́té ΑΣ ΣΑΣ", "x\x1cy  z",
             "it's 'twas 12345 !!", "same", "same", " ".join(f"word{i} and" for i in range(3000)), "y" * 5000]
    docs = spark.createDataFrame([(i, t, "kept", 7, "also") for i, t in enumerate(texts)], SCHEMA).repartition(partitions)
    pieces = packing.pack(docs, path, length=64).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert (p.doc["ids"], p.doc["n"], p.doc["odd name."]) == ("kept", 7, "also")
        assert len(unpack(p.ids)) == p.n_tokens > 0
        by_doc[p.doc.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = sum((unpack(p.ids) for p in parts), [])
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.doc_tokens == len(ids) for p in parts)
        assert [p.start for p in parts] == np.cumsum([0] + [p.n_tokens for p in parts[:-1]]).tolist()
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, parts in by_sequence.items():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.n_tokens for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.n_tokens for p in parts[:-1]]).tolist()
        assert size == 64 or (size < 64 and size & (size - 1) == 0 and number >= len(by_sequence) - 6)


def test_sequences_join_their_pieces(spark, path):
    docs = spark.createDataFrame([(i, f"text number {i} " * i) for i in range(40)], "doc_id long, text string")
    pieces = packing.pack(docs, path, length=32).cache()
    parts = defaultdict(list)
    for p in pieces.collect():
        parts[p.sequence_id].append((p.offset, unpack(p.ids), p.doc.doc_id))
    rows = packing.sequences(pieces).collect()
    assert len(rows) == len(parts)
    for row in rows:
        want = sorted(parts[row.sequence_id])
        assert unpack(row.ids) == sum((ids for _, ids, _ in want), [])
        assert [(x.offset, x.doc.doc_id) for x in row.pieces] == [(at, doc) for at, _, doc in want]


def test_no_documents_give_no_sequences(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_whole_windows_leave_no_tail(spark, path):
    docs = spark.createDataFrame([(i, None) for i in range(8)], "doc_id long, text string")
    pieces = packing.pack(docs, path, length=4).collect()
    assert sorted((p.sequence_id, p.offset, p.n_tokens) for p in pieces) == [(s, at, 1) for s in range(2) for at in range(4)]
