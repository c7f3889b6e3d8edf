"""Token counts and ids equal those of the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from pitenrich.llm import byte_bpe, token_counts
from pitenrich.llm.jobs import byte_tokens, token_counts_job

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

# Made-up texts: mixed scripts and white space, control characters, long runs, special strings.
ODD = ["", " ", "a", "It's  WE'LL x\x1cy \n\n z\t", "ȩ́́ ÀÉ ﬁ İ ΑΣ Σ K", "<|endoftext|>a <|startoftext|><|endoftext|", "a" * 3000,
       "\n" * 2500 + "b", "你好，世界 123456 ½", "🙂🙂🏽 ​!!'s''ll", " " * 1999 + "x" + " " * 2001, "ab " * 2000 + "!" * 1500 + " c d" * 900]


def odd_texts() -> list[str]:
    pick = random.Random(1)
    return ODD + ["".join(pick.choices("ab'sSt é\n\t 19!. \u0085", k=pick.randrange(4000))) for _ in range(60)]


def test_word_tokens(spark, odd):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    for text in odd_texts():
        assert counter.count(text) == count(text), text[:80]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in token_counts_job(spark, odd).collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), count(texts[r.doc_id]))


def test_one_pair_at_a_time_gives_the_same():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    words = ["aaaaaaaa", "banana", "mississippi", "é", "zzz"]
    assert counter.merger.all_at_once
    want = counter.merger.counts(words).tolist()
    counter.merger.all_at_once = False
    assert counter.merger.counts(words).tolist() == want


@pytest.mark.parametrize("chunk,overlap", [(700, 50), (40, 7)])
def test_byte_tokens(spark, chunk, overlap):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts + texts[:20])] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, path, chunk=chunk, overlap=overlap)
    got = encoded.select("doc", "ids", byte_bpe.decoder(path)("ids").alias("decoded")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.doc["text"] or ""
        assert r.ids == library.encode_ordinary(text), repr(text[:80])
        assert bytes(r.decoded) == text.encode()


def test_digests(spark):
    docs = spark.createDataFrame([(1, "It's a test"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in byte_tokens(docs).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert got[2] == (0, sha(b""), sha(b"")) and got[1][2] == sha(b"It's a test") and got[1][0] == 4
    assert byte_tokens(docs.limit(0)).count() == 0


def test_remembered_words_take_little_memory():
    """A worker remembers hundreds of thousands of words, several workers on each machine."""
    import tracemalloc
    words = [f" {i:06}" for i in range(20_000)]
    pieces = byte_bpe._Pieces({bytes([i]): i + 1000 for i in range(256)})
    tracemalloc.start()
    for word in words:
        pieces[word]
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 160 * len(words)
