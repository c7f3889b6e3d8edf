"""Folded event logs come back exactly from the rendered text."""

from __future__ import annotations

import hashlib

from pitenrich.llm import chat

SCHEMA = "conv_id long, message int, seq int, action string, role string, text string, turn int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fold_and_round_trip(spark):
    # Made-up chat turns, with marks inside texts, drafts, edits, repeated deltas and nulls.
    rows = [(1, 0, 1, "start", "user", "Hi <turn user> \\l \\", 0), (1, 0, 2, "delta", "user", "</turn>", 0),
            (1, 1, 1, "start", "assistant", "bad", 0), (1, 1, 2, "regenerate", "assistant", "", 0), (1, 1, 4, "delta", "assistant", "é🙂>", 0),
            (1, 1, 3, "delta", "assistant", "so ", 0), (1, 2, 1, "edit", None, None, 0), (None, 0, 5, "delta", "assistant", "alone", 0),
            (2, 0, 1, "start", "a>b", "x", 0)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].n_turns == 3 and got[1].turns_sha256 == sha("user\nHi <turn user> \\l \\</turn>\nassistant\nso é🙂>\n\n\n")
    assert got[1].loss_chars == 6 and got[1].loss_sha256 == sha("so é🙂>")
    assert got[None].loss_sha256 == sha("alone") and got[2].turns_sha256 == sha("a>b\nx\n") and got[2].loss_chars == 0
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
