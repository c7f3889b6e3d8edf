"""Rebuild conversations from event logs and render them as training text.

A log has one row per event: ``conv_id``, ``message`` (its place in the
conversation), ``seq`` (order of events in the message), ``action``, ``role``
and ``text``. ``start``, ``edit`` and ``regenerate`` begin the message's text
anew; ``delta`` appends to it. What counts is the text after the last new
beginning.

Rendered text marks turns as ``<turn role>text</turn>``. Inside roles and texts
a backslash is written ``\\b``, ``<`` is ``\\l`` and ``>`` is ``\\g``, so no text
can look like a mark and ``read_turns`` gets back exactly what went in. Null
roles and texts are empty. Events with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
TURN = r"<turn ([^>]*)>([^<]*)</turn>"


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), _ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(_ESCAPES), text)


def fold_events(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of every message of every conversation."""
    begins = F.max(F.when(F.col("action") != "delta", F.col("seq")))
    log = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(F.struct("seq", "role", "text"))).alias("log"), begins.alias("begin"))
    last = F.filter("log", lambda e: F.col("begin").isNull() | (e["seq"] >= F.col("begin")))
    return log.select("conv_id", "message", last.alias("last")).select(
        "conv_id", "message", F.coalesce(F.get("last", F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join("last.text", "").alias("text"))


def format_conversations(events: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text and its ``loss_spans``.

    The spans [start, end) in code points cover the texts of the ``trained`` role.
    """
    turns = fold_events(events).select(
        "conv_id", "message", (F.col("role") == trained).alias("learn"), F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")).alias("head"),
        escape(F.col("text")).alias("body")).withColumn("turn", F.concat("head", "body", F.lit("</turn>")))
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.char_length("turn")).over(so_far) - len("</turn>")
    placed = turns.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("body"))
    return (placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("learn"), F.struct("start", "end")))).alias("loss_spans"))
        .select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as array of (role, text)."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group))
    return F.zip_with(part(1), part(2), lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the given spans, in order."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, read back from its rendered form, as counts and digests."""
    formatted = format_conversations(events)
    turns, learned = read_turns(F.col("formatted")), F.array_join(read_spans(F.col("formatted"), F.col("loss_spans")), "")
    read = formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.char_length("formatted").alias("formatted_chars"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
