"""Mine hard negatives: rows of another label that score almost as high as a positive.

Vectors are scaled to whole numbers, so scores are exact. An anchor's positives
are the rows of its own label with the highest inner products. The negatives of
a positive are the best rows of other labels that score at most as high as it,
and at least a given share of that.

The search is exact. Anchors are clustered by angle. An inner product is at most
the product of both lengths and the cosine of the smallest angle that a member
of the cluster can have with the row; rows are sorted by this bound once for each
cluster, and every member walks that one list until no later row can matter.
Anchors and rows meet in blocks of bounded size, a task for each pair of blocks,
and each task returns only its best rows.

Rows without a label, or whose vector is missing or has a missing or non-finite
component, take no part. Rows with vectors of different lengths don't meet.
Repeated ids count once. Equal scores go by the smaller id. Scores are exact up
to 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 8192         # rows in a block, about
ANCHORS = 4096      # anchors in a block, about
MEMBERS = 48        # anchors in a cluster, about
FIRST_STEP = 256    # rows that a cluster looks at first; each step is twice as long
FOUND = ["anchor_id", "positive_id", "found_id", "score"]


def clusters(units: np.ndarray, rounds: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The members of each cluster of unit vectors, its centre, and the largest angle between them."""
    centres = units[::MEMBERS].copy()
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    nearest = np.argmax(units @ centres.T, axis=1)
    for i, centre in enumerate(centres):
        members = np.flatnonzero(nearest == i)
        if len(members):
            yield members, centre, float(np.arccos(np.clip(units[members] @ centre, -1, 1)).max())


def unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def best_first(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` entries of each slot, by score and then by id."""
    order = np.lexsort((ids, -score, slot))
    first = np.flatnonzero(np.diff(slot[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < keep]


def walk(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
         anchors: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int) -> tuple[np.ndarray, ...]:
    """For each slot (an anchor and a range of scores) the best ``keep`` rows: slots, places of rows and scores."""
    units, lengths = unit_vectors(vectors)
    anchor_units, anchor_lengths = unit_vectors(anchors)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for members, centre, radius in clusters(anchor_units):
        angle = np.arccos(np.clip(units @ centre, -1, 1))
        bound = lengths * np.cos(np.maximum(angle - radius, 0))
        order = np.argsort(-bound, kind="stable")
        slots = np.flatnonzero(np.isin(anchor, members))
        pool, needed = found[0], low[slots].copy()
        start, step = 0, FIRST_STEP
        while start < len(order):
            # Rounding can't end a walk early: whole scores leave room for half a point.
            reach = bound[order[start]] * anchor_lengths[anchor[slots]] * (1 + np.sign(bound[order[start]]) * 1e-9) + 0.5
            going = reach >= needed
            slots, needed = slots[going], needed[going]
            if not len(slots):
                break
            rows, whose = order[start:start + step], anchor[slots]
            used, place = np.unique(whose, return_inverse=True)
            scores = (anchors[used] @ vectors[rows].T)[place]
            fits = (scores >= needed[:, None]) & (scores <= high[slots][:, None])
            fits &= (anchor_labels[whose][:, None] == labels[rows]) == same_label
            fits &= anchor_ids[whose][:, None] != ids[rows]
            slot, row = np.nonzero(fits)
            pool = tuple(np.concatenate(x) for x in zip(pool, (slots[slot], rows[row], scores[slot, row]), strict=True))
            chosen = best_first(pool[0], pool[2], ids[pool[1]], keep)
            pool = tuple(x[chosen] for x in pool)
            # A slot that has all its rows needs no lower score than its last one.
            begin, end = np.searchsorted(pool[0], slots), np.searchsorted(pool[0], slots, "right")
            full = end - begin == keep
            needed[full] = np.maximum(needed[full], pool[2][end[full] - 1])
            start, step = start + step, step * 2
        found.append(pool)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(table: pa.Table, name: str, scale: float) -> np.ndarray:
    values = table.column(name).combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat.reshape(len(values), -1 if len(flat) else 0) * scale)


def _search(scale: float, same_label: bool, keep: int):
    """Function from a block of anchors and one of rows to the best rows of each slot."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in FOUND})
        ids, first = np.unique(rows.column("id").to_numpy(), return_index=True)
        slots = anchors.column("slots").to_pylist()
        anchor = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
        flat = [s for of_anchor in slots for s in of_anchor]
        number = lambda name, missing: np.array([missing if s[name] is None else s[name] for s in flat], np.float64)
        slot, row, score = walk(
            ids, np.array(rows.column("label").to_pylist(), object)[first], _matrix(rows, "vector", scale)[first],
            anchors.column("id").to_numpy(), np.array(anchors.column("label").to_pylist(), object), _matrix(anchors, "vector", scale),
            anchor, number("low", -np.inf), number("high", np.inf), same_label, keep)
        return pa.table([anchors.column("id").to_numpy()[anchor[slot]], pa.array([flat[s]["id"] for s in slot.tolist()], pa.int64()),
                         ids[row], score.astype(np.int64)], FOUND)
    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], scale: float, same_label: bool, keep: int) -> DataFrame:
    """The best rows of each slot of each anchor, with ``rank`` from 1."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mine = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("a", mine(blocks[0])).withColumn("r", each(blocks[1]))
    right = rows.withColumn("r", mine(blocks[1])).withColumn("a", each(blocks[0]))
    # Both sides come from one table; new columns keep Spark from mixing them up.
    grouped = lambda side: side.withColumn("width", F.size("vector")).toDF(*side.columns, "width").groupBy("width", "a", "r")
    found = grouped(left).cogroup(grouped(right)).applyInArrow(
        _search(scale, same_label, keep), ", ".join(f"{name} long" for name in FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: float = 256, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score at least ``share`` percent of it.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    valid = table.filter(F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    # Of rows alike in vector and label only the smallest ids can be among the best; an anchor may be one of them itself.
    alike = Window.partitionBy("vector", "label").orderBy("id")
    rows = valid.withColumn("place", F.dense_rank().over(alike)).filter(
        F.col("place") <= max(positives + 1, negatives)).select("id", "label", "vector")
    anchors = valid.filter("is_anchor").dropDuplicates(["id"]).select("id", "label", "vector")
    n_anchors, n_rows = anchors.count(), valid.count()
    blocks = max(1, math.ceil(n_anchors / ANCHORS)), max(1, math.ceil(n_rows / ROWS))

    slot = lambda i, low, high: F.struct(i.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anyone = F.array(slot(*[F.lit(None)] * 3))
    best = _best_rows(anchors.withColumn("slots", anyone), rows, blocks, scale, True, positives)
    # The lowest whole score that is at least the share of the positive's.
    low = -F.floor(-F.col("score") * share / 100)
    wanted = best.filter("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(slot(F.col("found_id"), low, F.col("score"))).alias("slots"))
    found = _best_rows(anchors.join(wanted, "id"), rows, blocks, scale, False, negatives)
    scores = best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
