"""Links between similar sets, and the groups that links form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitenrich.session import checkpoint_root


def similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``id``, ``other``) of sets that share at least ``similarity`` of all their members.

    ``sets`` has a unique ``id`` and ``members``, a non-empty array without nulls or
    repeats; equal sets should be given once. Two sets that are similar enough share
    one of their rarest members, so only sets with such a member in common
    are compared. The work grows with the square of how many sets share one.
    """
    listed = sets.select("id", F.explode("members").alias("member"))
    counts = listed.groupBy("member").agg(F.count("*").alias("sets"))
    ranked = listed.join(counts, "member").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("sets", "member"))).alias("ranked"))
    size = F.size("ranked")
    # One member more than two similar sets of this size can differ in.
    rarest = F.slice("ranked", 1, (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    keyed = ranked.select("id", F.col("ranked.member").alias("members"), F.explode(rarest["member"]).alias("member"))
    a, b = keyed.alias("a"), keyed.alias("b")
    size_a, size_b = F.size("a.members"), F.size("b.members")
    shared = F.size(F.array_intersect("a.members", "b.members"))
    alike = (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * similarity - 1e-9) & (
        shared >= (size_a + size_b - shared) * similarity - 1e-9)
    return a.join(b, (F.col("a.member") == F.col("b.member")) & (F.col("a.id") < F.col("b.id")) & alike).select(
        "a.id", F.col("b.id").alias("other")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """For each linked ``id`` the smallest id that it is connected to, as ``group``.

    Every round takes the smallest group among an id's neighbours and then that
    group's own, so long chains need few rounds.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("id", "other").unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other"))).checkpoint()
    groups = both.groupBy("id").agg(F.least("id", F.min("other")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group").alias("near"))
        nearest = groups.join(near, "id").withColumn("next", F.least("group", "near"))
        following = groups.select(F.col("id").alias("next"), F.col("group").alias("further"))
        moved = nearest.join(following, "next").select("id", F.least("next", "further").alias("to"), "group").checkpoint()
        groups = moved.select("id", F.col("to").alias("group"))
        if moved.filter("to < group").isEmpty():
            return groups
