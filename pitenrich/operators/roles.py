"""Split a record into one row per role, and pair the rows back up.

A bet names two teams, one per role (HOME, AWAY). Enrichment works per team,
so each bet is split into two legs that carry the bet's own fields; after the
team data is attached, the legs of one bet occurrence are merged back into one
nested record. Pairing is by role, never by team id, so a bet with the same
team on both sides still yields both legs and one merged row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitenrich.schemas import AWAY, HOME


def split_roles(bets: DataFrame, id_col: str = "id", seq_col: str = "seq",
                ts_col: str = "ts", carry: tuple[str, ...] = ("stake", "outcome"),
                sides: tuple[tuple[str, str], ...] = (("home", HOME), ("away", AWAY))) -> DataFrame:
    """Two legs per bet row: (betId, seq, visitingCondition, participantId, ts, carry...).

    ``participantId`` is the side's nested id, null when the side or its id is
    null; the leg is still emitted. A generator (``inline``) keeps this a
    narrow, shuffle-free projection.
    """
    legs = [
        F.struct(F.lit(role).alias("visitingCondition"),
                 F.col(side).getField("id").alias("participantId"))
        for side, role in sides
    ]
    cols = [F.col(id_col).alias("betId"), F.col(seq_col).alias("seq"), F.col(ts_col).alias("ts")]
    cols += [F.col(c) for c in carry]
    exploded = bets.select(*cols, F.inline(F.array(*legs)))
    return exploded.select("betId", "seq", "visitingCondition", "participantId", "ts", *carry)


def participant_struct(id_col: Column, name: Column, players: Column, scored: Column,
                       yellows: Column) -> Column:
    """The nested team record ``{id, name, players, stats: {scored, yellows}}``.

    ``stats`` is always a struct; its fields are null when unknown.
    """
    return F.struct(
        id_col.alias("id"), name.alias("name"), players.alias("players"),
        F.struct(scored.alias("scored"), yellows.alias("yellows")).alias("stats"))


def merge_roles(legs: DataFrame, group: list[str], side: Column, order: Column | None = None,
                carry: tuple[str, ...] = ("stake", "outcome"), carry_role: str = HOME,
                require_both: bool = True) -> DataFrame:
    """Pair the legs of each ``group`` by role into ``home`` and ``away`` columns.

    ``side`` is the per-leg value placed under its role. When a role occurs
    more than once the leg smallest in ``order`` wins (any copy when ``order``
    is None, for identical copies). ``carry`` columns come from the
    ``carry_role`` leg. With ``require_both``, groups missing a role give no
    row. Groups are bet occurrences, so this aggregate is skew-free.
    """
    role = F.col("visitingCondition")
    ranked = [order.alias("_o")] if order is not None else []
    cand = F.struct(*ranked, side.alias("_side"), *[F.col(c).alias(c) for c in carry])

    def pick(r: str) -> Column:
        tagged = F.when(role == F.lit(r), cand)
        if order is None:
            return F.first(tagged, ignorenulls=True)
        return F.min(tagged)

    # Legs of one group come from different teams, so sorting them before the shuffle would merge next to none.
    # In the order of their teams, equal team data stays together and compresses.
    merged = legs.repartition(*group).groupBy(*group).agg(pick(HOME).alias("_home"), pick(AWAY).alias("_away"))
    if require_both:
        merged = merged.filter(F.col("_home").isNotNull() & F.col("_away").isNotNull())
    src = "_home" if carry_role == HOME else "_away"
    return merged.select(
        *group, *[F.col(src).getField(c).alias(c) for c in carry],
        F.col("_home").getField("_side").alias("home"),
        F.col("_away").getField("_side").alias("away"))


def single_role_groups(legs: DataFrame, group: list[str]) -> DataFrame:
    """Groups that have legs of only one role (their partner never arrived)."""
    roles = legs.groupBy(*group).agg(
        F.max(F.when(F.col("visitingCondition") == HOME, 1).otherwise(0)).alias("_h"),
        F.max(F.when(F.col("visitingCondition") == AWAY, 1).otherwise(0)).alias("_a"))
    return roles.filter((F.col("_h") + F.col("_a")) == 1).select(*group)
