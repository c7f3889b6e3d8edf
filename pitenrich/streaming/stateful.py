"""Keyed-state functions for ``applyInPandasWithState``.

Each function receives the rows of one key in one micro-batch (as pandas
chunks) and that key's state. Rows reach the function unordered. Nested values
cross the Python boundary as JSON text, which keeps nullable ints and arrays exact.

* ``merge_pair``     - hold the first leg of each bet occurrence until the other role arrives.
* ``expire_waiting`` - report legs whose partner doesn't arrive in time.
* ``find_retries``   - tell messages from copies that a producer sent again.

None uses Spark's watermark, behind which rows would be lost. Functions that forget by
event time take the latest ts that a key has seen as its clock.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# Python workers may not have this package on their path; ship the state
# functions by value with the query instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEG_FIELDS = ["participantId", "name", "players", "scored", "yellows", "stake", "outcome"]

MERGED_OUTPUT = (
    "id string, bet_seq long, stake double, outcome string, "
    "home_id string, home_name string, home_players array<string>, home_scored int, "
    "home_yellows int, away_id string, away_name string, away_players array<string>, "
    "away_scored int, away_yellows int")
MERGE_STATE = "legs string"

WAITING_LEG = "betId string, bet_seq long, visitingCondition string, participantId string, ts_us long"
WAITING_STATE = "clock long, legs string"

DECIDED_MESSAGE = "topic string, partition int, offset long, ts_us long, value binary, _deleted boolean"
SEEN_STATE = "clock long, messages string"


def _clean(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return [_clean(x) for x in v]
    if hasattr(v, "item"):
        v = v.item()
    return None if isinstance(v, float) and math.isnan(v) else v


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _legs(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    legs = pd.concat(frames, ignore_index=True)
    return legs[legs["visitingCondition"].notna()]


def merge_pair():
    """State function pairing the HOME and AWAY legs of each (betId, bet_seq) occurrence.

    A key may be one occurrence or a bucket of many. State holds the earliest leg of
    the one role that has arrived, for as long as its partner takes, and is removed
    with the last pair. A leg delivered again after that waits alone.
    """

    def fn(key, pdfs, state):
        legs = json.loads(state.get[0]) if state.exists else []
        held = {(bet, seq): roles for bet, seq, roles in legs}
        for row in (row for pdf in pdfs for row in pdf.itertuples(index=False)):
            if row.visitingCondition not in ("HOME", "AWAY"):
                continue
            ts, roles = _micros(row.ts), held.setdefault((row.betId, int(row.bet_seq)), {})
            if row.visitingCondition not in roles or ts < roles[row.visitingCondition]["ts"]:
                roles[row.visitingCondition] = {f: _clean(getattr(row, f)) for f in LEG_FIELDS} | {"ts": ts}
        waiting, pairs = [], []
        for (bet, seq), roles in held.items():
            if len(roles) == 1:
                waiting.append((bet, seq, roles))
                continue
            out = {"id": bet, "bet_seq": seq, "stake": roles["HOME"]["stake"], "outcome": roles["HOME"]["outcome"]}
            for side, leg in (("home", roles["HOME"]), ("away", roles["AWAY"])):
                out[f"{side}_id"] = leg["participantId"]
                out |= {f"{side}_{f}": leg[f] for f in ("name", "players", "scored", "yellows")}
            pairs.append(out)
        if waiting:
            state.update((json.dumps(waiting),))
        elif state.exists:
            state.remove()
        if pairs:
            yield pd.DataFrame(pairs, dtype=object)

    return fn


def expire_waiting(wait_us: int, remember_us: int):
    """State function reporting legs without a partner within ``wait_us`` of event time.

    The key is a bucket of many occurrences. The latest ts that a bucket has seen is
    its clock: once that is ``wait_us`` past an occurrence's first leg, its legs are
    reported and forgotten. Pairs are kept for ``remember_us``, so that a leg
    delivered again isn't taken for one that waits.
    """

    def fn(key, pdfs, state):
        clock, legs = state.get if state.exists else (0, "[]")
        waiting = {(bet, seq): roles for bet, seq, roles in json.loads(legs)}
        for row in _legs(pdfs).itertuples(index=False):
            ts = _micros(row.ts)
            clock = max(clock, ts)
            roles = waiting.setdefault((row.betId, int(row.bet_seq)), {})
            if row.visitingCondition not in roles or ts < roles[row.visitingCondition][0]:
                roles[row.visitingCondition] = [ts, _clean(row.participantId)]
        expired = []
        for (bet, seq), roles in list(waiting.items()):
            times = sorted(ts for ts, _ in roles.values())
            paired = len(times) == 2 and times[1] - times[0] <= wait_us
            if clock > times[0] + (remember_us if paired else wait_us):
                del waiting[bet, seq]
                if not paired:
                    expired += [(bet, seq, role, pid, ts) for role, (ts, pid) in roles.items()]
        state.update((clock, json.dumps([(*occurrence, roles) for occurrence, roles in waiting.items()])))
        if expired:
            yield pd.DataFrame(expired, columns=["betId", "bet_seq", "visitingCondition", "participantId", "ts_us"])

    return fn


def find_retries(window_us: int, late_us: int):
    """State function deciding which messages repeat one from up to ``window_us`` before.

    The key is a bucket of many digests. State holds the place of each message until
    event time has passed it by ``window_us + late_us``. A message that lands late may
    turn a later one, which was kept, into a retry; that one is then emitted as deleted.
    """

    def fn(key, pdfs, state):
        clock, messages = state.get if state.exists else (0, "{}")
        seen = {digest: [tuple(m) for m in places] for digest, places in json.loads(messages).items()}
        new, decided = {}, []
        for row in (row for pdf in pdfs for row in pdf.itertuples(index=False)):
            place = (int(row.ts_us), int(row.partition), int(row.offset))
            new.setdefault(row.digest, {})[place] = row
            clock = max(clock, place[0])
        for digest, rows in new.items():
            known = set(seen.get(digest, ()))
            places = sorted(known | rows.keys())
            for before, place in zip([None, *places], places):
                retry = before is not None and place[0] - before[0] <= window_us
                if place in rows:
                    decided.append((rows[place].topic, place[1], place[2], place[0], rows[place].value, retry))
                elif retry and before in rows:
                    decided.append((digest.split(" ", 1)[1], place[1], place[2], place[0], None, True))
            seen[digest] = places
        oldest = clock - window_us - late_us
        kept = {digest: [p for p in places if p[0] >= oldest] for digest, places in seen.items()}
        state.update((clock, json.dumps({digest: places for digest, places in kept.items() if places})))
        if decided:
            yield pd.DataFrame(decided, columns=["topic", "partition", "offset", "ts_us", "value", "_deleted"])

    return fn
