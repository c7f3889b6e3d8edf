"""A row-at-a-time Python decoder written from the decoding rules, used only
to cross-check the Spark decoder in tests."""

from __future__ import annotations

import json
import math
import re

INT_MIN, INT_MAX = -2147483648, 2147483647


class Bad(Exception):
    pass


def _reject_constant(name):
    raise Bad(name)


def parse_object(value: bytes | None):
    if value is None or len(value) == 0:
        raise Bad("empty")
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError as e:
        raise Bad("utf8") from e
    dec = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        obj, _ = dec.raw_decode(text.lstrip())
    except (ValueError, Bad) as e:
        raise Bad("parse") from e
    if not isinstance(obj, dict):
        raise Bad("not an object")
    return obj


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    raise Bad("array or object as text")


def element_text(v):
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else as_text(v)


def as_number(text):
    """A number in decimal notation."""
    if not re.fullmatch(r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*", text, re.ASCII):
        raise ValueError(text)
    return float(text)


def as_double(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            d = as_number(v)
        except ValueError as e:
            raise Bad("double") from e
        return d
    raise Bad("double")


def as_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, str):
        try:
            v = as_number(v)
        except ValueError as e:
            raise Bad("int") from e
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            raise Bad("int")
        v = math.trunc(v)
    if not isinstance(v, int) or v < INT_MIN or v > INT_MAX:
        raise Bad("int")
    return v


def as_struct(v, fields):
    if v is None:
        return None
    if not isinstance(v, dict):
        raise Bad("struct")
    return tuple(conv(v.get(name)) for name, conv in fields)


def as_list(v):
    if v is None:
        return None
    if not isinstance(v, list):
        raise Bad("list")
    return tuple(element_text(x) for x in v)


SIDE = [("id", as_text)]
STATS = [("scored", as_int), ("yellows", as_int)]


def decode_bet(value):
    """(malformed, id, stake, outcome, home, away)"""
    try:
        o = parse_object(value)
        rec = (as_text(o.get("id")), as_double(o.get("stake")), as_text(o.get("outcome")),
               as_struct(o.get("home"), SIDE), as_struct(o.get("away"), SIDE))
        if rec[0] is None:
            raise Bad("no id")
        return (False,) + rec
    except Bad:
        return (True, None, None, None, None, None)


def decode_participant(value):
    """(malformed, id, name, players, stats)"""
    try:
        o = parse_object(value)
        rec = (as_text(o.get("id")), as_text(o.get("name")), as_list(o.get("players")),
               as_struct(o.get("stats"), STATS))
        if rec[0] is None:
            raise Bad("no id")
        return (False,) + rec
    except Bad:
        return (True, None, None, None, None)
