"""JSON message values to typed rows and back, with malformed values marked.

Decoding follows the producers' message format rather than Spark's defaults:

* Field names are case-sensitive; unknown fields at any level are ignored; a
  repeated key keeps the last value; text after the object is ignored.
* A number where a string is expected becomes its text (id 1830 is "1830").
* A double field also accepts an integer or a numeric string; an int field
  accepts a numeric string or a fractional number (truncated toward zero).
* A value is *malformed* when it is null, empty, not valid UTF-8, not a JSON
  object (arrays, the literal null), uses single quotes, is cut off, has a
  field that cannot convert ("ten", an int outside 32 bits), or has a null or
  missing id. Every decoded column of a malformed row is null.

Everything runs as built-in expressions (``from_json``, ``try_cast``), inside
whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitenrich import schemas

CORRUPT = "_corrupt"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

INT_MIN = -2147483648
INT_MAX = 2147483647


def _as_text(dtype: T.DataType) -> T.DataType:
    """The parse schema: numeric leaves are read as text, then converted."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_text(dtype.elementType))
    if isinstance(dtype, (T.DoubleType, T.IntegerType, T.LongType, T.FloatType)):
        return T.StringType()
    return dtype


# Decimal notation only: a cast alone would also take "12d" or "0x1p3".
NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def to_double(text: Column) -> Column:
    """A JSON number or numeric string as a double; null when it does not convert."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """A JSON number or numeric string as a 32-bit int, truncated toward zero."""
    d = to_double(text)
    ok = d.isNotNull() & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(ok, d.cast("int"))


LOOKS_NESTED = r"^[\[{]"


def _is_container(text: Column, value: Column) -> Column:
    """True if what was read as ``text`` is an array or object, not a string that looks like one.

    ``value`` is the same value as a variant. It is missing if it has a key twice, which no string has.
    """
    return text.rlike(LOOKS_NESTED) & F.coalesce(F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), F.lit(True))


def _reread(document: Column, path: tuple[str, ...], dtype: T.DataType) -> Column:
    """One field of the document, read again as another type."""
    for name in reversed(path):
        dtype = T.StructType([T.StructField(name, dtype)])
    value = F.from_json(document, dtype, JSON_OPTIONS)
    for name in path:
        value = value.getField(name)
    return value


def _convert(col: Column, dtype: T.DataType, document: Column, path: tuple[str, ...] = ()) -> tuple[Column, list[Column]]:
    """Typed value of ``col`` (parsed as text) and the list of conversion failures."""
    if isinstance(dtype, T.StructType):
        fields, failures = [], []
        for f in dtype.fields:
            c, fl = _convert(col.getField(f.name), f.dataType, document, (*path, f.name))
            fields.append(c.alias(f.name))
            failures += fl
        return F.when(col.isNotNull(), F.struct(*fields)), failures
    if isinstance(dtype, T.DoubleType):
        c = to_double(col)
        return c, [col.isNotNull() & c.isNull()]
    if isinstance(dtype, (T.IntegerType,)):
        c = to_int(col)
        return c, [col.isNotNull() & c.isNull()]
    if isinstance(dtype, T.StringType):
        return col, [F.when(col.rlike(LOOKS_NESTED), _is_container(col, _reread(document, path, T.VariantType())))]
    # Arrays of strings: their elements are looked at again if one of them may be nested.
    elements = _reread(document, path, T.ArrayType(T.VariantType()))
    nested = F.exists(F.arrays_zip(col.alias("text"), elements.alias("value")), lambda e: _is_container(e["text"], e["value"]))
    return col, [F.when(F.exists(col, lambda t: t.rlike(LOOKS_NESTED)), F.coalesce(nested, F.lit(True)))]


def decode(value: Column, schema: T.StructType, key_field: str = "id") -> Column:
    """Decode a binary JSON ``value`` into ``struct(malformed, record)``.

    ``record`` has ``schema`` and is null when ``malformed``.
    """
    text = value.cast("string")
    parse_schema = T.StructType(_as_text(schema).fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(text, parse_schema, JSON_OPTIONS)
    typed, failures = _convert(parsed, schema, text)
    bad = (value.isNull()
           | ~F.is_valid_utf8(value)
           | parsed.isNull()
           | parsed.getField(CORRUPT).isNotNull()
           | parsed.getField(key_field).isNull())
    for f in failures:
        bad = bad | F.coalesce(f, F.lit(False))
    return F.struct(bad.alias("malformed"),
                    F.when(~bad, typed).alias("record"))


def decode_messages(messages: DataFrame, schema: T.StructType,
                    keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Message position columns ``keep``, ``malformed`` and the record's fields."""
    d = messages.select(*keep, decode(F.col("value"), schema).alias("_d"))
    return d.select(*keep, F.col("_d.malformed").alias("malformed"),
                    *[F.col("_d.record").getField(f.name).alias(f.name) for f in schema.fields])


def decode_bets(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    return decode_messages(messages, schemas.BET, keep)


def decode_participants(messages: DataFrame,
                        keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    return decode_messages(messages, schemas.PARTICIPANT, keep)


def is_json_object(value: Column) -> Column:
    """True when ``value`` is valid UTF-8 holding one JSON object (double quotes only)."""
    shape = T.StructType([T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(value.cast("string"), shape, JSON_OPTIONS)
    return (value.isNotNull() & F.coalesce(F.is_valid_utf8(value), F.lit(False))
            & parsed.isNotNull() & parsed.getField(CORRUPT).isNull())


def top_level_keys(value: Column) -> Column:
    """Distinct top-level field names of a JSON object value, else null."""
    return F.when(is_json_object(value),
                  F.array_distinct(F.json_object_keys(value.cast("string"))))


def encode(record: Column) -> Column:
    """A struct as a JSON object text with every field present, nulls written."""
    return F.to_json(record, {"ignoreNullFields": "false"})
