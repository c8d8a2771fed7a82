"""JSON message bodies: encoding rows and decoding fare payloads.

Decoding reads every field as text first and converts afterwards, so a value
of an unexpected JSON type never turns a whole object into a reject; only a
payload that is not a JSON object (truncated, ``null``, ``[]``, ``42``,
``{bad``) is malformed.  ``NaN`` is accepted as a number and read as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def to_json_object(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """A JSON object text with the given (key, value) pairs; nulls kept as null."""
    parts = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def text_schema(keys: Sequence[str]) -> T.StructType:
    """Schema reading each key as raw text."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


# Key of the object that stands behind a payload while it is parsed.
END_KEY = "\u0001end"


def parse_object(payload, keys: Sequence[str]) -> Column:
    """Parse a JSON object payload to a struct of text fields.

    The struct is null unless the payload is exactly one JSON object.  A plain
    parse would stop after the first object and ignore what follows.  So the
    payload is parsed as the first of two array elements: the second one only
    arrives if the payload ended where its object did.  It carries a hash of
    the payload, which no payload can hold itself.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    mark = F.xxhash64(p).cast("string")
    end = F.concat(F.lit(',{"\\u0001end":"'), mark, F.lit('"}]'))
    found = F.from_json(F.concat(F.lit("["), p, end), T.ArrayType(text_schema([*keys, END_KEY])),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # A plain expression would parse the payload again for each place that names ``found``.
    return F.transform(F.array(found), lambda f: F.when((F.size(f) == 2) & (f[1].getField(END_KEY) == mark), f[0]))[0]


def is_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object."""
    return parsed.isNotNull()


# Spark hands non-string JSON tokens to a text field as their JSON text, so a
# NaN or infinity in a text field arrives as one of these quoted tokens.
NON_FINITE_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"')


def json_text(text: Column) -> Column:
    """A JSON string field; NaN or infinity tokens count as missing."""
    return F.when(~text.isin(*NON_FINITE_TOKENS), text)


def json_double(text: Column) -> Column:
    """A JSON number (as text) to DOUBLE; NaN, infinities and non-numbers null."""
    v = text.try_cast("double")
    # NaN counts as larger than infinity.
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def json_integral(text: Column, kind: str = "int") -> Column:
    """A JSON number that is integral, possibly written as ``31.0``."""
    # Every mention of ``v`` is code of its own, and too much of it in one row function is never compiled.
    v = text.try_cast("double")
    whole = F.when(v == F.floor(v), v.try_cast(kind))
    if kind == "int":
        return whole
    # Doubles don't hold every long.  A text with a point never casts exactly, and each failed cast is slow.
    return F.coalesce(F.when(~text.contains("."), text.try_cast(kind)), whole)
