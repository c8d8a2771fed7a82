"""Strict casts of numeric text.

A value is numeric only if, after trimming spaces and tabs at both ends, it is
ASCII digits, optionally preceded by a sign and optionally followed by a point
and more digits.  Anything else (empty, ``NA``, ``7,512``, ``x12``, ``.5``) is
null.  Integer casts truncate toward zero and are null outside the INT range.

Everything here is a plain Catalyst expression, so it stays inside
whole-stage code generation and is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a number: optional sign, digits, optional fraction.
NUMERIC_TEXT = r"^[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*$"
# Leading integer part (sign and digits) of an accepted number.
INTEGER_PART = r"^[ \t]*([+-]?[0-9]+)"
# An id: digits only.
DIGITS_TEXT = r"^[ \t]*[0-9]+[ \t]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c) -> Column:
    """True when the text is a number by the strict rule; null stays null."""
    return _col(c).rlike(NUMERIC_TEXT)


def trimmed(c) -> Column:
    """Text without spaces and tabs at either end."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def to_int(c) -> Column:
    """INT by truncation toward zero; null when malformed or out of range."""
    c = _col(c)
    whole = F.regexp_extract(c, INTEGER_PART, 1)
    return F.when(is_numeric_text(c), whole.try_cast("int"))


def to_bigint_id(c) -> Column:
    """BIGINT for digit-only text; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), trimmed(c).try_cast("bigint"))


def to_float(c) -> Column:
    """FLOAT (single precision) for numeric text, else null."""
    c = _col(c)
    return F.when(is_numeric_text(c), trimmed(c).try_cast("float"))


def to_double(c) -> Column:
    """DOUBLE for numeric text, else null."""
    c = _col(c)
    return F.when(is_numeric_text(c), trimmed(c).try_cast("double"))
