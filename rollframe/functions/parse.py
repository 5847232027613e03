"""Column expressions that read fields out of delimited text lines.

Parsing is a limited split, not CSV: there is no quoting and no trimming, the
last field keeps any further commas, and numbers must be written exactly the
way a strict integer reader accepts them.  Everything here is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.  ``\A`` and
# ``\z`` anchor at the true ends; ``$`` would also match before a trailing
# line break such as a carriage return.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Characters at or below U+0020, which a Java-style trim removes from both ends.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Passenger counts that mean "not recorded"; they count as zero passengers.
MISSING_TOKENS = ("null", "'null'", "")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, limit: int) -> Column:
    """Split on commas into at most ``limit`` fields; the last keeps further commas."""
    return F.split(col_of(line), ",", limit)


def field(fields: Column, i: int) -> Column:
    """The ``i``-th field (0-based), or null when the line is too short."""
    return F.get(fields, i)


def strict_int(text: str | Column) -> Column:
    """INT value of text that is a sign and ASCII digits within INT range, else null."""
    t = col_of(text)
    return F.when(t.rlike(STRICT_INTEGER), t.try_cast("int"))


def strict_long(text: str | Column) -> Column:
    """BIGINT value of text that is a sign and ASCII digits within BIGINT range, else null."""
    t = col_of(text)
    return F.when(t.rlike(STRICT_INTEGER), t.try_cast("bigint"))


def trim_control(text: str | Column) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.regexp_replace(col_of(text), _EDGE_CONTROL, "")


def decimal_double(text: str | Column) -> Column:
    """DOUBLE value of a decimal number, ignoring edge characters at or below U+0020."""
    t = trim_control(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def is_missing_token(text: str | Column) -> Column:
    """True for the written forms of a missing count: null, 'null' or empty."""
    return col_of(text).isin(*MISSING_TOKENS)


def count_or_zero(text: str | Column) -> Column:
    """A count where the missing forms read as 0 and other unreadable text as null."""
    t = col_of(text)
    return F.when(is_missing_token(t), F.lit(0).cast("bigint")).otherwise(strict_long(t))
