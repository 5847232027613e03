"""Rendering rows as printed text lines.

A printed row is ``(a,b,c)``: fields joined by commas inside parentheses,
with no quoting and no spaces.  Numbers print in plain decimal; doubles print
as the shortest decimal that reads back as the same value, in the style of
the JVM's ``Double.toString``: plain with at least one digit after the point
for zero and magnitudes in [0.001, 10^7), otherwise ``d.dddE±n``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollframe.functions.parse import col_of


def shortest_double_text(x: float) -> str:
    """JVM-style text of a double using the shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr gives the shortest digits that read back; take them from there.
    r = repr(abs(x))
    if "e" in r:
        digits_part, _, e = r.partition("e")
        exponent = int(e)
    else:
        digits_part, exponent = r, None
    if "." in digits_part:
        int_part, frac_part = digits_part.split(".")
    else:
        int_part, frac_part = digits_part, ""
    if exponent is None:
        # Plain repr: normalise to digits and a decimal exponent.
        stripped_int = int_part.lstrip("0")
        if stripped_int:
            exponent = len(stripped_int) - 1
            digits = (stripped_int + frac_part).rstrip("0")
        else:
            lead = len(frac_part) - len(frac_part.lstrip("0"))
            exponent = -lead - 1
            digits = frac_part.lstrip("0").rstrip("0")
    else:
        digits = (int_part + frac_part).rstrip("0")
    digits = digits or "0"
    if -3 <= exponent < 7:
        if exponent >= 0:
            whole = digits[: exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exponent - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exponent}"


@F.pandas_udf(T.StringType())
def _double_text(values: pd.Series) -> pd.Series:
    # Nulls arrive as NaN here; the caller masks them back to null.
    return values.astype("float64").map(shortest_double_text)


def double_text(value: str | Column) -> Column:
    """Shortest round-trip text of a double column (null stays null)."""
    v = col_of(value)
    return F.when(v.isNotNull(), _double_text(v))


def printed_tuple(*fields: str | Column) -> Column:
    """``(f1,f2,...)`` with every field rendered as text; a null field prints ``null``."""
    parts = [F.coalesce(col_of(f).cast("string"), F.lit("null")) for f in fields]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
