"""Splitting free text into words.

A word is a maximal run of ASCII letters, digits and underscore in the
lower-cased line; every other character, including accented and Cyrillic
letters, separates words.  So ``Café_1 don't`` gives ``caf``, ``_1``, ``don``
and ``t``.  The line is lower-cased first (full Unicode rules), so an
upper-case copy of a line gives the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollframe.functions.parse import col_of

# A word: ASCII letters, digits and underscore (the ASCII meaning of \w).
WORD_PATTERN = "[a-z0-9_]+"


def words(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(pattern), 0)


def tokenize(df: DataFrame, text: str, keep: list[str], pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position`` (0-based) and ``word``.

    Null and empty texts give no rows.  The split is a generator inside the
    scan stage, so no shuffle is involved.
    """
    return df.select(*keep, F.posexplode(words(text, pattern)).alias("position", "word"))
