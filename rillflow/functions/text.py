"""Text measures and tokenization as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts.

    Every code point outside the basic plane takes two units.
    """
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def code_points(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(text)


def tokens(text: Column) -> Column:
    """Lower-case the text, delete every '#', split at each single space.

    Empty tokens, punctuation and repeats are kept, so ``bitcoin,`` stays
    distinct from ``bitcoin`` and two mentions give two tokens.
    """
    return F.split(F.translate(F.lower(text), "#", ""), " ", -1)


def prefix_text(prefix: str, text: Column) -> Column:
    return F.concat(F.lit(prefix), text)
