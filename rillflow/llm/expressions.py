"""Column helpers shared by the operators that run on built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A lambda that indexes an outer array would otherwise evaluate the array's
    own expression again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(pieces, lambda w: w != F.lit(""))


def lines_of(text: Column) -> Column:
    r"""The text cut at every ``\n``; null counts as empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
