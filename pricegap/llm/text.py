"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that names a computed column would compute it again for every element it visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The text's words, in order. Splitting at one plain character is what the JVM does fastest."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WHITE_SPACE[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def count_characters(text: Column, characters: str) -> Column:
    """How often any of these characters occurs in the text."""
    lost = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return reduce(lambda a, b: a + b, lost)


def broadcast_if_small(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``rows``, marked for broadcast if there are at most ``max_rows``; otherwise left to shuffle.

    ``rows`` should be cheap to compute, or checkpointed, and hold narrow columns.
    """
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows
