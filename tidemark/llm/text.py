"""Column expressions on whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    """Number of words, 0 for a null text, without building them as an array of strings."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(marked, SPACE, "")).cast("long")


def uniform(seed: int | Column, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the values of ``columns`` only."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))
