"""Row-level predicates over the staging attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import JOIN_ATTRIBUTES


def all_present(columns: list[str] = JOIN_ATTRIBUTES) -> Column:
    """True when every named column is non-NULL.

    A staged line reaches the fact only when its customer id, gender, age,
    category and sale date are all present, because the fact joins each
    dimension by plain equality and NULL equals nothing.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_missing(columns: list[str] = JOIN_ATTRIBUTES) -> Column:
    """True when at least one named column is NULL."""
    return ~all_present(columns)


def missing_names(columns: list[str] = JOIN_ATTRIBUTES) -> Column:
    """The names of the NULL columns among ``columns``, in order, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def each_lower(c: Column | str) -> Column:
    """Text with every character lower-cased by itself, so that a capital sigma has one form everywhere."""
    return F.lower(F.translate(F.col(c) if isinstance(c, str) else c, "Σ", "σ"))


def loose_text(c: Column | str) -> Column:
    """Text folded for the loose equality: lower-cased, trailing U+0020 removed.

    Leading spaces, no-break spaces and Unicode forms are kept, so they still
    distinguish values.
    """
    return F.rtrim(each_lower(c))
