"""Lookup and labelling functions with explicit policies for unknown values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesift.functions.text import _col

# Rating words of the catalogue cards and their star counts.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
# Availability texts that have a stock flag; anything else is unknown.
AVAILABILITY_FLAGS = {"In stock": 1, "Out of stock": 0}
# State-control answers of the 2023 list.
YES_NO = {"Yes": True, "No": False}


def _literal_map(mapping: Mapping) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def map_or_null(c, mapping: Mapping) -> Column:
    """Exact, case-sensitive lookup; unknown keys and NULL give NULL."""
    return F.try_element_at(_literal_map(mapping), _col(c))


def map_with_default(c, mapping: Mapping, default) -> Column:
    """Exact lookup; unknown keys and NULL give ``default``."""
    return F.coalesce(map_or_null(c, mapping), F.lit(default))


def yes_no_flag(c, fill: str = "No") -> Column:
    """Missing or empty answers count as ``fill``; then Yes/No to booleans, else NULL."""
    c = _col(c)
    filled = F.when(c.isNull() | (c == ""), F.lit(fill)).otherwise(c)
    return map_or_null(filled, YES_NO)


def bucketize(c, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by the first exclusive upper bound the value is under, else the last label."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("bucketize needs one more label than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F.when(c < bound, label) if expr is None
                else expr.when(c < bound, label))
    return expr.when(c.isNotNull(), labels[-1])
