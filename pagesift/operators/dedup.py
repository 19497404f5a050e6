"""Duplicate removal that keeps the first arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_duplicate_rows(df: DataFrame, columns: Sequence[str], order: str,
                        first_col: str = "first_seq", count_col: str | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equals NULL).

    The group keeps the smallest ``order`` value; a partial aggregation runs
    before the shuffle, so copies collapse map-side.
    """
    aggs = [F.min(order).alias(first_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*columns).agg(*aggs)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Remove redelivered copies: rows equal in ``key`` are identical."""
    return df.dropDuplicates([key])
