"""Reshaping: year pivots and their differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_years(df: DataFrame, index: str, column: str, values: Sequence[str],
                keys: Sequence[int]) -> DataFrame:
    """One row per ``index`` with ``<value>_<key>`` columns for each pivot key.

    Rows with a NULL index are left out; an index missing for a key gets
    NULLs there. An index that occurs twice for one key makes the job fail,
    because a pivot cannot choose between the rows. Written as one
    conditional aggregation, so it costs a single shuffle on the index.
    """
    aggs = []
    for k in keys:
        hit = F.col(column) == F.lit(k)
        aggs.append(F.count(F.when(hit, 1)).alias(f"_n{k}"))
        aggs += [F.max(F.when(hit, F.col(v))).alias(f"{v}_{k}") for v in values]
    wide = df.where(F.col(index).isNotNull()).groupBy(index).agg(*aggs)
    repeated = None
    for k in keys:
        cond = F.col(f"_n{k}") > 1
        repeated = cond if repeated is None else repeated | cond
    checked = wide.where(F.when(repeated, F.raise_error(F.concat(
        F.lit(f"{index} occurs twice for one {column}: "), F.col(index).cast("string")))).isNull())
    return checked.select(index, *[f"{v}_{k}" for v in values for k in keys])


def yoy_deltas(pivot: DataFrame, old: int, new: int) -> DataFrame:
    """Revenue and profit change as new - old; rank change as old - new (climb is positive)."""
    return pivot.withColumns({
        "revenue_change": F.col(f"revenue_{new}") - F.col(f"revenue_{old}"),
        "profit_change": F.col(f"profit_{new}") - F.col(f"profit_{old}"),
        "rank_change": F.col(f"rank_{old}") - F.col(f"rank_{new}"),
    })
