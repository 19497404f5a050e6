"""Key-based merges on immutable tables: first-row-wins inserts and whole-row replaces.

Both are expressed as an aggregation that picks one row per key with
``min_by``/``max_by`` over a struct (partial aggregation keeps a hot key cheap,
since each task ships one candidate per key), an anti-join against the target
and a union.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order])
    agg = F.max_by(row, rank) if last else F.min_by(row, rank)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, "_row.*")


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first arriving row of each key, whole (nulls included)."""
    return _pick(df, keys, order, last=False)


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last arriving row of each key, whole (nulls included)."""
    return _pick(df, keys, order, last=True)


def without_keys(rows: DataFrame, taken: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key isn't among ``taken``; NULL is a key value like any other."""
    other = taken.select(*[F.col(k).alias(f"_taken_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_taken_{k}")) for k in keys])
    return rows.join(other, same, "left_anti")


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Target rows plus the first incoming row of every key the target lacks."""
    firsts = first_by_key(incoming, keys, order)
    new = without_keys(firsts, target, keys)
    return target.unionByName(new.select(*target.columns), allowMissingColumns=False)


def upsert_replace(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Incoming keys take their last incoming row whole; other target rows stay."""
    lasts = last_by_key(incoming, keys, order)
    kept = without_keys(target, lasts, keys)
    return kept.unionByName(lasts.select(*target.columns))
