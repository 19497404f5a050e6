"""Approximate aggregates with exactness where small counts need it.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and never shuffle the values themselves. A sketch is not exact
for small sets, so groups whose estimate is small get an exact second pass: a
distinct on (group, value) restricted to those groups, which is cheap because
each of them has few distinct values however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_aware_key(columns: Sequence[str]) -> Column:
    """A struct that tells (NULL, 'x') from ('x', NULL) when hashed for a sketch."""
    return F.struct(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def distinct_count_by_group(df: DataFrame, group: str, value: str | Column, count_col: str,
                            approx_col: str, rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Rows and (approximately) distinct non-null values per group.

    Estimates below ``exact_below`` are replaced by exact counts.
    """
    v = F.col(value) if isinstance(value, str) else value
    keyed = df.select(F.col(group), v.alias("_v"))
    sketch = keyed.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_col),
        F.approx_count_distinct("_v", rsd).alias("_est"))
    small = sketch.where(F.col("_est") < exact_below).select(group)
    # Hashing the few small groups lets all rows stream past them; a merge join would sort the rows in memory.
    exact = (keyed.join(small.hint("shuffle_hash"), group, "left_semi").where(F.col("_v").isNotNull())
             .dropDuplicates([group, "_v"])
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return (sketch.join(exact, group, "left")
            .select(group, count_col,
                    F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(approx_col)))


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per column, one scan for all columns.

    ``percentile_approx`` with accuracy A keeps a rank error of at most n / A.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n::{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q::{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_pos"),
                 F.col(f"`n::{i}`").cast("bigint").alias("n"),
                 F.col(f"`q::{i}`")[0].alias("q25"), F.col(f"`q::{i}`")[1].alias("q50"),
                 F.col(f"`q::{i}`")[2].alias("q75"))
        for i, c in enumerate(columns)])
    return agg.select(F.explode(rows).alias("r")).select("r.*").orderBy("_pos").drop("_pos")


def top_counts(df: DataFrame, key: str, count_col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys with their counts.

    Counting per key is a partial aggregation (one record per key and task
    crosses the shuffle), so the counts are exact at the cost of a sketch;
    the top-k runs as a bounded ``TakeOrderedAndProject``.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(F.desc(count_col), F.asc(key)).limit(k))
