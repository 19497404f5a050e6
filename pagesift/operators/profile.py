"""Column profiles.

The statistics of all profiled columns come out of a single ``agg`` (one scan,
partial aggregation before one small shuffle) and are then unpivoted into one
row per column. Quartiles need the values in order and take a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesift.session import checkpoint_root

STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _unpivot(agg: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-column aggregate cells ``{field}::{i}`` into one row per column."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_pos"),
                 *[F.col(f"`{f}::{i}`").cast(t).alias(f) for f, t in fields.items()])
        for i, c in enumerate(columns)])
    return (agg.select(F.explode(rows).alias("r")).select("r.*")
            .orderBy("_pos").drop("_pos"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count::{i}"), F.avg(x).alias(f"mean::{i}"),
                 F.stddev_samp(x).alias(f"std::{i}"), F.min(x).alias(f"min::{i}"), F.max(x).alias(f"max::{i}")]
    fields = {"count": "bigint", "mean": "double", "std": "double", "min": "double", "max": "double"}
    # Both sides have one row per column.
    described = _unpivot(df.agg(*aggs), columns, fields).join(
        F.broadcast(exact_quartiles(df, columns)), "column", "left")
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("column"))
    return described.orderBy(place).select("column", *STATS)


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """q25, q50 and q75 of each column that has values, interpolated between neighbouring values.

    Values are counted first, then ranked over sorted ranges, so neither a
    frequent value nor many distinct values gather in one task.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns]))
        .alias("v")).select("v.*").where(F.col("x").isNotNull())
    checkpoint_root(df.sparkSession)
    # Written once: every range partitioning draws its own bounds.
    counts = (values.groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("column", "x").withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per column and range.
    by_range = Window.partitionBy("column")
    ranges = (counts.groupBy("column", "part").agg(F.sum("n").alias("size"))
              .select("column", "part", F.sum("size").over(by_range).alias("total"),
                      (F.sum("size").over(by_range.orderBy("part")) - F.col("size")).alias("before")))
    ranked = (counts.join(F.broadcast(ranges), ["column", "part"])
              .withColumn("end", F.col("before") + F.sum("n").over(
                  Window.partitionBy("column", "part").orderBy("x"))))

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("end")) & (position >= F.col("end") - F.col("n")), F.col("x")))

    parts = []
    for p in (25, 50, 75):
        position = F.lit(p) * (F.col("total") - 1)
        parts += [value_at(F.floor(position / 100)).alias(f"low{p}"),
                  value_at(F.ceil(position / 100)).alias(f"high{p}"),
                  F.max(position % 100 / 100).alias(f"share{p}")]
    return ranked.groupBy("column").agg(*parts).select("column", *[
        (F.col(f"low{p}") * (1 - F.col(f"share{p}")) + F.col(f"high{p}") * F.col(f"share{p}")).alias(f"q{p}")
        for p in (25, 50, 75)])


def column_info(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Type name and non-null count of each column, with the row count."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"non_null::{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_pos"), F.lit(types[c]).alias("dtype"),
                 F.col(f"`non_null::{i}`").cast("bigint").alias("non_null"))
        for i, c in enumerate(columns)])
    return (agg.select(F.explode(rows).alias("r"), F.col("n_rows").cast("bigint").alias("n_rows"))
            .select("r.column", "r.dtype", "r.non_null", "n_rows", "r._pos")
            .orderBy("_pos").drop("_pos"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (empty text is not missing)."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"missing::{i}")
                   for i, c in enumerate(columns)])
    return _unpivot(agg, columns, {"missing": "bigint"})


def null_summary(counts: DataFrame) -> DataFrame:
    """Whether any value is missing, and how many are, from :func:`null_counts`."""
    return counts.agg((F.coalesce(F.sum("missing"), F.lit(0)) > 0).alias("has_missing"),
                      F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("total_missing"))


def head_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in arrival order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
