"""Ordered surrogate keys and arrival positions without a single-partition sort.

A global ``row_number()`` pulls every row into one task. Instead the rows are
range-partitioned on the order columns and sorted within each partition, so
``monotonically_increasing_id()`` already grows with arrival order (its upper
bits are the partition index). Dense positions add the row counts of earlier
partitions, which is a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.session import checkpoint_root

_ROW_BITS = 33


def _partitions_for(df: DataFrame, n_partitions: int | None) -> int:
    if n_partitions:
        return n_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_ids(df: DataFrame, order: Sequence[str], start: int = 0,
                id_col: str = "id", n_partitions: int | None = None) -> DataFrame:
    """Unique ids above ``start`` that increase with ``order``; gaps allowed."""
    n = _partitions_for(df, n_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.withColumn(
        id_col, F.lit(start + 1).cast("bigint") + F.monotonically_increasing_id())


def ordered_positions(df: DataFrame, order: Sequence[str], pos_col: str = "pos",
                      n_partitions: int | None = None) -> DataFrame:
    """Dense 1-based positions in ``order`` (the order must be unique)."""
    n = _partitions_for(df, n_partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    # Sizes and rows must come from the same partitions, and every range partitioning draws
    # its own bounds. So the numbered rows are written once.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running total over this small table is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1)
            .drop("_mid", "_part", "_idx", "_off"))
