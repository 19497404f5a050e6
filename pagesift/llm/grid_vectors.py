"""Embeddings rounded down to a grid of whole numbers.

On a grid, distances and sums are exact: they don't depend on the order in which tasks add
them up, so a lost executor or another number of partitions changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Components are held within this distance of zero, so that squared distances of up to 512 of them fit a long.
FARTHEST = 1 << 26


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; never null."""
    return vector.isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """Each component x as the whole number floor(steps * x)."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * steps, F.lit(float(FARTHEST))), F.lit(float(-FARTHEST)))).cast("int"))


def block(points: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as one matrix with a row per vector."""
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1).astype(np.int64)


def means(partial_sums: DataFrame, keys: list[str], length: int) -> list[tuple[list[int], list[int]]]:
    """Per group: its keys, and the componentwise mean of its vectors, rounded down.

    ``partial_sums`` has one row per task and group, with the number of vectors in ``rows`` and their sums
    in the array ``sums``. There must be few groups: they go to the driver.
    """
    totals = partial_sums.groupBy(*keys).agg(F.sum("rows"), *[F.sum(F.col("sums")[k]) for k in range(length)])
    return [(list(row[:len(keys)]), [total // row[len(keys)] for total in row[len(keys) + 1:]])
            for row in totals.collect()]
