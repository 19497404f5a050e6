"""Compress embeddings to a few bytes: one code per part, found along a trie of the parts.

Vectors are cut into equal parts, and each part position has a codebook. To find the nearest
entries, a task sorts the distinct parts of a block of vectors. In that order they are the
leaves of a trie with one level per dimension. The walk goes depth first and carries the
distances to all entries, summed up over the dimensions so far: parts with a common beginning
share them. A leaf takes the nearest entry, the first of equally near ones, and counts as often
as its part occurs in the block, both for the error and for the entry's new place.

Parts are compared on a grid of whole numbers, so codes and codebooks are exact and repeatable.
Each round reads the vectors where they lie and moves one sum per task and entry; only the
codebooks are ever in one place.

Null and empty vectors and those with null or non-finite components are left out. So are
components beyond the last full cut, if the length isn't a multiple of the number of parts.
Vectors must have one length; those of other lengths than the first one's are left out. Rows that repeat
are vectors of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm.grid_vectors import block, is_finite, means, on_grid
from pagesift.llm.tables import join_counted, written
from pagesift.session import read_table

PARTS = 4
#: Entries per codebook; a code is one byte.
ENTRIES = 256
ROUNDS = 4
GRID_STEPS = 1024
#: Vectors whose parts share a trie; bounds the distances held at once.
BLOCK_ROWS = 2048


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and where among them each row is."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    is_new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(is_new) - 1
    return ordered[is_new], place


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance. The parts are distinct and sorted."""
    width = parts.shape[1]
    # Leaves without siblings from some depth on, with the distances so far; they are finished together.
    alone = [[] for _ in range(width + 1)]
    branches = [(0, len(parts), 0, np.zeros(len(codebook), np.int64))]
    while branches:
        first, last, depth, shared = branches.pop()
        values = parts[first:last, depth]
        starts = first + np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
        ends = np.append(starts[1:], last)
        distances = shared + (parts[starts, depth, None] - codebook[:, depth]) ** 2
        single = ends - starts == 1
        alone[depth + 1].append((starts[single], distances[single]))
        branches += [(starts[k], ends[k], depth + 1, distances[k]) for k in np.flatnonzero(~single)[::-1]]
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for depth, leaves in enumerate(alone):
        if leaves:
            rows = np.concatenate([rows for rows, _ in leaves])
            distances = np.concatenate([distances for _, distances in leaves])
            for k in range(depth, width):
                distances += (parts[rows, k, None] - codebook[:, k]) ** 2
            entry[rows] = distances.argmin(1)
            error[rows] = distances.min(1)
    return entry, error


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, block(part.column("point"))


def moved(points: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, or where it was if it has none."""
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for _, vectors in blocks(batches):
            for p in range(n_parts):
                leaves, place = distinct_parts(vectors[:, p * width:(p + 1) * width])
                weight = np.bincount(place)
                entry, _ = nearest_entries(leaves, codebooks[p])
                np.add.at(rows[p], entry, weight)
                np.add.at(total[p], entry, leaves * weight[:, None])
        part, entry = np.nonzero(rows)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "rows": pa.array(rows[part, entry]), "sums": pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))})

    partial = points.select("point").mapInArrow(sums, "part int, entry int, rows long, sums array<long>")
    codebooks = codebooks.copy()
    for (part, entry), mean in means(partial, ["part", "entry"], width):
        codebooks[part, entry] = mean
    return codebooks


def encoded(points: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each vector's ``code``, two hex digits per part, and its squared distance from what the code stands for."""
    n_parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in blocks(batches):
            codes, error = np.empty((len(vectors), n_parts), np.uint8), np.zeros(len(vectors), np.int64)
            for p in range(n_parts):
                leaves, place = distinct_parts(vectors[:, p * width:(p + 1) * width])
                entry, distance = nearest_entries(leaves, codebooks[p])
                codes[:, p] = entry[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(error)], ["vec_id", "label", "code", "error"])

    label = points.schema["label"].dataType.simpleString()
    return points.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def compressed(vectors: DataFrame, n_parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               grid_steps: int = GRID_STEPS) -> DataFrame:
    """One row per vector: ``vec_id``, ``code``, ``error``, ``label_error`` (errors summed over its label;
    null if the sum doesn't fit a long) and ``codebooks_sha256``, which tells the codebooks."""
    usable = vectors.filter(is_finite(F.col("embedding")) & (F.size("embedding") >= n_parts))
    points = written(usable.select("vec_id", "label", on_grid(F.col("embedding"), grid_steps).alias("point")),
                     "grid-vectors")
    first = [row["point"] for row in points.orderBy(F.col("vec_id").asc_nulls_last(), "point")
             .limit(entries).select("point").collect()]
    if not first:
        return points.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    length = len(first[0])
    points = points.filter(F.size("point") == length)
    width = length // n_parts
    start = np.array([point for point in first if len(point) == length], np.int64)[:, :width * n_parts]
    codebooks = start.reshape(-1, n_parts, width).swapaxes(0, 1).copy()
    for _ in range(rounds):
        codebooks = moved(points, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Null labels are equal inside a struct.
    coded = written(encoded(points, codebooks).withColumn("group", F.struct("label")), "vector-codes")
    groups = coded.groupBy("group").agg(F.count("*").alias("n"), F.try_sum("error").alias("label_error"))
    return join_counted(coded, groups, "group", "n", coded.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its code."""
    return compressed(read_table(spark, data_dir, "embeddings"))
