"""Cluster embeddings around centroids, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first. A vector walks the list of its current
centroid. Once it meets a closer centroid, it goes on with that one's list; centroids it has
met before aren't measured again. It stops where the list is strictly farther from the current
centroid than twice the vector's own distance, as nothing beyond can be closer or as close.

Vectors are compared on a grid of whole numbers, so all results are exact and repeatable. The
first centroids are the vectors whose hashed ids come first. Each round reads the vectors where
they lie and moves one sum per task and cluster; only the centroids are ever in one place.

Vectors of another length, null ones, and those with null or non-finite components are left
out. Rows that repeat are vectors of their own. With fewer vectors than clusters, each is a
centroid, and an empty table gives an empty result. Vectors without an id are clustered, but
become first centroids only if there are too few others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm.grid_vectors import block, is_finite, means, on_grid
from pagesift.llm.tables import written
from pagesift.session import read_table

CLUSTERS = 40
ROUNDS = 5
LENGTH = 64
GRID_STEPS = 256
SEED = 2


class Centroids:
    """Numbered centroids, each with its list of neighbours."""

    def __init__(self, places: np.ndarray):
        self.places = places
        apart = np.array([((places - place) ** 2).sum(1) for place in places])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; of equally near ones the first."""
        current = np.zeros(len(points), np.int64)
        distance = ((points - self.places[0]) ** 2).sum(1)
        visited = np.zeros((len(points), len(self.places)), bool)
        visited[:, 0] = True
        step = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            # Distances are squared, so twice the distance is four times the square.
            walking = walking[self.apart[current[walking], step[walking]] <= 4 * distance[walking]]
            met = self.neighbours[current[walking], step[walking]]
            step[walking] += 1
            new = ~visited[walking, met]
            seekers, met = walking[new], met[new]
            visited[seekers, met] = True
            found = ((points[seekers] - self.places[met]) ** 2).sum(1)
            closer = (found < distance[seekers]) | ((found == distance[seekers]) & (met < current[seekers]))
            jumping = seekers[closer]
            current[jumping], distance[jumping], step[jumping] = met[closer], found[closer], 0
            walking = walking[step[walking] < len(self.places)]
        return current, distance


def moved(points: DataFrame, places: np.ndarray) -> np.ndarray:
    """The centroids after one round: each at the mean of its vectors, or where it was if it has none."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(places)
        rows, total = np.zeros(len(places), np.int64), np.zeros_like(places)
        for batch in batches:
            vectors = block(batch.column("point"))
            cluster, _ = centroids.nearest(vectors)
            rows += np.bincount(cluster, minlength=len(places))
            np.add.at(total, cluster, vectors)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "rows": pa.array(rows[used]),
                                          "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    partial = points.select("point").mapInArrow(sums, "cluster int, rows long, sums array<long>")
    places = places.copy()
    for (cluster,), mean in means(partial, ["cluster"], places.shape[1]):
        places[cluster] = mean
    return places


def assigned(points: DataFrame, places: np.ndarray) -> DataFrame:
    """Each vector's id, nearest centroid and squared distance from it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(places)
        for batch in batches:
            if batch.num_rows:
                cluster, distance = centroids.nearest(block(batch.column("point")))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.select("vec_id", "point").mapInArrow(search, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH,
              grid_steps: int = GRID_STEPS, seed: int = SEED) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, squared ``distance`` from its centroid on the grid,
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all; null if the sum
    doesn't fit a long), and ``centroid_sha256``, which tells its centroid's components."""
    usable = vectors.filter(is_finite(F.col("embedding")) & (F.size("embedding") == length))
    points = written(usable.select("vec_id", on_grid(F.col("embedding"), grid_steps).alias("point")), "grid-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    places = np.array([row["point"] for row in first], np.int64).reshape(-1, length)
    if not len(places):
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                                 "'' AS centroid_sha256")
    for _ in range(rounds):
        places = moved(points, places)
    nearest = written(assigned(points, places), "clusters")
    names = [(k, hashlib.sha256(",".join(map(str, place)).encode()).hexdigest())
             for k, place in enumerate(places.tolist())]
    inertia = nearest.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    overall = nearest.agg(F.try_sum("distance")).first()[0]
    about = (inertia.withColumn("inertia", F.lit(overall).cast("long"))
             .join(vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster"))
    # One row per cluster.
    return nearest.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster."""
    return clustered(read_table(spark, data_dir, "embeddings"))
