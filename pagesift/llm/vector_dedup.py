"""Near-duplicate embeddings by product quantisation.

Vectors are compared only within a label. A bounded sample gives coarse centres and, for the
vectors' differences from them, a small codebook per subspace. Every vector lives in the list
of its nearest centre and visits the lists of the next nearest ones. In each list, one code per
subspace stands for a resident; the distances of an exact vector to all residents are sums of
table look-ups. A resident's own coding error tells how far off they can be at most, so no pair
of the list is missed, and the few that come near enough get their exact cosine computed in
double precision. Pairs below the threshold are never linked.

With the data the number of lists grows: a second set of centres splits every list alike, and vectors
then visit more lists, so that a vector is copied equally often however many there are.

Equal vectors of a label are one class that goes through the search once, so copies are linked
without being compared. Crowded lists are dealt out in blocks to several tasks. Vectors that
are null, empty or zero, that hold null or non-finite components, or that have no label link
with nothing. Vectors of different lengths don't link. Rows repeat as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm.tables import connected_components, join_counted, written
from pagesift.session import read_table

MIN_COSINE = 0.93
#: Vectors on which centres and codebooks are fitted at most; the draw is by hash over all rows.
FIT_VECTORS = 20_000
LISTS = 64
PROBES = 6
#: Lists that a vector visits once lists are split, and into how many a list is split at most.
SPLIT_PROBES = 12
MAX_SPLITS = 256
SUBSPACES = 8
CODES = 128
KMEANS_ROUNDS = 12
#: Vectors of one list on each side of a comparison; longer lists are compared in several tasks.
BLOCK_ROWS = 8192


def kmeans(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres of the points; fewer than ``k`` if there are fewer points."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(KMEANS_ROUNDS):
        nearest = nearest_centres(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Indices of each point's ``n`` nearest centres, nearest first."""
    distance = (centres ** 2).sum(1) - 2 * points @ centres.T
    n = min(n, len(centres))
    found = np.argpartition(distance, n - 1, axis=1)[:, :n]
    order = np.argsort(np.take_along_axis(distance, found, 1), axis=1, kind="stable")
    return np.take_along_axis(found, order, 1)


def unit(points: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; dividing by the largest component first keeps squares in range."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class Quantiser:
    """Centres of lists and one codebook per subspace, for vectors of one length.

    A list's centre is the sum of a coarse centre and one of ``splits`` offsets, which all coarse centres share.
    """

    def __init__(self, sample: np.ndarray, splits: int = 1):
        self.coarse, self.offsets = kmeans(sample, LISTS, 0), np.zeros((1, sample.shape[1]))
        if splits > 1:
            self.offsets = kmeans(sample - self.coarse[nearest_centres(sample, self.coarse, 1)[:, 0]], splits, 0)
        rest = sample - self.centres(self.nearest_lists(sample)[:, 0])
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [kmeans(rest[:, part], CODES, k) for k, part in enumerate(self.parts)]

    def centres(self, lists: np.ndarray | int) -> np.ndarray:
        return self.coarse[lists // len(self.offsets)] + self.offsets[lists % len(self.offsets)]

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """The lists that each point visits, its own first."""
        if len(self.offsets) == 1:
            return nearest_centres(points, self.coarse, PROBES)
        return np.concatenate([self.nearest_split_lists(part) for part in np.array_split(points, -(-len(points) // 512))])

    def nearest_split_lists(self, points: np.ndarray) -> np.ndarray:
        coarse = nearest_centres(points, self.coarse, SPLIT_PROBES)
        rest = points[:, None] - self.coarse[coarse]
        distance = (rest ** 2).sum(2)[:, :, None] - 2 * rest @ self.offsets.T + (self.offsets ** 2).sum(1)
        lists = coarse[:, :, None] * len(self.offsets) + np.arange(len(self.offsets))
        order = np.argsort(distance.reshape(len(points), -1), axis=1, kind="stable")[:, :SPLIT_PROBES]
        return np.take_along_axis(lists.reshape(len(points), -1), order, 1)

    def encode(self, points: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of a list's residents, and how far each code is from its vector."""
        rest = points - self.centres(home)
        codes = np.stack([nearest_centres(rest[:, part], book, 1)[:, 0]
                          for part, book in zip(self.parts, self.books)], 1)
        coded = np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)
        return codes, np.linalg.norm(rest - coded, axis=1)

    def distances(self, points: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of exact points to the coded residents of one list."""
        rest = points - self.centres(home)
        out = np.zeros((len(points), len(codes)))
        for k, (part, book) in enumerate(zip(self.parts, self.books)):
            table = ((rest[:, None, part] - book) ** 2).sum(2)
            out += table[:, codes[:, k]]
        return out


def vectors_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def splits_for(n: int) -> int:
    """Into how many lists each of the first ones is split, so that a list's visitors fit one block on average."""
    splits = -(-n * PROBES // (LISTS * BLOCK_ROWS))
    return splits if splits <= 1 else min(MAX_SPLITS, -(-n * SPLIT_PROBES // (LISTS * BLOCK_ROWS)))


def fit(classes: DataFrame) -> dict[int, Quantiser]:
    """A quantiser per vector length, fitted on a bounded draw from all classes."""
    n = classes.count()
    share, splits = min(1.0, FIT_VECTORS / max(n, 1)), splits_for(n)
    draw = classes.filter(F.pmod(F.xxhash64("class"), F.lit(1 << 30)) < share * (1 << 30))
    sample = draw.select("vector", F.size("vector").alias("length")).limit(2 * FIT_VECTORS).toArrow()
    lengths = sample["length"].to_numpy()
    return {int(k): Quantiser(unit(vectors_of(sample.filter(pa.array(lengths == k))["vector"])), splits)
            for k in np.unique(lengths)}


def quantiser_for(length: int, fitted: dict[int, Quantiser]) -> Quantiser:
    """The fitted quantiser; for a length so rare that the draw missed it, one with the axes as centres."""
    if length not in fitted:
        fitted[length] = Quantiser(np.eye(length)[:LISTS])
    return fitted[length]


VISITS = "label string, length int, list int, lists array<int>, class long, n_rows long, vector "


def visits(classes: DataFrame, fitted) -> DataFrame:
    """Every class once for each list it belongs to or visits; its own list is the first of ``lists``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                lists = quantiser_for(int(length), fitted.value).nearest_lists(unit(vectors_of(rows["vector"])))
                n = lists.shape[1]
                rows = rows.take(pa.array(np.repeat(np.arange(len(rows)), n)))
                offsets = pa.array(np.arange(len(rows) + 1) * n, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows["label"], pa.array(np.full(len(rows), length), pa.int32()), pa.array(lists.ravel(), pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.repeat(lists, n, axis=0).ravel(), pa.int32())),
                     rows["class"], rows["n_rows"], rows["vector"]],
                    ["label", "length", "list", "lists", "class", "n_rows", "vector"])

    return classes.select("label", "class", "n_rows", "vector").mapInArrow(assign, VISITS + dict(classes.dtypes)["vector"])


def in_blocks(visiting: DataFrame) -> DataFrame:
    """Deal out long lists: task (i, j) compares residents of block i with all vectors of block j."""
    key = ["label", "length", "list"]
    # At most one list in 8,192 visits needs several blocks, so these few can go to every task.
    blocks = F.broadcast(visiting.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
                         .filter("blocks > 1"))
    own = F.pmod(F.hash("class"), F.col("blocks"))
    tasks = F.flatten(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.array(
        F.struct(F.col("block").alias("i"), k.alias("j")), F.struct(k.alias("i"), F.col("block").alias("j")))))
    return (visiting.join(blocks, key, "left").fillna(1, ["blocks"]).withColumn("block", own)
            .withColumn("task", F.explode(F.array_distinct(tasks)))
            .select("*", "task.i", "task.j").drop("task", "blocks")
            .repartition(*key, "i", "j"))


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each index is connected to, after linking ``a`` with ``b``."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_list(rows: pa.Table, fitted: dict[int, Quantiser], min_cosine: float) -> pa.Table:
    """Links among one task's part of a list.

    Returns per class with links: how many vectors it links to here (``n``), and another class
    that it is connected to (``to``).
    """
    home, length, i, j = (rows[name][0].as_py() for name in ("list", "length", "i", "j"))
    lists, block = vectors_of(rows["lists"]).astype(np.int64), rows["block"].to_numpy()
    resident = lists[:, 0] == home
    here, callers = np.flatnonzero(resident & (block == i)), np.flatnonzero(block == j)
    ids, n_rows = rows["class"].to_numpy(), rows["n_rows"].to_numpy()
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if here.size and callers.size:
        quantiser, points = quantiser_for(length, fitted), unit(vectors_of(rows["vector"]))
        codes, error = quantiser.encode(points[here], home)
        reach = (np.sqrt(2 - 2 * min_cosine) + error + 1e-6) ** 2
        for part in np.array_split(callers, -(-len(callers) // 256)):
            q, r = np.nonzero(quantiser.distances(points[part], home, codes) <= reach)
            q, r = part[q], here[r]
            # Two residents meet as caller and resident both ways. A visitor and a resident may meet
            # in each other's list, too; then the lower list counts. So every pair counts once.
            own = lists[q, 0]
            twice = (lists[r] == own[:, None]).any(axis=1)
            once = np.where(resident[q], ids[q] < ids[r], ~twice | (home < own))
            q, r = q[once], r[once]
            near = np.einsum("ij,ij->i", points[q], points[r]) >= min_cosine
            q, r = q[near], r[near]
            np.add.at(links, q, n_rows[r])
            np.add.at(links, r, n_rows[q])
            root = joined_roots(root, q, r)
    linked = np.flatnonzero(links)
    return pa.table({"class": ids[linked], "n": links[linked], "to": ids[root[linked]]})


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id
    that links lead to; ``kept`` tells the vector with that id.
    """
    spark = vectors.sparkSession
    # Single precision is kept while vectors travel; all arithmetic is done in double precision.
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    numbers = F.col("embedding").cast("array<float>" if single else "array<double>")
    usable = (F.col("label").isNotNull() & F.exists(numbers, lambda x: x != 0)
              & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vector = F.when(usable, numbers)
    rows = written(vectors.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("vector"))
                   .withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "vectors")
    classes = written(rows.filter("class is not null").groupBy("label", "vector", "class")
                      .agg(F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id")), "vector-classes")
    fitted = spark.sparkContext.broadcast(fit(classes))
    found = written(in_blocks(visits(classes, fitted)).groupBy("label", "length", "list", "i", "j").applyInArrow(
        lambda part: compare_list(part, fitted.value, min_cosine), "class long, n long, to long"), "vector-links")
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("class").agg(F.sum("n").alias("n"))
    known = (classes.select("class", "n_rows", "first_id").join(links, "class", "left")
             .join(roots.withColumnRenamed("node", "class"), "class", "left")
             .select("class", "n_rows", "first_id", F.coalesce("root", "class").alias("root"),
                     (F.coalesce("n", F.lit(0)) + F.col("n_rows") - 1).alias("n_links")))
    known = written(known, "linked-classes")
    first = known.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_classes"))
    known = join_counted(known, first, "root", "n_classes", known.count()).drop("root", "first_id")
    linked = join_counted(rows.select("vec_id", "class"), known, "class", "n_rows", rows.count())
    alone = rows.filter("class is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    out = linked.select("vec_id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
