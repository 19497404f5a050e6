"""Intermediate tables, joins that stand hot keys, and connected components.

Everything here runs as Spark jobs. Tables are written under the folder that
``spark.checkpoint.dir`` names, so that a lost executor costs at most the
current step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from pagesift.session import work_dir

# A key with more than 1/HOT_SHARE of all rows is hot: there can be at most HOT_SHARE of them.
HOT_SHARE = 1000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet into the shared work folder and read it back."""
    spark = frame.sparkSession
    path = work_dir(spark, "llm", name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def join_counted(rows: DataFrame, keys: DataFrame, key: str, n_rows: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, safe for hot keys.

    ``keys`` has in column ``n_rows`` how many of the ``total`` rows hold each key.
    The few hot keys (at most ``HOT_SHARE``) are broadcast, so their rows stay
    where they are; all others meet in a shuffle in which no key is large.
    ``rows`` is read twice and should be a written table.
    """
    is_hot = F.col(n_rows) * F.lit(HOT_SHARE) > F.lit(total)
    hot = F.broadcast(keys.filter(is_hot).drop(n_rows))
    usual = keys.filter(~is_hot).drop(n_rows)
    return (rows.join(hot, key)
            .unionByName(rows.join(hot.select(key), key, "left_anti").join(usual, key)))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``. Returns ``node`` and ``root``;
    nodes have the same root exactly when links connect them, and nodes without a
    link to another node are left out. Each round joins every node to its first
    neighbour in an order that changes with the round, and goes on with the
    contracted graph, so long chains shrink by a share each round.
    """
    links = written(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        # Flipping bits by a fixed pattern reorders the nodes and keeps them distinct.
        flip = F.lit(0x5DEECE66D1234567 * (2 * turn + 1) % (1 << 63) if turn else 0)
        ends = links.union(links.select("b", "a")).toDF("node", "next")
        first = ends.groupBy("node").agg(F.min(F.col("next").bitwiseXOR(flip)).alias("next"))
        first = written(first.select("node", F.least("next", F.col("node").bitwiseXOR(flip))
                                     .bitwiseXOR(flip).alias("to")), "first-neighbours")
        if roots is None:
            roots = first.withColumnRenamed("to", "root")
        else:
            roots = (roots.join(first.withColumnRenamed("node", "root"), "root", "left")
                     .select("node", F.coalesce("to", "root").alias("root")))
        roots = written(roots, "roots")
        a, b = first.toDF("a", "to_a"), first.toDF("b", "to_b")
        moved = links.join(a, "a").join(b, "b").filter("to_a != to_b")
        links = written(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                        .distinct(), "links")
        turn += 1
    return roots if roots is not None else links.toDF("node", "root")
