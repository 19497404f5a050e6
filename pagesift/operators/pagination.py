"""Reachability along "next" links by pointer doubling.

Every node has at most one successor, so the pages a seed reaches form a path
that ends at a node without a valid successor or closes a cycle. Round k joins
the reached set with a jump table that moves 2^k steps at once, then squares
the jump table by joining it with itself. A path of length L needs about
log2(L) rounds, and each round is two shuffle joins on (scope, node); page
bodies never take part.

Rounds are written as tables under ``state_dir``, which cuts lineage and lets
a stopped run resume at the last finished round. Each attempt writes under its
own token and marks a finished round with an empty file, so nothing written
earlier is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.sources.storage import list_names, touch


def _finished_rounds(spark: SparkSession, state_dir: str) -> dict[int, tuple[str, bool]]:
    """round -> (folder, grew) for every round with a finish marker."""
    found = {}
    for name in list_names(spark, state_dir):
        if not name.startswith("round="):
            continue
        k = int(name.split("=")[1].split("-")[0])
        markers = set(list_names(spark, f"{state_dir}/{name}"))
        if "_GREW" in markers or "_STOP" in markers:
            found[k] = (f"{state_dir}/{name}", "_GREW" in markers)
    return found


def _write_round(spark: SparkSession, state_dir: str, k: int, reached: DataFrame,
                 jumps: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    d = f"{state_dir}/round={k:04d}-{uuid.uuid4().hex[:8]}"
    reached.write.mode("errorifexists").parquet(f"{d}/reached")
    jumps.write.mode("errorifexists").parquet(f"{d}/jumps")
    return d, spark.read.parquet(f"{d}/reached"), spark.read.parquet(f"{d}/jumps")


def reach(seeds: DataFrame, steps: DataFrame, state_dir: str, max_rounds: int = 62) -> DataFrame:
    """Nodes reached from each seed with their first-visit depth.

    ``seeds``: (seed_id, scope, start). ``steps``: (scope, node, nxt) for every
    valid node, ``nxt`` NULL when the chain ends there. Returns
    (seed_id, scope, node, depth).
    """
    spark = seeds.sparkSession
    done = _finished_rounds(spark, state_dir)
    if done:
        k = max(done)
        folder, grew = done[k]
        reached = spark.read.parquet(f"{folder}/reached")
        jumps = spark.read.parquet(f"{folder}/jumps")
        if not grew:
            return reached
    else:
        reached = (seeds.join(steps.select("scope", F.col("node").alias("start")),
                              ["scope", "start"])
                   .select("seed_id", "scope", F.col("start").alias("node"),
                           F.lit(0).cast("int").alias("depth")))
        jumps = steps.where(F.col("nxt").isNotNull()).select(
            "scope", "node", F.col("nxt").alias("to"))
        k = 0
        folder, reached, jumps = _write_round(spark, state_dir, k, reached, jumps)
        touch(spark, f"{folder}/_GREW")
    size = reached.count()
    while k < max_rounds:
        stride = 1 << k
        advanced = (reached.join(jumps, ["scope", "node"])
                    .select("seed_id", "scope", F.col("to").alias("node"),
                            (F.col("depth") + F.lit(stride)).cast("int").alias("depth")))
        merged = (reached.unionByName(advanced)
                  .groupBy("seed_id", "scope", "node").agg(F.min("depth").alias("depth")))
        a, b = jumps.alias("a"), jumps.alias("b")
        squared = (a.join(b, (F.col("a.scope") == F.col("b.scope"))
                          & (F.col("a.to") == F.col("b.node")))
                   .select(F.col("a.scope").alias("scope"), F.col("a.node").alias("node"),
                           F.col("b.to").alias("to")))
        folder, reached, jumps = _write_round(spark, state_dir, k + 1, merged, squared)
        k += 1
        before, size = size, reached.count()
        grew = size > before
        touch(spark, f"{folder}/{'_GREW' if grew else '_STOP'}")
        if not grew:
            break
    return reached
