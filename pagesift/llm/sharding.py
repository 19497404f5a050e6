"""Deal documents to weighted shards by rendezvous hashing.

Every shard draws a number for a document's id, and the document goes to the shard with the
best draw for its weight. A draw depends on the id and the shard alone. So if a shard is added,
documents only move into it, and if one goes, only its documents move.

Within a shard, documents have slots without gaps, in the order of their ids. They come from
positions in the order of all documents, so no shard is ever sorted in one task.

Rows with the same id, and all rows without one, share a shard and have slots of their own. A
null text has no bytes, like an empty one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pagesift.llm.tables import written
from pagesift.operators.keys import ordered_positions
from pagesift.session import read_table

SHARDS = 40
#: What a record takes up besides its text.
RECORD_BYTES = 16


def draws(key: Column, weights: Sequence[float]) -> Column:
    """Each shard's draw for a key, as an array of structs that sort by merit, the best first."""
    shards = F.array(*[F.struct(F.lit(k).alias("shard"), F.lit(float(weight)).alias("weight"))
                       for k, weight in enumerate(weights)])
    # The hash's upper 53 bits as a number between 0 and 1; its logarithm over the weight makes shares fair.
    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(shard["shard"], key), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.transform(shards, draw)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that a key belongs to."""
    return F.array_min(draws(key, weights))["shard"]


def sharded(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, added_weight: float = 1.0) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``law`` (what decides about the
    shard: the key), ``shard``, ``slot``, and ``grown_shard``, its shard if one of ``added_weight`` is added."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), draws(F.col("doc_id"), [*weights, added_weight]).alias("draws"),
                       F.monotonically_increasing_id().alias("row"))
    placed = written(rows.select("doc_id", "size", "text_crc32", "row",
                                 F.array_min(F.slice("draws", 1, len(weights)))["shard"].alias("shard"),
                                 F.array_min("draws")["shard"].alias("grown_shard")), "shards")
    placed_at = ordered_positions(placed, ["shard", "doc_id", "row"], "position")
    # One row per shard.
    starts = placed.groupBy("shard").count().select(
        "shard", (F.sum("count").over(Window.orderBy("shard")) - F.col("count")).alias("start"))
    return placed_at.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("position") - F.col("start") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS, files: int = 1) -> None:
    """Write documents into one folder per shard (``shard=0``, ...), each with about ``files`` files.

    The folder ``path`` must be new. Take more files for larger shards, as one task writes each.
    """
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files))
    (docs.withColumn("shard", shard_of(F.col("doc_id"), weights))
     .repartition(len(weights) * files, "shard", spread).sortWithinPartitions("shard", "doc_id")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and slot."""
    return sharded(read_table(spark, data_dir, "documents"))
