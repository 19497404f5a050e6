"""Keyed tables whose rows lie in parts, so that an upsert rewrites only the parts it touches.

A row's part follows from a hash of its key. A small list names the folder in which each part's
rows are now. An upsert reads the parts of its keys, writes them anew into a folder of its own
and returns a new list; the caller publishes it. Files of all other parts stay as they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One row per part that has rows: its folder, and the highest id in it.
LIST_SCHEMA = "part int, folder string, last_id bigint"


@dataclass(frozen=True)
class PartedTable:
    """A table below ``root``. Its keys and number of parts must not change once it has rows."""

    root: str
    schema: str
    keys: tuple[str, ...]
    id_column: str | None = None
    n_parts: int = 16

    def part(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts in which the rows' keys lie."""
        return [row[0] for row in rows.select(self.part()).distinct().collect()]

    def read(self, spark: SparkSession, listed: DataFrame, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        folders = [row["folder"] for row in listed.collect() if parts is None or row["part"] in parts]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def rewrite(self, listed: DataFrame, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which must be all rows of the parts they are in; returns the new list."""
        load = uuid.uuid4().hex[:12]
        path = f"{self.root}/{load}"
        # Rebalancing gives a large part several files, and small parts one each.
        rows.withColumn("part", self.part()).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
        last_id = F.max(self.id_column) if self.id_column else F.lit(0)
        fresh = (rows.sparkSession.read.schema(f"{self.schema}, part int").parquet(path)
                 .groupBy("part").agg(last_id.cast("bigint").alias("last_id"))
                 .select("part", F.concat(F.lit(f"{load}/part="), "part").alias("folder"), "last_id"))
        return listed.join(fresh, "part", "left_anti").unionByName(fresh)


def last_id(listed: DataFrame) -> int:
    return listed.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
