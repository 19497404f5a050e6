"""Relational databases over JDBC: write a table, read a query back.

Callers supply the URL, driver and credentials; nothing is hard-coded. Writes
go in batches from every partition in parallel; reads can be split on a
numeric column so each task fetches one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                mode: str = "append", batch_size: int = 10000) -> None:
    """Insert ``df`` into ``table`` (created when absent) in batches."""
    (df.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(options or {}))
     .save())


def read_query(spark: SparkSession, url: str, sql: str, options: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """The rows of a query; split into ranges of ``partition_column`` when given."""
    opts = {"url": url, **(options or {})}
    if partition_column:
        opts.update(dbtable=f"({sql}) q", partitionColumn=partition_column,
                    lowerBound=str(lower), upperBound=str(upper), numPartitions=str(partitions))
    else:
        opts["query"] = sql
    return spark.read.format("jdbc").options(**opts).load()
