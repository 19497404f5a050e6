"""Pick rows by id where they are read, so that wide columns never cross a shuffle.

A join would move every row's columns to meet the chosen ids. A sieve is a Bloom filter of
these ids instead: an array of bits, small enough for every task, in which each id sets a few.
Rows whose bits are all set pass. No chosen row is lost, and few others pass along; drop them
by an exact join once the wide columns are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
HASHES = 3
#: The filter takes 8 MB at most. Beyond four million ids more of the other rows pass.
MOST_BITS = 1 << 26


def _bit(key: Column, k: Column, n_bits: int) -> Column:
    return F.xxhash64(key, k).bitwiseAND(F.lit(n_bits - 1))


def id_filter(ids: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The Bloom filter of a column: one row with all its words of 64 bits, and its number of bits."""
    n_bits = 1024
    wanted = min(MOST_BITS, ids.count() * BITS_PER_ID)
    while n_bits < wanted:
        n_bits *= 2
    bits = ids.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(HASHES)),
                                            lambda k: _bit(F.col(key), k, n_bits))).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))
    used = bits.select(F.shiftright("bit", 6).alias("word"), one.alias("bits"))
    unused = ids.sparkSession.range(n_bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = used.unionByName(unused).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return words.agg(F.transform(in_order, lambda word: word["bits"]).alias("words")), n_bits


def sieved(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, and few others. Rows stay in their tasks.

    ``ids`` is read more than once and should be a written table. A null key doesn't pass.
    """
    table, n_bits = id_filter(ids, key)
    words = table.scalar()

    passes = F.col(key).isNotNull()
    for k in range(1, HASHES + 1):
        bit = _bit(F.col(key), F.lit(k), n_bits)
        # Spark runs the repeated subquery once.
        passes &= F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
    return rows.where(passes)
