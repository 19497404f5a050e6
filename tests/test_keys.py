"""Ordered ids and positions across partitions."""

from pyspark.sql import functions as F

from pagesift.operators.keys import ordered_ids, ordered_positions


def test_ids_grow_with_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("seq"), F.lit(1).alias("batch"))
    rows = ordered_ids(df, ["batch", "seq"], start=100, n_partitions=7).orderBy("seq").collect()
    ids = [r["id"] for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == 5000 and ids[0] > 100


def test_positions_are_dense(spark):
    # Enough rows, with a further column, for range bounds to be drawn from a sample.
    df = spark.range(0, 300_000).select((F.col("id") * 11 % 300_000).alias("seq"), F.concat(F.lit("n"), "id").alias("name"))
    wrong = ordered_positions(df, ["seq"], n_partitions=5).filter("pos != seq + 1")
    assert wrong.isEmpty()
