"""Dealing documents to shards. All documents are made up."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from pagesift.llm import sharding


def test_documents_move_only_into_an_added_shard(docs):
    texts = ["", None, "é😀", "same", "same", "long " * 50_000]
    table = docs([(k % 990, texts[k % 6], "s") for k in range(1000)] + [(None, "no id", "s")] * 2)
    rows = sharding.sharded(table, [1.0] * 7).collect()
    assert len(rows) == 1002 and {r["law"] for r in rows} == {"key"}
    assert all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    assert 70 < sum(r["grown_shard"] == 7 for r in rows) < 190
    assert len({(r["doc_id"], r["shard"]) for r in rows}) == 991
    assert Counter((r["shard"], r["slot"]) for r in rows) == Counter(
        (shard, slot) for shard, n in Counter(r["shard"] for r in rows).items() for slot in range(n))
    want = {(k % 990, len((texts[k % 6] or "").encode()) + 16, zlib.crc32((texts[k % 6] or "").encode())) for k in range(1000)}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is not None} == want
    grown = {(r["doc_id"], r["shard"]) for r in sharding.sharded(table, [1.0] * 8).collect()}
    assert grown == {(r["doc_id"], r["grown_shard"]) for r in rows}
    assert sharding.sharded(table.limit(0)).count() == 0


def test_shares_follow_the_weights(spark):
    keys = spark.range(40_000).select(sharding.shard_of(F.col("id"), [1.0, 2.0, 5.0]).alias("shard"))
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert [round(counts[k] / 5000) for k in range(3)] == [1, 2, 5]


def test_shards_on_disk_hold_every_document_once(spark, docs, tmp_path):
    table = docs([(k, f"text {k}", "s") for k in range(200)] + [(3, None, "s")])
    path = str(tmp_path / "shards")
    sharding.write_shards(table, path, [1.0] * 5, files=2)
    back = spark.read.parquet(path)
    assert back.drop("shard").exceptAll(table).isEmpty() and back.count() == 201
    assert back.filter(F.col("shard") != sharding.shard_of(F.col("doc_id"), [1.0] * 5)).isEmpty()
