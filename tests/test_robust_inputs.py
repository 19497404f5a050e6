"""Broken pages, folder tables, null keys and lasting loads."""

from datetime import datetime

from pagesift.operators.upsert import upsert_replace
from pagesift.session import input_fingerprint
from pagesift.sources.html import extract
from pagesift.streaming import stream_jobs


def test_bad_pages_leave_the_others_alone(spark):
    # Made-up pages: a link that is no URL, a broken marked section, and a sound one.
    rows = [(1, "http://a.example/", '<li class="next"><a href="//[foo">n</a></li>'),
            (2, "http://a.example/", '<![foo[x]]><li class="next"><a href="p2">n</a></li>'),
            (3, "http://a.example/", '<li class="next"><a href="p3">n</a></li>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["next_url"] for r in extract(pages, ["next"]).collect()}
    assert got == {1: None, 2: "http://a.example/p2", 3: "http://a.example/p3"}


def test_null_keys_are_replaced_once(spark):
    target = spark.createDataFrame([(None, 1), ("a", 1)], "name string, v int")
    incoming = spark.createDataFrame([(None, 2, 1), ("b", 2, 2)], "name string, v int, seq int")
    got = upsert_replace(target, incoming, ["name"], ["seq"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2), ("a", 1), ("b", 2)], key=str)


def test_fingerprint_covers_nested_partitions(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).selectExpr("id", "1 as month").write.partitionBy("month").parquet(path)
    before = input_fingerprint(spark, [path])
    spark.range(3).write.mode("append").parquet(path + "/month=2")
    assert input_fingerprint(spark, [path]) != before


def test_stream_reads_folder_tables_and_goes_on(spark, tmp_path):
    kind = "page_id long, url string, fetched_at timestamp, status int, html string"

    def fetch(k):
        return spark.createDataFrame([(k, "http://a.example/", datetime(2026, 1, 1, k), 200, "x")], kind)

    table = str(tmp_path / "web_pages.parquet")
    fetch(1).write.parquet(table)
    assert stream_jobs.stream_latest_page_snapshot(spark, str(tmp_path)).first()["n_fetches"] == 1
    fetch(2).write.mode("append").parquet(table)
    got = stream_jobs.stream_latest_page_snapshot(spark, str(tmp_path)).collect()
    assert [(r["page_id"], r["n_fetches"]) for r in got] == [(2, 2)]
