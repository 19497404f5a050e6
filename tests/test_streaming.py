"""Streams resume after a stop without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from pagesift.plans import company_jobs
from pagesift.plans import pages as pg
from pagesift.session import read_table, work_dir
from pagesift.streaming import jobs as st
from pagesift.streaming import stream_jobs


def _arrive(df, folder, name):
    """Write rows as one new Parquet file in a folder a stream watches."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas()
    for c, t in df.dtypes:
        if t == "timestamp":
            pdf[c] = pdf[c].dt.tz_localize("UTC")
    pdf.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us")


def test_card_stream_restarts_without_repeats(spark, sf_small):
    pages = read_table(spark, sf_small, "web_pages")
    src = work_dir(spark, "test_stream_src")
    _arrive(pages.where("page_id % 3 = 0"), src, "001")
    _arrive(pages.where("page_id % 3 = 1"), src, "002")
    out = work_dir(spark, "test_stream_out")
    stream = st.read_stream_files(spark, src, pages.schema, max_files=1)
    st.run_until_caught_up(st.extract_cards_stream(stream, f"{out}/sink", f"{out}/cp"))
    # A restart with nothing new adds nothing; a later file is picked up once.
    st.run_until_caught_up(st.extract_cards_stream(stream, f"{out}/sink", f"{out}/cp"))
    _arrive(pages.where("page_id % 3 = 2"), src, "003")
    st.run_until_caught_up(st.extract_cards_stream(stream, f"{out}/sink", f"{out}/cp"))
    got = spark.read.parquet(f"{out}/sink")
    expected = st.card_rows(pages)
    assert got.count() == expected.count()
    assert got.select("page_id", "card_pos").distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0


def test_snapshot_stream_ignores_late_older_fetches(spark, sf_small):
    pages = read_table(spark, sf_small, "web_pages")
    src = work_dir(spark, "test_snapshot_src")
    # Newest fetches first, so older fetches of a URL arrive late.
    _arrive(pages.where("page_id > 30"), src, "001")
    _arrive(pages.where("page_id <= 30 and page_id > 15"), src, "002")
    _arrive(pages.where("page_id <= 15"), src, "003")
    out = work_dir(spark, "test_snapshot_out")
    stream = st.read_stream_files(spark, src, pages.schema, max_files=1)
    st.run_until_caught_up(st.snapshot_stream(stream, f"{out}/store", f"{out}/cp"))
    got = st.page_snapshot(spark, f"{out}/store")
    assert got.exceptAll(pg.snapshot(pages)).count() == 0
    assert got.count() == pages.select("url").distinct().count()


def test_patient_stream_rejects_file_on_late_bad_line(spark):
    schema = ("source_file string, line_no bigint, gender string, age string, hypertension string, "
              "heart_disease string, smoking_history string, bmi string, HbA1c_level string, "
              "blood_glucose_level string, diabetes string")
    good = ("Female", "35.0", "0", "0", "never", "25.5", "6.6", "140", "0")
    bad = ("Female", "abc", "0", "0", "never", "25.5", "6.6", "140", "0")
    src = work_dir(spark, "test_patient_src")
    lines1 = spark.createDataFrame([("a.csv", 2, *good), ("b.csv", 2, *good)], schema)
    lines2 = spark.createDataFrame([("b.csv", 3, *bad), ("a.csv", 3, *good)], schema)
    lines1.coalesce(1).write.parquet(f"{src}/1")
    lines2.coalesce(1).write.parquet(f"{src}/2")
    out = work_dir(spark, "test_patient_out")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    st.run_until_caught_up(st.patient_load_stream(stream, f"{out}/store", f"{out}/cp"))
    verdicts = {r["source_file"]: r for r in st.verdict_report(f"{out}/store", spark).collect()}
    assert verdicts["a.csv"]["rows_loaded"] == 2 and verdicts["b.csv"]["first_bad_line"] == 3
    table = st.loaded_patients(spark, f"{out}/store").collect()
    assert sorted(r["source_file"] for r in table) == ["a.csv", "a.csv"]
    assert len({r["id"] for r in table}) == 2 and max(r["id"] for r in table) <= 4


def test_ranking_stream_equals_batch_load(spark, sf_small):
    streamed = stream_jobs.stream_ranking_upserts(spark, sf_small).drop("company_id", "financial_id")
    loaded = company_jobs.load_company_warehouse(spark, sf_small).select(*streamed.columns)
    assert streamed.count() == loaded.count() > 0
    assert streamed.exceptAll(loaded).isEmpty()


def test_host_counts_survive_a_replayed_batch(spark, sf_small):
    pages = read_table(spark, sf_small, "web_pages")
    src = work_dir(spark, "test_counts_src")
    _arrive(pages.where("page_id % 2 = 0"), src, "001")
    out = work_dir(spark, "test_counts_out")
    stream = st.read_stream_files(spark, src, pages.schema, max_files=1)
    st.run_until_caught_up(st.host_counts_stream(stream, f"{out}/store", f"{out}/cp"))
    st.append_batch(st.host_counts(spark, f"{out}/store"), f"{out}/store/host_counts", 0)
    _arrive(pages.where("page_id % 2 = 1"), src, "002")
    st.run_until_caught_up(st.host_counts_stream(stream, f"{out}/store", f"{out}/cp"))
    got = st.host_counts(spark, f"{out}/store")
    expected = (pages.select(F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
                             F.window("fetched_at", "1 hour").start.alias("window_start"),
                             ((F.col("status") != 200) | F.col("html").isNull()).alias("bad"))
                .groupBy("host", "window_start")
                .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if("bad").alias("n_failed")))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
