"""Streaming jobs over a data folder; each takes ``(spark, data_dir)``.

Each run streams what is new in the input table into the data folder's lasting
sink until it has caught up, then returns the sink's content. A run after a stop
goes on at the checkpoint of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import companies as co
from pagesift.plans import patients as pt
from pagesift.plans import warehouse as wh
from pagesift.session import lasting_dir
from pagesift.streaming import jobs as st


def stream_product_card_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lasting_dir(spark, "stream_cards", data_dir)
    fetches = st.read_stream(spark, data_dir, "web_pages")
    st.run_until_caught_up(st.extract_cards_stream(fetches, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def stream_book_item_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lasting_dir(spark, "stream_items", data_dir)
    cards = st.read_stream(spark, data_dir, "book_cards")
    st.run_until_caught_up(st.dedup_items_stream(cards, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def stream_host_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lasting_dir(spark, "stream_host_counts", data_dir)
    fetches = st.read_stream(spark, data_dir, "web_pages")
    st.run_until_caught_up(st.host_counts_stream(fetches, f"{out}/store", f"{out}/checkpoint"))
    return st.host_counts(spark, f"{out}/store")


def stream_latest_page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lasting_dir(spark, "stream_snapshot", data_dir)
    fetches = st.read_stream(spark, data_dir, "web_pages")
    st.run_until_caught_up(st.snapshot_stream(fetches, f"{out}/store", f"{out}/checkpoint"))
    return st.page_snapshot(spark, f"{out}/store")


def stream_patient_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lasting_dir(spark, "stream_patients", data_dir)
    lines = st.read_stream(spark, data_dir, "patient_records")
    pt.require_columns(lines)
    st.run_until_caught_up(st.patient_load_stream(lines, f"{out}/store", f"{out}/checkpoint"))
    return st.verdict_report(f"{out}/store", spark)


def stream_ranking_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024 list streams in first, then the 2023 list, into one warehouse."""
    out = lasting_dir(spark, "stream_rankings", data_dir)
    for table, year, label in (("company_rankings_2024", co.YEAR_2024, "y2024-"),
                               ("company_rankings_2023", co.YEAR_2023, "y2023-")):
        rows = st.read_stream(spark, data_dir, table)
        st.run_until_caught_up(st.ranking_upsert_stream(
            rows, year, f"{out}/warehouse", f"{out}/checkpoint-{year}", label))
    store = wh.Warehouse(spark, f"{out}/warehouse")
    return wh.facts_with_companies(store.read("companies"), store.read("financial_data"))
