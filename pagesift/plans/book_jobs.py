"""Book jobs: each reads the spider records of a data folder and returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import profile
from pagesift.plans import books as bk
from pagesift.plans import offers
from pagesift.session import read_table, work_dir
from pagesift.sources.csv import read_csv_by_header, write_csv


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_cards")


def clean_books_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.clean(bk.normalized_items(cards(spark, data_dir)))


def normalize_book_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = bk.normalized_items(cards(spark, data_dir))
    write_csv(items.orderBy("item_seq"), work_dir(spark, "books_csv"), bk.BOOK_CSV_COLUMNS)
    return items


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    books = clean_books_table(spark, data_dir)
    out = work_dir(spark, "clean_books")
    write_csv(books, f"{out}/cleaned")
    nulls = profile.null_counts(books, bk.BOOK_CSV_COLUMNS)
    nulls.write.parquet(f"{out}/missing_per_column")
    profile.null_summary(nulls).write.parquet(f"{out}/missing_summary")
    return books


def drop_duplicate_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.duplicate_records(cards(spark, data_dir))


def book_price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.price_by_rating(clean_books_table(spark, data_dir))


def book_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.title_variants(cards(spark, data_dir))


def describe_book_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(clean_books_table(spark, data_dir), bk.NUMERIC_COLUMNS)


def book_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_info(clean_books_table(spark, data_dir), bk.CLEAN_COLUMNS)


def book_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(clean_books_table(spark, data_dir), bk.BOOK_CSV_COLUMNS)


def book_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_summary(book_null_counts(spark, data_dir))


def first_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.first_rows(clean_books_table(spark, data_dir), 5)


def csv_roundtrip_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised records as CSV and read them back by header."""
    path = work_dir(spark, "books_roundtrip")
    items = bk.normalized_items(cards(spark, data_dir))
    write_csv(items, path, bk.BOOK_CSV_COLUMNS)
    return read_csv_by_header(spark, path, bk.BOOK_CSV_COLUMNS, {"rating": "int"})


def approx_distinct_titles_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.distinct_titles_by_host(cards(spark, data_dir))


def book_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.offer_history(cards(spark, data_dir))


def compare_book_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.price_comparison(cards(spark, data_dir))


def book_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a site offers a book for less than at any time in the 30 days before."""
    return offers.price_drops(cards(spark, data_dir))
