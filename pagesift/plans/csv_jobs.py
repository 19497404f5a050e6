"""Jobs over scraped tables that pass through CSV files; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.plans import books as bk
from pagesift.plans.book_jobs import cards
from pagesift.plans.company_jobs import raw_2023, raw_2024
from pagesift.session import work_dir
from pagesift.sources.csv import column_types, read_csv_text, with_types, write_csv


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing values and range of every column of the scraped CSV files.

    Each file is also written as a table with the inferred types.
    """
    out = work_dir(spark, "csv_scan")
    files = {"2024": raw_2024(spark, data_dir).drop("row_seq"),
             "2023": raw_2023(spark, data_dir).drop("row_seq"),
             "books": bk.normalized_items(cards(spark, data_dir)).select(*bk.BOOK_CSV_COLUMNS)}
    reports = []
    for name, rows in files.items():
        write_csv(rows, f"{out}/{name}.csv")
        text = read_csv_text(spark, f"{out}/{name}.csv")
        found = column_types(text)
        columns = found.collect()  # one row per column
        with_types(text, {c["column"]: c["data_type"] for c in columns}).write.parquet(f"{out}/{name}.parquet")
        reports.append(spark.createDataFrame(columns, found.schema).select(F.lit(name).alias("file"), "*"))
    return reduce(DataFrame.unionByName, reports)
