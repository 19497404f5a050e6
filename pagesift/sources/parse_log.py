"""What was found on stored pages, kept as an append-only log so that each fetch is parsed once.

A fetch never changes, so its records don't either. A run compares the ids of all fetches with
those in the log, parses the pages that are missing and adds them as one more folder of
Parquet files. A folder counts once an empty marker stands beside it: a run that stops half-way
leaves nothing a later run would read. Two runs must not add to one log at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.sieve import sieved
from pagesift.session import work_dir
from pagesift.sources import html as hx
from pagesift.sources.storage import list_names, touch


def added_folders(spark: SparkSession, log: str) -> list[str]:
    """The finished folders of a log."""
    names = [name for name in list_names(spark, log) if name.startswith("_READY-")]
    return [f"{log}/data-{name[len('_READY-'):]}" for name in sorted(names)]


def parse_chosen(web_pages: DataFrame, ids: DataFrame, kinds: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Parse the pages whose ``page_id`` is in ``ids``, a written table.

    Pages are picked and parsed where they are read; only what was found on them meets the ids.
    """
    pages = sieved(hx.ok_pages(web_pages), ids, "page_id").select("page_id", "url", "html")
    return hx.extract(pages, kinds, keep).join(ids.select("page_id"), "page_id", "left_semi")


def parsed_pages(web_pages: DataFrame, kinds: Sequence[str], log: str) -> DataFrame:
    """Records of ``kinds`` on every OK fetch, with ``page_id`` and ``url``; parses only fetches new to ``log``."""
    spark = web_pages.sparkSession
    keep = ["page_id", "url"]
    known = added_folders(spark, log)
    if known:
        seen = spark.read.parquet(*known).select("page_id")
        path = work_dir(spark, "new_fetches")
        hx.ok_pages(web_pages).select("page_id").join(seen, "page_id", "left_anti").write.parquet(path)
        new = spark.read.parquet(path)
        if new.isEmpty():
            return spark.read.parquet(*known)
        found = parse_chosen(web_pages, new, kinds, keep)
    else:
        found = hx.extract(hx.ok_pages(web_pages).select(*keep, "html"), kinds, keep)
    token = uuid.uuid4().hex[:12]
    found.write.parquet(f"{log}/data-{token}")
    touch(spark, f"{log}/_READY-{token}")
    return spark.read.parquet(*known, f"{log}/data-{token}")
