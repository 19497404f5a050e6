"""Load the ranking tables of stored pages into a lasting company warehouse.

Pages arrive fetch after fetch. Each load takes the pages that the warehouse has
not seen, so ids and rows of earlier loads stay. Tables and rows that cannot be
trusted are set aside with the reason instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators.columns import conform_columns
from pagesift.operators.upsert import last_by_key
from pagesift.plans import companies as co
from pagesift.plans import pages as pg
from pagesift.plans import warehouse as wh
from pagesift.sources.parse_log import parse_chosen
from pagesift.sources.parts import LIST_SCHEMA, PartedTable, last_id
from pagesift.sources.storage import VersionedStore

FACT_COLUMNS = {c: wh.FACT_TYPES[c] for c in wh.FACT_COLUMNS}
FACTS_SCHEMA = ("company_id bigint, year int, batch bigint, row_seq bigint, "
                + ", ".join(f"{c} {t}" for c, t in FACT_COLUMNS.items()))
TABLES = {
    "companies": LIST_SCHEMA,
    "facts": LIST_SCHEMA,
    "loaded_pages": "page_id bigint",
    "set_aside": "page_id bigint, list string, row_pos int, reason string",
}
OUTPUT_COLUMNS = ["company_id", "name", "industry", "headquarters", "year", *FACT_COLUMNS, "page_id"]

# Rows of a page's 2023 list arrive after all rows of its 2024 list.
_SECOND_LIST = 1 << 32


def table_problem(headers: Column, rows: Column, required: list[str]) -> Column:
    """Why a whole table is rejected: a required header or a company name is missing."""
    has_all = F.size(F.array_except(F.array(*map(F.lit, required)), headers)) == 0
    at = F.array_position(headers, F.lit("Name")).cast("int")
    nameless = F.exists(rows, lambda cells: (F.size(cells) == F.size(headers))
                        & (F.coalesce(F.try_element_at(cells, F.when(at > 0, at)), F.lit("")) == ""))
    return F.when(~has_all, "headers").when(nameless, "name")


def ranking_rows(tables: DataFrame) -> DataFrame:
    """Rows of both lists with the reason, if any, for which the row or its table is set aside."""
    def listed(table: DataFrame, label: str, required: list[str]) -> DataFrame:
        problem = table_problem(F.col("headers"), F.col("rows"), required)
        return (table.select("page_id", F.lit(label).alias("list"), "headers", problem.alias("problem"),
                             F.posexplode("rows").alias("pos", "cells"))
                .select("page_id", "list", (F.col("pos") + 1).alias("row_pos"), "headers", "cells",
                        F.coalesce("problem", F.when(F.size("cells") != F.size("headers"), "width"))
                        .alias("reason")))
    return (listed(pg.table_by_class(tables, pg.RANKING_CLASS_2024), "2024", [])
            .unionByName(listed(pg.table_by_index(tables, pg.RANKING_INDEX_2023), "2023", list(pg.HEADERS_2023))))


def arrivals(rows: DataFrame) -> DataFrame:
    """Accepted rows, cleaned and in warehouse shape; ``batch`` is the page."""
    good = rows.where(F.col("reason").isNull())
    schema = {**wh.ARRIVAL_SCHEMA, "batch": "bigint"}

    def conformed(label: str, headers: dict[str, str], clean, first: int) -> DataFrame:
        raw = pg.cells_by_label(good.where(F.col("list") == label), headers)
        cleaned = clean(raw.withColumn("row_seq", F.col("row_pos") + F.lit(first)), keep=["page_id"])
        return conform_columns(cleaned.withColumnRenamed("page_id", "batch"), schema, wh.FACT_DEFAULTS)

    return (conformed("2024", co.HEADERS_2024, co.clean_2024, 0)
            .unionByName(conformed("2023", pg.HEADERS_2023, co.clean_2023, _SECOND_LIST)))


def load_pages(spark: SparkSession, root: str, web_pages: DataFrame, work: str) -> DataFrame:
    """Load the pages that the warehouse at ``root`` lacks and return all its facts.

    All tables switch to their new state together, so a stopped load changes
    nothing and a rerun completes it. ``work`` is a new folder for parsed rows.
    """
    store = VersionedStore(spark, root, TABLES)
    store.create_if_absent()
    pg.ok(web_pages).select("page_id").join(store.read("loaded_pages"), "page_id", "left_anti").write.parquet(f"{work}/new")
    parse_chosen(web_pages, spark.read.parquet(f"{work}/new"), ["tables"], ["page_id"]).write.parquet(f"{work}/tables")
    tables = spark.read.parquet(f"{work}/tables")
    companies = PartedTable(f"{root}/company_parts", wh.COMPANIES_SCHEMA, ("name",), "company_id")
    facts = PartedTable(f"{root}/fact_parts", FACTS_SCHEMA, ("company_id", "year"))
    if not tables.isEmpty():
        rows = ranking_rows(tables)
        incoming = arrivals(rows).checkpoint()
        listed = store.read("companies")
        known = companies.read(spark, listed, companies.touched(incoming))
        merged = wh.merge_companies(known, incoming, last_id(listed)).checkpoint()
        new_facts = incoming.join(merged.select("name", "company_id"), "name").checkpoint()
        stored = facts.read(spark, store.read("facts"), facts.touched(new_facts))
        latest = last_by_key(stored.unionByName(new_facts.select(*stored.columns)),
                             ["company_id", "year"], ["batch", "row_seq"]).select(*stored.columns)
        aside = rows.where(F.col("reason").isNotNull()).select("page_id", "list", "row_pos", "reason")
        store.commit({"companies": companies.rewrite(listed, merged), "facts": facts.rewrite(store.read("facts"), latest),
                      "loaded_pages": store.read("loaded_pages").unionByName(tables.select("page_id")),
                      "set_aside": store.read("set_aside").unionByName(aside)})
    return (facts.read(spark, store.read("facts")).withColumnRenamed("batch", "page_id")
            .join(companies.read(spark, store.read("companies")), "company_id").select(*OUTPUT_COLUMNS))
