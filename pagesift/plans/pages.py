"""Stored fetches: ranking tables, page snapshots, host filters and refetches.

HTML bodies never cross a shuffle here. Parsing runs where the pages are read,
and later joins and aggregations move only ids, URLs, digests and extracted
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.functions.text import empty_to_null, join_stripped, remove_token, strip_text
from pagesift.functions.urls import url_host
from pagesift.operators.columns import rename_columns
from pagesift.plans import companies as co
from pagesift.sources import html as hx

RANKING_CLASS_2024 = "wikitable sortable"
RANKING_INDEX_2023 = 1

# Header labels of the 2023 ranking table and the raw column each one fills.
HEADERS_2023 = {
    "Rank": "list_rank",
    "Name": "name",
    "Industry": "industry",
    "Revenue(in  ₹ Crore)": "revenue_crore",
    "Profits(in  ₹ Crore)": "profits_crore",
    "Revenue growth": "revenue_growth",
    "Headquarters": "headquarters",
    "State Controlled": "state_controlled",
}


def ok(web_pages: DataFrame) -> DataFrame:
    return hx.ok_pages(web_pages)


def is_ok() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


# ---- product cards --------------------------------------------------------------

def card_fields(c: Column) -> list[Column]:
    """title, price, rating and availability text of an extracted card, and its error.

    The rating is the rating element's class list without 'star-rating'
    (trimmed); the availability joins the element's own text pieces, each
    trimmed, and trims the result.
    """
    return [c["title"].alias("title"), c["price"].alias("price"),
            remove_token(c["rating_class"], "star-rating").alias("rating"),
            strip_text(join_stripped(c["availability_parts"])).alias("availability"),
            c["error"].alias("error")]


def cards(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per extracted card with its 1-based position on the page."""
    exploded = parsed.select(*keep, F.posexplode("cards").alias("pos", "c"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("card_pos"),
                           *card_fields(F.col("c")))


# ---- tables -------------------------------------------------------------------

def parsed_tables(web_pages: DataFrame) -> DataFrame:
    """page_id and every table of each successfully fetched page."""
    return hx.extract(ok(web_pages).select("page_id", "url", "html"), ["tables"], ["page_id"])


def table_by_class(tables: DataFrame, cls: str) -> DataFrame:
    """The first table whose class list equals ``cls`` token for token, per page."""
    tokens = cls.split()
    match = F.filter("tables", lambda t: F.coalesce(
        F.split(F.trim(F.regexp_replace(t["cls"], r"\s+", " ")), " ") == F.array(*map(F.lit, tokens)),
        F.lit(False)))
    return (tables.select("page_id", F.try_element_at(match, F.lit(1)).alias("t"))
            .where(F.col("t").isNotNull())
            .select("page_id", "t.headers", "t.rows"))


def table_by_index(tables: DataFrame, n: int) -> DataFrame:
    """The n-th table (from 0) in document order, per page with enough tables."""
    return (tables.where(F.size("tables") > n)
            .select("page_id", F.col("tables")[n].alias("t"))
            .select("page_id", "t.headers", "t.rows"))


def table_headers(table: DataFrame) -> DataFrame:
    return table.select("page_id", F.posexplode("headers").alias("pos", "header")) \
        .select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), "header")


def table_rows(table: DataFrame) -> DataFrame:
    """One row per data row: page_id, 1-based seq, headers, cells, width error."""
    rows = table.select("page_id", "headers", F.posexplode("rows").alias("pos", "cells"))
    return rows.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("seq"), "headers", "cells",
        F.when(F.size("cells") != F.size("headers"), F.lit("width")).alias("error"))


def bind_record(headers: Column, cells: Column) -> Column:
    """Map of header label to cell by position; a repeated label keeps its last cell."""
    entries = F.arrays_zip(headers.alias("k"), cells.alias("v"))
    last_only = F.filter(entries, lambda e, i: ~F.array_contains(
        F.slice(headers, i + 2, F.greatest(F.size(headers), F.lit(1))), e["k"]))
    return F.map_from_entries(last_only)


def table_records(table: DataFrame) -> DataFrame:
    rows = table_rows(table)
    return rows.select("page_id", "seq",
                       F.when(F.col("error").isNull(), bind_record(F.col("headers"), F.col("cells")))
                       .alias("record"), "error")


def ranking_table_rows(tables: DataFrame) -> DataFrame:
    """Rows of both ranking lists: the 2024 table by class and the 2023 table by position."""
    def rows(table: DataFrame, label: str) -> DataFrame:
        return table_rows(table).select(
            "page_id", F.lit(label).alias("list"), F.col("seq").alias("row_pos"),
            "headers", "cells", "error")
    return rows(table_by_class(tables, RANKING_CLASS_2024), "2024").unionByName(
        rows(table_by_index(tables, RANKING_INDEX_2023), "2023"))


def cells_by_label(ranking_rows: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Cells taken by header label into the raw list columns; empty cells are NULL."""
    def cell(label: str) -> Column:
        pos = F.array_position(F.col("headers"), F.lit(label))
        return empty_to_null(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))))
    return ranking_rows.select("page_id", "row_pos",
                               *[cell(label).alias(raw) for label, raw in labels.items()])


def clean_extracted_2024(tables: DataFrame) -> DataFrame:
    """2024 table rows straight from pages to cleaned, typed rows (no CSV between)."""
    records = table_rows(table_by_class(tables, RANKING_CLASS_2024)).where(F.col("error").isNull())
    raw = cells_by_label(rename_columns(records, {"seq": "row_pos"}), co.HEADERS_2024)
    cleaned = co.clean_2024(raw.withColumn("row_seq", F.col("row_pos")), keep=["page_id"])
    return cleaned.select("page_id", F.col("row_seq").cast("int").alias("seq"),
                          *[c for c in co.CLEAN_2024_COLUMNS if c != "row_seq"])


# ---- fetch history ------------------------------------------------------------

def latest_ok(web_pages: DataFrame) -> DataFrame:
    """The stored page of each URL: its latest OK fetch by fetched_at, then page_id."""
    return (web_pages.where(is_ok())
            .groupBy("url")
            .agg(F.max_by(F.struct("page_id", "fetched_at"),
                          F.struct("fetched_at", "page_id")).alias("s"))
            .select("url", "s.page_id", "s.fetched_at"))


def snapshot(web_pages: DataFrame) -> DataFrame:
    """One row per URL: latest OK fetch, all fetches and failed fetches."""
    okc = is_ok()
    return (web_pages.groupBy("url")
            .agg(F.max_by(F.when(okc, F.struct("page_id", "fetched_at")),
                          F.when(okc, F.struct("fetched_at", "page_id"))).alias("s"),
                 F.count(F.lit(1)).alias("n_fetches"),
                 F.count_if(~okc).alias("n_failed"))
            .select("url", F.col("s.page_id").alias("page_id"),
                    F.col("s.fetched_at").alias("fetched_at"), "n_fetches", "n_failed"))


def refetch_changes(web_pages: DataFrame) -> DataFrame:
    """URLs with two or more OK fetches and whether the body changed.

    Bodies are compared by SHA-256 digest and length, so only 40 bytes per
    fetch are shuffled instead of the page.
    """
    digests = web_pages.where(is_ok()).select(
        "url", "fetched_at", F.struct(F.sha2("html", 256), F.length("html")).alias("body"))
    per_url = digests.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_ok"), F.count_distinct("body").alias("n_bodies"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    return (per_url.where(F.col("n_ok") >= 2)
            .select("url", "n_ok", "n_bodies", (F.col("n_bodies") > 1).alias("changed"),
                    "first_at", "last_at"))


# ---- hosts and domains ----------------------------------------------------------

def host_suffixes(host: Column) -> Column:
    """The host and each parent domain: a.b.c gives [a.b.c, b.c, c]."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "."))


def on_domains(rows: DataFrame, host: Column, domains: DataFrame, longest: bool = True) -> DataFrame:
    """Rows whose host equals a domain or lies under it.

    Matching is decided once per distinct host, not per row: each host is
    exploded into its parent domains (a handful) and equi-joined with the
    domain list, so no pair of host and domain is ever enumerated. The small
    host-to-domain table is then joined back to the rows. With ``longest``
    each row keeps only its longest matching domain; otherwise a row appears
    once per matching domain.
    """
    keyed = rows.withColumn("_host", host)
    hosts = keyed.select("_host").where(F.col("_host").isNotNull()).distinct()
    wanted = domains.select(F.lower("domain").alias("domain")).distinct()
    matches = (hosts.select("_host", F.explode(host_suffixes(F.col("_host"))).alias("domain"))
               .join(wanted, "domain"))
    if longest:
        matches = matches.groupBy("_host").agg(
            F.max_by("domain", F.length("domain")).alias("domain"))
    return keyed.join(matches, "_host").drop("_host")


def allowed_fetches(web_pages: DataFrame, seeds: DataFrame) -> DataFrame:
    domains = seeds.select(F.col("allowed_domain").alias("domain"))
    rows = web_pages.select("page_id", "url")
    return on_domains(rows, url_host(F.col("url")), domains)
