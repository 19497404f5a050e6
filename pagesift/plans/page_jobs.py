"""Jobs over stored web pages and crawl seeds; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators.approx import top_counts
from pagesift.plans import crawl as cr
from pagesift.plans import pages as pg
from pagesift.plans.company_matches import split_companies
from pagesift.plans.quote_library import load_quotes
from pagesift.plans.ranking_loads import load_pages
from pagesift.session import input_fingerprint, lasting_dir, read_table, table_path, work_dir
from pagesift.sources import html as hx
from pagesift.sources.csv import write_csv, write_csv_by_header
from pagesift.sources.parse_log import parse_chosen, parsed_pages


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def crawl_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_seeds")


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.parsed_tables(web_pages(spark, data_dir))


def extract_company_ranking_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both ranking tables as stripped text cells.

    Each list is also written as CSV, apart per header row; rows whose cells do
    not fit their header go to a side table.
    """
    out = work_dir(spark, "ranking_tables")
    pg.ranking_table_rows(_tables(spark, data_dir)).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_csv_by_header(rows.where(F.col("error").isNull()), f"{out}/lists")
    rows.where(F.col("error").isNotNull()).write.parquet(f"{out}/width_errors")
    return rows


def html_table_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.table_by_class(_tables(spark, data_dir), pg.RANKING_CLASS_2024)


def html_table_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.table_by_index(_tables(spark, data_dir), pg.RANKING_INDEX_2023)


def html_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.table_headers(pg.table_by_class(_tables(spark, data_dir), pg.RANKING_CLASS_2024))


def html_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.table_records(pg.table_by_class(_tables(spark, data_dir), pg.RANKING_CLASS_2024))


def clean_extracted_rankings_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.clean_extracted_2024(_tables(spark, data_dir))


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = hx.extract(pg.ok(web_pages(spark, data_dir)).select("page_id", "url", "html"),
                        ["cards"], ["page_id"])
    return pg.cards(parsed, ["page_id"])


def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = hx.extract(pg.ok(web_pages(spark, data_dir)).select("page_id", "url", "html"),
                        ["quotes"], ["page_id"])
    return (parsed.select("page_id", F.posexplode("quotes").alias("pos", "q"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("quote_pos"), "q.quote",
                    "q.author", "q.tags", "q.error"))


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = hx.extract(pg.ok(web_pages(spark, data_dir)).select("page_id", "url", "html"),
                        ["next"], ["page_id", "url"])
    return parsed.where(F.col("next_url").isNotNull())


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.allowed_fetches(web_pages(spark, data_dir), crawl_seeds(spark, data_dir))


def latest_page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest OK fetch per URL, written as a table sorted by URL."""
    snap = pg.snapshot(web_pages(spark, data_dir))
    out = work_dir(spark, "page_snapshot")
    snap.repartitionByRange("url").sortWithinPartitions("url").write.parquet(out)
    return spark.read.parquet(out)


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.refetch_changes(web_pages(spark, data_dir))


def _crawl(spark: SparkSession, data_dir: str):
    """The crawl workspace of the input: parsed pages, link graph and rounds.

    Pages are parsed into a log that lasts, all record kinds in one parse, so
    after new fetches only these are parsed. Graph and rounds are keyed by the
    input files: every crawl job over the same input walks the chains once,
    and a stopped crawl resumes at its last finished round.
    """
    key = input_fingerprint(spark, [table_path(data_dir, "web_pages"),
                                    table_path(data_dir, "crawl_seeds")])
    space = work_dir(spark, "crawl", key, fresh=False)
    pages = web_pages(spark, data_dir)
    # Another version of the extractor starts a log of its own.
    log = f"{lasting_dir(spark, 'parsed_pages', data_dir)}/{input_fingerprint(spark, [])}"
    parsed = parsed_pages(pages, ["cards", "quotes", "next"], log)
    graph = cr.link_graph(pages, crawl_seeds(spark, data_dir), parsed, f"{space}/graph")
    return space, parsed, graph


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    space, _, graph = _crawl(spark, data_dir)
    return cr.follow(graph, f"{space}/rounds")


def pagination_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    space, _, graph = _crawl(spark, data_dir)
    return cr.chain_summary(graph, cr.follow(graph, f"{space}/rounds"))


def crawl_book_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the books seeds and write the books file (title, price, availability, rating).

    Cards that lack an element, such as the rating, are listed beside it.
    """
    space, parsed, graph = _crawl(spark, data_dir)
    reached = cr.reached_pages(cr.follow(graph, f"{space}/rounds", kind="books"))
    cards = cr.crawled_cards(parsed, reached)
    out = work_dir(spark, "books_file")
    write_csv(cards, f"{out}/books", ["title", "price", "availability", "rating"])
    cr.flagged_cards(parsed, reached).write.parquet(f"{out}/flagged")
    return cards


def crawl_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the quotes seeds and write the quotes file (Quote, Author, Tags)."""
    space, parsed, graph = _crawl(spark, data_dir)
    reached = cr.reached_pages(cr.follow(graph, f"{space}/rounds", kind="quotes"))
    quotes = cr.crawled_quotes(parsed, reached)
    csv = quotes.select(
        F.col("quote").alias("Quote"), F.col("author").alias("Author"), F.col("tags").alias("Tags"))
    write_csv(csv, work_dir(spark, "quotes_file"))
    return quotes


def crawl_coverage_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    space, _, graph = _crawl(spark, data_dir)
    reached = cr.follow(graph, f"{space}/rounds")
    return cr.coverage_by_host(web_pages(spark, data_dir), reached)


def _stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = web_pages(spark, data_dir)
    parsed = hx.extract(pg.ok(pages).select("page_id", "url", "html"), ["quotes"], ["page_id", "url"])
    return cr.stored_quotes(pages, parsed)


def quote_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.tag_counts(_stored_quotes(spark, data_dir))


def quotes_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.by_author(_stored_quotes(spark, data_dir))


def approx_top_quote_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = _stored_quotes(spark, data_dir)
    tags = quotes.select(F.explode(F.array_distinct("tags")).alias("tag"))
    return top_counts(tags, "tag", "approx_quotes", 10)


def refetch_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue cards whose price or availability changed between a URL's first and last fetch."""
    pages = web_pages(spark, data_dir)
    pairs = cr.first_last_fetches(pages)
    out = work_dir(spark, "refetches")
    pairs.select(F.explode(F.array("first_id", "last_id")).alias("page_id")).write.parquet(f"{out}/wanted")
    # Both sides of the comparison read the cards, so pages are parsed before it.
    parse_chosen(pages, spark.read.parquet(f"{out}/wanted"), ["cards"], ["page_id"]).write.parquet(f"{out}/cards")
    return cr.card_changes(spark.read.parquet(f"{out}/cards"), pairs)


def catalogue_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per books seed: pages its crawl reaches, cards, distinct titles and prices."""
    space, parsed, graph = _crawl(spark, data_dir)
    reached = cr.follow(graph, f"{space}/rounds", kind="books")
    return cr.catalogue_by_seed(graph, reached, parsed)


def crawl_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and new titles at each depth of every books seed's chain."""
    space, parsed, graph = _crawl(spark, data_dir)
    return cr.depth_profile(cr.follow(graph, f"{space}/rounds", kind="books"), parsed)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URLs a resumed crawl must fetch next, with past failures."""
    space, _, graph = _crawl(spark, data_dir)
    return cr.frontier(graph, cr.follow(graph, f"{space}/rounds"), web_pages(spark, data_dir))


def load_ranking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ranking tables of new fetches to the folder's lasting company warehouse."""
    return load_pages(spark, lasting_dir(spark, "ranking_pages", data_dir), web_pages(spark, data_dir),
                      work_dir(spark, "parsed_rankings"))


def match_split_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that the page warehouse holds once per year under slightly different names."""
    return split_companies(load_ranking_pages(spark, data_dir))


def load_quote_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the quotes of new fetches to the folder's lasting library."""
    return load_quotes(spark, lasting_dir(spark, "quote_library", data_dir), web_pages(spark, data_dir),
                       work_dir(spark, "parsed_quotes"))
