"""A lasting library of quotes: authors, quotes, their tags and the URLs that carried them.

Pages arrive fetch after fetch. Each load takes the pages that the library has not seen and
rewrites only the parts of its tables in which their quotes lie. Case and white space don't
tell quotes or authors apart; the first text to arrive is the one kept. Ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.text import normal_form
from pagesift.operators.keys import ordered_ids
from pagesift.operators.upsert import first_by_key
from pagesift.plans import pages as pg
from pagesift.sources.parse_log import parse_chosen
from pagesift.sources.parts import LIST_SCHEMA, PartedTable, last_id
from pagesift.sources.storage import VersionedStore

AUTHORS_SCHEMA = "author_id bigint, author_key string, author string"
QUOTES_SCHEMA = ("quote_id bigint, author_id bigint, quote_key string, quote string, page_id bigint, quote_pos int, "
                 "first_seen_at timestamp, last_seen_at timestamp")
TABLES = {
    "authors": LIST_SCHEMA,
    "quotes": LIST_SCHEMA,
    "tags": LIST_SCHEMA,
    "urls": LIST_SCHEMA,
    "loaded_pages": "page_id bigint",
    "set_aside": "page_id bigint, quote_pos int, reason string",
}
ARRIVAL = ["page_id", "quote_pos"]


def quote_blocks(parsed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every quote block with its fetch time and, if it can't be used, the reason."""
    blocks = parsed.select("page_id", "url", F.posexplode("quotes").alias("pos", "q")).select(
        "page_id", "url", (F.col("pos") + 1).cast("int").alias("quote_pos"), "q.quote", "q.author", "q.tags")
    missing = [F.when(F.coalesce(F.col(c), F.lit("")) == "", c) for c in ("quote", "author")]
    return (blocks.join(fetches.select("page_id", F.col("fetched_at").cast("timestamp").alias("fetched_at")), "page_id")
            .withColumn("reason", F.coalesce(*missing)))


def merge_authors(known: DataFrame, blocks: DataFrame, start: int) -> DataFrame:
    """Known authors and new ones, whose ids lie above ``start`` and follow their arrival."""
    firsts = first_by_key(blocks.select("author_key", "author", *ARRIVAL), ["author_key"], ARRIVAL)
    new = ordered_ids(firsts.join(known, "author_key", "left_anti"), ARRIVAL, start=start, id_col="author_id")
    return known.unionByName(new.select(*known.columns))


def merge_quotes(known: DataFrame, blocks: DataFrame, start: int) -> DataFrame:
    """Known quotes with their newest times, and new ones with ids above ``start``."""
    arrived = blocks.select(F.lit(None).cast("bigint").alias("quote_id"), "author_id", "quote_key", "quote", *ARRIVAL,
                            F.col("fetched_at").alias("first_seen_at"), F.col("fetched_at").alias("last_seen_at"))
    merged = (known.unionByName(arrived).groupBy("author_id", "quote_key")
              .agg(F.max("quote_id").alias("quote_id"), F.min(F.struct(*ARRIVAL, "quote")).alias("first"),
                   F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))
              .select("*", "first.*").drop("first").checkpoint())
    new = ordered_ids(merged.where("quote_id is null").drop("quote_id"), ARRIVAL, start=start, id_col="quote_id")
    return merged.where("quote_id is not null").unionByName(new).select(*known.columns)


class QuoteLibrary:
    """The library's tables below one folder. All of them switch to a new state together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, VersionedStore(spark, root, TABLES)
        self.store.create_if_absent()
        self.parted = {
            "authors": PartedTable(f"{root}/author_parts", AUTHORS_SCHEMA, ("author_key",), "author_id"),
            "quotes": PartedTable(f"{root}/quote_parts", QUOTES_SCHEMA, ("author_id", "quote_key"), "quote_id"),
            "tags": PartedTable(f"{root}/tag_parts", "quote_id bigint, tag string", ("quote_id",)),
            "urls": PartedTable(f"{root}/url_parts", "quote_id bigint, url string", ("quote_id",)),
        }

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """A whole table, or the parts in which the keys lie."""
        parted = self.parted[table]
        return parted.read(self.spark, self.store.read(table), None if keys is None else parted.touched(keys))

    def add(self, blocks: DataFrame, pages: DataFrame) -> None:
        """Add the blocks of new pages."""
        good = (blocks.where("reason is null").withColumn("quote_key", normal_form("quote", nfkc=True))
                .withColumn("author_key", normal_form("author", nfkc=True)).checkpoint())
        authors = merge_authors(self.read("authors", good), good, last_id(self.store.read("authors"))).checkpoint()
        good = good.join(authors.select("author_key", "author_id"), "author_key").checkpoint()
        quotes = merge_quotes(self.read("quotes", good), good, last_id(self.store.read("quotes"))).checkpoint()
        good = good.join(quotes.select("author_id", "quote_key", "quote_id"), ["author_id", "quote_key"]).checkpoint()
        tags = good.select("quote_id", F.explode("tags").alias("tag")).where("tag is not null")
        rows = {"authors": authors, "quotes": quotes,
                "tags": self.read("tags", good).unionByName(tags).distinct(),
                "urls": self.read("urls", good).unionByName(good.select("quote_id", "url")).distinct()}
        changed = {table: self.parted[table].rewrite(self.store.read(table), found) for table, found in rows.items()}
        aside = blocks.where("reason is not null").select(*ARRIVAL, "reason")
        self.store.commit({**changed,
                           "loaded_pages": self.store.read("loaded_pages").unionByName(pages.select("page_id")),
                           "set_aside": self.store.read("set_aside").unionByName(aside)})

    def quotes(self) -> DataFrame:
        """One row per quote with its author, tags and number of URLs."""
        tags = self.read("tags").groupBy("quote_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
        urls = self.read("urls").groupBy("quote_id").agg(F.count("*").alias("n_pages"))
        return (self.read("quotes").join(self.read("authors"), "author_id").join(urls, "quote_id")
                .join(tags, "quote_id", "left")
                .select("quote_id", "author_id", "quote", "author",
                        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                        "n_pages", "first_seen_at", "last_seen_at"))


def load_quotes(spark: SparkSession, root: str, web_pages: DataFrame, work: str) -> DataFrame:
    """Load the pages that the library at ``root`` lacks and return all its quotes.

    A stopped load changes nothing, and a rerun completes it. ``work`` is a new folder for parsed blocks.
    """
    library = QuoteLibrary(spark, root)
    pg.ok(web_pages).select("page_id").join(library.store.read("loaded_pages"), "page_id", "left_anti").write.parquet(
        f"{work}/new")
    new = spark.read.parquet(f"{work}/new")
    if not new.isEmpty():
        parsed = parse_chosen(web_pages, new, ["quotes"], ["page_id", "url"])
        quote_blocks(parsed, web_pages).write.parquet(f"{work}/blocks")
        library.add(spark.read.parquet(f"{work}/blocks"), new)
    return library.quotes()
