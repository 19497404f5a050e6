"""Crawls over stored pages: seeds, next-link chains and the records they reach.

A URL is stored when it has an OK fetch; its stored page is the latest such
fetch. From each seed the crawl follows the stored page's next link while the
target is stored, lies on the seed's allowed domain (or a subdomain) and has
not been reached yet. Each fetch is parsed once, also across runs; the stored
pages and the link steps are written to the shared work folder and reused by
later runs over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.lookup import RATING_WORDS, map_with_default
from pagesift.functions.text import join_tags, keep_price_chars
from pagesift.functions.urls import url_host
from pagesift.operators.pagination import reach
from pagesift.plans import pages as pg
from pagesift.sources.storage import write_once


def link_graph(web_pages: DataFrame, seeds: DataFrame, parsed: DataFrame,
               out_dir: str | None = None) -> dict[str, DataFrame]:
    """Stored pages, per-domain nodes and their next steps.

    Returns ``stored`` (url, page_id), ``seeds`` (seed_id, kind, start, scope)
    and ``steps`` (scope, node, nxt, next_url, next_stored). With ``out_dir``
    the stored pages and steps are written once, because every crawl round and
    report reads them again.
    """
    spark = web_pages.sparkSession

    def kept(name: str, table: DataFrame) -> DataFrame:
        return table if out_dir is None else write_once(spark, f"{out_dir}/{name}", lambda: table)

    # The steps need the stored pages several times, and finding them reads every page body.
    stored = kept("stored", pg.latest_ok(web_pages).select("url", "page_id"))
    links = parsed.select("page_id", "next_url").join(stored, "page_id")
    seed_rows = seeds.select("seed_id", "kind", F.col("start_url").alias("start"),
                             F.lower("allowed_domain").alias("scope"))
    domains = seed_rows.select(F.col("scope").alias("domain"))
    nodes = (pg.on_domains(stored, url_host(F.col("url")), domains, longest=False)
             .select(F.col("domain").alias("scope"), F.col("url").alias("node"), "page_id"))
    stored_urls = stored.select(F.col("url").alias("_target"), F.lit(True).alias("next_stored"))
    valid_targets = nodes.select("scope", F.col("node").alias("_target"), F.lit(True).alias("_valid"))
    # Most pages have no next link. A NULL target would send them all to one task; text that is no URL spreads them.
    target = F.coalesce("next_url", F.concat(F.lit("none after "), "node"))
    steps = (nodes.join(links.select(F.col("url").alias("node"), "next_url"), "node", "left")
             .withColumn("_target", target)
             .join(stored_urls, "_target", "left")
             .join(valid_targets, ["scope", "_target"], "left")
             .select("scope", "node", "page_id",
                     F.when(F.col("_valid"), F.col("next_url")).alias("nxt"),
                     "next_url", F.coalesce("next_stored", F.lit(False)).alias("next_stored")))
    return {"stored": stored, "seeds": seed_rows, "steps": kept("steps", steps)}


def follow(graph: dict[str, DataFrame], state_dir: str, kind: str | None = None) -> DataFrame:
    """Every (seed, URL) a seed reaches, with depth and stored page id.

    All seeds are walked together (chains of different seeds do not affect
    each other), so one set of rounds in ``state_dir`` serves every kind;
    ``kind`` then keeps the seeds of that kind.
    """
    seeds = graph["seeds"]
    reached = reach(seeds.select("seed_id", "scope", "start"),
                    graph["steps"].select("scope", "node", "nxt"), state_dir)
    if kind is not None:
        reached = reached.join(seeds.where(F.col("kind") == kind).select("seed_id"), "seed_id",
                               "left_semi")
    return (reached.join(graph["steps"].select("scope", "node", "page_id"), ["scope", "node"])
            .select("seed_id", F.col("node").alias("url"), "depth", "page_id"))


def chain_summary(graph: dict[str, DataFrame], reached: DataFrame) -> DataFrame:
    """Per seed: pages reached, deepest depth and why the chain ended."""
    seeds, steps, stored = graph["seeds"], graph["steps"], graph["stored"]
    per_seed = reached.groupBy("seed_id").agg(
        F.count(F.lit(1)).alias("pages"), F.max("depth").alias("max_depth"),
        F.max_by("url", "depth").alias("last_url"))
    start_stored = stored.select(F.col("url").alias("start"), F.lit(True).alias("start_stored"))
    last = steps.select("scope", F.col("node").alias("last_url"), "nxt", "next_url", "next_stored")
    joined = (seeds.join(per_seed, "seed_id", "left")
              .join(start_stored, "start", "left")
              .join(last, ["scope", "last_url"], "left"))
    reason = (F.when(F.col("pages").isNull(),
                     F.when(F.col("start_stored").isNull(), "unstored").otherwise("offsite"))
              .when(F.col("next_url").isNull(), "last_page")
              .when(~F.col("next_stored"), "unstored")
              .when(F.col("nxt").isNull(), "offsite")
              .otherwise("cycle"))
    return joined.select("seed_id", "kind", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                         F.col("max_depth").cast("int").alias("max_depth"),
                         reason.alias("end_reason"))


def reached_pages(reached: DataFrame) -> DataFrame:
    """Each reached URL once with its stored page, however many seeds reach it."""
    return reached.select("url", "page_id").distinct()


def crawled_cards(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """Product cards of the crawled pages, normalised as the books file stores them."""
    found = pg.cards(parsed.join(pages.select("page_id"), "page_id", "left_semi"), ["url"])
    return found.select(
        "url", "card_pos", "title",
        keep_price_chars(F.col("price")).alias("price"),
        "availability",
        map_with_default(F.col("rating"), RATING_WORDS, 0).cast("int").alias("rating"))


def flagged_cards(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """Crawled cards that lack an element, with what is missing."""
    found = pg.cards(parsed.join(pages.select("page_id"), "page_id", "left_semi"), ["url"])
    return found.where(F.col("error").isNotNull()).select("url", "card_pos", "title", "error")


def crawled_quotes(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    quotes = (parsed.join(pages.select("page_id"), "page_id", "left_semi")
              .select("url", F.posexplode("quotes").alias("pos", "q")))
    return quotes.select("url", (F.col("pos") + 1).cast("int").alias("quote_pos"),
                         F.col("q.quote").alias("quote"), F.col("q.author").alias("author"),
                         join_tags(F.col("q.tags")).alias("tags"))


def stored_quotes(web_pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Quote blocks of every URL's stored page (refetches counted once)."""
    stored = pg.latest_ok(web_pages).select("page_id")
    return (parsed.join(stored, "page_id", "left_semi")
            .select("page_id", "url", F.posexplode("quotes").alias("pos", "q"))
            .select("page_id", "url", (F.col("pos") + 1).cast("int").alias("quote_pos"),
                    "q.quote", "q.author", "q.tags"))


def tag_counts(quotes: DataFrame) -> DataFrame:
    tagged = quotes.select("page_id", "quote_pos", "author",
                           F.explode(F.array_distinct("tags")).alias("tag"))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n_quotes"),
                                     F.count_distinct("author").alias("n_authors"))


def by_author(quotes: DataFrame) -> DataFrame:
    """Quotes, tags and pages of every author. Blocks are counted before their tags multiply the rows."""
    blocks = quotes.where(F.col("author").isNotNull())
    counts = blocks.groupBy("author").agg(
        F.count_distinct("page_id", "quote_pos").alias("n_quotes"),
        F.count_distinct("quote").alias("n_distinct_quotes"),
        F.count_distinct("url").alias("n_pages"))
    tags = (blocks.select("author", F.explode("tags").alias("tag"))
            .groupBy("author").agg(F.count_distinct("tag").alias("n_tags")))
    return counts.join(tags, "author", "left").select(
        "author", "n_quotes", "n_distinct_quotes", F.coalesce("n_tags", F.lit(0)).alias("n_tags"), "n_pages")


def coverage_by_host(web_pages: DataFrame, reached: DataFrame) -> DataFrame:
    """Per host: fetches, URLs, stored URLs and URLs the seeds reach."""
    okc = pg.is_ok()
    fetches = web_pages.select("url", okc.alias("ok"))
    per_url = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.max("ok").alias("stored"))
    hit = reached.select("url").distinct().select("url", F.lit(True).alias("hit"))
    per_url = per_url.join(hit, "url", "left").withColumn("host", url_host(F.col("url")))
    per_host = per_url.groupBy("host").agg(
        F.sum("n").cast("bigint").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(F.col("stored")).alias("n_stored"),
        F.count_if(F.col("hit") & F.col("stored")).alias("n_reached"))
    return per_host.withColumn("n_unreached", F.col("n_stored") - F.col("n_reached"))


def first_last_fetches(web_pages: DataFrame) -> DataFrame:
    """Per URL with two or more OK fetches: its first and last OK fetch ids."""
    ok_rows = web_pages.where(pg.is_ok()).select("url", "page_id", "fetched_at")
    order = F.struct("fetched_at", "page_id")
    return (ok_rows.groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_ok"),
                 F.min_by("page_id", order).alias("first_id"),
                 F.max_by("page_id", order).alias("last_id"))
            .where(F.col("n_ok") >= 2).drop("n_ok"))


def card_changes(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cards whose price or availability differ between a URL's first and last fetch.

    Cards are matched by title (the first card of a title on a page); a title
    found on only one of the two fetches is reported as added or removed.
    """
    cards = (pg.cards(parsed, ["page_id"])
             .where(F.col("title").isNotNull())
             .groupBy("page_id", "title")
             .agg(F.min_by(F.struct("price", "availability"), F.col("card_pos")).alias("v")))
    first = pairs.join(cards.withColumnRenamed("page_id", "first_id"), "first_id")
    last = pairs.join(cards.withColumnRenamed("page_id", "last_id"), "last_id")
    both = (first.select("url", "title", F.col("v").alias("a"))
            .join(last.select("url", "title", F.col("v").alias("b")), ["url", "title"], "full"))
    price_diff = ~F.col("a.price").eqNullSafe(F.col("b.price"))
    avail_diff = ~F.col("a.availability").eqNullSafe(F.col("b.availability"))
    change = (F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
              .when(price_diff & avail_diff, "both").when(price_diff, "price")
              .when(avail_diff, "availability"))
    return (both.select("url", "title",
                        F.col("a.price").alias("first_price"), F.col("b.price").alias("last_price"),
                        F.col("a.availability").alias("first_availability"),
                        F.col("b.availability").alias("last_availability"),
                        change.alias("change"))
            .where(F.col("change").isNotNull()))


def catalogue_by_seed(graph: dict[str, DataFrame], reached: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per books seed: pages reached, cards, distinct titles and price figures."""
    cards = (pg.cards(parsed, ["page_id"])
             .select("page_id", "title", "error", keep_price_chars(F.col("price")).alias("price_text")))
    per_card = reached.select("seed_id", "page_id").join(cards, "page_id")
    price = F.when(F.col("price_text").rlike(r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"),
                   F.col("price_text").try_cast("double"))
    stats = per_card.groupBy("seed_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("title").alias("distinct_titles"),
        F.count_if(F.col("error").isNotNull()).alias("cards_without_rating"),
        F.count(price).alias("priced_cards"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"))
    pages = reached.groupBy("seed_id").agg(F.count(F.lit(1)).alias("pages"))
    seeds = graph["seeds"].where(F.col("kind") == "books").select("seed_id")
    return (seeds.join(pages, "seed_id", "left").join(stats, "seed_id", "left")
            .select("seed_id", F.coalesce("pages", F.lit(0)).alias("pages"),
                    F.coalesce("cards", F.lit(0)).alias("cards"),
                    F.coalesce("distinct_titles", F.lit(0)).alias("distinct_titles"),
                    F.coalesce("cards_without_rating", F.lit(0)).alias("cards_without_rating"),
                    F.coalesce("priced_cards", F.lit(0)).alias("priced_cards"),
                    "min_price", "max_price", "avg_price"))


def depth_profile(reached: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per seed and depth: the page's cards, its titles new to the seed's chain, and all titles so far."""
    pages = parsed.select("page_id", F.size("cards").cast("bigint").alias("n_cards"))
    titles = (parsed.select("page_id", F.explode(F.array_distinct("cards.title")).alias("title"))
              .where(F.col("title").isNotNull()))
    new_titles = (reached.select("seed_id", "depth", "page_id").join(titles, "page_id")
                  .groupBy("seed_id", "title").agg(F.min("depth").alias("depth"))
                  .groupBy("seed_id", "depth").agg(F.count(F.lit(1)).alias("n_new_titles")))
    so_far = Window.partitionBy("seed_id").orderBy("depth")
    return (reached.join(pages, "page_id").join(new_titles, ["seed_id", "depth"], "left")
            .select("seed_id", "depth", "url", "n_cards",
                    F.coalesce("n_new_titles", F.lit(0)).cast("bigint").alias("n_new_titles"))
            .withColumn("n_titles", F.sum("n_new_titles").over(so_far)))


def frontier(graph: dict[str, DataFrame], reached: DataFrame, web_pages: DataFrame) -> DataFrame:
    """URLs that a resumed crawl must fetch: allowed start or next links that are not stored.

    Only the last page of a seed's chain can link to such a URL, so each seed
    adds one at most.
    """
    seeds = graph["seeds"]
    stored = graph["stored"].select(F.col("url").alias("start"))
    starts = (seeds.join(stored, "start", "left_anti")
              .select("scope", F.col("start").alias("url"), F.lit(0).alias("depth")))
    last = reached.groupBy("seed_id").agg(F.max(F.struct("depth", "url")).alias("last"))
    open_links = (graph["steps"].where(F.col("next_url").isNotNull() & ~F.col("next_stored"))
                  .select("scope", F.col("node").alias("last_url"), F.col("next_url").alias("url")))
    linked = (seeds.select("seed_id", "scope").join(last, "seed_id")
              .select("scope", F.col("last.url").alias("last_url"), (F.col("last.depth") + 1).alias("depth"))
              .join(open_links, ["scope", "last_url"]))
    host = url_host(F.col("url"))
    allowed = (host == F.col("scope")) | host.endswith(F.concat(F.lit("."), F.col("scope")))
    needed = (starts.unionByName(linked.select("scope", "url", "depth")).where(allowed)
              .groupBy("url").agg(F.count(F.lit(1)).alias("n_seeds"), F.min("depth").cast("int").alias("min_depth")))
    failed = (web_pages.where(~pg.is_ok()).groupBy("url")
              .agg(F.count(F.lit(1)).alias("n_failed"), F.max("fetched_at").alias("last_tried_at")))
    return (needed.join(failed, "url", "left")
            .select("url", "n_seeds", "min_depth", F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
                    "last_tried_at"))
