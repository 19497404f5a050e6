"""Book offers across scraped sites: price history and comparison.

An offer is one site's (host's) record of a title. Prices and availability are
converted as in the cleaned books, but repeats are kept, because a later record
with the same values still says that the offer stood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.lookup import AVAILABILITY_FLAGS, map_or_null
from pagesift.functions.numbers import to_number
from pagesift.functions.text import keep_price_chars, normal_form
from pagesift.functions.urls import url_host


def offer_records(cards: DataFrame) -> DataFrame:
    """Spider records with a title, their site and typed price and availability."""
    return cards.where(F.col("title") != "").select(
        url_host("page_url").alias("host"), "title", "item_seq", "scraped_at",
        to_number(keep_price_chars("price")).alias("price"),
        map_or_null("availability", AVAILABILITY_FLAGS).cast("int").alias("availability"))


def offer_history(cards: DataFrame) -> DataFrame:
    """One row per period in which an offer's price and availability stayed the same.

    All steps share the grouping by offer, so the records are shuffled once.
    Redelivered copies sort next to each other and count once.
    """
    offer = Window.partitionBy("host", "title")
    by_time = offer.orderBy("scraped_at", "item_seq")
    terms = F.struct("price", "availability")
    before = F.lag(terms).over(by_time)
    records = (offer_records(cards)
               .withColumn("_seq_before", F.lag("item_seq").over(by_time))
               .where(~F.col("item_seq").eqNullSafe(F.col("_seq_before"))))
    changed = records.withColumn("_new", (before.isNull() | ~before.eqNullSafe(terms)).cast("int"))
    order = F.struct("scraped_at", "item_seq")
    periods = (changed.withColumn("_period", F.sum("_new").over(by_time))
               .groupBy("host", "title", "_period")
               .agg(F.min(order).alias("_first"), F.first("price").alias("price"),
                    F.first("availability").alias("availability"), F.count(F.lit(1)).alias("n_records")))
    return periods.select(
        "host", "title", F.col("_first.item_seq").alias("first_item_seq"),
        F.col("_first.scraped_at").alias("valid_from"),
        F.lead("_first.scraped_at").over(offer.orderBy("_period")).alias("valid_to"),
        "price", "availability", "n_records")


def price_comparison(cards: DataFrame) -> DataFrame:
    """Per title sold on two or more sites: its current price range and the cheapest sites.

    Titles match whatever their letter case and white space. Only a site's latest
    record counts, and only if it has a price and is not out of stock.
    """
    terms = F.struct("price", "availability")
    latest = (offer_records(cards).where(F.col("host").isNotNull())
              .groupBy("host", "title")
              .agg(F.max(F.struct("scraped_at", "item_seq", terms.alias("terms"))).alias("last")))
    current = (latest.withColumn("normal_title", normal_form("title", nfkc=True))
               .where(F.col("normal_title") != "")
               .groupBy("normal_title", "host").agg(F.max("last").alias("last"))
               .select("normal_title", "host", "last.terms.*"))
    offers = current.where(F.col("price").isNotNull() & ~F.col("availability").eqNullSafe(F.lit(0)))
    compared = offers.groupBy("normal_title").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        F.collect_list(F.struct("host", "price")).alias("_offers"))
    cheapest = F.filter("_offers", lambda o: o["price"] == F.col("lowest_price"))
    return compared.where(F.col("n_hosts") >= 2).select(
        "normal_title", "n_hosts", "lowest_price", "highest_price",
        F.array_sort(F.transform(cheapest, lambda o: o["host"])).alias("cheapest_hosts"))


def price_drops(cards: DataFrame, days: int = 30) -> DataFrame:
    """Records that ask less than their offer did at any time in the ``days`` before.

    The price in force when these days began counts, too. Time is cut into spans of that
    length. Then the days before a record are the start of its own span and the end of the one
    before, from a mark set ``days`` earlier. Both minima are running ones, so an offer with
    very many records takes no longer per record than others.
    """
    span = days * 86_400_000_000
    records = (offer_records(cards).where(F.col("price").isNotNull())
               .dropDuplicates(["host", "title", "item_seq"])
               .withColumn("at", F.unix_micros(F.col("scraped_at").cast("timestamp"))))
    start = F.col("at") - F.pmod("at", F.lit(span))
    moments = records.select("host", "title", "item_seq", F.explode(F.array(
        F.struct("at", start.alias("span"), F.lit(0).alias("mark"), "price", "scraped_at"),
        F.struct((F.col("at") - span).alias("at"), (start - span).alias("span"), F.lit(1).alias("mark"),
                 F.lit(None).cast("double").alias("price"), F.lit(None).cast("timestamp").alias("scraped_at"))
    )).alias("m")).select("host", "title", "item_seq", "m.*")
    order = ["at", "mark", "item_seq"]
    in_span = Window.partitionBy("host", "title", "span")
    before = F.min("price").over(in_span.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    after_mark = F.min("price").over(in_span.orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, 0))
    in_force = F.last("price", ignorenulls=True).over(
        Window.partitionBy("host", "title").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    lowest = F.when(F.col("mark") == 0, before).otherwise(F.least(after_mark, in_force))
    return (moments.withColumn("lowest", lowest).groupBy("host", "title", "item_seq")
            .agg(F.max("scraped_at").alias("scraped_at"), F.max("price").alias("price"),
                 F.min("lowest").alias("lowest_before"))
            .where(F.col("price") < F.col("lowest_before"))
            .select("item_seq", "host", "title", "scraped_at", "price", "lowest_before"))
