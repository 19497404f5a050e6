"""Book records from the catalogue spider: item stage, cleaning and profiles.

The item stage keeps the digits and dots of a price and turns rating words into
0-5 stars. Cleaning removes rows equal to an earlier one and only then recodes
availability and parses the price, so rows that become equal afterwards both
stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.lookup import AVAILABILITY_FLAGS, RATING_WORDS, map_or_null, map_with_default
from pagesift.functions.numbers import to_number
from pagesift.functions.text import empty_to_null, keep_price_chars, normal_form
from pagesift.functions.urls import url_host
from pagesift.operators.approx import distinct_count_by_group
from pagesift.operators.dedup import drop_duplicate_rows
from pagesift.operators.profile import head_rows

BOOK_CSV_COLUMNS = ["title", "price", "availability", "rating"]
CLEAN_COLUMNS = ["first_item_seq", "title", "price", "availability", "rating"]
NUMERIC_COLUMNS = ["price", "availability", "rating"]

Stage = Callable[[DataFrame], DataFrame]


def normalize_item(items: DataFrame) -> DataFrame:
    """The item stage: price digits and dots, rating word to stars (unknown gives 0)."""
    return items.withColumns({
        "price": keep_price_chars("price"),
        "rating": map_with_default("rating", RATING_WORDS, 0).cast("int"),
    })


def apply_stages(items: DataFrame, stages: dict[Stage, int]) -> DataFrame:
    """Pass records through the registered stages in ascending priority order."""
    for stage, _ in sorted(stages.items(), key=lambda kv: kv[1]):
        items = items.transform(stage)
    return items


# The registered item stages and their priorities.
ITEM_STAGES: dict[Stage, int] = {normalize_item: 300}


def normalized_items(cards: DataFrame) -> DataFrame:
    """Every spider record (copies included) after the item stages."""
    items = cards.select("item_seq", "title", "price", "availability", "rating")
    return apply_stages(items, ITEM_STAGES).select("item_seq", *BOOK_CSV_COLUMNS)


def clean(items: DataFrame) -> DataFrame:
    """Drop rows equal to an earlier one, then recode.

    As in the books file, empty text is a missing value, and missing equals missing.
    """
    stored = items.withColumns({c: empty_to_null(c) for c in ("title", "price", "availability")})
    firsts = drop_duplicate_rows(stored, BOOK_CSV_COLUMNS, "item_seq", first_col="first_item_seq")
    return firsts.select(
        "first_item_seq", "title",
        to_number("price").alias("price"),
        map_or_null("availability", AVAILABILITY_FLAGS).cast("int").alias("availability"),
        F.col("rating").cast("int"))


def duplicate_records(cards: DataFrame) -> DataFrame:
    """Raw records grouped by their four values, with the first arrival and group size."""
    return drop_duplicate_rows(cards, ["title", "price", "rating", "availability"], "item_seq",
                               first_col="first_item_seq", count_col="n_rows")


def price_by_rating(books: DataFrame) -> DataFrame:
    return (books.groupBy("rating", "availability")
            .agg(F.count(F.lit(1)).alias("n_books"), F.count("price").alias("n_priced"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg("price").alias("avg_price")))


def title_variants(cards: DataFrame) -> DataFrame:
    """Titles that match after NFKC, space collapsing and case folding but differ raw."""
    per_title = (cards.where(F.col("title").isNotNull())
                 .groupBy("title").agg(F.count(F.lit(1)).alias("n")))
    keyed = per_title.withColumn("normal_title", normal_form("title", nfkc=True))
    grouped = keyed.groupBy("normal_title").agg(
        F.count(F.lit(1)).alias("_k"), F.sum("n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list("title")).alias("variants"))
    return grouped.where(F.col("_k") >= 2).select("normal_title", "variants", "n_rows")


def distinct_titles_by_host(cards: DataFrame, exact_below: int = 1000) -> DataFrame:
    """Records and approximately distinct titles per site host."""
    keyed = cards.select(url_host("page_url").alias("host"), "title")
    return distinct_count_by_group(keyed, "host", "title", "n_records", "approx_titles",
                                   exact_below=exact_below)


def first_rows(books: DataFrame, n: int = 5) -> DataFrame:
    return head_rows(books.select(*CLEAN_COLUMNS), ["first_item_seq"], n)
