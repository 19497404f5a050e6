"""Table functions that turn a page into records, for use from SQL."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from pagesift.sources.html import extract_page

# Executors need only PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_SCHEMA = "card_pos int, title string, price string, rating string, availability string"


def register_page_function(spark: SparkSession, name: str, records: Callable[[str, str], Iterable[tuple]],
                           schema: str) -> None:
    """Let SQL call a Python function on pages.

    ``records`` takes a page's HTML and URL and returns rows that fit ``schema``. Afterwards this works::

        SELECT p.page_id, r.* FROM web_pages p, LATERAL name(p.html, p.url) r

    Pages without a body have no records, and the function isn't called for them.
    """
    class Records:
        def eval(self, html: str, url: str) -> Iterator[tuple]:
            if html is not None:
                yield from records(html, url)

    spark.udtf.register(name, udtf(Records, returnType=schema))


def product_cards(html: str, url: str) -> Iterator[tuple]:
    """The product cards of a catalogue page, in page order."""
    for position, card in enumerate(extract_page(html, url or "", ["cards"])["cards"], 1):
        rating = card["rating_class"]
        parts = card["availability_parts"]
        yield (position, card["title"], card["price"],
               None if rating is None else rating.replace("star-rating", "").strip(),
               None if parts is None else "".join(part.strip() for part in parts))


def register_page_functions(spark: SparkSession) -> None:
    """Register ``product_cards(html, url)``."""
    register_page_function(spark, "product_cards", product_cards, CARD_SCHEMA)
