"""Price history and comparison of book offers, on made-up records."""

import random
from datetime import datetime, timedelta

from pagesift.plans import offers

SCHEMA = "item_seq long, page_url string, scraped_at timestamp, title string, price string, availability string"


def _cards(spark, rows):
    return spark.createDataFrame(
        [(seq, f"http://{host}/p", datetime(2026, 1, day), title, price, stock)
         for seq, host, day, title, price, stock in rows], SCHEMA)


def test_history_splits_at_changes(spark):
    rows = [(1, "A.example", 1, "T", "£5.00", "In stock"), (2, "a.example", 2, "T", "5.00", "In stock"),
            (2, "a.example", 2, "T", "5.00", "In stock"), (3, "a.example", 3, "T", None, None),
            (4, "a.example", 4, "T", "", None), (5, "a.example", 5, "T", "5", "In stock"),
            (6, "a.example", 5, None, "5", "In stock"), (7, "a.example", 5, "", "5", "In stock")]
    got = sorted((r["first_item_seq"], r["valid_to"] and r["valid_to"].day, r["price"], r["n_records"])
                 for r in offers.offer_history(_cards(spark, rows)).collect())
    assert got == [(1, 3, 5.0, 2), (3, 5, None, 2), (5, None, 5.0, 1)]


def test_comparison_takes_only_current_offers(spark):
    rows = [(1, "a.example", 1, "My  Book", "5", "In stock"), (2, "b.example", 1, "my book", "5", None),
            (3, "c.example", 1, "MY BOOK", "1", "In stock"), (4, "c.example", 2, "My Book", "1", "Out of stock"),
            (5, "d.example", 1, "My Book", "9", "In stock"), (5, "d.example", 1, "My Book", "9", "In stock"),
            (6, "a.example", 1, "Alone", "2", "In stock"), (7, "a.example", 1, " ", "2", "In stock"),
            (8, "b.example", 1, " ", "2", "In stock")]
    got = [tuple(r) for r in offers.price_comparison(_cards(spark, rows)).collect()]
    assert got == [("my book", 3, 5.0, 9.0, ["a.example", "b.example"])]


def test_price_drops_equal_a_search_through_all_earlier_records(spark):
    draw, begin, month = random.Random(4), datetime(2026, 1, 1), timedelta(days=30)
    rows = [(seq, f"http://{draw.choice('ab')}.example/p", begin + timedelta(days=draw.randrange(150)),
             draw.choice([*"TUVWXYZ", None, ""]), draw.choice(["£4", "5", "6.5", "7", "8", "9", None]), None) for seq in range(400)]
    drops = {}
    for seq, url, at, title, price, _ in rows:
        earlier = sorted((r[2], r[0], float(r[4].strip("£"))) for r in rows
                         if title and r[4] and r[1] == url and r[3] == title and (r[2], r[0]) < (at, seq))
        in_force = [p for t, _, p in earlier if at - t >= month][-1:] + [p for t, _, p in earlier if at - t < month]
        if price and in_force and float(price.strip("£")) < min(in_force):
            drops[seq] = min(in_force)
    got = offers.price_drops(spark.createDataFrame(rows + rows[::7], SCHEMA)).collect()
    assert {r["item_seq"]: r["lowest_before"] for r in got} == drops and len(got) == len(drops) > 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert offers.offer_history(none).count() == 0 and offers.price_comparison(none).count() == 0
    assert offers.price_drops(none).count() == 0
