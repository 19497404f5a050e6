"""Spider records: item stage, cleaning, CSV round trip and profiles."""

from pagesift.operators import profile
from pagesift.plans import book_jobs
from pagesift.plans import books as bk
from pagesift.session import work_dir
from pagesift.sources.csv import read_csv_by_header, write_csv

CARDS = "item_seq bigint, title string, price string, rating string, availability string"


def test_dedupe_happens_before_recoding(spark):
    # Made-up records: the last two only become equal after recoding.
    cards = spark.createDataFrame([
        (1, "A", "£5.00", "One", "In stock"),
        (2, "A", "£5.00", "One", "In stock"),
        (3, "B", "£1.2.3", "three", "In stock (3 available)"),
        (4, "B", "£1.2.3", "three", " In stock"),
        (5, None, None, None, None),
        (6, None, None, None, None),
    ], CARDS)
    books = {r["first_item_seq"]: r for r in bk.clean(bk.normalized_items(cards)).collect()}
    assert sorted(books) == [1, 3, 4, 5]
    assert books[1]["price"] == 5.0 and books[1]["availability"] == 1 and books[1]["rating"] == 1
    assert books[3]["price"] is None and books[3]["availability"] is None and books[3]["rating"] == 0
    assert books[5]["rating"] == 0


def test_csv_round_trip_keeps_text(spark):
    # Made-up titles with quotes, commas, ampersands, non-Latin letters and padding.
    cards = spark.createDataFrame([
        (1, 'He said "hi", & left', "£1.00", "One", " In stock"),
        (2, "Ünïcode — 東京", "", "Two", ""),
        (3, None, None, None, None),
    ], CARDS)
    items = bk.normalized_items(cards)
    path = work_dir(spark, "test_books_csv")
    write_csv(items.orderBy("item_seq"), path, bk.BOOK_CSV_COLUMNS)
    back = read_csv_by_header(spark, path, bk.BOOK_CSV_COLUMNS, {"rating": "int"}).collect()
    assert sorted(back, key=lambda r: str(r)) == sorted([
        ('He said "hi", & left', "1.00", " In stock", 1),
        ("Ünïcode — 東京", None, None, 2),
        (None, None, None, 0)], key=lambda r: str(r))


def test_null_profile(spark, sf_small):
    books = book_jobs.clean_books_table(spark, sf_small)
    counts = {r["column"]: r["missing"] for r in profile.null_counts(books, bk.BOOK_CSV_COLUMNS).collect()}
    pdf = books.toPandas()
    assert counts == {c: int(pdf[c].isna().sum()) for c in bk.BOOK_CSV_COLUMNS}
    summary = profile.null_summary(profile.null_counts(books, bk.BOOK_CSV_COLUMNS)).first()
    assert summary["total_missing"] == sum(counts.values())
    assert summary["has_missing"] == (sum(counts.values()) > 0)


def test_first_rows_in_arrival_order(spark, sf_small):
    rows = book_jobs.first_book_rows(spark, sf_small).collect()
    seqs = [r["first_item_seq"] for r in rows]
    assert len(rows) == 5 and seqs == sorted(seqs)


def test_distinct_titles_exact_when_small(spark, sf_mid):
    cards = book_jobs.cards(spark, sf_mid).toPandas()
    cards["host"] = cards.page_url.str.extract(r"//([^/:]+)")[0].str.lower()
    exact = cards.dropna(subset=["title"]).groupby("host").title.nunique()
    got = {r["host"]: r for r in book_jobs.approx_distinct_titles_by_host(spark, sf_mid).collect()}
    for host, count in exact.items():
        estimate = got[host]["approx_titles"]
        assert estimate == count if count < 100 else abs(estimate - count) <= 0.05 * count
    assert sum(r["n_records"] for r in got.values()) == len(cards)
