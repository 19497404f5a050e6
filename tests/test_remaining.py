"""Queries without a SQL statement: brute-force, round-trip and held-out checks."""

from datetime import datetime

import pandas as pd

from pagesift.functions.udf import apply_scalar, name_initials
from pagesift.plans import books as bk
from pagesift.plans import company_jobs, company_reports, page_jobs, patient_jobs, report_jobs
from pagesift.plans import pages as pg
from pagesift.plans import risk_model
from pagesift.sources.html import extract_page


def test_risk_scores_rank_held_out_lines(spark, sf_mid):
    scores = patient_jobs.diabetes_risk_scores(spark, sf_mid)
    assert risk_model.auc(scores) >= 0.85
    pdf = scores.toPandas()
    assert (pdf.line_no % 10 == 0).all() and pdf.score.between(0, 1).all()
    loaded = patient_jobs.loaded(spark, sf_mid).toPandas()
    held = loaded[loaded.line_no % 10 == 0]
    assert len(pdf) == len(held)
    keyed = held.merge(pdf, on=["source_file", "line_no"])
    features = ["gender", "age", "hypertension", "heart_disease", "smoking_history", "bmi",
                "HbA1c_level", "blood_glucose_level"]
    spread = keyed.groupby(features, dropna=False).score.agg(lambda s: s.max() - s.min())
    assert (spread < 1e-12).all()


def test_book_crawl_matches_walk(spark, sf_mid):
    reached = page_jobs.follow_pagination(spark, sf_mid).toPandas()
    seeds = pd.read_parquet(f"{sf_mid}/crawl_seeds.parquet")
    pages = pd.read_parquet(f"{sf_mid}/web_pages.parquet").set_index("page_id")
    books = reached.merge(seeds[seeds.kind == "books"][["seed_id"]], on="seed_id")
    expected = []
    for url, page_id in books[["url", "page_id"]].drop_duplicates().itertuples(index=False):
        for i, c in enumerate(extract_page(pages.loc[page_id, "html"], url, ["cards"])["cards"]):
            price = None if c["price"] is None else "".join(ch for ch in c["price"] if ch.isdecimal() or ch == ".")
            word = None if c["rating_class"] is None else c["rating_class"].replace("star-rating", "").strip()
            rating = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}.get(word, 0)
            parts = c["availability_parts"]
            availability = None if parts is None else "".join(t.strip() for t in parts).strip()
            expected.append((url, i + 1, c["title"], price, availability, rating))
    got = [tuple(r) for r in page_jobs.crawl_book_catalogue(spark, sf_mid).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_title_variants_use_nfkc_and_case_folding(spark):
    # Made-up titles: ligature, full-width letters, sharp s and padding.
    cards = spark.createDataFrame([
        (1, "ﬁre  Tale", "x"), (2, "FIRE TALE", "x"), (3, "Ｆire tale ", "x"), (4, "Straße", "x"),
        (5, "STRASSE", "x"), (6, "Other", "x"), (7, None, "x"), (8, "FIRE TALE", "x")],
        "item_seq bigint, title string, page_url string")
    got = {r["normal_title"]: (r["variants"], r["n_rows"]) for r in bk.title_variants(cards).collect()}
    assert got == {"fire tale": (sorted(["ﬁre  Tale", "FIRE TALE", "Ｆire tale "]), 4),
                   "strasse": (["STRASSE", "Straße"], 2)}


def test_caller_function_applies_to_every_value(spark, sf_mid):
    rows = company_jobs.apply_scalar_function(spark, sf_mid).collect()
    assert all(r["initials"] == name_initials(r["name"]) for r in rows)
    df = spark.createDataFrame([("a",), (None,), ("bcd",)], "s string")
    got = [r[0] for r in df.select(apply_scalar("s", lambda v: None if v is None else len(v), "int")).collect()]
    assert got == [1, None, 3]


def test_ranking_tables_and_named_reports(spark, sf_mid):
    # A made-up ranking page: an extra table first, a ragged 2024 row, both lists.
    html = ('<table class="infobox"><tr><th>x</th></tr></table>'
            '<table class="wikitable sortable"><tr><th>Rank</th><th>Name</th></tr>'
            '<tr><td>1</td><td>A</td></tr><tr><td>2</td></tr></table>'
            '<table class="wikitable"><tr><th>Rank</th><th>Name</th></tr><tr><td>9</td><td>B</td></tr></table>')
    pages = spark.createDataFrame([(1, "http://l.example/x", datetime(2026, 1, 1), 200, html)],
                                  "page_id bigint, url string, fetched_at timestamp, status int, html string")
    rows = {(r["list"], r["row_pos"]): r for r in pg.ranking_table_rows(pg.parsed_tables(pages)).collect()}
    assert rows[("2024", 1)]["cells"] == ["1", "A"] and rows[("2024", 2)]["error"] == "width"
    # The 2023 list is taken by position (second table), so the extra table
    # before the lists shifts it onto the 2024 table.
    assert rows[("2023", 1)]["cells"] == ["1", "A"] and rows[("2023", 2)]["error"] == "width"
    named = report_jobs.run_report(spark, sf_mid, "top_by_revenue").collect()
    direct = company_reports.REPORTS["top_by_revenue"](*company_jobs.warehouse(spark, sf_mid)).collect()
    assert named == direct and len(named) == 10
    assert set(report_jobs.report_names()) >= {"top_by_revenue", "patients_by_gender"}
