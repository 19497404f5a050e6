"""Views, table functions and files through which others use the results."""

from pagesift.functions.page_records import register_page_function, register_page_functions
from pagesift.plans import company_jobs, company_reports, crawl, page_jobs
from pagesift.session import read_table, work_dir
from pagesift.sources.csv import write_csv
from pagesift.sources.html import extract


def test_sql_calls_functions_on_pages(spark, sf_small):
    read_table(spark, sf_small, "web_pages").where("status = 200").createOrReplaceTempView("fetched_pages")
    register_page_functions(spark)
    cards = spark.sql("SELECT p.page_id, c.* FROM fetched_pages p, LATERAL product_cards(p.html, p.url) c")
    expected = page_jobs.extract_product_cards(spark, sf_small).select(*cards.columns)
    assert expected.count() > 0 and cards.exceptAll(expected).isEmpty() and expected.exceptAll(cards).isEmpty()
    register_page_function(spark, "page_size", lambda html, url: [(url, len(html))], "page string, size int")
    assert spark.sql("SELECT * FROM page_size('abc', 'u')").collect() == [("u", 3)]
    assert spark.sql("SELECT * FROM page_size(CAST(NULL AS STRING), 'u')").isEmpty()


def test_views_that_exist_stay(spark, sf_small):
    for name in ("companies", "financial_data", "yoy_comparison", "industry_summary"):
        spark.catalog.dropTempView(name)
    spark.range(3).createTempView("companies")
    companies, facts = company_jobs.warehouse(spark, sf_small)
    assert spark.table("companies").columns == ["id"]
    assert spark.table("industry_summary").count() == company_reports.industry_summary(companies, facts).count() > 0
    assert company_jobs.top_by_revenue(spark, sf_small).count() == 10
    spark.catalog.dropTempView("companies")


def test_large_exports_have_several_files(spark):
    path = work_dir(spark, "test_csv_parts")
    write_csv(spark.range(0, 100, 1, 1), path, rows_per_file=30)
    assert len(spark.read.text(path).inputFiles()) == 4


def test_crawled_cards_without_a_rating_are_listed(spark):
    # A made-up catalogue page: the second card has no rating.
    card = '<article class="product_pod">{}<h3><a title="{}">x</a></h3><p class="price_color">£1</p></article>'
    html = card.format('<p class="star-rating One"></p>', "A") + card.format("", "B")
    pages = spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")
    flagged = crawl.flagged_cards(extract(pages, ["cards"]), pages.select("page_id"))
    assert [tuple(r) for r in flagged.collect()] == [("http://a.example/", 2, "B", "no_rating")]
