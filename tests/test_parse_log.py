"""Pages are parsed once and never move. All pages are made up for the tests."""

from pyspark.sql import functions as F

from pagesift.operators.sieve import sieved
from pagesift.sources.parse_log import added_folders, parse_chosen, parsed_pages

PAGE = '<li class="next"><a href="{}">next</a></li>'
SCHEMA = "page_id long, url string, status int, html string"


def _pages(spark, ids):
    return spark.createDataFrame([(k, f"http://a.example/{k}", 200 if k % 5 else 500, PAGE.format(k + 1)) for k in ids], SCHEMA)


def _moved_columns(plan):
    """Names of all columns that cross an exchange in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    found = {c.split("#")[0] for c in plan.output().mkString(",").split(",")} if "Exchange" in plan.nodeName() else set()
    children = plan.children()
    return found.union(*[_moved_columns(children.apply(k)) for k in range(children.size())])


def test_only_new_fetches_are_parsed(spark, tmp_path):
    log = str(tmp_path / "log")
    assert parsed_pages(_pages(spark, range(1, 12)), ["next"], log).count() == 9
    again = parsed_pages(_pages(spark, range(1, 12)), ["next"], log)
    assert again.count() == 9 and len(added_folders(spark, log)) == 1
    # Page 12 is new, page 15 failed.
    later = parsed_pages(_pages(spark, [*range(1, 13), 15]), ["next"], log)
    assert {r["page_id"]: r["next_url"] for r in later.collect()} == {
        k: f"http://a.example/{k + 1}" for k in range(1, 13) if k % 5}
    sizes = sorted(spark.read.parquet(folder).count() for folder in added_folders(spark, log))
    assert sizes == [1, 9]


def test_chosen_pages_are_parsed_where_they_are_read(spark, tmp_path):
    _pages(spark, range(1, 2000)).write.parquet(str(tmp_path / "pages"))
    spark.range(1, 2000, 97).select(F.col("id").alias("page_id")).write.parquet(str(tmp_path / "ids"))
    pages, ids = spark.read.parquet(str(tmp_path / "pages")), spark.read.parquet(str(tmp_path / "ids"))
    found = parse_chosen(pages, ids, ["next"], ["page_id"])
    moved = _moved_columns(found._jdf.queryExecution().executedPlan())
    assert "page_id" in moved and "html" not in moved
    assert {r["page_id"] for r in found.collect()} == {k for k in range(1, 2000, 97) if k % 5}


def test_sieve_loses_no_chosen_row_and_stops_most_others(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    for n in (0, 3, 5000):
        ids = spark.range(n).select((F.col("id") * 31 + 1).alias("key"))
        passed = sieved(rows, ids, "key")
        assert passed.join(ids, "key", "left_semi").count() == n
        assert passed.count() <= n + 2000
