"""Crawls over stored pages. All pages and seeds here are made up for the tests."""

from datetime import datetime, timedelta

from pagesift.operators.pagination import reach
from pagesift.plans import crawl as cr
from pagesift.session import work_dir
from pagesift.sources.parse_log import parsed_pages
from pagesift.sources.storage import write_once

SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"


def _page(next_href=None):
    pager = f'<li class="next"><a href="{next_href}">next</a></li>' if next_href else ""
    return f"<html><body><ul>{pager}</ul></body></html>"


def _crawl(spark, pages, seeds):
    web = spark.createDataFrame(pages, SCHEMA)
    seed_df = spark.createDataFrame(seeds, "seed_id bigint, kind string, start_url string, allowed_domain string")
    out = work_dir(spark, "test_crawl")
    parsed = parsed_pages(web, ["next"], f"{out}/parsed")
    graph = cr.link_graph(web, seed_df, parsed)
    reached = cr.follow(graph, f"{out}/rounds")
    return reached, cr.chain_summary(graph, reached), graph, out


def test_chains_end_for_each_reason(spark):
    t = datetime(2026, 1, 1)
    pages = [
        (1, "http://a.site.example/1", t, 200, _page("2")),
        (2, "http://a.site.example/2", t, 200, _page("/1")),            # back to the start: cycle
        (3, "http://b.site.example/1", t, 200, _page("missing")),       # unstored target
        (4, "http://c.site.example/1", t, 200, _page("http://other.example/x")),  # leaves the domain
        (5, "http://other.example/x", t, 200, _page()),
        (6, "http://d.site.example/1", t, 200, _page("2")),
        (7, "http://d.site.example/2", t, 500, None),                   # failed fetch: not stored
        (8, "http://e.site.example/1", t, 200, _page("2")),
        (9, "http://e.site.example/2", t, 200, _page()),                # last page
        (10, "http://e.site.example/2", t - timedelta(days=1), 200, _page("1")),  # older refetch
    ]
    seeds = [(1, "books", "http://a.site.example/1", "site.example"),
             (2, "books", "http://b.site.example/1", "site.example"),
             (3, "books", "http://c.site.example/1", "SITE.example"),
             (4, "books", "http://d.site.example/1", "site.example"),
             (5, "books", "http://e.site.example/1", "site.example"),
             (6, "books", "http://nowhere.site.example/1", "site.example"),
             (7, "books", "http://other.example/x", "site.example")]
    reached, summary, _, _ = _crawl(spark, pages, seeds)
    got = {(r["seed_id"], r["url"], r["depth"], r["page_id"]) for r in reached.collect()}
    assert (1, "http://a.site.example/2", 1, 2) in got and (5, "http://e.site.example/2", 1, 9) in got
    assert sum(1 for g in got if g[0] == 1) == 2
    reasons = {r["seed_id"]: (r["pages"], r["end_reason"]) for r in summary.collect()}
    assert reasons == {1: (2, "cycle"), 2: (1, "unstored"), 3: (1, "offsite"), 4: (1, "unstored"),
                       5: (2, "last_page"), 6: (0, "unstored"), 7: (0, "offsite")}


def test_long_chain_depths(spark):
    t = datetime(2026, 1, 1)
    n = 37
    pages = [(i, f"http://s.example/p{i}", t, 200, _page(f"p{i + 1}" if i < n else None))
             for i in range(1, n + 1)]
    reached, summary, _, _ = _crawl(spark, pages, [(1, "books", "http://s.example/p5", "s.example")])
    depths = sorted(r["depth"] for r in reached.collect())
    assert depths == list(range(n - 4))
    assert summary.first()["max_depth"] == n - 5


def test_resume_from_finished_rounds(spark):
    steps = spark.createDataFrame([("d", f"u{i}", f"u{i + 1}" if i < 20 else None) for i in range(21)],
                                  "scope string, node string, nxt string")
    seeds = spark.createDataFrame([(1, "d", "u0")], "seed_id bigint, scope string, start string")
    state = work_dir(spark, "test_resume")
    first = sorted(tuple(r) for r in reach(seeds, steps, state).collect())
    again = sorted(tuple(r) for r in reach(seeds, steps, state).collect())
    assert first == again and len(first) == 21


def _catalogue(cards):
    body = "".join(
        f'<article class="product_pod"><p class="star-rating Two"></p><h3><a title="{t}">x</a></h3>'
        f'<p class="price_color">{p}</p><p class="availability">{a}</p></article>' for t, p, a in cards)
    return f"<html><body>{body}</body></html>"


def test_refetch_price_changes(spark):
    from pagesift.plans import crawl
    from pagesift.sources import html as hx
    t = datetime(2026, 1, 1)
    web = spark.createDataFrame([
        (1, "http://s.example/p1", t, 200, _catalogue([("A", "£1", "In stock"), ("B", "£2", "In stock")])),
        (2, "http://s.example/p1", t + timedelta(hours=2), 200,
         _catalogue([("A", "£1", "Out of stock"), ("C", "£3", "In stock")])),
        (3, "http://s.example/p1", t + timedelta(hours=1), 500, None),
        (4, "http://s.example/p2", t, 200, _catalogue([("D", "£4", "In stock")])),
    ], SCHEMA)
    pairs = crawl.first_last_fetches(web)
    parsed = hx.extract(web.where("status = 200"), ["cards"], ["page_id"])
    got = {(r["title"], r["change"]) for r in crawl.card_changes(parsed, pairs).collect()}
    assert got == {("A", "availability"), ("B", "removed"), ("C", "added")}


def test_catalogue_by_seed(spark):
    t = datetime(2026, 1, 1)
    pages = [(1, "http://s.example/p1", t, 200, _catalogue([("A", "£1.50", "In stock")]) .replace(
                 "</body>", '<li class="next"><a href="p2">n</a></li></body>')),
             (2, "http://s.example/p2", t, 200, _catalogue([("A", "£2.50", "In stock"), ("B", "£", "x")]))]
    reached, _, graph, out = _crawl(spark, pages, [(1, "books", "http://s.example/p1", "s.example")])
    web = spark.createDataFrame(pages, SCHEMA)
    parsed = parsed_pages(web, ["cards", "next"], f"{out}/parsed_cards")
    row = cr.catalogue_by_seed(graph, reached, parsed).first()
    assert (row["pages"], row["cards"], row["distinct_titles"], row["priced_cards"]) == (2, 3, 2, 2)
    assert (row["min_price"], row["max_price"]) == (1.5, 2.5)


def test_link_steps_read_no_page_bodies(spark, tmp_path, monkeypatch):
    """The stored pages are found once; the steps are built from them. The page is made up for the test."""
    read = {}

    def recorded(session, folder, build):
        read[folder.rsplit("/", 1)[1]] = build().inputFiles()
        return write_once(session, folder, build)

    monkeypatch.setattr(cr, "write_once", recorded)
    at = str(tmp_path / "pages")
    spark.createDataFrame([(1, "http://a.example/1", datetime(2024, 1, 1), 200, '<li class="next"><a href="2">n</a></li>')],
                          "page_id long, url string, fetched_at timestamp, status int, html string").write.parquet(at)
    pages = spark.read.parquet(at)
    seeds = spark.createDataFrame([(1, "books", "http://a.example/1", "a.example")],
                                  "seed_id long, kind string, start_url string, allowed_domain string")
    graph = cr.link_graph(pages, seeds, parsed_pages(pages, ["next"], str(tmp_path / "log")), str(tmp_path / "graph"))
    assert [r["next_url"] for r in graph["steps"].collect()] == ["http://a.example/2"]
    assert any(at in file for file in read["stored"]) and not any(at in file for file in read["steps"])
