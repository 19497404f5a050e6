"""Extraction from stored pages. All pages here are made up for the tests."""

import gc
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from pagesift.plans import pages as pg
from pagesift.sources import html as hx

CARD = """<article class="product_pod"><p class="star-rating {rating}"></p>
  <h3><a href="item.html" title="{title}">shortened…</a></h3>
  <p class="price_color">{price}</p>
  <p class="instock availability"> <i>ignored</i> {availability} </p></article>"""
QUOTE = """<div class="quote"><span class="text">{text}</span><small class="author">{author}</small>
  <div class="tags">Tags: {tags}</div></div>"""


def test_product_cards():
    page = "<html><body>" + CARD.format(rating="Three", title="A &amp; B, &quot;vol. 2&quot;",
                                        price="Â£1,012.50", availability="In stock") + \
        '<article class="product_pod"><h3><a href="x">no title</a></h3>' \
        '<p class="price_color">£3</p><p class="availability">\n Out of\n<b>x</b> stock </p></article>' \
        '<ul class="pager"><li class="next"><a href="page-3.html">next</a></li></ul></body></html>'
    got = hx.extract_page(page, "http://s.example/catalogue/page-2.html", ["cards", "next"])
    first, second = got["cards"]
    assert first["title"] == 'A & B, "vol. 2"' and first["price"] == "Â£1,012.50"
    assert first["rating_class"] == "star-rating Three" and first["error"] is None
    assert second["title"] is None and second["rating_class"] is None and second["error"] == "no_rating"
    assert got["next_url"] == "http://s.example/catalogue/page-3.html"


def test_card_fields_on_spark(spark):
    page = CARD.format(rating="Three", title="A", price="£1", availability="In stock") + \
        '<article class="product_pod"><p class="star-rating"></p>' \
        '<p class="availability">\n Out of\n<b>x</b> stock </p></article>'
    pages = _pages(spark, [page])
    got = pg.cards(hx.extract(pages, ["cards"]), ["page_id"]).orderBy("card_pos").collect()
    assert (got[0]["rating"], got[0]["availability"]) == ("Three", "In stock")
    assert (got[1]["rating"], got[1]["availability"], got[1]["title"]) == ("", "Out ofstock", None)


def test_quotes_and_tags():
    page = QUOTE.format(text="“A  line,\n more &amp; more.”", author=" Ann  Lee ",
                        tags='<a class="tag">life</a> <a class="tag">size-3</a>') + \
        QUOTE.format(text="only text", author="", tags="") + '<div class="quote"><b>bare</b></div>'
    quotes = hx.extract_page(page, "http://q.example/page/1/", ["quotes"])["quotes"]
    assert quotes[0] == {"quote": "“A line, more & more.”", "author": "Ann Lee",
                         "tags": ["life", "size-3"], "error": None}
    assert quotes[1]["tags"] == [] and quotes[1]["author"] == ""
    assert quotes[2]["quote"] is None and quotes[2]["error"] == "missing_field"


def test_next_link_absolute_path():
    page = '<li class="previous"><a href="/page/1/">p</a></li><li class="next"><a href="/page/3/">n</a></li>'
    assert hx.extract_page(page, "http://q.example/page/2/", ["next"])["next_url"] == "http://q.example/page/3/"


def test_tolerates_unclosed_tags_and_script():
    page = ("<html><body><p>one<p>two <b>bold<script>if (a < b) { x = '</p>'; }</script>"
            '<table class="wikitable sortable"><tr><th>Rank</th><th>Name</th></tr>'
            "<tr><td>1<td>Acme<sup>[3]</sup></tr><tr><td>2</td></tr></table></body></html>")
    tables = hx.extract_page(page, "http://x.example/", ["tables"])["tables"]
    assert tables[0]["headers"] == ["Rank", "Name"]
    assert tables[0]["rows"] == [["1", "Acme[3]"], ["2"]]


def _pages(spark, bodies):
    rows = [(i + 1, f"http://lists.example/{i}", datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, status int, html string")


def test_tables_by_class_index_and_records(spark):
    extra = '<table class="infobox"><tr><th>Compiled</th></tr></table>'
    t24 = ('<table class="wikitable sortable"><tr><th>Rank</th><th>Revenue<br>(billions US$)</th>'
           '<th>Name</th></tr><tr><td>1</td><td> 12.5 </td><td>Acme[1]</td></tr>'
           "<tr><td>2</td><td>3</td></tr></table>")
    t23 = '<table class="wikitable"><tr><th>Rank</th></tr><tr><td>7</td></tr></table>'
    other = '<table class="wikitable sortable plainrowheaders"><tr><th>X</th></tr></table>'
    pages = _pages(spark, [extra + t24 + t23, other + t23])
    tables = pg.parsed_tables(pages)
    by_class = {r["page_id"]: r for r in pg.table_by_class(tables, "wikitable sortable").collect()}
    assert list(by_class) == [1]
    assert by_class[1]["headers"] == ["Rank", "Revenue(billions US$)", "Name"]
    by_index = {r["page_id"]: r["headers"] for r in pg.table_by_index(tables, 1).collect()}
    assert by_index == {1: ["Rank", "Revenue(billions US$)", "Name"], 2: ["Rank"]}
    records = pg.table_records(pg.table_by_class(tables, "wikitable sortable")).orderBy("seq").collect()
    assert records[0]["record"] == {"Rank": "1", "Revenue(billions US$)": "12.5", "Name": "Acme[1]"}
    assert records[1]["record"] is None and records[1]["error"] == "width"
    cleaned = pg.clean_extracted_2024(tables).collect()
    assert len(cleaned) == 1 and cleaned[0]["revenue"] == 12.5 and cleaned[0]["industry"] is None


def test_extraction_survives_repartitioning(spark):
    bodies = [CARD.format(rating=r, title=f"t{i}", price=f"£{i}.00", availability="In stock")
              for i, r in enumerate(["One", "two", "Five", "", "Three"])]
    pages = _pages(spark, bodies)
    one = hx.extract(pages.coalesce(1), ["cards"]).select("page_id", F.explode("cards")).collect()
    many = hx.extract(pages.repartition(5), ["cards"]).select("page_id", F.explode("cards")).collect()
    assert sorted(map(str, one)) == sorted(map(str, many)) and len(one) == 5


def test_allowed_domains_match_label_boundaries(spark):
    rows = [(1, "http://s1.p0.Readnook.example/a"), (2, "http://p0.myreadnook.example/b"),
            (3, "http://readnook.example/c"), (4, "http://p0.readnook.example.evil/d")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    seeds = spark.createDataFrame([("readnook.example",), ("p0.readnook.example",)], "allowed_domain string")
    got = {r["page_id"]: r["domain"] for r in pg.allowed_fetches(pages, seeds).collect()}
    assert got == {1: "p0.readnook.example", 3: "readnook.example"}


def test_well_formed_pages_read_as_by_the_tokenizer():
    pages = [
        "text &amp; more<p CLASS='a  b' id=\"x&lt;y\" hidden>one<p>two<br/><!-- note -->three</p>",
        '<!DOCTYPE html><title>A &gt; B</title><script type="t">if (a < b) write("</p>&amp;")</script><ul><li>1<li>2</ul>',
        "<style>p > a {}</style><table><tr><th>h<td>1<tr><td>2</table><textarea>&lt;b</textarea> end &amp",
    ]

    def as_tuples(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [as_tuples(c) for c in node.children])

    for page in pages:
        slow = hx._TreeBuilder()
        slow.feed(page)
        slow.close()
        assert as_tuples(hx._build_well_formed(page)) == as_tuples(slow.root)
    for page in ("<a b=c>", "1 < 2", "<script>a", "<p", "<!-- a -- b -->", "<iframe>x</iframe>"):
        assert hx._build_well_formed(page) is None


def test_a_page_leaves_nothing_to_the_garbage_collector():
    page = "<p a=b>" + CARD.format(rating="One", title="T", price="£1", availability="In stock") * 50
    hx.extract_page(page, "http://a.example/", ["cards"])
    gc.collect()
    gc.disable()
    try:
        assert len(hx.extract_page(page, "http://a.example/", ["cards"])["cards"]) == 50
        assert gc.collect() < 50
    finally:
        gc.enable()


def test_a_page_is_searched_once_for_all_kinds_of_records(monkeypatch):
    card = CARD.format(rating="One", title="T", price="£1", availability="In stock")
    page = card * 3 + "<div class='quote'><b class='text'>q</b></div><table><tr><th>h</table><li class='next'><a href='/2'>"
    searched, descendants = [], hx.Element.descendants
    monkeypatch.setattr(hx.Element, "descendants", lambda el: searched.append(el.tag) or descendants(el))
    got = hx.extract_page(page, "http://a.example/", hx.KINDS)
    assert (len(got["cards"]), len(got["quotes"]), len(got["tables"]), got["next_url"]) == (3, 1, 1, "http://a.example/2")
    assert (searched.count("#document"), searched.count("article")) == (1, 3)


def test_tasks_take_few_pages_at_once():
    sent = [pa.RecordBatch.from_pydict({"page_id": list(range(n))}) for n in (1234, 0, 7)]
    taken = list(hx.few_at_once(sent))
    assert max(batch.num_rows for batch in taken) <= hx.PAGES_AT_ONCE
    assert [k for batch in taken for k in batch.column("page_id").to_pylist()] == [*range(1234), *range(7)]
