"""The lasting quote library and the search for companies stored twice, on made-up rows."""

import random
from datetime import datetime

from pagesift.plans.company_matches import split_companies
from pagesift.plans.quote_library import QuoteLibrary, load_quotes

PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"


def _page(page_id, url, day, quotes):
    html = "".join(f'<div class="quote"><span class="text">{quote}</span><small class="author">{author}</small>'
                   + "".join(f'<a class="tag">{tag}</a>' for tag in tags) + "</div>" for quote, author, tags in quotes)
    return page_id, f"http://a.example/{url}", datetime(2026, 1, day), 200, html


def test_library_grows_fetch_after_fetch(spark, tmp_path):
    first = [_page(1, "one", 5, [("Be  kind", "Ann Lee", ["b", "a"]), ("", "Ann Lee", []), ("Lost", "", [])]),
             _page(2, "two", 3, [("BE KIND", "ann lee", ["c", "a"]), ("Be kind", "Bo", [])])]
    later = [_page(3, "two", 9, [("be kind", "Ann Lee", []), ("New", "Cy", ["a"])])]

    def load(pages, step):
        rows = load_quotes(spark, str(tmp_path / "library"), spark.createDataFrame(pages, PAGES), str(tmp_path / step))
        return {(r["quote"].lower().replace("  ", " "), r["author"]): r for r in rows.collect()}

    one = load(first, "one")
    kind = one["be kind", "Ann Lee"]
    assert len(one) == 2 and kind["tags"] == ["a", "b", "c"] and kind["n_pages"] == 2
    assert (kind["first_seen_at"].day, kind["last_seen_at"].day) == (3, 5)
    assert 0 < kind["quote_id"] < one["be kind", "Bo"]["quote_id"] and one["be kind", "Bo"]["tags"] == []
    assert load(first, "again") == one
    two = load(first + later, "two")
    assert two["be kind", "Bo"] == one["be kind", "Bo"] and two["new", "Cy"]["quote_id"] > one["be kind", "Bo"]["quote_id"]
    assert two["be kind", "Ann Lee"]["last_seen_at"].day == 9 and two["be kind", "Ann Lee"]["n_pages"] == 2
    assert two["be kind", "Ann Lee"]["quote_id"] == kind["quote_id"]
    aside = QuoteLibrary(spark, str(tmp_path / "library")).store.read("set_aside").collect()
    assert sorted(tuple(r) for r in aside) == [(1, 2, "quote"), (1, 3, "author")]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_matches_equal_a_comparison_of_all_names(spark):
    draw = random.Random(2)
    names = sorted({"".join(draw.choice("abé") for _ in range(draw.randrange(1, 10))) for _ in range(240)})
    rows = [(k, name if k % 4 else f"{name.upper()} [3][12]", "Steel", None, 2023 + k % 2) for k, name in enumerate(names)]
    both = [(1000, "abab", "Steel", None, 2023), (1000, "abab", "Steel", None, 2024)]
    facts = spark.createDataFrame(rows + both, "company_id long, name string, industry string, headquarters string, year int")
    expected = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            shorter = min(len(a), len(b))
            if i % 2 == 0 and j % 2 and _edits(a, b) <= (0 if shorter < 3 else 1 if shorter < 6 else 2):
                expected[rows[i][1], rows[j][1]] = _edits(a, b)
    got = split_companies(facts).collect()
    assert {(r["name_2023"], r["name_2024"]): r["edits"] for r in got} == expected and len(got) == len(expected) > 20
    assert all(r["same_industry"] and r["same_headquarters"] is None for r in got)
    assert split_companies(facts.limit(0)).count() == 0
