"""Crawl and quote reports against sequential brute-force versions in plain Python."""

import collections
from urllib.parse import urlparse

import pandas as pd
import pytest

from pagesift.plans import page_jobs
from pagesift.sources.html import extract_page


@pytest.fixture(scope="module")
def corpus(sf_mid):
    pages = pd.read_parquet(f"{sf_mid}/web_pages.parquet")
    seeds = pd.read_parquet(f"{sf_mid}/crawl_seeds.parquet")
    ok = pages[(pages.status == 200) & pages.html.notna()].sort_values(["fetched_at", "page_id"])
    stored = ok.groupby("url").tail(1).set_index("url")
    return pages, seeds, stored


def _allowed(url, domain):
    host = (urlparse(url).hostname or "").lower()
    return host == domain.lower() or host.endswith("." + domain.lower())


def _walk(stored, seeds):
    """Follow next links one page at a time, as a crawler would."""
    nxt = {u: extract_page(r.html, u, ["next"])["next_url"] for u, r in stored.iterrows()}
    reached, reasons = [], {}
    for s in seeds.itertuples():
        url, depth, seen, reason = s.start_url, 0, set(), None
        if url not in stored.index:
            reason = "unstored"
        elif not _allowed(url, s.allowed_domain):
            reason = "offsite"
        while reason is None:
            seen.add(url)
            reached.append((s.seed_id, url, depth, int(stored.loc[url, "page_id"])))
            target = nxt[url]
            if target is None:
                reason = "last_page"
            elif target not in stored.index:
                reason = "unstored"
            elif not _allowed(target, s.allowed_domain):
                reason = "offsite"
            elif target in seen:
                reason = "cycle"
            else:
                url, depth = target, depth + 1
        reasons[s.seed_id] = (len(seen), reason)
    return reached, reasons


def test_pagination_matches_walk(spark, sf_mid, corpus):
    _, seeds, stored = corpus
    reached, reasons = _walk(stored, seeds)
    got = sorted(tuple(r) for r in page_jobs.follow_pagination(spark, sf_mid).collect())
    assert got == sorted(reached)
    summary = {r["seed_id"]: (r["pages"], r["end_reason"])
               for r in page_jobs.pagination_chain_summary(spark, sf_mid).collect()}
    assert summary == reasons


def test_quote_reports_match(spark, sf_mid, corpus):
    _, _, stored = corpus
    blocks = [(u, q) for u, r in stored.iterrows()
              for q in extract_page(r.html, u, ["quotes"])["quotes"]]
    counts, authors = collections.Counter(), collections.defaultdict(set)
    for _, q in blocks:
        for tag in set(q["tags"]):
            counts[tag] += 1
            if q["author"] is not None:
                authors[tag].add(q["author"])
    got = {tuple(r) for r in page_jobs.quote_tag_counts(spark, sf_mid).collect()}
    assert got == {(t, n, len(authors[t])) for t, n in counts.items()}
    top = [tuple(r) for r in page_jobs.approx_top_quote_tags(spark, sf_mid).collect()]
    assert top == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    by_author = collections.defaultdict(list)
    for url, q in blocks:
        if q["author"] is not None:
            by_author[q["author"]].append((url, q["quote"], q["tags"]))
    expected = {(a, len(b), len({q for _, q, _ in b if q is not None}), len({t for *_, tags in b for t in tags}),
                 len({u for u, *_ in b})) for a, b in by_author.items()}
    assert {tuple(r) for r in page_jobs.quotes_by_author(spark, sf_mid).collect()} == expected


def test_crawled_quotes_match_walk(spark, sf_mid, corpus):
    _, seeds, stored = corpus
    reached, _ = _walk(stored, seeds[seeds.kind == "quotes"])
    expected = sorted((u, k, str(q["quote"]), str(q["author"]), ", ".join(q["tags"])) for u in {r[1] for r in reached}
                      for k, q in enumerate(extract_page(stored.loc[u, "html"], u, ["quotes"])["quotes"], 1))
    got = page_jobs.crawl_quotes(spark, sf_mid).select("url", "quote_pos", "quote", "author", "tags").collect()
    assert sorted((r[0], r[1], str(r[2]), str(r[3]), r[4]) for r in got) == expected


def test_coverage_matches(spark, sf_mid, corpus):
    pages, seeds, stored = corpus
    reached_urls = {u for _, u, _, _ in _walk(stored, seeds)[0]}
    pages = pages.assign(host=pages.url.map(lambda u: urlparse(u).hostname),
                         ok=(pages.status == 200) & pages.html.notna())
    expected = set()
    for host, g in pages.groupby("host", dropna=False):
        ok_urls = set(g[g.ok].url)
        n_reached = len(ok_urls & reached_urls)
        expected.add((host, len(g), g.url.nunique(), len(ok_urls), n_reached, len(ok_urls) - n_reached))
    got = {tuple(r) for r in page_jobs.crawl_coverage_by_host(spark, sf_mid).collect()}
    assert got == expected


def test_depth_profile_matches_walk(spark, sf_mid, corpus):
    _, seeds, stored = corpus
    books = set(seeds[seeds.kind == "books"].seed_id)
    seen, expected = collections.defaultdict(set), set()
    for seed, url, depth, _ in _walk(stored, seeds)[0]:
        if seed in books:
            cards = extract_page(stored.loc[url, "html"], url, ["cards"])["cards"]
            new = {c["title"] for c in cards if c["title"] is not None} - seen[seed]
            seen[seed] |= new
            expected.add((seed, depth, url, len(cards), len(new), len(seen[seed])))
    assert {tuple(r) for r in page_jobs.crawl_depth_profile(spark, sf_mid).collect()} == expected


def test_frontier_matches_walk(spark, sf_mid, corpus):
    pages, seeds, stored = corpus
    last = {seed: (url, depth) for seed, url, depth, _ in _walk(stored, seeds)[0]}
    needed = collections.defaultdict(list)
    for s in seeds.itertuples():
        url, depth = last.get(s.seed_id, (None, -1))
        target = s.start_url if url is None else extract_page(stored.loc[url, "html"], url, ["next"])["next_url"]
        if target and target not in stored.index and _allowed(target, s.allowed_domain):
            needed[target].append(depth + 1)
    failed = pages.groupby("url").size()
    expected = {(u, len(d), min(d), int(failed.get(u, 0))) for u, d in needed.items()}
    assert {tuple(r)[:4] for r in page_jobs.crawl_frontier(spark, sf_mid).collect()} == expected
