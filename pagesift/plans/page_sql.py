"""The fetch-history jobs as plain SQL over ``web_pages`` and ``crawl_seeds``.

Standard SQL (DuckDB dialect), written independently of the Spark jobs; the
tests run both and compare.
"""

_OK = "(status = 200 AND html IS NOT NULL)"
_HOST = r"lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1))"

LATEST_PAGE_SNAPSHOT = f"""
SELECT url,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE {_OK}) AS page_id,
       max(fetched_at) FILTER (WHERE {_OK}) AS fetched_at,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE NOT {_OK} OR html IS NULL) AS n_failed
FROM web_pages GROUP BY url
"""

PAGE_REFETCH_CHANGES = f"""
SELECT url, count(*) AS n_ok, count(DISTINCT html) AS n_bodies, count(DISTINCT html) > 1 AS changed,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM web_pages WHERE {_OK} GROUP BY url HAVING count(*) >= 2
"""

FILTER_ALLOWED_DOMAINS = f"""
SELECT page_id, url, arg_max(domain, length(domain)) AS domain
FROM (SELECT page_id, url, {_HOST} AS host FROM web_pages) p
JOIN (SELECT DISTINCT lower(allowed_domain) AS domain FROM crawl_seeds) d
  ON p.host = d.domain OR p.host LIKE '%.' || d.domain
GROUP BY page_id, url
"""

STREAM_HOST_FETCH_COUNTS = f"""
SELECT {_HOST} AS host, date_trunc('hour', fetched_at) AS window_start,
       count(*) AS n_fetches, count(*) FILTER (WHERE NOT {_OK} OR html IS NULL) AS n_failed
FROM web_pages GROUP BY 1, 2
"""

STATEMENTS = {
    "latest_page_snapshot": LATEST_PAGE_SNAPSHOT,
    "page_refetch_changes": PAGE_REFETCH_CHANGES,
    "filter_allowed_domains": FILTER_ALLOWED_DOMAINS,
    "stream_host_fetch_counts": STREAM_HOST_FETCH_COUNTS,
    "stream_latest_page_snapshot": LATEST_PAGE_SNAPSHOT,
}
