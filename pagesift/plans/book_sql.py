"""The book record jobs as plain SQL over the raw ``book_cards`` table.

Standard SQL (DuckDB dialect), written independently of the Spark jobs; the
tests run both and compare.
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The item stage: price digits and dots, rating words to stars.
NORMALIZE_BOOK_ITEMS = r"""
SELECT item_seq, title,
       regexp_replace(price, '[^\p{Nd}.]', '', 'g') AS price,
       availability,
       CASE rating WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
                   WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END AS rating
FROM book_cards
"""

# Rows equal in all four values collapse to the first (empty text is missing); then recode.
CLEAN_BOOKS = f"""
SELECT min(item_seq) AS first_item_seq, title,
       CASE WHEN regexp_full_match(price, '{_DECIMAL}') THEN TRY_CAST(price AS DOUBLE) END AS price,
       CASE availability WHEN 'In stock' THEN 1 WHEN 'Out of stock' THEN 0 END AS availability,
       rating
FROM (SELECT item_seq, nullif(title, '') AS title, nullif(price, '') AS price,
             nullif(availability, '') AS availability, rating FROM ({NORMALIZE_BOOK_ITEMS}) i) n
GROUP BY title, price, availability, rating
"""

DROP_DUPLICATE_BOOK_RECORDS = """
SELECT title, price, rating, availability, min(item_seq) AS first_item_seq, count(*) AS n_rows
FROM book_cards GROUP BY title, price, rating, availability
"""

BOOK_PRICE_BY_RATING = f"""
SELECT rating, availability, count(*) AS n_books, count(price) AS n_priced,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM ({CLEAN_BOOKS}) b GROUP BY rating, availability
"""

BOOK_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS missing FROM ({CLEAN_BOOKS}) b"""
    for c in ("title", "price", "availability", "rating"))

BOOK_NULL_SUMMARY = f"""
SELECT coalesce(sum(missing), 0) > 0 AS has_missing, CAST(coalesce(sum(missing), 0) AS BIGINT) AS total_missing
FROM ({BOOK_NULL_COUNTS}) c
"""

FIRST_BOOK_ROWS = f"""
SELECT first_item_seq, title, price, availability, rating
FROM ({CLEAN_BOOKS}) b ORDER BY first_item_seq LIMIT 5
"""

DESCRIBE_BOOK_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM ({CLEAN_BOOKS}) b) v"""
    for c in ("price", "availability", "rating"))

BOOK_COLUMN_INFO = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS dtype, count({c}) AS non_null, count(*) AS n_rows
FROM ({CLEAN_BOOKS}) b"""
    for c, t in (("first_item_seq", "bigint"), ("title", "string"), ("price", "double"),
                 ("availability", "int"), ("rating", "int")))

# Written to CSV and read back: empty text comes back as NULL.
CSV_ROUNDTRIP_BOOKS = f"""
SELECT nullif(title, '') AS title, nullif(price, '') AS price,
       nullif(availability, '') AS availability, rating
FROM ({NORMALIZE_BOOK_ITEMS}) n
"""

# Periods without a change of price or availability, per site and title.
BOOK_OFFER_HISTORY = f"""
WITH records AS (
  SELECT DISTINCT ON (c.item_seq) c.item_seq, c.scraped_at, c.title,
         lower(regexp_extract(c.page_url, '^[a-z]+://([^/:?#]+)', 1)) AS host,
         CASE WHEN regexp_full_match(n.price, '{_DECIMAL}') THEN TRY_CAST(n.price AS DOUBLE) END AS price,
         CASE c.availability WHEN 'In stock' THEN 1 WHEN 'Out of stock' THEN 0 END AS availability
  FROM book_cards c JOIN ({NORMALIZE_BOOK_ITEMS}) n USING (item_seq)
  WHERE c.title <> ''),
numbered AS (
  SELECT *, row_number() OVER o AS pos, lag(price) OVER o AS price_before,
         lag(availability) OVER o AS availability_before, count(*) OVER (PARTITION BY host, title) AS n
  FROM records WINDOW o AS (PARTITION BY host, title ORDER BY scraped_at, item_seq)),
starts AS (
  SELECT * FROM numbered WHERE pos = 1 OR price IS DISTINCT FROM price_before
                            OR availability IS DISTINCT FROM availability_before)
SELECT host, title, item_seq AS first_item_seq, scraped_at AS valid_from,
       lead(scraped_at) OVER o AS valid_to, price, availability,
       coalesce(lead(pos) OVER o, n + 1) - pos AS n_records
FROM starts WINDOW o AS (PARTITION BY host, title ORDER BY pos)
"""

STATEMENTS = {
    "book_offer_history": BOOK_OFFER_HISTORY,
    "normalize_book_items": NORMALIZE_BOOK_ITEMS,
    "clean_books": CLEAN_BOOKS,
    "drop_duplicate_book_records": DROP_DUPLICATE_BOOK_RECORDS,
    "book_price_by_rating": BOOK_PRICE_BY_RATING,
    "book_null_counts": BOOK_NULL_COUNTS,
    "book_null_summary": BOOK_NULL_SUMMARY,
    "first_book_rows": FIRST_BOOK_ROWS,
    "describe_book_columns": DESCRIBE_BOOK_COLUMNS,
    "book_column_info": BOOK_COLUMN_INFO,
    "csv_roundtrip_books": CSV_ROUNDTRIP_BOOKS,
    "stream_book_item_dedup": f"SELECT DISTINCT * FROM ({NORMALIZE_BOOK_ITEMS}) n",
}
