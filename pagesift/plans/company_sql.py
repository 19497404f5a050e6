"""The company jobs as plain SQL over the raw ranking tables.

Standard SQL (DuckDB dialect), written independently of the Spark jobs; the
tests run both and compare. The warehouse rules are restated with window
functions: the first row of a name (2024 list first) gives its industry and
headquarters, the last row of a (name, year) gives its figures.
"""

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END"


def _integer(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_INTEGER}') THEN TRY_CAST({c} AS BIGINT) END"


def _round2(x: str) -> str:
    """Round the double column ``x`` to 2 places on its exact binary value, ties to even."""
    p = f"({x} * 100.0)"
    f = f"floor({p})"
    c = f"({x} * 134217729.0)"
    hi = f"({c} - ({c} - {x}))"
    e = f"(({hi} * 100.0 - {p}) + ({x} - {hi}) * 100.0)"
    frac = f"({p} - {f})"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN {frac} > 0.5 THEN ({f} + 1) / 100.0 "
            f"WHEN {frac} < 0.5 THEN {f} / 100.0 "
            f"WHEN {e} > 0 THEN ({f} + 1) / 100.0 "
            f"WHEN {e} < 0 THEN {f} / 100.0 "
            f"WHEN {f} % 2 = 0 THEN {f} / 100.0 ELSE ({f} + 1) / 100.0 END")


CLEAN_COMPANIES_2024 = f"""
SELECT row_seq, {_integer('list_rank')} AS rank, name,
       {_strip('industry')} AS industry, {_strip('headquarters')} AS headquarters,
       {_number('revenue')} AS revenue, {_number('profit')} AS profit,
       {_number('assets')} AS assets, {_number('market_value')} AS market_value,
       {_integer('forbes_rank')} AS forbes_rank, 2024 AS year
FROM company_rankings_2024
"""

_CRORE_2023 = f"""
SELECT row_seq, list_rank, name, industry, headquarters, state_controlled,
       {_number(_strip("replace(replace(revenue_crore, '−', '-'), ',', '')"))} / 100.0 / 83.0 AS rx,
       {_number(_strip("replace(replace(profits_crore, '−', '-'), ',', '')"))} / 100.0 / 83.0 AS px,
       {_strip("regexp_replace(revenue_growth, '^%+|%+$', '', 'g')")} AS growth_text
FROM company_rankings_2023
"""

CLEAN_COMPANIES_2023 = f"""
SELECT row_seq, {_integer('list_rank')} AS rank, name, {_strip('industry')} AS industry,
       {_round2('rx')} AS revenue, {_round2('px')} AS profit,
       {_number('growth_text')} AS revenue_growth,
       {_strip('headquarters')} AS headquarters,
       CASE WHEN state_controlled IS NULL OR state_controlled IN ('', 'No') THEN false
            WHEN state_controlled = 'Yes' THEN true END AS state_controlled,
       2023 AS year
FROM ({_CRORE_2023}) x
"""

COMBINE_COMPANY_YEARS = f"""
SELECT rank, name, industry, revenue, profit, headquarters, year FROM (
  SELECT 0 AS batch, row_seq, rank, name, industry, revenue, profit, headquarters, year
  FROM ({CLEAN_COMPANIES_2024}) a
  UNION ALL
  SELECT 1, row_seq, rank, name, industry, revenue, profit, headquarters, year
  FROM ({CLEAN_COMPANIES_2023}) b
) u ORDER BY batch, row_seq
"""

COMPANY_YOY_CHANGES = f"""
SELECT name, revenue_2023, revenue_2024, profit_2023, profit_2024, rank_2023, rank_2024,
       revenue_2024 - revenue_2023 AS revenue_change,
       profit_2024 - profit_2023 AS profit_change,
       rank_2023 - rank_2024 AS rank_change
FROM (
  SELECT name,
         count(*) FILTER (WHERE year = 2023) AS n23, count(*) FILTER (WHERE year = 2024) AS n24,
         max(revenue) FILTER (WHERE year = 2023) AS revenue_2023,
         max(revenue) FILTER (WHERE year = 2024) AS revenue_2024,
         max(profit) FILTER (WHERE year = 2023) AS profit_2023,
         max(profit) FILTER (WHERE year = 2024) AS profit_2024,
         max(rank) FILTER (WHERE year = 2023) AS rank_2023,
         max(rank) FILTER (WHERE year = 2024) AS rank_2024
  FROM ({COMBINE_COMPANY_YEARS}) c WHERE name IS NOT NULL GROUP BY name
) p
WHERE CASE WHEN n23 > 1 OR n24 > 1 THEN error('name listed twice within one year') ELSE true END
ORDER BY revenue_change DESC NULLS LAST, name
"""

TOP_REVENUE_CHANGE = f"""
SELECT * FROM ({COMPANY_YOY_CHANGES}) y ORDER BY revenue_change DESC NULLS LAST, name LIMIT 5
"""

# Every pair of a name's 2024 and 2023 rows is compared; the first row of each year is shown.
COMPANY_PROFILE_CONFLICTS = f"""
WITH a AS ({CLEAN_COMPANIES_2024}), b AS ({CLEAN_COMPANIES_2023}),
pairs AS (
  SELECT a.name, bool_or(a.industry IS DISTINCT FROM b.industry) AS industry_differs,
         bool_or(a.headquarters IS DISTINCT FROM b.headquarters) AS headquarters_differs
  FROM a JOIN b ON a.name = b.name GROUP BY a.name
),
fa AS (SELECT name, industry, headquarters FROM
       (SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_seq) AS k FROM a) t WHERE k = 1),
fb AS (SELECT name, industry, headquarters FROM
       (SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_seq) AS k FROM b) t WHERE k = 1)
SELECT p.name, fa.industry AS industry_2024, fb.industry AS industry_2023,
       fa.headquarters AS headquarters_2024, fb.headquarters AS headquarters_2023,
       p.industry_differs, p.headquarters_differs
FROM pairs p JOIN fa ON fa.name = p.name JOIN fb ON fb.name = p.name
WHERE p.industry_differs OR p.headquarters_differs
"""

COMPANIES_IN_ONE_YEAR = f"""
WITH u AS (
  SELECT name, row_seq, list_rank, 2024 AS year FROM company_rankings_2024 WHERE name IS NOT NULL
  UNION ALL
  SELECT name, row_seq, list_rank, 2023 FROM company_rankings_2023 WHERE name IS NOT NULL
), single AS (SELECT name FROM u GROUP BY name HAVING min(year) = max(year)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_seq) AS k FROM u)
SELECT f.name, f.year AS only_in, {_integer('f.list_rank')} AS rank
FROM firsts f JOIN single s ON s.name = f.name WHERE f.k = 1
"""

COMPANY_COLUMN_INFO = " UNION ALL ".join(
    [f"""SELECT {year} AS year, '{c}' AS "column", '{t}' AS dtype, count({c}) AS non_null, count(*) AS n_rows
FROM ({sql}) t""" for year, sql, cols in (
        (2024, CLEAN_COMPANIES_2024, (("row_seq", "bigint"), ("rank", "bigint"), ("name", "string"),
                                      ("industry", "string"), ("headquarters", "string"),
                                      ("revenue", "double"), ("profit", "double"),
                                      ("assets", "double"), ("market_value", "double"),
                                      ("forbes_rank", "bigint"), ("year", "int"))),
        (2023, CLEAN_COMPANIES_2023, (("row_seq", "bigint"), ("rank", "bigint"), ("name", "string"),
                                      ("industry", "string"), ("revenue", "double"),
                                      ("profit", "double"), ("revenue_growth", "double"),
                                      ("headquarters", "string"), ("state_controlled", "boolean"),
                                      ("year", "int"))))
     for c, t in cols])

INSERT_NEW_COMPANIES = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_seq) AS k
           FROM ({CLEAN_COMPANIES_2024}) t),
     b AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_seq) AS k
           FROM ({CLEAN_COMPANIES_2023}) t)
SELECT name, industry, headquarters, 2024 AS source FROM a WHERE k = 1
UNION ALL
SELECT name, industry, headquarters, 2023 FROM b
WHERE k = 1 AND name NOT IN (SELECT name FROM a)
"""

_WAREHOUSE = f"""
rows_in AS (
  SELECT 0 AS batch, row_seq, name, industry, headquarters, 2024 AS year, revenue, profit
  FROM ({CLEAN_COMPANIES_2024}) a
  UNION ALL
  SELECT 1, row_seq, name, industry, headquarters, 2023, revenue, profit
  FROM ({CLEAN_COMPANIES_2023}) b
),
dim AS (
  SELECT name, industry, headquarters FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch, row_seq) AS k FROM rows_in) t
  WHERE k = 1
),
fact AS (
  SELECT name, year, revenue, profit FROM (
    SELECT *, row_number() OVER (PARTITION BY name, year ORDER BY batch DESC, row_seq DESC) AS k
    FROM rows_in) t
  WHERE k = 1
),
wh AS (SELECT d.name, d.industry, d.headquarters, f.year, f.revenue, f.profit
       FROM dim d JOIN fact f ON f.name = d.name)
"""

YOY_COMPARISON = f"""
WITH {_WAREHOUSE},
yoy AS (
  SELECT n.name, n.industry, n.headquarters,
         n.year AS year_2024, n.revenue AS revenue_2024, n.profit AS profit_2024,
         o.year AS year_2023, o.revenue AS revenue_2023, o.profit AS profit_2023
  FROM wh n JOIN wh o ON o.name = n.name AND n.year = 2024 AND o.year = 2023
)
SELECT *, (revenue_2024 - revenue_2023) / nullif(revenue_2023, 0) * 100 AS revenue_growth,
          (profit_2024 - profit_2023) / nullif(abs(profit_2023), 0) * 100 AS profit_growth
FROM yoy
"""

INDUSTRY_SUMMARY = f"""
WITH {_WAREHOUSE}
SELECT industry, year, count(*) AS company_count, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit, avg(revenue) AS avg_revenue, avg(profit) AS avg_profit
FROM wh GROUP BY industry, year
"""

TOP_BY_REVENUE = f"""
WITH {_WAREHOUSE}
SELECT name, revenue, profit, industry FROM wh WHERE year = 2024
ORDER BY revenue DESC NULLS LAST, name LIMIT 10
"""

MOST_PROFITABLE_INDUSTRIES = f"""
SELECT industry, year, total_profit, avg_profit FROM ({INDUSTRY_SUMMARY}) s
ORDER BY total_profit DESC NULLS LAST, industry, year
"""

TOP_REVENUE_GROWTH = f"""
SELECT name, industry, revenue_growth, revenue_2024, revenue_2023 FROM ({YOY_COMPARISON}) y
ORDER BY revenue_growth DESC NULLS LAST, name LIMIT 10
"""

INDUSTRY_YOY_GROWTH = f"""
SELECT industry, revenue_2023, revenue_2024, profit_2023, profit_2024,
       (revenue_2024 - revenue_2023) / nullif(revenue_2023, 0) * 100 AS revenue_growth,
       (profit_2024 - profit_2023) / nullif(abs(profit_2023), 0) * 100 AS profit_growth
FROM (
  SELECT industry,
         max(total_revenue) FILTER (WHERE year = 2023) AS revenue_2023,
         max(total_revenue) FILTER (WHERE year = 2024) AS revenue_2024,
         max(total_profit) FILTER (WHERE year = 2023) AS profit_2023,
         max(total_profit) FILTER (WHERE year = 2024) AS profit_2024
  FROM ({INDUSTRY_SUMMARY}) s GROUP BY industry
) p
"""

HEADQUARTERS_SUMMARY = f"""
WITH {_WAREHOUSE}
SELECT headquarters, year, count(*) AS company_count, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit
FROM wh GROUP BY headquarters, year
"""

INDUSTRY_REVENUE_SHARE = f"""
SELECT industry,
       max(total_revenue) FILTER (WHERE year = 2023) AS revenue_2023,
       max(total_revenue) FILTER (WHERE year = 2024) AS revenue_2024,
       max(share) FILTER (WHERE year = 2023) AS share_2023,
       max(share) FILTER (WHERE year = 2024) AS share_2024,
       max(share) FILTER (WHERE year = 2024) - max(share) FILTER (WHERE year = 2023) AS share_change
FROM (SELECT industry, year, total_revenue,
             total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY year), 0) * 100 AS share
      FROM ({INDUSTRY_SUMMARY}) s) t
GROUP BY industry
"""

STATEMENTS = {
    "industry_revenue_share": INDUSTRY_REVENUE_SHARE,
    "clean_companies_2024": CLEAN_COMPANIES_2024,
    "clean_companies_2023": CLEAN_COMPANIES_2023,
    "combine_company_years": COMBINE_COMPANY_YEARS,
    "company_yoy_changes": COMPANY_YOY_CHANGES,
    "top_revenue_change": TOP_REVENUE_CHANGE,
    "company_profile_conflicts": COMPANY_PROFILE_CONFLICTS,
    "companies_in_one_year": COMPANIES_IN_ONE_YEAR,
    "company_column_info": COMPANY_COLUMN_INFO,
    "insert_new_companies": INSERT_NEW_COMPANIES,
    "yoy_comparison": YOY_COMPARISON,
    "industry_summary": INDUSTRY_SUMMARY,
    "top_by_revenue": TOP_BY_REVENUE,
    "most_profitable_industries": MOST_PROFITABLE_INDUSTRIES,
    "top_revenue_growth": TOP_REVENUE_GROWTH,
    "industry_yoy_growth": INDUSTRY_YOY_GROWTH,
    "headquarters_summary": HEADQUARTERS_SUMMARY,
}
