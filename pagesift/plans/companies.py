"""Company ranking lists: cleaning both years and comparing them.

The 2024 list reports dollars in billions; the 2023 list reports crore rupees,
growth percentages and a state-control answer. Each cleaner is one projection
over the scraped text cells, so it fuses into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.lookup import yes_no_flag
from pagesift.functions.numbers import (
    crore_to_billion_usd, parse_percent, to_integer, to_number)
from pagesift.functions.text import normal_form, strip_text
from pagesift.operators.columns import select_columns, tag_year
from pagesift.operators.reshape import pivot_years, yoy_deltas

YEAR_2024 = 2024
YEAR_2023 = 2023

CLEAN_2024_COLUMNS = ["row_seq", "rank", "name", "industry", "headquarters", "revenue",
                      "profit", "assets", "market_value", "forbes_rank", "year"]
CLEAN_2023_COLUMNS = ["row_seq", "rank", "name", "industry", "revenue", "profit",
                      "revenue_growth", "headquarters", "state_controlled", "year"]
COMMON_COLUMNS = ["rank", "name", "industry", "revenue", "profit", "headquarters", "year"]

# Header labels of the 2024 ranking table and the raw column each one fills.
HEADERS_2024 = {
    "Rank": "list_rank",
    "Forbes 2000 rank": "forbes_rank",
    "Name": "name",
    "Headquarters": "headquarters",
    "Revenue(billions US$)": "revenue",
    "Profit(billions US$)": "profit",
    "Assets(billions US$)": "assets",
    "Value(billions US$)": "market_value",
    "Industry": "industry",
}


def clean_2024(raw: DataFrame, year: int = YEAR_2024, keep: list[str] = ()) -> DataFrame:
    """Type the 2024 list: integers, plain decimal numbers, trimmed text, the year."""
    return raw.select(
        *keep,
        F.col("row_seq").cast("bigint").alias("row_seq"),
        to_integer("list_rank").alias("rank"),
        F.col("name"),
        strip_text("industry").alias("industry"),
        strip_text("headquarters").alias("headquarters"),
        to_number("revenue").alias("revenue"),
        to_number("profit").alias("profit"),
        to_number("assets").alias("assets"),
        to_number("market_value").alias("market_value"),
        to_integer("forbes_rank").alias("forbes_rank"),
    ).transform(lambda df: tag_year(df, year))


def clean_2023(raw: DataFrame, year: int = YEAR_2023, rate: float = 83.0, keep: list[str] = ()) -> DataFrame:
    """Type the 2023 list: crore to billions of dollars, percentages, flag, year."""
    return raw.select(
        *keep,
        F.col("row_seq").cast("bigint").alias("row_seq"),
        to_integer("list_rank").alias("rank"),
        F.col("name"),
        strip_text("industry").alias("industry"),
        crore_to_billion_usd("revenue_crore", rate).alias("revenue"),
        crore_to_billion_usd("profits_crore", rate).alias("profit"),
        parse_percent("revenue_growth").alias("revenue_growth"),
        strip_text("headquarters").alias("headquarters"),
        yes_no_flag("state_controlled").alias("state_controlled"),
    ).transform(lambda df: tag_year(df, year))


def combine_years(clean24: DataFrame, clean23: DataFrame) -> DataFrame:
    """Stack both years on their common columns, 2024 first, each in list order."""
    a = clean24.select(F.lit(0).alias("_batch"), "row_seq", *COMMON_COLUMNS)
    b = clean23.select(F.lit(1).alias("_batch"), "row_seq", *COMMON_COLUMNS)
    return select_columns(a.unionByName(b).orderBy("_batch", "row_seq"), COMMON_COLUMNS)


def yoy_changes(combined: DataFrame, old: int = YEAR_2023, new: int = YEAR_2024) -> DataFrame:
    """One row per name with both years side by side and their changes.

    A name listed twice within one year makes the job fail, as a pivot with a
    repeated index would.
    """
    wide = pivot_years(combined, "name", "year", ["revenue", "profit", "rank"], [old, new])
    return (yoy_deltas(wide, old, new)
            .select("name", f"revenue_{old}", f"revenue_{new}", f"profit_{old}", f"profit_{new}",
                    f"rank_{old}", f"rank_{new}", "revenue_change", "profit_change", "rank_change")
            .orderBy(F.desc_nulls_last("revenue_change"), "name"))


def top_changes(changes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest revenue changes, ties by name."""
    return changes.orderBy(F.desc_nulls_last("revenue_change"), F.asc("name")).limit(n)


def _differs(c: str) -> F.Column:
    # More than one distinct value (NULL counts as a value) without collecting
    # the values: min and max disagree, or NULLs sit beside text.
    return ((F.min(c) != F.max(c))
            | ((F.count(F.lit(1)) > F.count(c)) & (F.count(c) > 0)))


def profile_conflicts(clean24: DataFrame, clean23: DataFrame) -> DataFrame:
    """Names in both years whose industry or headquarters text differs.

    Every pairing of a name's 2024 and 2023 rows counts; a pair differs exactly
    when the name carries more than one distinct value over both years, which
    is decided by bounded aggregates instead of enumerating pairs.
    """
    cols = ["name", "row_seq", "industry", "headquarters"]
    both = (clean24.select(*cols, F.lit(YEAR_2024).alias("year"))
            .unionByName(clean23.select(*cols, F.lit(YEAR_2023).alias("year")))
            .where(F.col("name").isNotNull()))
    first = F.struct("industry", "headquarters")
    y = F.col("year")
    per_name = both.groupBy("name").agg(
        F.min_by(F.when(y == YEAR_2024, first), F.when(y == YEAR_2024, F.col("row_seq"))).alias("a"),
        F.min_by(F.when(y == YEAR_2023, first), F.when(y == YEAR_2023, F.col("row_seq"))).alias("b"),
        F.count(F.when(y == YEAR_2024, 1)).alias("n24"),
        F.count(F.when(y == YEAR_2023, 1)).alias("n23"),
        _differs("industry").alias("industry_differs"),
        _differs("headquarters").alias("headquarters_differs"))
    return (per_name
            .where((F.col("n24") > 0) & (F.col("n23") > 0)
                   & (F.col("industry_differs") | F.col("headquarters_differs")))
            .select("name",
                    F.col("a.industry").alias("industry_2024"),
                    F.col("b.industry").alias("industry_2023"),
                    F.col("a.headquarters").alias("headquarters_2024"),
                    F.col("b.headquarters").alias("headquarters_2023"),
                    "industry_differs", "headquarters_differs"))


def names_in_one_year(raw24: DataFrame, raw23: DataFrame) -> DataFrame:
    """Entrants and leavers: names present in exactly one year, with their first rank."""
    cols = ["name", "row_seq", "list_rank"]
    both = (raw24.select(*cols, F.lit(YEAR_2024).alias("year"))
            .unionByName(raw23.select(*cols, F.lit(YEAR_2023).alias("year")))
            .where(F.col("name").isNotNull()))
    per_name = both.groupBy("name").agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"),
        F.min_by("list_rank", "row_seq").alias("list_rank"))
    return (per_name.where(F.col("y0") == F.col("y1"))
            .select("name", F.col("y0").cast("int").alias("only_in"),
                    to_integer("list_rank").alias("rank")))


def name_variants(raw24: DataFrame, raw23: DataFrame) -> DataFrame:
    """Groups of exact names that share a case- and space-insensitive form."""
    names = (raw24.select("name").unionByName(raw23.select("name"))
             .where(F.col("name").isNotNull()))
    per_name = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return _variant_groups(per_name.withColumn("normal_name", normal_form("name")),
                           "name", "normal_name", "variants")


def _variant_groups(per_value: DataFrame, value: str, key: str, out: str) -> DataFrame:
    grouped = per_value.groupBy(key).agg(
        F.count(F.lit(1)).alias("_k"), F.sum("n").alias("n_rows"),
        F.array_sort(F.collect_list(value)).alias(out))
    return grouped.where(F.col("_k") >= 2).select(key, out, F.col("n_rows").cast("bigint"))

