"""Reports over the company warehouse.

Facts are first brought to one row per company or per group, with one column for each
year and measure; then the reports only project, sort and cut. The reports are also
registered as temporary views beside the warehouse's tables, for use from SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.operators.columns import filter_equals

YEARS = (2023, 2024)
TOP = 10


def in_year(year: int, value: str) -> Column:
    """A measure of one year, as an aggregate over rows that are unique per year."""
    return F.max(F.when(F.col("year") == year, F.col(value)))


def growth(new: str, old: str) -> Column:
    """Percentage change against the size of the old value; NULL without a base."""
    base = F.nullif(F.abs(old), F.lit(0))
    return F.try_divide(F.col(new) - F.col(old), base) * 100


def side_by_side(rows: DataFrame, key: str, measures: dict[str, str]) -> DataFrame:
    """One row per key; each measure (output name: column) becomes a column per year."""
    return rows.groupBy(key).agg(
        F.collect_set("year").alias("years"),
        *[in_year(year, value).alias(f"{name}_{year}") for year in YEARS for name, value in measures.items()])


def yoy_comparison(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Companies with facts in both years, each year's figures and their growth."""
    paired = side_by_side(facts, "company_id", {"year": "year", "revenue": "revenue", "profit": "profit"})
    # Revenue growth follows the sign of its base; a base below zero turns it around.
    signed = growth("revenue_2024", "revenue_2023") * F.signum("revenue_2023")
    return (paired.filter(F.size("years") == len(YEARS)).join(companies, "company_id")
            .select("name", "industry", "headquarters", "year_2024", "revenue_2024", "profit_2024", "year_2023",
                    "revenue_2023", "profit_2023", signed.alias("revenue_growth"),
                    growth("profit_2024", "profit_2023").alias("profit_growth")))


def totals_by(companies: DataFrame, facts: DataFrame, attribute: str) -> DataFrame:
    """Companies, totals and means per value of a company attribute and year."""
    owners = companies.select("company_id", attribute)
    measures = [how(value).alias(f"{prefix}_{value}") for prefix, how in (("total", F.sum), ("avg", F.avg))
                for value in ("revenue", "profit")]
    return facts.join(owners, "company_id").groupBy(attribute, "year").agg(
        F.count("*").alias("company_count"), *measures)


def industry_summary(companies: DataFrame, facts: DataFrame) -> DataFrame:
    return totals_by(companies, facts, "industry")


def headquarters_summary(companies: DataFrame, facts: DataFrame) -> DataFrame:
    return totals_by(companies, facts, "headquarters").drop("avg_revenue", "avg_profit")


def top_by_revenue(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """The largest companies of the latest year."""
    latest = filter_equals(facts, "year", max(YEARS)).select("company_id", "revenue", "profit")
    return (latest.join(companies, "company_id").select("name", "revenue", "profit", "industry")
            .orderBy(F.desc_nulls_last("revenue"), "name").limit(TOP))


def most_profitable_industries(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Every industry-year by total profit, both years mixed."""
    return (industry_summary(companies, facts).select("industry", "year", "total_profit", "avg_profit")
            .orderBy(F.desc_nulls_last("total_profit"), "industry", "year"))


def top_revenue_growth(companies: DataFrame, facts: DataFrame) -> DataFrame:
    return (yoy_comparison(companies, facts)
            .select("name", "industry", "revenue_growth", "revenue_2024", "revenue_2023")
            .orderBy(F.desc_nulls_last("revenue_growth"), "name").limit(TOP))


def industry_yoy_growth(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Each industry's totals of both years and their percentage change."""
    totals = side_by_side(industry_summary(companies, facts), "industry",
                          {"revenue": "total_revenue", "profit": "total_profit"})
    signed = growth("revenue_2024", "revenue_2023") * F.signum("revenue_2023")
    return totals.select("industry", "revenue_2023", "revenue_2024", "profit_2023", "profit_2024",
                         signed.alias("revenue_growth"), growth("profit_2024", "profit_2023").alias("profit_growth"))


def industry_revenue_share(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Each industry's share of a year's revenue in percent, and its change in points."""
    of_year = F.sum("total_revenue").over(Window.partitionBy("year"))
    shares = industry_summary(companies, facts).withColumn("share", F.try_divide("total_revenue", of_year) * 100)
    return side_by_side(shares, "industry", {"revenue": "total_revenue", "share": "share"}).select(
        "industry", "revenue_2023", "revenue_2024", "share_2023", "share_2024",
        (F.col("share_2024") - F.col("share_2023")).alias("share_change"))


REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "yoy_comparison": yoy_comparison,
    "industry_summary": industry_summary,
    "top_by_revenue": top_by_revenue,
    "most_profitable_industries": most_profitable_industries,
    "top_revenue_growth": top_revenue_growth,
    "industry_yoy_growth": industry_yoy_growth,
    "headquarters_summary": headquarters_summary,
    "industry_revenue_share": industry_revenue_share,
}


def register_warehouse(spark: SparkSession, companies: DataFrame, facts: DataFrame) -> None:
    """Offer the warehouse and its shared reports as temporary views, under names that are free.

    A view or table that is there stays, whoever made it. Drop a view to see the state of a later load.
    """
    views = {"companies": companies, "financial_data": facts,
             **{name: REPORTS[name](companies, facts) for name in ("yoy_comparison", "industry_summary")}}
    for name, rows in views.items():
        if not spark.catalog.tableExists(name):
            rows.createTempView(name)
