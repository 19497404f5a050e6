"""Company jobs: each reads the ranking lists of a data folder and returns a table.

Every job takes ``(spark, data_dir)``; outputs that the flow writes (CSV files,
warehouse tables) go under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.udf import apply_scalar, name_initials
from pagesift.operators.profile import column_info
from pagesift.plans import companies as co
from pagesift.plans import company_reports as rep
from pagesift.plans import warehouse as wh
from pagesift.session import input_fingerprint, lasting_dir, read_table, table_path, work_dir
from pagesift.sources.csv import write_csv


def raw_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_rankings_2024")


def raw_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_rankings_2023")


def cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return co.clean_2024(raw_2024(spark, data_dir)), co.clean_2023(raw_2023(spark, data_dir))


def clean_companies_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    df = co.clean_2024(raw_2024(spark, data_dir))
    write_csv(df, work_dir(spark, "clean_companies_2024"))
    return df


def clean_companies_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    df = co.clean_2023(raw_2023(spark, data_dir))
    write_csv(df, work_dir(spark, "clean_companies_2023"))
    return df


def combine_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    c24, c23 = cleaned(spark, data_dir)
    combined = co.combine_years(c24, c23)
    out = work_dir(spark, "combine_company_years")
    write_csv(c24, f"{out}/cleaned_2024")
    write_csv(c23, f"{out}/cleaned_2023")
    write_csv(combined, f"{out}/combined")
    return combined


def company_yoy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.yoy_changes(co.combine_years(*cleaned(spark, data_dir)))


def top_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.top_changes(company_yoy_changes(spark, data_dir), 5)


def company_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.profile_conflicts(*cleaned(spark, data_dir))


def companies_in_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.names_in_one_year(raw_2024(spark, data_dir), raw_2023(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.name_variants(raw_2024(spark, data_dir), raw_2023(spark, data_dir))


def company_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    c24, c23 = cleaned(spark, data_dir)
    a = column_info(c24).select(F.lit(2024).alias("year"), "*")
    b = column_info(c23).select(F.lit(2023).alias("year"), "*")
    return a.unionByName(b)


def warehouse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load both cleaned years into the warehouse and register its views.

    Each data folder has one lasting warehouse, so companies keep their ids when
    the lists change. A load is tagged with a digest of the lists' files; running
    it again over unchanged lists keeps the committed version.
    """
    c24, c23 = cleaned(spark, data_dir)
    key = input_fingerprint(spark, [table_path(data_dir, "company_rankings_2024"),
                                    table_path(data_dir, "company_rankings_2023")])
    store = wh.load_warehouse(spark, lasting_dir(spark, "company_warehouse", data_dir),
                              [(c24, co.YEAR_2024), (c23, co.YEAR_2023)], tag=f"load-{key}")
    companies, facts = store.read("companies"), store.read("financial_data")
    rep.register_warehouse(spark, companies, facts)
    return companies, facts


def load_company_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.facts_with_companies(*warehouse(spark, data_dir))


def assign_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c24, c23 = raw_2024(spark, data_dir), raw_2023(spark, data_dir)
    return wh.company_ids([(c24, co.YEAR_2024), (c23, co.YEAR_2023)], start=0)


def insert_new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.insert_new_companies(*cleaned(spark, data_dir))


def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return rep.REPORTS[name](*warehouse(spark, data_dir))
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} report over a freshly loaded warehouse."
    return job


yoy_comparison = _report("yoy_comparison")
industry_summary = _report("industry_summary")
top_by_revenue = _report("top_by_revenue")
most_profitable_industries = _report("most_profitable_industries")
top_revenue_growth = _report("top_revenue_growth")
industry_yoy_growth = _report("industry_yoy_growth")
headquarters_summary = _report("headquarters_summary")
industry_revenue_share = _report("industry_revenue_share")


def apply_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain Python function applied to every company name of the 2023 list."""
    return raw_2023(spark, data_dir).select(
        "row_seq", "name", apply_scalar("name", name_initials, "string").alias("initials"))
