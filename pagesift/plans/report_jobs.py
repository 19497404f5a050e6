"""Named reports: run any registered report by name over freshly loaded tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import company_jobs, company_reports
from pagesift.plans import patients as pt
from pagesift.plans.patient_jobs import loaded

PATIENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "patient_total_count": pt.total_count,
    "patients_by_diabetes": pt.by_diabetes,
    "patients_by_gender": pt.by_gender,
    "patient_mean_age_bmi": pt.mean_age_bmi,
    "smoking_history_counts": pt.smoking_counts,
    "patients_by_age_band": pt.by_age_band,
    "diabetes_prevalence_by_age": pt.prevalence_by_age,
    "health_metrics_by_diabetes": pt.metrics_by_diabetes,
    "patient_comorbidity": pt.comorbidity,
}


def report_names() -> list[str]:
    return sorted([*company_reports.REPORTS, *PATIENT_REPORTS])


def run_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load what the report reads, then run it."""
    if name in company_reports.REPORTS:
        return company_reports.REPORTS[name](*company_jobs.warehouse(spark, data_dir))
    if name in PATIENT_REPORTS:
        return PATIENT_REPORTS[name](loaded(spark, data_dir))
    raise KeyError(f"no report named {name!r}; known: {', '.join(report_names())}")


def run_named_report(spark: SparkSession, data_dir: str, name: str = "top_by_revenue") -> DataFrame:
    return run_report(spark, data_dir, name)
