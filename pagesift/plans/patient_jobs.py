"""Patient jobs: each reads the patient lines of a data folder and returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators.approx import approx_quartiles, distinct_count_by_group, null_aware_key
from pagesift.operators.profile import describe_numeric
from pagesift.plans import patients as pt
from pagesift.plans import risk_model
from pagesift.plans.file_drift import file_drift
from pagesift.session import input_fingerprint, lasting_dir, read_table, table_path, work_dir
from pagesift.sources.storage import write_once


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patient_records")
    pt.require_columns(df)
    return df


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load keeps: typed lines of files whose every line passes.

    Lines are validated once per state of the input; every report then reads
    the typed lines written here, less those of the rejected files.
    """
    key = input_fingerprint(spark, [table_path(data_dir, "patient_records")])
    folder = work_dir(spark, "loaded_patients", key, fresh=False)
    staged = write_once(spark, f"{folder}/lines", lambda: pt.staged_lines(records(spark, data_dir)))
    accepted = write_once(spark, f"{folder}/accepted",
                          lambda: pt.file_verdicts(staged).where("accepted").select("source_file"))
    return staged.join(accepted, "source_file", "left_semi").drop("passes")


def cast_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.cast_lines(records(spark, data_dir))


def validate_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.line_failures(records(spark, data_dir))


def patient_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.failure_summary(pt.line_failures(records(spark, data_dir)))


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file, then reload the accepted ones into the patient table."""
    return pt.write_loaded(spark, records(spark, data_dir),
                           lasting_dir(spark, "patients", data_dir))


def patient_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.total_count(loaded(spark, data_dir))


def patients_by_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.by_diabetes(loaded(spark, data_dir))


def patients_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.by_gender(loaded(spark, data_dir))


def patient_mean_age_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.mean_age_bmi(loaded(spark, data_dir))


def smoking_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.smoking_counts(loaded(spark, data_dir))


def patients_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.by_age_band(loaded(spark, data_dir))


def diabetes_prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.prevalence_by_age(loaded(spark, data_dir))


def health_metrics_by_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.metrics_by_diabetes(loaded(spark, data_dir))


def patient_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.comorbidity(loaded(spark, data_dir))


def patient_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.duplicate_profiles(records(spark, data_dir))


def describe_patient_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(loaded(spark, data_dir), pt.MEASURES)


def approx_patient_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quartiles(loaded(spark, data_dir), pt.MEASURES)


def approx_patient_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, estimated distinct value combinations and the duplicate share."""
    per_file = distinct_count_by_group(records(spark, data_dir), "source_file",
                                       null_aware_key(pt.VALUE_COLUMNS), "n_lines", "approx_distinct")
    return per_file.withColumn(
        "dup_share", F.lit(1.0) - F.col("approx_distinct") / F.col("n_lines"))


def diabetes_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on loaded lines, save the model and write scores of held-out lines."""
    out = work_dir(spark, "diabetes_risk")
    scores = risk_model.train_and_score(loaded(spark, data_dir), f"{out}/model")
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def patient_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure shares per export file, worst first, to pick files for re-export."""
    return pt.file_quality(records(spark, data_dir))


def age_adjusted_diabetes_by_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.age_adjusted_by_smoking(loaded(spark, data_dir))


def patient_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlike all other files each loaded file's values are spread, to find wrong units or swapped columns."""
    return file_drift(loaded(spark, data_dir))
