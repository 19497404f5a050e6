"""Patient exports: validation, typed reload per file and cohort reports.

A file is loaded only when every one of its lines passes; its typed rows then
replace that file's earlier rows in the patient table, and a rejected file
leaves the table as it was. Reports read the loaded rows and round like a
decimal SQL engine: exact means, rounded half away from zero.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.lookup import bucketize
from pagesift.operators import validate as v
from pagesift.sources.storage import VersionedStore

KEYS = ["source_file", "line_no"]
VALUE_COLUMNS = ["gender", "age", "hypertension", "heart_disease", "smoking_history", "bmi",
                 "HbA1c_level", "blood_glucose_level", "diabetes"]

# The typed patient table: column -> conversion rule.
SPEC = {
    "gender": v.text(10),
    "age": v.trunc_int(),
    "hypertension": v.strict_int("tinyint"),
    "heart_disease": v.strict_int("tinyint"),
    "smoking_history": v.text(20),
    "bmi": v.decimal(5, 2),
    "HbA1c_level": v.decimal(4, 2),
    "blood_glucose_level": v.trunc_int(),
    "diabetes": v.strict_int("tinyint"),
}

TABLE_SCHEMA = ("id bigint, line_no bigint, gender string, age int, hypertension tinyint, "
                "heart_disease tinyint, smoking_history string, bmi decimal(5,2), "
                "HbA1c_level decimal(4,2), blood_glucose_level int, diabetes tinyint, "
                "source_file string")

# The load that each file's rows come from, and the highest id among them.
FILES_SCHEMA = "source_file string, load string, last_id bigint"

COLLATION = "UNICODE_CI_AI"


def require_columns(df: DataFrame, required=tuple(KEYS + VALUE_COLUMNS)) -> None:
    """Fail before reading rows when an input column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"patient input lacks column {missing[0]!r}")


def cast_lines(records: DataFrame) -> DataFrame:
    """Every line in the typed schema; values that do not convert are NULL."""
    return v.cast_rows(records, SPEC, KEYS)


def line_failures(records: DataFrame) -> DataFrame:
    """Every failing value: (source_file, line_no, column, reason)."""
    return v.failures(records, SPEC, KEYS)


def failure_summary(failures: DataFrame) -> DataFrame:
    return (failures.groupBy("column", "reason")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.count_distinct("source_file", "line_no").alias("n_lines"),
                 F.count_distinct("source_file").alias("n_files")))


def line_passes() -> Column:
    """True when every value of a line passed its rule, told from the typed line."""
    return v.row_passes(SPEC)


def file_quality(records: DataFrame) -> DataFrame:
    """Per file, column and reason: failing values and their share of the file's lines."""
    lines = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    fails = (line_failures(records).groupBy("source_file", "column", "reason")
             .agg(F.count(F.lit(1)).alias("n_values")))
    return (fails.join(lines, "source_file")
            .select("source_file", "column", "reason", "n_values", "n_lines",
                    (F.col("n_values") / F.col("n_lines")).alias("share"))
            .orderBy(F.desc("share"), "source_file", "column", "reason"))


def staged_lines(records: DataFrame) -> DataFrame:
    """Every line in the typed schema and whether it ``passes``, in one reading of the raw lines."""
    return cast_lines(records).select(*KEYS, line_passes().alias("passes"), *SPEC)


def file_verdicts(staged: DataFrame) -> DataFrame:
    """Per file: line count, whether every line passes and the first bad line.

    Partial aggregation happens before the shuffle, so a file holding a large
    share of the lines costs one small record per task.
    """
    per_file = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(~F.col("passes"), F.col("line_no"))).alias("first_bad_line"))
    accepted = F.col("first_bad_line").isNull()
    return per_file.select(
        "source_file", "n_lines", accepted.alias("accepted"),
        F.when(accepted, F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        "first_bad_line")


def _file_store(spark: SparkSession, table_dir: str) -> VersionedStore:
    return VersionedStore(spark, f"{table_dir}/files", {"files": FILES_SCHEMA})


def write_loaded(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Reload accepted files into the patient table stored at ``table_dir``.

    The raw lines are read once and written, typed and checked, into a folder
    of this load. The table itself is a list that names for each file the load
    its rows come from. A load puts the files it accepts under its own name and
    leaves all others alone, so no row of another file is read or written, and a
    load that stops half-way changes nothing. Each new row gets an id above every
    id in use; ids don't follow the lines' order, so no line is sorted. Returns
    the per-file verdicts; fails when the table would be empty.
    """
    require_columns(records)
    store = _file_store(spark, table_dir)
    files = store.read("files")
    start = files.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
    load = uuid.uuid4().hex[:12]
    lines_dir, verdicts_dir = f"{table_dir}/lines/load={load}", f"{table_dir}/verdicts/load={load}"
    staged_lines(records).withColumn("id", F.lit(start + 1) + F.monotonically_increasing_id()).write.parquet(lines_dir)
    staged = spark.read.parquet(lines_dir)
    file_verdicts(staged).write.parquet(verdicts_dir)
    verdicts = spark.read.parquet(verdicts_dir)
    # One id above all of this load serves every file of it.
    last_id = staged.agg(F.max("id")).first()[0]
    accepted = verdicts.where("accepted").select("source_file", F.lit(load).alias("load"),
                                                 F.lit(last_id).cast("bigint").alias("last_id"))
    current = files.join(accepted, "source_file", "left_anti").unionByName(accepted)
    if current.isEmpty():
        raise ValueError("patient table would be empty after the load")
    store.commit({"files": current})
    return verdicts


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of the patient table."""
    files = _file_store(spark, table_dir).read("files")
    loads = [row["load"] for row in files.select("load").distinct().collect()]
    columns = [c.split(" ")[0] for c in TABLE_SCHEMA.split(", ")]
    if not loads:
        return spark.createDataFrame([], TABLE_SCHEMA)
    lines = (spark.read.option("basePath", f"{table_dir}/lines").schema(f"{TABLE_SCHEMA}, load string")
             .parquet(*[f"{table_dir}/lines/load={load}" for load in loads]))
    return lines.join(files, ["source_file", "load"], "left_semi").select(*columns)


# ---- reports over loaded rows -------------------------------------------------

def _round_ratio(p: Column, q: Column) -> Column:
    """p / q (q > 0) rounded half away from zero to an integer, exactly.

    floor((2|p| + q) / 2q) is taken in decimal(38,0) arithmetic on a value
    made divisible first, so no step rounds.
    """
    a = (F.abs(p) * 2 + q).cast("decimal(38,0)")
    b = (q * 2).cast("decimal(38,0)")
    quotient = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return F.when(p < 0, -quotient).otherwise(quotient)


def rounded_mean(total: Column, n: Column, scale_in: int, digits: int) -> Column:
    """Exact mean of values summed in units of 10^-scale_in, rounded to ``digits``."""
    if digits >= scale_in:
        p, q = total * F.lit(10 ** (digits - scale_in)), n
    else:
        p, q = total, n * F.lit(10 ** (scale_in - digits))
    return F.when(n > 0, _round_ratio(p, q) / F.lit(float(10 ** digits)))


def _units(c: str, scale: int) -> Column:
    return (F.col(c) * F.lit(10 ** scale)).cast("bigint") if scale else F.col(c).cast("bigint")


def total_count(loaded: DataFrame) -> DataFrame:
    return loaded.agg(F.count(F.lit(1)).alias("total_patients"))


def by_diabetes(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy(F.col("diabetes").cast("int").alias("is_diabetic"))
            .agg(F.count(F.lit(1)).alias("patient_count")))


def _counts_by_file(loaded: DataFrame, *keys: str | Column) -> DataFrame:
    """One row for all lines of a file with the same raw ``keys``: the first ``line_no``, their ``count`` and ``cases``.

    Spark sorts every row to group it by a collation or to keep a text per
    group. Here it does neither and counts in a hash table, so that only the
    few rows returned are left to sort.
    """
    # A missing line number comes first.
    first = F.min(F.coalesce("line_no", F.lit(-2 ** 63)))
    return loaded.groupBy("source_file", *keys).agg(
        first.alias("line_no"), F.count(F.lit(1)).alias("count"),
        F.sum(F.col("diabetes").cast("bigint")).alias("cases"))


def _collated_counts(loaded: DataFrame, c: str) -> DataFrame:
    # Values equal ignoring case and accents form one group, labelled by the
    # raw text of its first line.
    return (_counts_by_file(loaded, c).groupBy(F.collate(F.col(c), COLLATION).alias("_k"))
            .agg(F.min_by(F.col(c), F.struct(*KEYS)).alias(c),
                 F.sum("count").alias("count"))
            .drop("_k"))


def by_gender(loaded: DataFrame) -> DataFrame:
    return _collated_counts(loaded, "gender")


def smoking_counts(loaded: DataFrame) -> DataFrame:
    return _collated_counts(loaded, "smoking_history").orderBy(F.desc("count"), "smoking_history")


def age_adjusted_by_smoking(loaded: DataFrame) -> DataFrame:
    """Diabetes percentage per smoking history, as counted and adjusted for age.

    The adjusted figure weighs a group's percentage in each age band by that
    band's share of all patients, so groups of different age can be compared.
    Bands without patients of the group are left out.
    """
    band = bucketize("age", *AGE_BANDS_4).alias("_band")
    cells = (_counts_by_file(loaded, "smoking_history", band)
             .groupBy(F.collate(F.col("smoking_history"), COLLATION).alias("_group"), "_band")
             .agg(F.min(F.struct(*KEYS, "smoking_history")).alias("_first"),
                  F.sum("count").alias("_n"), F.sum("cases").alias("_cases")))
    weights = loaded.groupBy(band).agg(F.count(F.lit(1)).alias("_weight"))
    # One row per age band.
    cells = cells.join(F.broadcast(weights), "_band")
    share = F.col("_cases") / F.col("_n") * 100
    return cells.groupBy("_group").agg(
        F.min("_first")["smoking_history"].alias("smoking_history"),
        F.sum("_n").alias("n_patients"), F.sum("_cases").alias("n_cases"),
        (F.sum("_cases") / F.sum("_n") * 100).alias("crude_percentage"),
        (F.sum(share * F.col("_weight")) / F.sum("_weight")).alias("adjusted_percentage")).drop("_group")


def mean_age_bmi(loaded: DataFrame) -> DataFrame:
    agg = loaded.agg(F.count("age").alias("na"), F.sum(_units("age", 0)).alias("sa"),
                     F.count("bmi").alias("nb"), F.sum(_units("bmi", 2)).alias("sb"))
    return agg.select(rounded_mean(F.col("sa"), F.col("na"), 0, 0).alias("avg_age"),
                      rounded_mean(F.col("sb"), F.col("nb"), 2, 1).alias("avg_bmi"))


AGE_BANDS_3 = ([40, 60], ["Under 40", "40-59", "60 and above"])
AGE_BANDS_4 = ([20, 40, 60], ["0-19", "20-39", "40-59", "60+"])


def by_age_band(loaded: DataFrame) -> DataFrame:
    band = bucketize("age", *AGE_BANDS_3)
    return (loaded.groupBy(band.alias("age_group")).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("age_group").isNotNull()).orderBy("age_group"))


def prevalence_by_age(loaded: DataFrame) -> DataFrame:
    band = bucketize("age", *AGE_BANDS_4)
    agg = (loaded.groupBy(band.alias("age_group"))
           .agg(F.count(F.lit(1)).alias("total_count"),
                F.sum(F.col("diabetes").cast("bigint")).alias("diabetes_count"))
           .where(F.col("age_group").isNotNull()))
    pct = _round_ratio(F.col("diabetes_count") * F.lit(10000), F.col("total_count")) / F.lit(100.0)
    return agg.select("age_group", "total_count", "diabetes_count",
                      pct.alias("diabetes_percentage")).orderBy("age_group")


def metrics_by_diabetes(loaded: DataFrame) -> DataFrame:
    agg = loaded.groupBy(F.col("diabetes").cast("int").alias("diabetes")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count("bmi").alias("nb"), F.sum(_units("bmi", 2)).alias("sb"),
        F.count("HbA1c_level").alias("nh"), F.sum(_units("HbA1c_level", 2)).alias("sh"),
        F.count("blood_glucose_level").alias("ng"),
        F.sum(_units("blood_glucose_level", 0)).alias("sg"))
    return agg.select("diabetes", "count",
                      rounded_mean(F.col("sb"), F.col("nb"), 2, 2).alias("avg_bmi"),
                      rounded_mean(F.col("sh"), F.col("nh"), 2, 2).alias("avg_HbA1c"),
                      rounded_mean(F.col("sg"), F.col("ng"), 0, 2).alias("avg_glucose"))


def comorbidity(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy(F.col("hypertension").cast("int").alias("hypertension"),
                           F.col("heart_disease").cast("int").alias("heart_disease"))
            .agg(F.count(F.lit(1)).alias("n_patients"),
                 F.count(F.when(F.col("diabetes") == 1, 1)).alias("n_diabetic"))
            .withColumn("diabetic_share",
                        F.col("n_diabetic").cast("double") / F.col("n_patients").cast("double")))


def duplicate_profiles(records: DataFrame) -> DataFrame:
    """Raw value combinations found on two or more lines (NULL equals NULL)."""
    return (records.groupBy(*VALUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("source_file").alias("n_files"))
            .where(F.col("n_lines") >= 2))


MEASURES = ["age", "bmi", "HbA1c_level", "blood_glucose_level"]
