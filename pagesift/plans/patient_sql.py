"""The patient reports as plain SQL over the raw ``patient_records`` table.

These statements restate the validation, typing and report rules in standard
SQL (DuckDB dialect), independently of the Spark jobs; the tests run both and
compare. Means are computed in integers and rounded half away from zero.
"""

# Characters Python's str.strip() removes: Unicode white space and U+001C..U+001F.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _trunc_int(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END")


def _strict_int(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '{_INTEGER}') THEN TRY_CAST({s} AS TINYINT) END"


def _decimal(c: str, p: int, s: int) -> str:
    t = _strip(c)
    return (f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
            f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s})) END")


# Typed lines with a flag telling whether every value passes.
TYPED_LINES = f"""
SELECT source_file, line_no, gender, smoking_history,
       {_trunc_int('age')} AS age,
       {_strict_int('hypertension')} AS hypertension,
       {_strict_int('heart_disease')} AS heart_disease,
       {_decimal('bmi', 5, 2)} AS bmi,
       {_decimal('"HbA1c_level"', 4, 2)} AS "HbA1c_level",
       {_trunc_int('blood_glucose_level')} AS blood_glucose_level,
       {_strict_int('diabetes')} AS diabetes,
       gender IS NOT NULL AND length(gender) <= 10
         AND smoking_history IS NOT NULL AND length(smoking_history) <= 20 AS text_ok
FROM patient_records
"""

CHECKED_LINES = f"""
SELECT *, text_ok AND age IS NOT NULL AND hypertension IS NOT NULL
          AND heart_disease IS NOT NULL AND bmi IS NOT NULL AND "HbA1c_level" IS NOT NULL
          AND blood_glucose_level IS NOT NULL AND diabetes IS NOT NULL AS ok
FROM ({TYPED_LINES}) t
"""

# Per file: lines, whether all pass, rows loaded and the first failing line.
LOAD_PATIENTS = f"""
SELECT source_file, count(*) AS n_lines,
       bool_and(ok) AS accepted,
       CASE WHEN bool_and(ok) THEN count(*) ELSE 0 END AS rows_loaded,
       min(CASE WHEN NOT ok THEN line_no END) AS first_bad_line
FROM ({CHECKED_LINES}) c
GROUP BY source_file
"""

LOADED = f"""
SELECT * FROM ({CHECKED_LINES}) c
WHERE source_file IN (SELECT source_file FROM ({LOAD_PATIENTS}) v WHERE accepted)
"""


def _rounded_mean(total: str, n: str, scale_in: int, digits: int) -> str:
    """Exact mean rounded half away from zero, from an integer sum in 10^-scale_in units."""
    if digits >= scale_in:
        p, q = f"({total}) * {10 ** (digits - scale_in)}", n
    else:
        p, q = total, f"({n}) * {10 ** (scale_in - digits)}"
    num = f"(2 * abs(CAST({p} AS HUGEINT)) + CAST({q} AS HUGEINT))"
    den = f"(2 * CAST({q} AS HUGEINT))"
    return (f"CASE WHEN ({n}) > 0 THEN CAST(sign({p}) * ({num} // {den}) AS DOUBLE) "
            f"/ {10 ** digits} END")


PATIENT_TOTAL_COUNT = f"SELECT count(*) AS total_patients FROM ({LOADED}) l"

PATIENTS_BY_DIABETES = f"""
SELECT CAST(diabetes AS INTEGER) AS is_diabetic, count(*) AS patient_count
FROM ({LOADED}) l GROUP BY 1
"""

PATIENTS_BY_GENDER = f"""
SELECT arg_min(gender, source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS gender,
       count(*) AS count
FROM ({LOADED}) l GROUP BY strip_accents(lower(gender))
"""

PATIENT_MEAN_AGE_BMI = f"""
SELECT {_rounded_mean('sum(CAST(age AS BIGINT))', 'count(age)', 0, 0)} AS avg_age,
       {_rounded_mean('sum(CAST(bmi * 100 AS BIGINT))', 'count(bmi)', 2, 1)} AS avg_bmi
FROM ({LOADED}) l
"""

SMOKING_HISTORY_COUNTS = f"""
SELECT arg_min(smoking_history, source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0'))
         AS smoking_history,
       count(*) AS count
FROM ({LOADED}) l GROUP BY strip_accents(lower(smoking_history))
ORDER BY count DESC, smoking_history
"""

PATIENTS_BY_AGE_BAND = f"""
SELECT CASE WHEN age < 40 THEN 'Under 40' WHEN age < 60 THEN '40-59' ELSE '60 and above' END
         AS age_group,
       count(*) AS count
FROM ({LOADED}) l GROUP BY 1 ORDER BY 1
"""

DIABETES_PREVALENCE_BY_AGE = f"""
SELECT age_group, total_count, diabetes_count,
       CAST((2 * diabetes_count * 10000 + total_count) // (2 * total_count) AS DOUBLE) / 100
         AS diabetes_percentage
FROM (
  SELECT CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' WHEN age < 60 THEN '40-59'
              ELSE '60+' END AS age_group,
         count(*) AS total_count, CAST(sum(diabetes) AS BIGINT) AS diabetes_count
  FROM ({LOADED}) l GROUP BY 1
) b ORDER BY 1
"""

HEALTH_METRICS_BY_DIABETES = f"""
SELECT CAST(diabetes AS INTEGER) AS diabetes, count(*) AS count,
       {_rounded_mean('sum(CAST(bmi * 100 AS BIGINT))', 'count(bmi)', 2, 2)} AS avg_bmi,
       {_rounded_mean('sum(CAST("HbA1c_level" * 100 AS BIGINT))', 'count("HbA1c_level")', 2, 2)}
         AS "avg_HbA1c",
       {_rounded_mean('sum(CAST(blood_glucose_level AS BIGINT))', 'count(blood_glucose_level)', 0, 2)}
         AS avg_glucose
FROM ({LOADED}) l GROUP BY 1
"""

PATIENT_COMORBIDITY = f"""
SELECT CAST(hypertension AS INTEGER) AS hypertension, CAST(heart_disease AS INTEGER) AS heart_disease,
       count(*) AS n_patients, count(*) FILTER (WHERE diabetes = 1) AS n_diabetic,
       CAST(count(*) FILTER (WHERE diabetes = 1) AS DOUBLE) / count(*) AS diabetic_share
FROM ({LOADED}) l GROUP BY 1, 2
"""

PATIENT_DUPLICATE_PROFILES = """
SELECT gender, age, hypertension, heart_disease, smoking_history, bmi, "HbA1c_level",
       blood_glucose_level, diabetes, count(*) AS n_lines, count(DISTINCT source_file) AS n_files
FROM patient_records
GROUP BY ALL HAVING count(*) >= 2
"""

CAST_PATIENT_ROWS = f"""
SELECT source_file, line_no, gender, age, hypertension, heart_disease, smoking_history, bmi,
       "HbA1c_level", blood_glucose_level, diabetes
FROM ({TYPED_LINES}) t
"""

DESCRIBE_PATIENT_METRICS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST({q} AS DOUBLE) AS x FROM ({LOADED}) l) v"""
    for c, q in (("age", "age"), ("bmi", "bmi"), ("HbA1c_level", '"HbA1c_level"'),
                 ("blood_glucose_level", "blood_glucose_level")))

def _reason_text(c: str, n: int) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'missing' WHEN length({c}) > {n} THEN 'too_long' END"


def _reason_number(c: str, typed: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN {c} IS NULL THEN 'missing' "
            f"WHEN NOT regexp_full_match({s}, '{_DECIMAL}') THEN 'not_number' "
            f"WHEN {typed} IS NULL THEN 'out_of_range' END")


def _reason_flag(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN {c} IS NULL THEN 'missing' "
            f"WHEN NOT regexp_full_match({s}, '{_INTEGER}') THEN 'not_integer' "
            f"WHEN {_strict_int(c)} IS NULL THEN 'out_of_range' END")


_REASONS = {
    "gender": _reason_text("gender", 10),
    "age": _reason_number("age", _trunc_int("age")),
    "hypertension": _reason_flag("hypertension"),
    "heart_disease": _reason_flag("heart_disease"),
    "smoking_history": _reason_text("smoking_history", 20),
    "bmi": _reason_number("bmi", _decimal("bmi", 5, 2)),
    "HbA1c_level": _reason_number('"HbA1c_level"', _decimal('"HbA1c_level"', 4, 2)),
    "blood_glucose_level": _reason_number("blood_glucose_level", _trunc_int("blood_glucose_level")),
    "diabetes": _reason_flag("diabetes"),
}

# Every failing value: one row per (line, column) with the reason.
VALIDATE_PATIENT_ROWS = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT source_file, line_no, '{c}' AS "column", {r} AS reason FROM patient_records"""
    for c, r in _REASONS.items()) + ") f WHERE reason IS NOT NULL"

PATIENT_VALIDATION_SUMMARY = f"""
SELECT "column", reason, count(*) AS n_values,
       count(DISTINCT (source_file, line_no)) AS n_lines, count(DISTINCT source_file) AS n_files
FROM ({VALIDATE_PATIENT_ROWS}) v GROUP BY "column", reason
"""

PATIENT_FILE_QUALITY = f"""
SELECT f.source_file, f."column", f.reason, f.n_values, l.n_lines,
       CAST(f.n_values AS DOUBLE) / l.n_lines AS share
FROM (SELECT source_file, "column", reason, count(*) AS n_values
      FROM ({VALIDATE_PATIENT_ROWS}) v GROUP BY ALL) f
JOIN (SELECT source_file, count(*) AS n_lines FROM patient_records GROUP BY source_file) l
  ON l.source_file = f.source_file
ORDER BY share DESC, f.source_file, f."column", f.reason
"""

# Each group's share of cases per age band, weighted by the size of the band.
AGE_ADJUSTED_DIABETES_BY_SMOKING = f"""
WITH lines AS (
  SELECT *, strip_accents(lower(smoking_history)) AS grp,
         CASE WHEN age < 20 THEN 1 WHEN age < 40 THEN 2 WHEN age < 60 THEN 3 ELSE 4 END AS band
  FROM ({LOADED}) l),
cells AS (
  SELECT grp, band, 100.0 * sum(diabetes) / count(*) AS pct FROM lines GROUP BY grp, band),
bands AS (SELECT band, count(*) AS weight FROM lines GROUP BY band),
adjusted AS (
  SELECT grp, sum(pct * weight) / sum(weight) AS pct FROM cells JOIN bands USING (band) GROUP BY grp),
labels AS ({SMOKING_HISTORY_COUNTS})
SELECT s.smoking_history, count(*) AS n_patients, CAST(sum(l.diabetes) AS BIGINT) AS n_cases,
       100.0 * sum(l.diabetes) / count(*) AS crude_percentage, any_value(a.pct) AS adjusted_percentage
FROM labels s JOIN lines l ON l.grp = strip_accents(lower(s.smoking_history)) JOIN adjusted a ON a.grp = l.grp
GROUP BY s.smoking_history
"""

STATEMENTS = {
    "age_adjusted_diabetes_by_smoking": AGE_ADJUSTED_DIABETES_BY_SMOKING,
    "patient_file_quality": PATIENT_FILE_QUALITY,
    "validate_patient_rows": VALIDATE_PATIENT_ROWS,
    "patient_validation_summary": PATIENT_VALIDATION_SUMMARY,
    "cast_patient_rows": CAST_PATIENT_ROWS,
    "load_patients": LOAD_PATIENTS,
    "stream_patient_file_loads": LOAD_PATIENTS,
    "patient_total_count": PATIENT_TOTAL_COUNT,
    "patients_by_diabetes": PATIENTS_BY_DIABETES,
    "patients_by_gender": PATIENTS_BY_GENDER,
    "patient_mean_age_bmi": PATIENT_MEAN_AGE_BMI,
    "smoking_history_counts": SMOKING_HISTORY_COUNTS,
    "patients_by_age_band": PATIENTS_BY_AGE_BAND,
    "diabetes_prevalence_by_age": DIABETES_PREVALENCE_BY_AGE,
    "health_metrics_by_diabetes": HEALTH_METRICS_BY_DIABETES,
    "patient_comorbidity": PATIENT_COMORBIDITY,
    "patient_duplicate_profiles": PATIENT_DUPLICATE_PROFILES,
    "describe_patient_metrics": DESCRIBE_PATIENT_METRICS,
}
