"""Patient validation, typed reloads and cohort reports."""

import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagesift.operators.approx import distinct_count_by_group
from pagesift.plans import patient_jobs
from pagesift.plans import patients as pt
from pagesift.session import work_dir

SCHEMA = ("source_file string, line_no bigint, gender string, age string, hypertension string, "
          "heart_disease string, smoking_history string, bmi string, HbA1c_level string, "
          "blood_glucose_level string, diabetes string")
GOOD = ("Female", "35.0", "0", "0", "never", "25.50", "6.6", "140", "0")


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cast_rules(spark):
    rows = [("f", 2, "Male", "0.88", "1", "0", "former", "1000", " 6.6 ", "80.9", "1"),
            ("f", 3, "Male", "39.88", "1.0", "0", "current", "29.355", "6.6", "NaN", "1")]
    got = pt.cast_lines(_lines(spark, rows)).orderBy("line_no").collect()
    assert got[0]["age"] == 0 and got[1]["age"] == 39
    assert got[0]["bmi"] is None and got[1]["bmi"] == Decimal("29.36")
    assert got[0]["HbA1c_level"] == Decimal("6.60") and got[0]["blood_glucose_level"] == 80
    assert got[1]["hypertension"] is None and got[1]["blood_glucose_level"] is None


def test_failure_reasons(spark):
    rows = [("f", 2, "Nonbinary12", "abc", "1.0", "0", "never", "1000.5", "6.6", "", None),
            ("f", 3, *GOOD)]
    got = {(r["line_no"], r["column"], r["reason"]) for r in pt.line_failures(_lines(spark, rows)).collect()}
    assert got == {(2, "gender", "too_long"), (2, "age", "not_number"),
                   (2, "hypertension", "not_integer"), (2, "bmi", "out_of_range"),
                   (2, "blood_glucose_level", "not_number"), (2, "diabetes", "missing")}


def test_lines_pass_exactly_when_no_value_fails(spark):
    # Values made up for the test: each number missing, empty, padded, no number or too large.
    odd = [None, "", " ", " 1 ", "\u00a01\n", "1.0", "1e3", "1e99", "-1", "NaN", "\u0661", "x", "999.995"]
    rows = [("f", 2, *GOOD), (None, 3, *GOOD), ("f", None, *GOOD)]
    for k in range(len(GOOD)):
        rows += [("f", 100 * k + i + 10, *GOOD[:k], value, *GOOD[k + 1:]) for i, value in enumerate(odd)]
    rows += [("f", 5, "x" * 11, *GOOD[1:]), ("f", 6, "x" * 10, *GOOD[1:])]
    lines = _lines(spark, rows)
    failing = {(r["source_file"], r["line_no"]) for r in pt.line_failures(lines).collect()}
    staged = pt.staged_lines(lines).collect()
    assert len(staged) == len(rows)
    assert {(r["source_file"], r["line_no"]) for r in staged if not r["passes"]} == failing
    assert ("f", 6) not in failing and {("f", 5), ("f", 10), ("f", 110)} <= failing


def test_numbers_convert_with_any_white_space_around_them(spark):
    # Padding made up for the test.
    padded = ["7", " 7", "7\n", "7\r\n", "7\u0085", "\u00a07\u3000", "\x1c7\x1f", "\t7\u2028", "7\x7f", "7 7", "\u200b7"]
    rows = [("f", i, "Male", text, text, "0", "never", text, text, text, "0") for i, text in enumerate(padded)]
    for row in pt.staged_lines(_lines(spark, rows)).collect():
        values = {row[c] for c in ("age", "hypertension", "bmi", "HbA1c_level", "blood_glucose_level")}
        assert values == ({7} if row["line_no"] < 8 else {None}), repr(padded[row["line_no"]])
        assert row["passes"] == (row["line_no"] < 8)


def test_each_number_is_stripped_once_and_only_if_padded(spark):
    staged = pt.staged_lines(_lines(spark, [("f", 2, *GOOD)]).repartition(2))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    numbers = [rule for rule in pt.SPEC.values() if rule.kind != "text"]
    assert plan.count("regexp_replace(") == plan.count("ELSE regexp_replace(") == len(numbers)


def test_reload_replaces_accepted_files_only(spark):
    table = work_dir(spark, "test_patients")
    first = _lines(spark, [("a.csv", 2, *GOOD), ("a.csv", 3, *GOOD), ("b.csv", 2, *GOOD)])
    verdicts = {r["source_file"]: r for r in pt.write_loaded(spark, first, table).collect()}
    assert verdicts["a.csv"]["rows_loaded"] == 2 and verdicts["b.csv"]["accepted"]
    loaded = pt.read_loaded(spark, table)
    ids = [r["id"] for r in loaded.collect()]
    assert len(ids) == 3 and len(set(ids)) == 3
    bad = list(GOOD)
    bad[1] = "abc"
    second = _lines(spark, [("a.csv", 2, *GOOD), ("b.csv", 2, *GOOD), ("b.csv", 3, *bad)])
    verdicts = {r["source_file"]: r for r in pt.write_loaded(spark, second, table).collect()}
    assert verdicts["b.csv"]["first_bad_line"] == 3 and verdicts["b.csv"]["rows_loaded"] == 0
    after = pt.read_loaded(spark, table).toPandas()
    assert sorted(after.source_file) == ["a.csv", "b.csv"]
    assert after[after.source_file == "b.csv"].id.iloc[0] in ids
    assert after.id.max() > max(ids)


def test_reload_writes_only_the_files_it_brings(spark):
    table = work_dir(spark, "test_patients")
    many = _lines(spark, [(f"{name}.csv", k, *GOOD) for name in "abc" for k in range(2, 40)])
    pt.write_loaded(spark, many, table)
    before = set(spark.read.parquet(f"{table}/lines").inputFiles())
    pt.write_loaded(spark, _lines(spark, [("b.csv", 2, *GOOD)]), table)
    added = set(spark.read.parquet(f"{table}/lines").inputFiles()) - before
    assert before <= set(spark.read.parquet(f"{table}/lines").inputFiles())
    assert [r["source_file"] for r in spark.read.parquet(*added).collect()] == ["b.csv"]
    counts = {r["source_file"]: r["count"] for r in pt.read_loaded(spark, table).groupBy("source_file").count().collect()}
    assert counts == {"a.csv": 38, "b.csv": 1, "c.csv": 38}


def test_empty_result_fails(spark):
    bad = list(GOOD)
    bad[0] = None
    with pytest.raises(ValueError):
        pt.write_loaded(spark, _lines(spark, [("c.csv", 2, *bad)]), work_dir(spark, "test_empty"))


def test_missing_column_is_reported(spark):
    df = _lines(spark, [("a.csv", 2, *GOOD)]).drop("bmi")
    with pytest.raises(ValueError, match="bmi"):
        pt.require_columns(df)


def _loaded_pandas(spark, data_dir):
    return patient_jobs.loaded(spark, data_dir).toPandas()


def test_reports_match_pandas(spark, sf_mid):
    pdf = _loaded_pandas(spark, sf_mid)
    total = patient_jobs.patient_total_count(spark, sf_mid).first()["total_patients"]
    assert total == len(pdf)
    bands = {r["age_group"]: r["count"] for r in patient_jobs.patients_by_age_band(spark, sf_mid).collect()}
    assert bands["Under 40"] == (pdf.age < 40).sum()
    assert bands["60 and above"] == (pdf.age >= 60).sum()
    assert list(bands) == sorted(bands)
    mean = patient_jobs.patient_mean_age_bmi(spark, sf_mid).first()
    exact = Decimal(int(pdf.age.sum())) / len(pdf)
    assert mean["avg_age"] == float(exact.quantize(Decimal("1"), rounding="ROUND_HALF_UP"))
    bmi = sum(pdf.bmi) / len(pdf)
    assert mean["avg_bmi"] == float(bmi.quantize(Decimal("0.1"), rounding="ROUND_HALF_UP"))
    prev = {r["age_group"]: r for r in patient_jobs.diabetes_prevalence_by_age(spark, sf_mid).collect()}
    young = pdf[pdf.age < 20]
    pct = Decimal(int(young.diabetes.sum()) * 100) / len(young)
    assert prev["0-19"]["diabetes_percentage"] == float(pct.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))


def test_gender_groups_ignore_case_and_accents(spark):
    rows = [("f", 2, "Female", *GOOD[1:]), ("f", 3, "female", *GOOD[1:]), ("f", 4, "Fémale", *GOOD[1:]),
            ("f", 5, "Male", *GOOD[1:]), ("e", 9, "MALE", *GOOD[1:])]
    got = {r["gender"]: r["count"] for r in pt.by_gender(pt.cast_lines(_lines(spark, rows))).collect()}
    assert got == {"Female": 3, "MALE": 2}


def test_gender_groups_are_labelled_by_their_first_line(spark):
    rows = [("b", 2, "female", *GOOD[1:]), ("b", 1, "FEMALE", *GOOD[1:]), ("c", None, "Female", *GOOD[1:]),
            ("b", 3, "male", *GOOD[1:]), ("b", None, "MALE", *GOOD[1:]), ("b", 4, "male ", *GOOD[1:]),
            ("b", 5, None, *GOOD[1:]), (None, 9, None, *GOOD[1:]), (None, 9, "\u00d3ther", *GOOD[1:]),
            ("a", 1, "other", *GOOD[1:]), ("a", 1, "other", *GOOD[1:])]
    got = {r["gender"]: r["count"] for r in pt.by_gender(pt.cast_lines(_lines(spark, rows))).collect()}
    assert got == {"FEMALE": 3, "MALE": 2, "male ": 1, None: 2, "\u00d3ther": 3}
    assert pt.by_gender(pt.cast_lines(_lines(spark, []))).count() == 0


def _aggregates(report):
    """The kinds of grouping steps in a report's plan; the first steps come last."""
    return re.findall(r"(\w+Aggregate)\(", report._jdf.queryExecution().sparkPlan().toString())


def test_genders_are_counted_without_sorting_lines(spark, sf_small):
    assert _aggregates(patient_jobs.patients_by_gender(spark, sf_small))[-2:] == ["HashAggregate"] * 2


def test_smoking_histories_are_adjusted_without_sorting_lines(spark, sf_small):
    # Lines are counted per file and text, and per age band; each count has two steps.
    assert _aggregates(patient_jobs.age_adjusted_diabetes_by_smoking(spark, sf_small))[-4:] == ["HashAggregate"] * 4


def test_age_adjusted_percentages(spark):
    def line(file, number, smoking, age, diabetes):
        return (file, number, "Male", age, "0", "0", smoking, *GOOD[5:8], diabetes)

    rows = [line("b", 1, "Never", "30", "1"), line("a", 7, "never", "35", "0"), line("a", None, "N\u00e9ver", "70", "0"),
            line("b", 2, "former", "30", "1"), line("b", 2, "former", "30", "1"), line("b", 3, None, "70", "1"),
            line("b", 4, "former", None, "1"), line("b", 5, "ever", None, "1"), line("b", 6, "current", "5", None)]
    got = {r[0]: tuple(r)[1:] for r in pt.age_adjusted_by_smoking(pt.cast_lines(_lines(spark, rows))).collect()}
    # Ages 20-39 have four lines and 60+ two; lines without an age belong to no band.
    assert got.pop("N\u00e9ver") == pytest.approx((3, 1, 100 / 3, (50 * 4 + 0 * 2) / 6))
    assert got == {"former": (2, 2, 100.0, 100.0), None: (1, 1, 100.0, 100.0), "current": (1, None, None, None)}


def test_describe_quartiles_interpolate(spark):
    from pagesift.operators.profile import describe_numeric
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    row = describe_numeric(df, ["x"]).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)
    assert row["count"] == 4 and row["min"] == 1.0 and row["max"] == 10.0
    assert abs(row["std"] - pd.Series([1, 2, 3, 10]).std()) < 1e-12


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    pdf = _loaded_pandas(spark, sf_mid)
    got = {r["column"]: r for r in patient_jobs.approx_patient_metric_quantiles(spark, sf_mid).collect()}
    for column in pt.MEASURES:
        values = sorted(float(v) for v in pdf[column])
        n = len(values)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[column][key]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_duplicate_share_close_to_exact(spark, sf_mid):
    records = patient_jobs.records(spark, sf_mid).toPandas()
    exact = records.fillna("<null>").groupby("source_file")[pt.VALUE_COLUMNS].apply(
        lambda g: len(g.drop_duplicates()))
    got = {r["source_file"]: r for r in patient_jobs.approx_patient_duplicate_share(spark, sf_mid).collect()}
    for source, count in exact.items():
        estimate = got[source]["approx_distinct"]
        assert abs(estimate - count) <= 0.05 * count if count >= 100 else estimate == count


def test_small_groups_are_counted_without_sorting_all_rows(spark):
    rows = spark.range(3000).select((F.col("id") % 3).cast("string").alias("k"), F.when(
        F.col("id") % 3 == 0, F.col("id") % 5).otherwise(F.col("id")).alias("v"))
    counted = distinct_count_by_group(rows, "k", "v", "n", "d", exact_below=100)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    found = {r["k"]: (r["n"], r["d"]) for r in counted.collect()}
    assert found["0"] == (1000, 5)
    assert all(found[k][0] == 1000 and abs(found[k][1] - 1000) < 50 for k in "12")
