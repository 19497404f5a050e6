"""Company cleaning, comparison and warehouse loads."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagesift.plans import companies as co
from pagesift.plans import company_jobs
from pagesift.plans import warehouse as wh
from pagesift.session import work_dir

RAW24 = ("row_seq bigint, list_rank string, forbes_rank string, name string, headquarters string, "
         "revenue string, profit string, assets string, market_value string, industry string")
RAW23 = ("row_seq bigint, list_rank string, name string, industry string, revenue_crore string, "
         "profits_crore string, revenue_growth string, headquarters string, state_controlled string")


def test_clean_2024_parses_only_plain_numbers(spark):
    raw = spark.createDataFrame([
        (1, "1", "40", "Acme ", " Pune ", "12.5", "−0.4", "1,204.5", None, " Steel "),
        (2, "x", "7", "Beta", None, "n/a", "-0.4", "900", "", None),
    ], RAW24)
    rows = co.clean_2024(raw).orderBy("row_seq").collect()
    assert rows[0]["rank"] == 1 and rows[0]["name"] == "Acme " and rows[0]["headquarters"] == "Pune"
    assert rows[0]["profit"] is None and rows[0]["assets"] is None and rows[0]["industry"] == "Steel"
    assert rows[1]["rank"] is None and rows[1]["revenue"] is None and rows[1]["profit"] == -0.4
    assert rows[1]["market_value"] is None and rows[1]["year"] == 2024


def test_clean_2023_currency_percent_and_flag(spark):
    raw = spark.createDataFrame([
        (1, "1", "A", " Oil", "8,300", "−4,150", "%5%%", "X ", "Yes"),
        (2, "2", "B", "Gas", "unknown", "1,66,000", "−3.5%", "Y", "yes"),
        (3, "3", "C", None, "0", None, None, None, ""),
    ], RAW23)
    rows = co.clean_2023(raw).orderBy("row_seq").collect()
    assert (rows[0]["revenue"], rows[0]["profit"], rows[0]["revenue_growth"]) == (1.0, -0.5, 5.0)
    assert rows[0]["industry"] == "Oil" and rows[0]["headquarters"] == "X"
    assert rows[0]["state_controlled"] is True and rows[1]["state_controlled"] is None
    assert rows[2]["state_controlled"] is False
    assert rows[1]["revenue"] is None and rows[1]["profit"] == 20.0 and rows[1]["revenue_growth"] is None
    assert rows[2]["revenue"] == 0.0


def test_yoy_changes_against_pandas(spark, sf_mid):
    got = company_jobs.company_yoy_changes(spark, sf_mid).toPandas()
    c24, c23 = company_jobs.cleaned(spark, sf_mid)
    combined = co.combine_years(c24, c23).toPandas().dropna(subset=["name"])
    wide = combined.pivot(index="name", columns="year", values=["revenue", "profit", "rank"])
    assert len(got) == len(wide)
    merged = got.set_index("name")
    for name, row in wide.iterrows():
        expected = row[("revenue", 2024)] - row[("revenue", 2023)]
        value = merged.loc[name, "revenue_change"]
        assert (pd.isna(expected) and pd.isna(value)) or abs(expected - value) < 1e-9
    changes = got["revenue_change"].dropna().tolist()
    assert changes == sorted(changes, reverse=True)


def test_yoy_changes_fail_on_repeated_name(spark):
    combined = spark.createDataFrame(
        [(1, "A", "x", 1.0, 1.0, "h", 2024), (2, "A", "x", 2.0, 1.0, "h", 2024)],
        "rank bigint, name string, industry string, revenue double, profit double, "
        "headquarters string, year int")
    with pytest.raises(PySparkException):
        co.yoy_changes(combined).collect()


def test_profile_conflicts_match_all_pairs(spark):
    c24 = spark.createDataFrame([
        (1, "A", "Steel", "X"), (2, "A", "Iron", "X"), (3, "B", None, "Y"), (4, "C", "Oil", "Z")],
        "row_seq bigint, name string, industry string, headquarters string")
    c23 = spark.createDataFrame([
        (1, "A", "Steel", "X"), (2, "B", None, "Y"), (3, "C", None, "Z"), (4, "D", "Gas", "W")],
        "row_seq bigint, name string, industry string, headquarters string")
    got = {r["name"]: r for r in co.profile_conflicts(c24, c23).collect()}
    assert set(got) == {"A", "C"}
    assert got["A"]["industry_2024"] == "Steel" and got["A"]["industry_differs"]
    assert got["C"]["industry_2023"] is None and not got["C"]["headquarters_differs"]


def test_name_variants_ignore_case_and_padding(spark):
    raw24 = spark.createDataFrame([(1, "1", "Acme  Steel"), (2, "2", "Beta")],
                                  "row_seq bigint, list_rank string, name string")
    raw23 = spark.createDataFrame([(1, "1", "ACME STEEL"), (2, "2", " acme steel "), (3, "3", None)],
                                  "row_seq bigint, list_rank string, name string")
    rows = co.name_variants(raw24, raw23).collect()
    assert len(rows) == 1
    assert rows[0]["normal_name"] == "acme steel" and rows[0]["n_rows"] == 3
    assert rows[0]["variants"] == sorted(["Acme  Steel", "ACME STEEL", " acme steel "])


def test_names_in_one_year(spark):
    raw24 = spark.createDataFrame([(1, "1", "A"), (2, "2", "B"), (3, "x", "E")],
                                  "row_seq bigint, list_rank string, name string")
    raw23 = spark.createDataFrame([(1, "5", "a"), (2, "6", "B")],
                                  "row_seq bigint, list_rank string, name string")
    got = {(r["name"], r["only_in"], r["rank"]) for r in co.names_in_one_year(raw24, raw23).collect()}
    assert got == {("A", 2024, 1), ("E", 2024, None), ("a", 2023, 5)}


CLEAN24 = ("row_seq bigint, rank bigint, name string, industry string, headquarters string, "
           "revenue double, profit double, assets double, market_value double, forbes_rank bigint, "
           "year int")
CLEAN23 = ("row_seq bigint, rank bigint, name string, industry string, revenue double, profit double, "
           "revenue_growth double, headquarters string, state_controlled boolean, year int")


def _lists(spark):
    c24 = spark.createDataFrame([
        (1, 1, "A", "Steel", "X", 10.0, 1.0, 5.0, 2.0, 40, 2024),
        (2, 2, "B", None, "Y", 8.0, 3.0, 1.0, None, 43, 2024),
        (3, 3, "B", "Later", "Y2", 9.0, None, 1.0, 1.0, 44, 2024)], CLEAN24)
    c23 = spark.createDataFrame([
        (1, 1, "C", "Gas", 4.0, -2.0, 1.5, "Z", True, 2023),
        (2, 2, "A", "Iron", 5.0, -2.0, 2.5, "X", False, 2023)], CLEAN23)
    return c24, c23


def test_warehouse_conflict_rules_and_ids(spark):
    c24, c23 = _lists(spark)
    root = work_dir(spark, "test_warehouse")
    store = wh.load_warehouse(spark, root, [(c24, 2024), (c23, 2023)])
    companies = {r["name"]: r for r in store.read("companies").collect()}
    assert companies["B"]["industry"] is None and companies["A"]["industry"] == "Steel"
    ids = [companies[n]["company_id"] for n in ("A", "B", "C")]
    assert ids == sorted(ids) and len(set(ids)) == 3
    facts = wh.facts_with_companies(store.read("companies"), store.read("financial_data")).collect()
    by_key = {(r["name"], r["year"]): r for r in facts}
    assert len(by_key) == len(facts) == 4
    assert by_key[("B", 2024)]["revenue"] == 9.0 and by_key[("B", 2024)]["profit"] is None
    assert by_key[("A", 2023)]["industry"] == "Steel"
    assert by_key[("A", 2024)]["state_controlled"] is False
    assert by_key[("A", 2023)]["forbes_rank"] is None
    before = sorted(tuple(r) for r in facts)
    wh.load_warehouse(spark, root, [(c24, 2024), (c23, 2023)])
    again = wh.facts_with_companies(store.read("companies"), store.read("financial_data")).collect()
    assert sorted(tuple(r) for r in again) == before


def test_warehouse_rejects_null_name_and_keeps_tables(spark):
    c24, c23 = _lists(spark)
    root = work_dir(spark, "test_warehouse_null")
    store = wh.load_warehouse(spark, root, [(c24, 2024)])
    version = store.store.current_version()
    bad = c23.unionByName(spark.createDataFrame(
        [(9, 9, None, "Gas", 1.0, 1.0, 1.0, "Q", False, 2023)], CLEAN23))
    with pytest.raises(ValueError):
        wh.load_warehouse(spark, root, [(bad, 2023)])
    assert store.store.current_version() == version
    assert store.read("companies").count() == 2


def test_stopped_load_leaves_previous_version(spark):
    c24, c23 = _lists(spark)
    root = work_dir(spark, "test_warehouse_stop")
    store = wh.load_warehouse(spark, root, [(c24, 2024)])
    # An attempt that wrote table files but stopped before its commit marker.
    store.read("companies").write.parquet(f"{root}/companies/stopped")
    assert store.read("companies").count() == 2
    wh.load_warehouse(spark, root, [(c23, 2023)])
    assert store.read("companies").count() == 3


def test_company_ids_follow_first_arrival(spark, sf_small):
    got = company_jobs.assign_company_ids(spark, sf_small).orderBy("first_seen").collect()
    ids = [r["company_id"] for r in got]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and min(ids) > 0
    names = set(company_jobs.raw_2024(spark, sf_small).select("name").where("name is not null")
                .union(company_jobs.raw_2023(spark, sf_small).select("name")).toPandas()["name"].dropna())
    assert {r["name"] for r in got} == names
    assert got[0]["first_seen"] == 1


def test_insert_new_companies_first_row_wins(spark):
    c24, c23 = _lists(spark)
    got = {r["name"]: r for r in wh.insert_new_companies(c24, c23).collect()}
    assert got["A"]["industry"] == "Steel" and got["A"]["source"] == 2024
    assert got["C"]["source"] == 2023 and got["B"]["industry"] is None


def test_replace_facts_takes_last_row_whole(spark):
    target = spark.createDataFrame([("A", 2024, 3.0), ("B", 2024, 1.0)], "name string, year int, profit double")
    incoming = spark.createDataFrame([("A", 2024, 5.0, 1), ("A", 2024, None, 2)],
                                     "name string, year int, profit double, row_seq int")
    got = {r["name"]: r for r in wh.replace_facts(target, incoming, ["name", "year"], ["row_seq"]).collect()}
    assert got["A"]["profit"] is None and got["A"]["replaced"]
    assert got["B"]["profit"] == 1.0 and not got["B"]["replaced"]


def test_reports_run_over_warehouse(spark, sf_small):
    top = company_jobs.top_revenue_growth(spark, sf_small).collect()
    assert len(top) <= 10
    growth = [r["revenue_growth"] for r in top if r["revenue_growth"] is not None]
    assert growth == sorted(growth, reverse=True)
    yoy = company_jobs.yoy_comparison(spark, sf_small).toPandas()
    zero = yoy[yoy.revenue_2023 == 0]
    assert zero.revenue_growth.isna().all()



def test_upserts_touch_only_their_parts_and_older_lists_return(spark):
    def names(revenue, count=60):
        rows = [(k, f"Company {k}", "Steel", "Pune", revenue) for k in range(count)]
        return spark.createDataFrame(rows, "row_seq long, name string, industry string, headquarters string, revenue double")

    root = work_dir(spark, "test_parts")
    facts = wh.load_warehouse(spark, root, [(names(1.0), 2024)], tag="a").read("financial_data")
    ids = {r["company_id"]: r["financial_id"] for r in facts.collect()}
    changed = wh.load_warehouse(spark, root, [(names(2.0, 1), 2024)], tag="b").read("financial_data")
    before, after = set(facts.inputFiles()), set(changed.inputFiles())
    assert len(after - before) == 1 and len(before - after) == 1 and len(before) > 5
    assert sorted(r["revenue"] for r in changed.collect()) == [1.0] * 59 + [2.0]
    # A replayed load changes nothing; the first list comes back under its old tag.
    assert set(wh.load_warehouse(spark, root, [(names(9.0), 2024)], tag="b").read("financial_data").inputFiles()) == after
    back = wh.load_warehouse(spark, root, [(names(1.0), 2024)], tag="a").read("financial_data").collect()
    assert {r["revenue"] for r in back} == {1.0} and {r["company_id"]: r["financial_id"] for r in back} == ids
