"""Inferred CSV types, ranking tables as CSV, exact quartiles and page loads, on made-up rows."""

import glob

import numpy as np

from pagesift.operators.profile import exact_quartiles
from pagesift.plans.ranking_loads import load_pages
from pagesift.sources.csv import column_types, write_csv_by_header

HEADERS_2023 = ["Rank", "Name", "Industry", "Revenue(in  ₹ Crore)", "Profits(in  ₹ Crore)", "Revenue growth",
                "Headquarters", "State Controlled"]


def test_every_row_decides_a_type(spark):
    rows = [("1", "1", " 2.5 ", "1e999", "NA", "9"), ("+2", "x", "1e2", "1", "", "9999999999999999999"),
            ("NaN", "3", "-nan", "2", None, "1")]
    got = {r["column"]: (r["data_type"], r["n_missing"], r["min_value"], r["max_value"])
           for r in column_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")).collect()}
    assert got == {"a": ("bigint", 1, 1.0, 2.0), "b": ("string", 0, None, None), "c": ("double", 1, 2.5, 100.0),
                   "d": ("string", 0, None, None), "e": ("string", 3, None, None),
                   "f": ("double", 0, 1.0, 1e19)}


def test_each_header_row_has_its_own_csv(spark, tmp_path):
    rows = [(7, "2024", 1, ["A", "B"], ["x, y", '"q"']), (7, "2024", 2, ["A", "B"], ["", "l1\nl2"]),
            (8, "2024", 1, ["C"], [""]), (8, "2023", 1, ["A", "B"], ["1", "2"]), (900_000, "2024", 1, ["A", "B"], ["5", "6"])]
    path = str(tmp_path / "lists")
    write_csv_by_header(spark.createDataFrame(
        rows, "page_id long, list string, row_pos int, headers array<string>, cells array<string>"), path)
    texts = sorted(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/list=2024/*/*/*.txt"))
    assert texts == ["A,B\n" + '"x, y","""q"""\n,"l1\nl2"\n', "A,B\n5,6\n", 'C\n""\n']
    assert len(glob.glob(f"{path}/list=2023/*/*/*.txt")) == 1


def test_quartiles_equal_interpolated_order_statistics(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=2000), np.full(1500, 0.25)])
    frame = spark.createDataFrame([(float(v), None, 3) for v in values], "x double, y double, z int")
    got = {r["column"]: [r["q25"], r["q50"], r["q75"]] for r in exact_quartiles(frame, ["x", "y", "z"]).collect()}
    assert np.allclose(got["x"], np.quantile(values, [0.25, 0.5, 0.75])) and got["z"] == [3, 3, 3] and "y" not in got


def _table(headers, rows, cls=""):
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f'<table class="{cls}"><tr>' + "".join(f"<th>{h}</th>" for h in headers) + f"</tr>{cells}</table>"


def _page(page_id, rows_2024, rows_2023, headers_2023=HEADERS_2023):
    html = (_table(["Rank", "Name", "Industry"], rows_2024, "wikitable sortable") + _table(headers_2023, rows_2023))
    return page_id, f"http://a.example/{page_id}", 200, html


def test_pages_load_fetch_after_fetch(spark, tmp_path):
    kind = "page_id long, url string, status int, html string"
    row_2023 = ["1", "Acme", "Old", "8,300", "83", "5%", "Pune", "Yes"]
    first = [_page(1, [["1", "Acme", "Steel"], ["2", "Bolt", ""], ["3", "Short"]], [row_2023]),
             _page(2, [["1", "", "Steel"], ["2", "Lost", ""]], [row_2023], HEADERS_2023[:-1] + ["Other"])]
    later = [_page(3, [["9", "Acme", "New"], ["8", "Cog", "Tools"]], [])]
    root = str(tmp_path / "warehouse")

    def load(pages, step):
        found = load_pages(spark, root, spark.createDataFrame(pages, kind), str(tmp_path / step)).collect()
        return {(r["name"], r["year"]): r for r in found}

    one = load(first, "one")
    assert set(one) == {("Acme", 2024), ("Acme", 2023), ("Bolt", 2024)}
    assert one["Acme", 2023]["industry"] == "Steel" and one["Acme", 2023]["revenue"] == 1.0
    assert one["Acme", 2023]["state_controlled"] and one["Bolt", 2024]["industry"] is None
    assert one["Acme", 2024]["company_id"] < one["Bolt", 2024]["company_id"]
    assert load(first, "again") == one
    two = load(first + later, "two")
    assert {k: v["company_id"] for k, v in two.items() if k in one} == {k: v["company_id"] for k, v in one.items()}
    assert two["Acme", 2024]["rank"] == 9 and two["Acme", 2024]["page_id"] == 3
    assert two["Acme", 2024]["industry"] == "Steel" and ("Cog", 2024) in two
    aside = spark.read.parquet(*glob.glob(f"{root}/set_aside/v=00000002*")).collect()
    assert sorted((r["page_id"], r["list"], r["row_pos"], r["reason"]) for r in aside) == [
        (1, "2024", 3, "width"), (2, "2023", 1, "headers"), (2, "2024", 1, "name"), (2, "2024", 2, "name")]
