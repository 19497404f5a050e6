"""Edge cases of the scalar column functions."""

import pytest
from pyspark.sql import functions as F

from pagesift.functions import lookup, numbers, text


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_keep_price_chars(spark):
    assert _eval(spark, ["Â£12.50", "£1,012.50", "-£5", "£", None], text.keep_price_chars) == \
        ["12.50", "1012.50", "5", "", None]


def test_strip_text_unicode(spark):
    assert _eval(spark, ["  a b \t", " x\n", None], text.strip_text) == ["a b", "x", None]


def test_rating_words(spark):
    fn = lambda c: lookup.map_with_default(c, lookup.RATING_WORDS, 0)
    assert _eval(spark, ["Three", "three", "Zero", None, ""], fn) == [3, 0, 0, 0, 0]


def test_availability(spark):
    fn = lambda c: lookup.map_or_null(c, lookup.AVAILABILITY_FLAGS)
    assert _eval(spark, ["In stock", "Out of stock", "In stock (3 available)", " In stock"], fn) == \
        [1, 0, None, None]


def test_to_number(spark):
    assert _eval(spark, ["12.5", "-0.4", "−0.4", "1,204.5", "1.2.3", "1d", "n/a", "", None, "1e3"],
                 numbers.to_number) == [12.5, -0.4, None, None, None, None, None, None, None, 1000.0]


def test_crore_to_billion(spark):
    assert _eval(spark, ["8,300", "1,66,000", "−4,150", "unknown", None], numbers.crore_to_billion_usd) == \
        [1.0, 20.0, -0.5, None, None]


@pytest.mark.parametrize("x,expected", [(2.675, 2.67), (0.125, 0.12), (0.005, 0.01), (0.015, 0.01),
                                        (-0.125, -0.12), (0.375, 0.38), (1.005, 1.0)])
def test_round_half_even_exact(spark, x, expected):
    assert _eval(spark, [x], numbers.round_half_even_exact, "double") == [expected]
    assert round(x, 2) == expected


def test_round_matches_python_on_many_values(spark):
    values = [i / 1000 + j * 0.0005 for i in range(-3000, 3000, 7) for j in (0, 1)]
    got = _eval(spark, values, numbers.round_half_even_exact, "double")
    assert got == [round(v, 2) for v in values]


def test_parse_percent(spark):
    assert _eval(spark, ["12.5%", "-3.5%", "%5%%", "5 %", "−3.5%", "1,200%", None],
                 numbers.parse_percent) == [12.5, -3.5, 5.0, 5.0, None, None, None]


def test_yes_no_flag(spark):
    assert _eval(spark, ["Yes", "No", None, "", "yes"], lookup.yes_no_flag) == \
        [True, False, False, False, None]


def test_bucketize(spark):
    fn = lambda c: lookup.bucketize(c, [20, 40, 60], ["0-19", "20-39", "40-59", "60+"])
    assert _eval(spark, [19, 20, 59, 60, None], fn, "int") == ["0-19", "20-39", "40-59", "60+", None]


def test_percent_change(spark):
    df = spark.createDataFrame([(1.0, -2.0), (5.0, 0.0), (None, 1.0)], "new double, old double")
    got = [r[0] for r in df.select(numbers.percent_change("new", "old", abs_base=True)).collect()]
    assert got == [150.0, None, None]


def test_normal_form(spark):
    assert _eval(spark, ["  Acme  Steel ", "ACME STEEL", "Straße"], text.normal_form) == \
        ["acme steel", "acme steel", "strasse"]
