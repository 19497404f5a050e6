"""Property tests: column functions agree with plain Python on generated values."""

import math
import os
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagesift.functions import numbers, text

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _column(spark, values, dtype, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_exact_rounding_matches_python(spark, xs):
    got = _column(spark, xs, "double", numbers.round_half_even_exact)
    assert all(_same(g, round(x, 2)) for g, x in zip(got, xs))


number_text = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{0,4})?", fullmatch=True),
    st.from_regex(r"[ ]?[−,0-9.a-z%]{0,8}[ ]?", fullmatch=True),
    st.just(None))


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=30, max_size=100))
def test_to_number_matches_plain_decimal_rule(spark, values):
    got = _column(spark, values, "string", numbers.to_number)
    expected = [float(v) if v is not None and PLAIN.match(v) else None for v in values]
    assert got == expected


crore_text = st.one_of(
    st.from_regex(r"[−-]?[0-9]{1,2}(,[0-9]{2}){0,3},[0-9]{3}", fullmatch=True),
    st.from_regex(r"[−-]?[0-9]{1,7}(\.[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["unknown", "0", "", "1.2.3"]), st.just(None))


@settings(max_examples=5, deadline=None)
@given(st.lists(crore_text, min_size=30, max_size=100))
def test_crore_conversion_matches_python(spark, values):
    got = _column(spark, values, "string", numbers.crore_to_billion_usd)
    plain = [None if v is None else v.replace("−", "-").replace(",", "") for v in values]
    want = [float(v) / 8300 if v is not None and PLAIN.match(v) else None for v in plain]
    assert [g is None for g in got] == [w is None for w in want]
    assert all(g is None or abs(g - w) <= 0.005 + 1e-9 for g, w in zip(got, want))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=" \t  ab£1.,Â", max_size=8), st.just(None)),
                min_size=20, max_size=60))
def test_text_functions_match_python(spark, values):
    stripped = _column(spark, values, "string", text.strip_text)
    assert stripped == [None if v is None else v.strip() for v in values]
    prices = _column(spark, values, "string", text.keep_price_chars)
    assert prices == [None if v is None else "".join(c for c in v if c.isdecimal() or c == ".")
                      for v in values]


def test_inferred_csv_nulls_tokens_before_typing(spark):
    # A made-up CSV whose numeric column holds missing-value tokens.
    path = os.path.join(tempfile.mkdtemp(prefix="pagesift-csv-"), "ranks.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Rank,Name,Revenue\n1,A,12.5\n2,B,N/A\n3,C,\nNA,D,7\n")
    from pagesift.sources.csv import read_csv_inferred
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"Rank": "bigint", "Name": "string", "Revenue": "double"}
    assert [r["Revenue"] for r in df.orderBy("Name").collect()] == [12.5, None, None, 7.0]
