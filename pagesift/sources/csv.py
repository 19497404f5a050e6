"""CSV sink and sources with a fixed dialect.

Files are UTF-8 with a header row; quotes inside fields are doubled, empty text
and NULL are both written as an empty field, and white space is written as is
(Spark trims it by default). Columns are always bound by header name, never by
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.functions.numbers import to_integer, to_number

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# Text a CSV reader treats as a missing value when inferring types.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "NaN", "nan", "-NaN", "-nan",
                  "NULL", "null", "None"]

# Pages whose table rows share one CSV file per header, which keeps files small enough to read in one task.
PAGES_PER_FILE = 100_000


# Quoted fields may hold line breaks, so a reader can't split a file: one task reads it whole.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV part files under a new folder ``path``, columns in order.

    No file has more than ``rows_per_file`` rows, so a large table is read back by many tasks.

    The folder must not exist yet: a rerun writes a new folder rather than
    deleting an older one, so readers of the previous output are never broken.
    """
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


# A null marker no text field contains: with it only an unquoted empty field
# reads as NULL, and a quoted empty field ("") stays empty text.
_NO_NULL_TEXT = "\u0000"


def read_csv_text(spark: SparkSession, path: str, keep_empty_text: bool = False) -> DataFrame:
    """Read CSV files with a header, every column as text.

    By default empty fields read as NULL, as a CSV reader for analysis does;
    with ``keep_empty_text`` a quoted empty field stays ''.
    """
    options = dict(READ_OPTIONS)
    if keep_empty_text:
        options["nullValue"] = _NO_NULL_TEXT
    return spark.read.options(**options).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, required: Sequence[str],
                       types: dict[str, str] | None = None,
                       keep_empty_text: bool = False) -> DataFrame:
    """Select the required columns by header name; extra and reordered columns are fine.

    Fails naming the first required column the files lack. ``types`` casts
    selected columns after reading.
    """
    df = read_csv_text(spark, path, keep_empty_text)
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks required column {missing[0]!r}")
    types = types or {}
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types
                       else F.col(f"`{c}`") for c in required])


def _typed_values(field: Column) -> dict[str, Column]:
    """A field as text (NULL if it holds a missing-value token), whole number and finite decimal number."""
    text = F.when(~field.isin(MISSING_TOKENS), field)
    double = to_number(F.trim(text))
    return {"string": text, "bigint": to_integer(F.trim(text)),
            "double": F.when(F.abs(double) < float("inf"), double)}


def column_types(text: DataFrame) -> DataFrame:
    """The type each text column can take, with its missing values and range.

    A column is bigint or double only if every value in it is; a column without
    values is string. Everything comes from one aggregation over all rows.
    """
    stats = []
    for i, c in enumerate(text.columns):
        values = _typed_values(F.col(f"`{c}`"))
        stats.append(F.struct(
            F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.count(F.lit(1)).alias("n_rows"),
            *[F.count(v).alias(f"n_{t}") for t, v in values.items()],
            *[f(values[t]).cast("double").alias(f"{name}_{t}")
              for t in ("bigint", "double") for name, f in (("min", F.min), ("max", F.max))]))
    rows = text.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))
    whole = (F.col("n_string") > 0) & (F.col("n_bigint") == F.col("n_string"))
    decimal = (F.col("n_string") > 0) & (F.col("n_double") == F.col("n_string"))
    return rows.select(
        "column", "position",
        F.when(whole, "bigint").when(decimal, "double").otherwise("string").alias("data_type"),
        "n_rows", (F.col("n_rows") - F.col("n_string")).alias("n_missing"),
        *[F.when(whole, F.col(f"{m}_bigint")).when(decimal, F.col(f"{m}_double")).alias(f"{m}_value")
          for m in ("min", "max")])


def with_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns converted to the types that :func:`column_types` found."""
    return text.select(*[_typed_values(F.col(f"`{c}`"))[types[c]].alias(c) for c in text.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read with types inferred from all rows, treating the usual missing-value tokens as NULL."""
    text = read_csv_text(spark, path)
    return with_types(text, {r["column"]: r["data_type"] for r in column_types(text).collect()})


def csv_line(fields: Column) -> Column:
    """An array of text as one CSV record."""
    def quoted(x: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    # A record of one empty field is quoted, because readers skip blank lines.
    return F.when((F.size(fields) == 1) & (fields[0] == ""), '""').otherwise(F.array_join(
        F.transform(fields, lambda x: F.when(x.rlike('[",\\r\\n]'), quoted(x)).otherwise(x)), ","))


def write_csv_by_header(rows: DataFrame, path: str) -> None:
    """Write table rows of many pages as CSV, one folder per list and distinct header row.

    ``rows`` has list, page_id, row_pos, headers and cells. Each file holds the
    rows of a range of pages under their own header row, however many different
    headers there are.
    """
    keys = ["list", "layout", "part"]
    place = Window.partitionBy(*keys).orderBy("page_id", "row_pos")
    keyed = rows.select(F.col("list").cast("int").alias("list"), F.xxhash64("headers").alias("layout"),
                        F.floor(F.col("page_id") / PAGES_PER_FILE).alias("part"),
                        "page_id", "row_pos", "headers", "cells")
    header = F.when(F.row_number().over(place) == 1, F.concat(csv_line(F.col("headers")), F.lit("\n")))
    lines = keyed.withColumn("line", F.concat(F.coalesce(header, F.lit("")), csv_line(F.col("cells"))))
    lines.select(*keys, "line").write.mode("errorifexists").partitionBy(*keys).text(path)
