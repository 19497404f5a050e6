"""Each Spark job agrees with its plain-SQL statement, run on DuckDB over the same tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from pagesift.plans import (book_jobs, book_sql, company_jobs, company_sql, page_jobs, page_sql,
                            patient_jobs, patient_sql)
from pagesift.streaming import stream_jobs

MODULES = (company_jobs, patient_jobs, book_jobs, page_jobs, stream_jobs)
STATEMENTS = {**company_sql.STATEMENTS, **patient_sql.STATEMENTS, **book_sql.STATEMENTS,
              **page_sql.STATEMENTS}


def _job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_mid, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf_mid, duck, name):
    df = _job(name)(spark, sf_mid)
    result = duck.execute(STATEMENTS[name])
    assert [c[0] for c in result.description] == df.columns
    got, expected = _rows(df.collect()), _rows(result.fetchall())
    assert len(got) == len(expected)
    mismatched = [(a, b) for a, b in zip(got, expected) if a != b]
    # Sums of doubles may differ in the last digits with the order of addition.
    for a, b in mismatched:
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1e-6)
