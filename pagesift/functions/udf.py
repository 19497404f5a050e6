"""Caller-supplied Python functions applied to a column.

Built-in column functions are preferred everywhere; this is the escape hatch
for logic a caller already has as a plain Python function. The function runs
inside a pandas UDF, so values move in Arrow batches, not one row at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesift.functions.text import _col

# Tasks run functions of this module; shipping it by value means executors
# need only PySpark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_scalar(c, fn: Callable[[Any], Any], return_type: str) -> Column:
    """Apply ``fn`` to every value of a column (NULL is passed as None)."""

    @F.pandas_udf(return_type)
    def mapped(s: pd.Series) -> pd.Series:
        return s.map(lambda v: fn(None if v is None or v is pd.NA else v))

    return mapped(_col(c))


def name_initials(value: str | None) -> str | None:
    """Upper-case initials of a name's words, such as "HPC" for "Hill & Pond Co."."""
    if value is None:
        return None
    return "".join(word[0] for word in re.findall(r"\w+", value)).upper()
