"""String column functions: trimming, character filters, joins and normal forms."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks run this module's parsing code; shipping it by value means executors
# need only PySpark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters Python's str.strip() treats as white space: Unicode White_Space
# plus the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space at both ends, none inside; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP, "")


def keep_price_chars(c) -> Column:
    """Keep Unicode decimal digits and dots: 'Â£1,012.50' gives '1012.50'."""
    return F.regexp_replace(_col(c), r"[^\p{Nd}.]", "")


def remove_token(c, token: str) -> Column:
    """Delete every occurrence of a substring, then strip the ends."""
    return strip_text(F.replace(_col(c), F.lit(token), F.lit("")))


def join_stripped(c, sep: str = "") -> Column:
    """Strip each element of a string array and join them."""
    return F.array_join(F.transform(_col(c), lambda x: strip_text(x)), sep)


def join_tags(c, sep: str = ", ") -> Column:
    """Join an array of tags in order; an empty array gives ''."""
    return F.coalesce(F.array_join(_col(c), sep), F.lit(""))


def empty_to_null(c) -> Column:
    """Treat empty text as missing, as a CSV reader would."""
    c = _col(c)
    return F.when(c != "", c)


def normal_form(c, nfkc: bool = False) -> Column:
    """Key that ignores letter case and white space.

    White space runs become one space, the ends are trimmed and full Unicode
    case folding is applied (with NFKC first when ``nfkc``). Spark SQL has no
    case folding or Unicode normalisation, so this is a vectorised pandas UDF.
    """
    return (_normal_nfkc if nfkc else _normal_plain)(_col(c))


def _make_normal_udf(nfkc: bool):
    @F.pandas_udf("string")
    def normal(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(v):
            if v is None:
                return None
            if nfkc:
                v = unicodedata.normalize("NFKC", v)
            return " ".join(v.split()).casefold()

        return s.map(one)

    return normal


class _LazyUdf:
    """Creates the UDF on first use, so importing needs no active session."""

    def __init__(self, factory):
        self._factory = factory
        self._fn = None

    def __call__(self, *cols):
        if self._fn is None:
            self._fn = self._factory()
        return self._fn(*cols)


_normal_plain = _LazyUdf(lambda: _make_normal_udf(False))
_normal_nfkc = _LazyUdf(lambda: _make_normal_udf(True))
