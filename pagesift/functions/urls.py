"""URL helpers: hosts and allowed-domain matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesift.functions.text import _col


def url_host(c) -> Column:
    """Lower-cased host of an absolute URL; NULL when it cannot be parsed."""
    return F.lower(F.try_parse_url(_col(c), F.lit("HOST")))

