"""Column-level projections: renames, selections, constants, conformance, filters.

All of them are single projections or filters, so Catalyst fuses them into the
neighbouring scan stage and pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by a mapping; names the frame lacks are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and reorder columns (names may contain spaces or symbols)."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def tag_year(df: DataFrame, year: int, column: str = "year") -> DataFrame:
    """Add a constant integer year."""
    return df.withColumn(column, F.lit(year).cast("int"))


def conform_columns(df: DataFrame, schema: Mapping[str, str],
                    defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape rows to ``schema`` (name -> type), in its order.

    Absent columns become their default (NULL unless given); existing NULLs
    stay NULL.
    """
    defaults = defaults or {}
    cols = []
    for name, dtype in schema.items():
        value = F.col(f"`{name}`") if name in df.columns else F.lit(defaults.get(name))
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Equality filter; pushed down to the scan when the column is stored."""
    return df.where(F.col(column) == F.lit(value))


def lookup_surrogate_key(rows: DataFrame, dim: DataFrame, key: str, id_col: str) -> DataFrame:
    """Attach the dimension id of each row's key (rows without a match are dropped)."""
    return rows.join(dim.select(key, id_col), key)
