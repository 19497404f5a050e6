"""Find companies that are stored twice because two lists spell their names differently.

Names are compared by edits. No name meets all others: if at most two edits turn one name into
another, then of three pieces of the one at least one stands unchanged in the other, at most two
characters from its old place. So names meet only on such pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.functions.text import normal_form

MAX_EDITS = 2
#: White space and bracketed numbers at the end of a name, as lists put them for footnotes.
FOOTNOTES = r"(\s*\[[0-9]+\])+\s*$"


def piece(name: Column, length: Column, k: Column, shift: Column | int = 0) -> Column:
    """Piece ``k`` of a name of the given length, read from ``name`` with a shift; null outside of it."""
    step = F.floor(length / 3).cast("int")
    start = k * step + shift
    size = F.when(k == 2, length - 2 * step).otherwise(step)
    text = F.when((start >= 0) & (start + size <= F.length(name)), F.substring(name, start + 1, size))
    return F.struct(length.alias("length"), k.alias("k"), text.alias("text"))


def own_pieces(name: Column) -> Column:
    """The three pieces of a name; names of under three characters are one piece."""
    length, pieces = F.length(name), F.sequence(F.lit(0), F.lit(2))
    whole = F.array(F.struct(length.alias("length"), F.lit(0).alias("k"), name.alias("text")))
    return F.when(length < 3, whole).otherwise(F.transform(pieces, lambda k: piece(name, length, k)))


def possible_pieces(name: Column) -> Column:
    """Pieces of which a name within two edits has at least one."""
    length = F.length(name)
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    lengths = F.sequence(F.greatest(F.lit(3), length - MAX_EDITS), F.greatest(F.lit(3), length + MAX_EDITS))
    found = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(2)), lambda k: F.transform(shifts, lambda shift: piece(name, n, k, shift))))))
    return F.when(length < 3, own_pieces(name)).otherwise(
        F.array_distinct(F.filter(found, lambda p: p["text"].isNotNull())))


def split_companies(facts: DataFrame) -> DataFrame:
    """Pairs of a company with 2023 facts only and one with 2024 facts only whose names nearly match.

    Case, white space and footnote marks don't count. Two edits are allowed, one if the shorter name
    has 3 to 5 characters, none if it has fewer.
    """
    companies = (facts.groupBy("company_id", "name", "industry", "headquarters")
                 .agg(F.min("year").alias("year"), F.max("year").alias("_last")).where(F.col("year") == F.col("_last"))
                 .withColumn("key", normal_form(F.regexp_replace("name", FOOTNOTES, ""))))
    # Both years read the companies, and the names' normal forms are costly.
    companies = companies.drop("_last").checkpoint()

    def of_year(year: int, pieces) -> DataFrame:
        found = companies.where(F.col("year") == year)
        return found.select(*[F.col(c).alias(f"{c}_{year}") for c in ("company_id", "name", "key", "industry", "headquarters")],
                            F.explode(pieces(F.col("key"))).alias("piece"))

    shorter = F.least(F.length("key_2023"), F.length("key_2024"))
    allowed = F.when(shorter < 3, 0).when(shorter < 6, 1).otherwise(MAX_EDITS)
    pairs = of_year(2023, own_pieces).join(of_year(2024, possible_pieces), "piece")
    near = pairs.withColumn("edits", F.levenshtein("key_2023", "key_2024", MAX_EDITS)).where(
        (F.col("edits") >= 0) & (F.col("edits") <= allowed))
    return near.dropDuplicates(["company_id_2023", "company_id_2024"]).select(
        "name_2023", "name_2024", "edits", (F.col("industry_2023") == F.col("industry_2024")).alias("same_industry"),
        (F.col("headquarters_2023") == F.col("headquarters_2024")).alias("same_headquarters"))
