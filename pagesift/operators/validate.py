"""Row validation and typed casts driven by a column spec.

Each column has a kind:

* ``text(n)``: must be present and at most n characters;
* ``trunc_int``: a finite decimal number, truncated toward zero into a 32-bit int;
* ``strict_int(lo, hi)``: integer text (sign, ASCII digits, surrounding white space);
* ``decimal(p, s)``: a decimal number rounded half away from zero to s places
  that fits ``decimal(p, s)``.

Failures are reported per (row, column) as one of ``missing``, ``too_long``,
``not_number``, ``not_integer`` or ``out_of_range``, in a single narrow pass
(an array of optional failures per row, exploded).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from pagesift.functions.text import strip_text


# Visible ASCII characters from start to end, so there is no white space to strip.
_UNPADDED = r"^[!-~]*\z"


@dataclass(frozen=True)
class Rule:
    kind: str
    size: int = 0
    precision: int = 0
    scale: int = 0
    int_type: str = "tinyint"


def text(max_len: int) -> Rule:
    return Rule("text", size=max_len)


def trunc_int() -> Rule:
    return Rule("trunc_int")


def strict_int(int_type: str = "tinyint") -> Rule:
    return Rule("strict_int", int_type=int_type)


def decimal(precision: int, scale: int) -> Rule:
    return Rule("decimal", precision=precision, scale=scale)


def _typed(s: Column, rule: Rule) -> Column:
    """The converted value of a stripped text, NULL when it does not convert."""
    if rule.kind == "text":
        return s
    if rule.kind == "trunc_int":
        return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double").try_cast("int"))
    if rule.kind == "strict_int":
        return F.when(s.rlike(INTEGER_TEXT), s.try_cast(rule.int_type))
    if rule.kind == "decimal":
        wide = s.try_cast("decimal(38,16)")
        return F.when(s.rlike(DECIMAL_TEXT),
                      F.round(wide, rule.scale).try_cast(f"decimal({rule.precision},{rule.scale})"))
    raise ValueError(f"unknown rule {rule.kind}")


def _reason(c: Column, rule: Rule) -> Column:
    """Why a value fails, or NULL when it passes."""
    if rule.kind == "text":
        return F.when(c.isNull(), "missing").when(F.char_length(c) > rule.size, "too_long")
    s = strip_text(c)
    pattern = INTEGER_TEXT if rule.kind == "strict_int" else DECIMAL_TEXT
    bad_text = "not_integer" if rule.kind == "strict_int" else "not_number"
    return (F.when(c.isNull(), "missing")
            .when(~s.rlike(pattern), bad_text)
            .when(_typed(s, rule).isNull(), "out_of_range"))


def cast_rows(df: DataFrame, spec: dict[str, Rule], keep: list[str]) -> DataFrame:
    """Convert every spec column; values that do not convert become NULL.

    Numbers are stripped in a step of their own: one expression for both steps
    would strip each text again wherever its value is used. Few numbers have
    white space around them, and telling so costs less than stripping.
    """
    stripped = df.withColumns({
        c: F.when(F.col(c).rlike(_UNPADDED), F.col(c)).otherwise(strip_text(c))
        for c, r in spec.items() if r.kind != "text"})
    return stripped.select(*keep, *[_typed(F.col(c), r).alias(c) for c, r in spec.items()])


def failures(df: DataFrame, spec: dict[str, Rule], keys: list[str]) -> DataFrame:
    """One row per failing (row, column): the keys, ``column`` and ``reason``."""
    checks = F.array(*[F.struct(F.lit(c).alias("column"), _reason(F.col(c), r).alias("reason"))
                       for c, r in spec.items()])
    found = F.filter(checks, lambda x: x["reason"].isNotNull())
    return (df.select(*keys, F.explode(found).alias("f"))
            .select(*keys, "f.column", "f.reason"))


def row_passes(spec: dict[str, Rule]) -> Column:
    """True when every spec column passes in a row that :func:`cast_rows` made.

    A number passes exactly when it converts, so only texts are checked again.
    """
    ok = None
    for c, r in spec.items():
        cond = _reason(F.col(c), r).isNull() if r.kind == "text" else F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return ok
