"""Numeric parsing and arithmetic on columns.

Three parsers are kept apart on purpose, because the sources disagree on what
counts as a number: plain decimal text for the dollar lists, grouped rupee
amounts with commas and U+2212 minus signs for the crore list, and percentages
that keep their sign character as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesift.functions.text import _col, strip_text

# Plain decimal text: optional ASCII sign, digits with an optional fraction (or
# a bare fraction), optional exponent. ASCII digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MINUS_SIGN = "−"


def to_number(c) -> Column:
    """Plain decimal text to double; anything else (commas, U+2212, 'n/a') is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def to_number_padded(c) -> Column:
    """Like :func:`to_number`, but white space around the number is allowed."""
    return to_number(strip_text(c))


def to_integer(c, padded: bool = False) -> Column:
    """Integer text to bigint; NULL when not an integer or out of range."""
    c = strip_text(c) if padded else _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_grouped_number(c) -> Column:
    """U+2212 becomes '-', commas are dropped, then the text must be a number."""
    return to_number_padded(F.translate(_col(c), MINUS_SIGN + ",", "-"))


def round_half_even_exact(x, digits: int = 2) -> Column:
    """Round a double to ``digits`` places on its exact binary value, ties to even.

    ``round`` and ``bround`` in Spark work on the decimal text of the double,
    so 2.675 (stored as 2.67499999...) would go up. Here p = x * 10^d is
    computed with its exact rounding error e (Dekker's product), and the
    fraction p - floor(p) together with the sign of e decides the direction.
    Values too large to carry a fraction are returned unchanged.
    """
    x = _col(x)
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    f = F.floor(p).cast("double")
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    e = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    frac = p - f
    up = f + F.lit(1.0)
    rounded = (F.when(frac > 0.5, up)
               .when(frac < 0.5, f)
               .when(e > 0, up)
               .when(e < 0, f)
               .when(F.pmod(f, F.lit(2.0)) == 0, f)
               .otherwise(up))
    return (F.when(x.isNull() | F.isnan(x), x)
            .when(F.abs(x) >= F.lit(1e15), x)
            .otherwise(rounded / F.lit(scale)))


def crore_to_billion_usd(c, rate: float = 83.0, digits: int = 2) -> Column:
    """Crore rupees (text) to billions of US dollars: x / 100 / rate, rounded."""
    value = parse_grouped_number(c)
    return round_half_even_exact(value / F.lit(100.0) / F.lit(float(rate)), digits)


def parse_percent(c) -> Column:
    """Strip '%' from both ends, then parse allowing surrounding white space."""
    return to_number_padded(F.regexp_replace(_col(c), r"^%+|%+$", ""))


def percent_change(new, old, abs_base: bool = False) -> Column:
    """(new - old) / base * 100, base = old or abs(old); zero base gives NULL."""
    new, old = _col(new), _col(old)
    base = F.abs(old) if abs_base else old
    return F.try_divide(new - old, F.when(base != 0, base)) * F.lit(100.0)

