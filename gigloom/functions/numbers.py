"""Exact number handling: whole numbers and money from request text, half-up rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigloom.functions.text import server_trim

WHOLE_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric_text(kind: Column, text: Column) -> Column:
    """The trimmed text of a JSON number, or of a JSON string holding a number."""
    return F.when(kind.isin("number", "string"), server_trim(text))


def whole_number(kind: Column, text: Column) -> Column:
    """A bigint from a JSON integer or integer text; NULL for anything else or on overflow."""
    t = _numeric_text(kind, text)
    return F.when(t.rlike(WHOLE_RE), t.try_cast("bigint"))


def money(kind: Column, text: Column) -> Column:
    """decimal(10,2) rounded half up to cents; NULL when not numeric or too large.

    Rounds once: digits beyond the 28th decimal are cut off, which cannot change the cents.
    """
    t = F.regexp_replace(_numeric_text(kind, text), r"^([+-]?[0-9]*\.[0-9]{28})[0-9]+$", "$1")
    return F.round(F.when(t.rlike(DECIMAL_RE), t.try_cast("decimal(38,28)")), 2).try_cast("decimal(10,2)")


def half_up_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """round(scale * numerator / denominator) half up, in exact integer arithmetic.

    Computes ``(2 * scale * x + n) div (2 * n)`` with integers only, so no
    floating-point step can move a value across a rounding boundary; 0 when
    the denominator is not positive.
    """
    n = denominator.cast("long")
    a = F.lit(2 * scale) * numerator.cast("long") + n
    b = F.lit(2) * n
    q = F.call_function("div", a - F.pmod(a, b), b)
    return F.when(denominator > 0, q).otherwise(F.lit(0).cast("long"))
