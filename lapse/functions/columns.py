"""Column expressions shared by the feature, label and report operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Product categories of the points programme and the text each one looks for.
# A product name matches when, after lower-casing ASCII A-Z only, it contains
# the pattern.  'presença streak' is written with a composed c-cedilla.
CATEGORY_PATTERNS: dict[str, str] = {
    "chat": "chatmessage",
    "reward": "resgatar ponei",
    "checkin": "lista de presen",
    "streak": "presença streak",
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; accented and other characters are kept as they are."""
    return F.translate(col_(c), _UPPER, _LOWER)


def matches_category(product: str | Column, pattern: str) -> Column:
    """True when the folded product name contains the (already lower-case) pattern.

    A null product gives null, which conditional sums and counts treat as no match.
    """
    return F.instr(ascii_lower(product), pattern) > 0


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """Exact quotient of two integers rounded half away from zero to ``places`` decimals.

    Rounding the integer ratio avoids the float tie problem (23/40 must give 0.58).
    Null when the denominator is 0 or null.
    """
    n = col_(numerator).cast("long")
    m = col_(denominator).cast("long")
    scale = 10 ** places
    magnitude = F.floor(F.try_divide(F.abs(n) * (2 * scale) + m, m * 2))
    rounded = magnitude * F.signum(n)
    return F.when(m != 0, rounded / F.lit(float(scale))).cast("double")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point quotient, null when the denominator is 0 or null."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(col_(ts))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_(d), "month")


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``YYYY-MM-DD`` text."""
    return F.lit(str(value)).cast("date")
