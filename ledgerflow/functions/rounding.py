"""Rounding that matches Python's ``round`` on doubles.

Figures in reports are rounded the way Python's ``round(x, n)`` does: from
the exact binary value of the double, with exact halves going to the even
digit. Spark's ``round`` and ``bround`` first turn the double into its
shortest decimal text, so 2.675 (stored as 2.67499999...) would round up to
2.68. ``format_number`` with a fixed pattern formats through Java's
``DecimalFormat``, which works from the exact binary value with half-even
rounding, so reading its text back gives Python's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(digits: int) -> str:
    return "0." + "0" * digits if digits > 0 else "0"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_exact(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, as Python's ``round`` does.

    NULL stays NULL; NaN and infinities pass through unchanged.
    """
    c = _as_col(col).cast("double")
    text = F.call_function("format_number", c, F.lit(_pattern(digits)))
    special = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(special, c).otherwise(text.cast("double"))


def decimal_text(col: Column | str, digits: int = 2) -> Column:
    """Shortest text of a value already rounded to ``digits`` decimals.

    Gives what Python prints for such a float: trailing zeros dropped but at
    least one decimal kept, so 20.0 gives '20.0' and 36.84 gives '36.84'.
    """
    text = F.call_function("format_number", _as_col(col).cast("double"), F.lit(_pattern(max(digits, 1))))
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")
