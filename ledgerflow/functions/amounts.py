"""Amount expressions.

An amount is *missing* when it is NULL or NaN, as in pandas. Spark orders NaN
above every number (``NaN > 300`` is true), so every comparison on an amount
goes through :func:`present_amount`, which turns NaN into NULL first.

Sums lose nothing: an amount that a twelve-decimal number below 10^18 states
exactly is summed as a decimal, so the result does not depend on how rows are
split across tasks; any other amount (larger, finer or infinite) goes into a
second sum of doubles, and the total is both together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.constants import TAX_FACTOR

# One amount inside an exact sum, and the sum of at least a hundred million of the largest.
AMOUNT_DECIMAL = T.DecimalType(30, 12)
SUM_DECIMAL = T.DecimalType(38, 12)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when the amount is NULL or NaN; never NULL itself."""
    c = _as_col(col)
    return c.isNull() | F.isnan(c)


def present_amount(col: Column | str) -> Column:
    """The amount, or NULL when it is NULL or NaN."""
    c = _as_col(col)
    return F.when(~F.isnan(c), c)


def above(col: Column | str, threshold: float) -> Column:
    """Amount strictly above ``threshold``; false, never NULL, when missing."""
    return F.coalesce(present_amount(col) > F.lit(threshold), F.lit(False))


def outside(col: Column | str, lo: float, hi: float) -> Column:
    """A present amount below ``lo`` or above ``hi``; false when missing."""
    c = present_amount(col)
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def exact_amount(col: Column | str) -> Column:
    """The present amount as a decimal; NULL when missing or when the decimal would differ from it."""
    amount = present_amount(col)
    decimal = amount.try_cast(AMOUNT_DECIMAL)
    return F.when(decimal.cast("double") == amount, decimal)


def other_amount(col: Column | str) -> Column:
    """The present amount when :func:`exact_amount` can't hold it, else NULL."""
    return F.when(exact_amount(col).isNull(), present_amount(col))


def total(decimal_sum: Column, other_sum: Column) -> Column:
    """A whole sum as a double, from the sums of exact and other amounts; NULL when both are."""
    decimal_sum = decimal_sum.cast("double")
    return F.coalesce(decimal_sum + other_sum, decimal_sum, other_sum)


def total_amount(col: Column | str) -> Column:
    """Aggregate: the sum of all present amounts as a double; NULL when there are none."""
    return total(F.sum(exact_amount(col)), F.sum(other_amount(col)))


def exact_mean(decimal_sum: Column, other_sum: Column, count: Column) -> Column:
    """Mean from the sums of exact and other amounts and their count, as a double; NULL for 0.

    Sums of sums have a wider type, which would leave the quotient few decimals.
    """
    exact = F.try_divide(decimal_sum.try_cast(SUM_DECIMAL), count).cast("double")
    return F.when(other_sum.isNull(), exact).otherwise(F.try_divide(total(decimal_sum, other_sum), count.cast("double")))


def taxed_amount(col: Column | str, factor: float = TAX_FACTOR) -> Column:
    """Amount with tax, to cents: (montant * factor * 100) rounded half-even / 100.

    Computed in double arithmetic, as pandas does; NULL stays NULL, NaN stays NaN.
    """
    return F.rint(_as_col(col) * F.lit(factor) * F.lit(100.0)) / F.lit(100.0)
