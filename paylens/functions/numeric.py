"""Arithmetic and rounding.

Two rounding rules are in use, on purpose:

* exact decimals rounded half away from zero (``round`` on a decimal), as the
  database procedures do;
* binary doubles rounded to cents by scaling by 100, rounding to the nearest
  integer with ties to even, and dividing by 100, as the dashboard does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cohort row may stand for several equal ones; this column then says how many.
MULTIPLICITY = "cohort_rows"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents_half_even(col: str | Column) -> Column:
    """Double rounded to two places: ``rint(x * 100) / 100``."""
    return F.rint(_c(col) * 100) / 100


def percent_literal(percent) -> Column:
    """A raise percentage as ``DECIMAL(5,2)``, the procedures' parameter type."""
    return F.lit(Decimal(str(percent))).cast("decimal(5,2)")


def uplift_exact(pay: str | Column, percent) -> Column:
    """``pay * (1 + percent / 100)`` in exact decimal arithmetic, rounded half
    away from zero to two places, as ``DECIMAL(17,2)``."""
    factor = F.lit(1) + percent_literal(percent) / F.lit(100)
    return F.round(_c(pay) * factor, 2).cast("decimal(17,2)")


def uplift_double(pay: str | Column, factor: str | Column | float) -> Column:
    """``pay * factor`` in double arithmetic, rounded to cents half to even."""
    factor_col = factor if isinstance(factor, Column) else (
        F.col(factor) if isinstance(factor, str) else F.lit(float(factor)))
    return cents_half_even(_c(pay) * factor_col)


def exact_mean(col: str | Column) -> Column:
    """Mean of the non-null values of a decimal column, as a double.

    The sum is exact, so the result does not depend on partition order; null
    when there is nothing to average.
    """
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def sum_or_zero(col: str | Column, dtype: str | None = None) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    total = F.sum(_c(col))
    zero = F.lit(0).cast(dtype) if dtype else F.lit(0)
    out = F.coalesce(total, zero)
    return out.cast(dtype) if dtype else out


def multiplicity(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for; 1 unless it says so."""
    return F.col(MULTIPLICITY) if MULTIPLICITY in df.columns else F.lit(1)


def multiplied_rows(times: Column, cond: Column | None = None) -> Column:
    """Number of rows, or of those where ``cond`` is true, each counted
    ``times`` times."""
    counted = times if cond is None else F.when(cond, times)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("long")


def multiplied_mean(col: str | Column, times: Column) -> Column:
    """Mean of the non-null values, each counted ``times`` times, as a double.
    The sum of a decimal column is exact."""
    c = _c(col)
    return F.try_divide(F.sum(c * times).cast("double"),
                        F.sum(F.when(c.isNotNull(), times)))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``, or 0 when ``whole`` is 0."""
    w = _c(whole)
    return F.when(w == 0, F.lit(0.0)).otherwise(_c(part) / w * 100)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
