"""The roster reduced to sums and counts that many reports share.

A cell holds the employees alike in role, location, experience band, status and
month of exit. Counts and pay totals of cells add up, so every report of that
kind can be built from them as well as from single employees, who are cells of
one. A job with many such reports reads the roster once and stores its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ["role_id", "location_id", "years_of_experience", "active"]


def as_cells(staff: DataFrame) -> DataFrame:
    """``staff`` with the measures that the functions below add up; stored
    cells already have them."""
    if "cell_rows" in staff.columns:
        return staff
    pay = F.col("current_comp_inr")
    return staff.withColumns({
        "cell_rows": F.lit(1), "cell_paid": pay.isNotNull().cast("int"),
        "cell_pay": pay, "cell_lowest": pay, "cell_highest": pay})


def staff_cells(employees: DataFrame) -> DataFrame:
    """One row per cell. ``last_working_day`` is the first day of its month."""
    month = F.trunc("last_working_day", "month").alias("last_working_day")
    return as_cells(employees).groupBy(*CELL_KEYS, month).agg(
        F.sum("cell_rows").alias("cell_rows"),
        F.sum("cell_paid").alias("cell_paid"),
        F.sum("cell_pay").alias("cell_pay"),
        F.min("cell_lowest").alias("cell_lowest"),
        F.max("cell_highest").alias("cell_highest"))


def _where(measure: str, cond: Column | None) -> Column:
    return F.col(measure) if cond is None else F.when(cond, F.col(measure))


def head_count(cond: Column | None = None) -> Column:
    """Number of employees, or of those for whom ``cond`` is true."""
    return F.coalesce(F.sum(_where("cell_rows", cond)), F.lit(0)).cast("long")


def paid_count(cond: Column | None = None) -> Column:
    """Number of employees whose pay is known."""
    return F.coalesce(F.sum(_where("cell_paid", cond)), F.lit(0)).cast("long")


def total_pay(cond: Column | None = None) -> Column:
    """Sum of known pay; null without any."""
    return F.sum(_where("cell_pay", cond)).cast("decimal(25,2)")


def mean_pay(cond: Column | None = None) -> Column:
    """Mean of known pay as a double, from an exact sum; null without any."""
    return F.try_divide(F.sum(_where("cell_pay", cond)).cast("double"),
                        F.sum(_where("cell_paid", cond)))
