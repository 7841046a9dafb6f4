"""Labels and number formatting for reports.

Numbers are formatted with SQL ``format_number`` and a ``0.00`` style pattern:
it rounds the exact binary value with ties to even and never groups digits,
which is how the dashboard's Python formatting behaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Experience band labels in their standard order.
STANDARD_BANDS = ("0-1", "1-2", "2-3", "3-4", "4-5", "5-10", "10+")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fixed(col: str | Column, places: int) -> Column:
    """Text with exactly ``places`` decimals and no grouping."""
    pattern = "0" if places == 0 else "0." + "0" * places
    return F.call_function("format_number", _c(col), F.lit(pattern))


def relabel(col: str | Column, mapping: dict) -> Column:
    """Map values to labels; values not in ``mapping`` become null."""
    c = _c(col)
    out = None
    for value, label in mapping.items():
        cond = c == F.lit(value)
        out = (F.when(cond, F.lit(label)) if out is None
               else out.when(cond, F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")


def status_label(active: str | Column) -> Column:
    """'Active' for true, 'Inactive' for false, null for null."""
    return relabel(active, {True: "Active", False: "Inactive"})


def yes_no_greater(left: str | Column, right: str | Column) -> Column:
    """'Yes' when both are set and left > right, else 'No'."""
    return F.when(_c(left) > _c(right), F.lit("Yes")).otherwise(F.lit("No"))


def guard_band(col: str | Column) -> Column:
    """Prefix a band label containing '-' with an apostrophe, so spreadsheets
    do not read ``1-2`` as a date."""
    c = _c(col)
    return F.when(c.contains("-"), F.concat(F.lit("'"), c)).otherwise(c)


def rupees_crore(col: str | Column) -> Column:
    """'₹1.23 Cr' from rupees (one crore is 10^7)."""
    return F.concat(F.lit("₹"), fixed(_c(col) / 1e7, 2), F.lit(" Cr"))


def rupees_lakh(col: str | Column) -> Column:
    """'₹1.23 L' from rupees (one lakh is 10^5)."""
    return F.concat(F.lit("₹"), fixed(_c(col) / 1e5, 2), F.lit(" L"))


def rupees_grouped(col: str | Column) -> Column:
    """'₹1,234,567' from a decimal: whole rupees (ties to even) in groups of
    three digits; the minus of a negative amount follows the sign."""
    whole = F.bround(_c(col), 0)
    return F.concat(F.lit("₹"), F.call_function(
        "format_number", whole, F.lit("#,##0")))


def percent_text(col: str | Column, places: int) -> Column:
    """'12.5%' with ``places`` decimals."""
    return F.concat(fixed(col, places), F.lit("%"))


def millions(col: str | Column) -> Column:
    """Rupees in millions, rounded to cents half to even, as a double."""
    return F.rint(_c(col) / 1e6 * 100) / 100


def millions_label(millions_col: str | Column) -> Column:
    """'1.23M' from a value already in millions."""
    return F.concat(fixed(millions_col, 2), F.lit("M"))
