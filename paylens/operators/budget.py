"""Spending a fixed raise budget on those paid least against the market.

Everybody paid less than ``level x benchmark`` is lifted to that amount, and the
level is the one at which the budget is used up. Employees are never sorted:
they are counted in bins by pay over benchmark, the bin that holds the level is
counted again in finer bins, and so on. A pass returns at most ``BINS`` rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.market import compa_ratio
from paylens.session import checkpoint_root
from paylens.sources.tables import HRTables

BINS = 4096
# Pay over benchmark is told apart in steps of this fraction.
STEPS = 1 << 44
# Ratios from here on count as equal; nobody is lifted that high.
HIGHEST = 1 << 18


def find_level(rows: DataFrame, budget: int) -> tuple[int, int] | None:
    """The level as a fraction ``(pay, benchmark)`` for ``rows`` of ``pay``,
    ``benchmark`` and ``ratio`` (in steps), all whole numbers. None if there
    is nobody to raise."""
    sums = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
            for name in ("pay", "benchmark")]
    low, high = rows.agg(F.min("ratio"), F.max("ratio")).first()
    if low is None or budget <= 0:
        return None
    pay = benchmark = 0
    while True:
        width = (high - low) // BINS + 1
        bins = (rows.where(F.col("ratio").between(low, high))
                .groupBy(F.expr(f"(ratio - {low}L) DIV {width}L").alias("bin"))
                .agg(*sums).orderBy("bin").collect())
        for row in bins:
            first = low + row.bin * width
            # The budget may run out before anybody in this bin is reached.
            if benchmark and (budget + pay) * STEPS <= first * benchmark:
                return budget + pay, benchmark
            own_pay, own_benchmark = int(row.pay), int(row.benchmark)
            if width > 1 and ((budget + pay + own_pay) * STEPS
                              < (first + width) * (benchmark + own_benchmark)):
                low, high = first, first + width - 1
                break
            pay, benchmark = pay + own_pay, benchmark + own_benchmark
        else:
            return budget + pay, benchmark


def raise_within_budget(hr: HRTables, budget_percent: float = 1
                        ) -> DataFrame:
    """The raises that ``budget_percent`` of the present pay affords, one row
    per raised employee. ``raised_pay`` is rounded down to two places, so the
    raises never cost more than the budget."""
    checkpoint_root(hr.spark)
    rated = compa_ratio(hr).where("benchmark > 0")
    cents = rated.select(
        (F.col("current_comp_inr") * 100).cast("long").alias("pay"),
        (F.col("benchmark") * 100).cast("long").alias("benchmark"))
    ratio = F.least(F.lit(float(HIGHEST)), F.col("pay") / F.col("benchmark"))
    rows = cents.withColumn("ratio", F.floor(ratio * STEPS)).checkpoint()
    total = rows.agg(F.sum(F.col("pay").cast("decimal(38,0)"))).first()[0] or 0
    budget = (Decimal(total) * Decimal(str(budget_percent)) / 100).quantize(
        Decimal(1), ROUND_HALF_UP)
    pay, benchmark = find_level(rows, int(budget)) or (0, 1)
    lifted = F.expr(f"""CAST(benchmark * 100 AS DECIMAL(15,0))
        * CAST({pay} AS DECIMAL(22,0)) DIV CAST({benchmark} AS DECIMAL(22,0))
        """)
    raised = (lifted.cast("decimal(23,0)") / 100).cast("decimal(25,2)")
    return (rated.withColumn("raised_pay", raised)
            .where((F.col("raised_pay") > F.col("current_comp_inr"))
                   & F.lit(pay > 0))
            .select("employee_id", "name", "role_name", "location_name",
                    "current_comp_inr", "benchmark", "raised_pay",
                    F.lit(pay / benchmark).alias("pay_level")))
