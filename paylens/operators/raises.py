"""What-if raises and their cost.

Two families, kept apart on purpose:

* ``raise_active``, ``raise_one`` and ``raise_cost_grid`` price raises in exact
  decimals rounded half away from zero, like the database procedures.
* ``raise_cohort``, ``raise_by_location`` and ``raise_by_employee`` work on the
  dashboard cohort in doubles rounded to cents half to even, like the
  dashboard. A second raise replaces the first; raises never compound.

Small parameter tables (percent per location) become literal map lookups, so
applying them needs neither a join nor a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import (multiplicity, multiplied_mean,
                                       multiplied_rows, sum_or_zero,
                                       uplift_double, uplift_exact)
from paylens.functions.text import rupees_grouped
from paylens.operators.roster import DASHBOARD_COHORT_SQL, roster
from paylens.sources.tables import HRTables

DEFAULT_LOCATION_PERCENTS = {"Harbor Point": 10, "Kestrel Bay": 5}
# Default per-name raises: names starting with these prefixes (exact case).
DEFAULT_NAME_PREFIX_PERCENTS = {"Ka": 12, "Ri": 5}
GRID_PERCENTS = tuple(range(0, 51, 5))


def _priced(df: DataFrame, percent) -> DataFrame:
    return df.select(
        "name", "role_name", "location_name", "years_of_experience",
        F.col("current_comp_inr").alias("current_compensation"),
        uplift_exact("current_comp_inr", percent)
        .alias("updated_compensation"))


def raise_active(hr: HRTables, percent=10) -> DataFrame:
    """A uniform raise for every active employee, in exact decimals."""
    return _priced(roster(hr).where(F.col("active")), percent)


def raise_one(hr: HRTables, employee_id: int | None = None,
              percent=10) -> DataFrame:
    """A raise for one employee id, whatever the status. Without an id the
    smallest employee id is used, found by an aggregate in the same plan."""
    if employee_id is None:
        target = hr.employees.agg(F.min("employee_id").alias("employee_id"))
        rows = roster(hr).join(target, "employee_id", "left_semi")
    else:
        rows = roster(hr).where(F.col("employee_id") == F.lit(employee_id))
    return _priced(rows, percent)


def raise_cohort(cohort: DataFrame, percent: float = 10) -> DataFrame:
    """One raise for every cohort row, in doubles rounded to cents."""
    factor = 1 + float(percent) / 100
    current = F.col("current_comp_inr").cast("double")
    return (cohort.withColumn("current_compensation", current)
            .withColumn("updated_compensation",
                        uplift_double("current_compensation", factor)))


def raise_by_location(cohort: DataFrame,
                      percents: Mapping[str, float] | None = None
                      ) -> DataFrame:
    """A raise per location name (exact match); other rows keep their pay,
    rounded to cents the same way."""
    percents = DEFAULT_LOCATION_PERCENTS if percents is None else percents
    factors = {k: 1 + float(v) / 100 for k, v in percents.items()}
    if factors:
        lookup = F.create_map(*[x for k, f in factors.items()
                                for x in (F.lit(k), F.lit(f))])
        factor = F.coalesce(F.try_element_at(lookup, F.col("location")),
                            F.lit(1.0))
    else:
        factor = F.lit(1.0)
    current = F.col("current_comp_inr").cast("double")
    return (cohort.withColumn("current_compensation", current)
            .withColumn("updated_compensation",
                        uplift_double("current_compensation", factor)))


def default_name_percents(cohort: DataFrame) -> DataFrame:
    """The default per-name raise table: every distinct cohort name starting
    with 'Ka' at 12 and with 'Ri' at 5."""
    pct = None
    for prefix, value in DEFAULT_NAME_PREFIX_PERCENTS.items():
        cond = F.col("name").startswith(prefix)
        pct = (F.when(cond, F.lit(float(value))) if pct is None
               else pct.when(cond, F.lit(float(value))))
    return (cohort.select("name").where(F.col("name").isNotNull()).distinct()
            .select("name", pct.alias("percent"))
            .where(F.col("percent").isNotNull()))


def raise_by_employee(cohort: DataFrame,
                      percents: DataFrame | None = None) -> DataFrame:
    """A raise per employee name from a ``(name, percent)`` table.

    Namesakes share a raise. The table may be as large as the roster, so it
    is joined, not collected; a name listed twice stops the job instead of
    silently multiplying rows.
    """
    if percents is None:
        percents = default_name_percents(cohort)
    checked = (percents.groupBy("name")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.max("percent").alias("_pct"))
               .select("name",
                       F.when(F.col("_n") > 1,
                              F.raise_error(F.concat(
                                  F.lit("percent listed twice for name "),
                                  F.col("name"))))
                       .otherwise(F.col("_pct")).cast("double")
                       .alias("_pct")))
    joined = cohort.join(checked, "name", "left")
    factor = 1 + F.coalesce(F.col("_pct"), F.lit(0.0)) / 100
    current = F.col("current_comp_inr").cast("double")
    out = (joined.withColumn("current_compensation", current)
           .withColumn("updated_compensation",
                       uplift_double("current_compensation", factor)))
    return out.select(*cohort.columns, "current_compensation",
                      "updated_compensation")


def pay_kpis(raised: DataFrame) -> DataFrame:
    """Headline totals and means of current and raised pay; one row, also
    for an empty cohort."""
    cur, upd = F.col("current_compensation"), F.col("updated_compensation")
    times = multiplicity(raised)
    row = raised.agg(multiplied_rows(times).alias("total_employees"),
                     sum_or_zero(cur * times, "double").alias("total_current"),
                     sum_or_zero(upd * times, "double").alias("total_updated"),
                     multiplied_mean(cur, times).alias("avg_current"),
                     multiplied_mean(upd, times).alias("avg_updated"))
    return (row.withColumn("diff_avg", F.col("avg_updated")
                           - F.col("avg_current"))
            .withColumn("diff_total", F.col("total_updated")
                        - F.col("total_current")))


def kpi_cards(raised: DataFrame) -> DataFrame:
    """The five headline figures as card texts: ``position``, ``Metric``,
    ``Value`` and ``Delta``, the change that the raise brings.

    Pay has two decimal places, so it is summed as exact decimals and rounded
    only when written. An empty cohort has totals of 0 and no means.
    """
    current = F.col("current_compensation").cast("decimal(17,2)")
    updated = F.col("updated_compensation").cast("decimal(17,2)")
    times = multiplicity(raised)
    sums = raised.agg(
        multiplied_rows(times).alias("n"),
        sum_or_zero(current * times, "decimal(27,2)").alias("current"),
        sum_or_zero(updated * times, "decimal(27,2)").alias("updated"),
        multiplied_rows(times, current.isNotNull()).alias("n_paid"))

    def mean(total):
        return F.try_divide(total, F.col("n_paid").cast("decimal(12,0)"))

    none = F.lit(None).cast("string")
    change = F.col("updated") - F.col("current")
    cards = [("Total Employees", F.col("n").cast("string"), none),
             ("Total Current Compensation", rupees_grouped("current"), none),
             ("Total Updated Compensation", rupees_grouped("updated"),
              rupees_grouped(change)),
             ("Avg. Current Compensation",
              rupees_grouped(mean(F.col("current"))), none),
             ("Avg. Updated Compensation",
              rupees_grouped(mean(F.col("updated"))),
              rupees_grouped(mean(change)))]
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(position).alias("position"),
                 F.lit(metric).alias("Metric"), value.alias("Value"),
                 delta.alias("Delta"))
        for position, (metric, value, delta) in enumerate(cards, start=1)])))


def location_pay(raised: DataFrame) -> DataFrame:
    """Mean current and raised pay per location."""
    times = multiplicity(raised)
    return raised.groupBy("location").agg(
        multiplied_mean("current_compensation", times).alias("current_avg"),
        multiplied_mean("updated_compensation", times).alias("updated_avg"))


def location_pay_long(wide: DataFrame) -> DataFrame:
    """``location_pay`` in long form: one row per location and measure."""
    return wide.unpivot("location", ["current_avg", "updated_avg"],
                        "Type", "Average_Compensation")


def raise_cost_by_location(raised: DataFrame) -> DataFrame:
    """Current payroll, raised payroll and added cost per location."""
    times = multiplicity(raised)
    return (raised.groupBy("location")
            .agg(multiplied_rows(times).alias("employees"),
                 sum_or_zero(F.col("current_compensation") * times, "double")
                 .alias("total_current"),
                 sum_or_zero(F.col("updated_compensation") * times, "double")
                 .alias("total_updated"))
            .withColumn("additional_cost",
                        F.col("total_updated") - F.col("total_current")))


def raise_cost_grid(hr: HRTables, percents=GRID_PERCENTS) -> DataFrame:
    """Cost of uniform raises from 0% to 50% per location for active staff.

    Rounding is per row, so each percent needs its own sum. Pay is taken as
    exact integer cents (``DECIMAL(15,2)`` stays below 2^53 cents, so the
    double round trip is exact) and every whole percent is priced in integer
    arithmetic: ``cents * (100 + p)`` rounded half away from zero to cents.
    One aggregation carries a sum per percent, so rows are not multiplied;
    sums are exact decimals and the percents become rows only after the
    aggregation, on one row per location.
    """
    steps = [int(p) for p in percents]
    if any(p != q or abs(p) > 999 for p, q in zip(steps, percents)):
        raise ValueError("grid percents must be whole numbers within 999")
    cents = F.rint(F.col("current_comp_inr").cast("double") * 100).cast("long")
    active = roster(hr).where(F.col("active")).select(
        "location_name", cents.alias("_cents"))
    sums = []
    for p in steps:
        x = f"(_cents * {100 + p})"
        raised = F.expr(f"CASE WHEN {x} < 0 THEN -((50 - {x}) div 100) "
                        f"ELSE ({x} + 50) div 100 END")
        sums.append(F.sum(raised.cast("decimal(18,0)")).alias(f"_u{p}"))
    per_location = (active.groupBy("location_name")
                    .agg(F.count(F.lit(1)).alias("employees"),
                         F.sum(F.col("_cents").cast("decimal(18,0)"))
                         .alias("_c"), *sums))
    grid = F.array(*[F.struct(F.lit(p).alias("percent"),
                              F.col(f"_u{p}").alias("_u")) for p in steps])
    current = (F.coalesce(F.col("_c"), F.lit(0)) / 100).cast("decimal(25,2)")
    updated = (F.coalesce(F.col("_u"), F.lit(0)) / 100).cast("decimal(27,2)")
    return (per_location
            .select("location_name", "employees", "_c", F.inline(grid))
            .select("percent", "location_name", "employees",
                    current.alias("total_current"),
                    updated.alias("total_updated"))
            .withColumn("additional_cost",
                        (F.col("total_updated") - F.col("total_current"))
                        .cast("decimal(27,2)")))


RAISE_ACTIVE_SQL = """
SELECT e.name, r.role_name, l.location_name, e.years_of_experience,
       e.current_comp_inr AS current_compensation,
       CAST(round(e.current_comp_inr * (1 + CAST(10 AS DECIMAL(5,2)) * 0.01), 2)
            AS DECIMAL(17,2)) AS updated_compensation
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE e.active
"""

RAISE_ONE_SQL = """
SELECT e.name, r.role_name, l.location_name, e.years_of_experience,
       e.current_comp_inr AS current_compensation,
       CAST(round(e.current_comp_inr * (1 + CAST(10 AS DECIMAL(5,2)) * 0.01), 2)
            AS DECIMAL(17,2)) AS updated_compensation
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE e.employee_id = (SELECT min(employee_id) FROM employees)
"""

RAISE_COST_GRID_SQL = """
WITH a AS (
  SELECT l.location_name, e.current_comp_inr
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id) WHERE e.active),
g AS (SELECT * FROM a, (SELECT unnest(range(0, 51, 5))::INTEGER AS percent))
SELECT percent, location_name, count(*) AS employees,
       CAST(coalesce(sum(current_comp_inr), 0) AS DECIMAL(25,2)) AS total_current,
       CAST(coalesce(sum(round(current_comp_inr
            * (1 + CAST(percent AS DECIMAL(5,2)) * 0.01), 2)), 0)
            AS DECIMAL(27,2)) AS total_updated,
       CAST(coalesce(sum(round(current_comp_inr
            * (1 + CAST(percent AS DECIMAL(5,2)) * 0.01), 2)), 0)
            - coalesce(sum(current_comp_inr), 0) AS DECIMAL(27,2))
            AS additional_cost
FROM g GROUP BY 1, 2
"""


def _raised_sql(factor_sql: str, cohort_sql: str) -> str:
    return f"""
SELECT c.*, c.current_comp_inr::DOUBLE AS current_compensation,
       round_even(c.current_comp_inr::DOUBLE * ({factor_sql}) * 100, 0) / 100
         AS updated_compensation
FROM ({cohort_sql}) c
"""


RAISE_COHORT_SQL = _raised_sql("(1 + 10 / 100)", DASHBOARD_COHORT_SQL)

RAISE_BY_LOCATION_SQL = _raised_sql(
    "CASE c.location WHEN 'Harbor Point' THEN 1 + 10 / 100 "
    "WHEN 'Kestrel Bay' THEN 1 + 5 / 100 ELSE 1 + 0 / 100 END",
    DASHBOARD_COHORT_SQL)

RAISE_BY_EMPLOYEE_SQL = _raised_sql(
    "CASE WHEN starts_with(c.name, 'Ka') THEN 1 + 12 / 100 "
    "WHEN starts_with(c.name, 'Ri') THEN 1 + 5 / 100 ELSE 1 + 0 / 100 END",
    DASHBOARD_COHORT_SQL)

PAY_KPIS_SQL = f"""
SELECT count(*) AS total_employees,
       coalesce(sum(current_compensation), 0) AS total_current,
       coalesce(sum(updated_compensation), 0) AS total_updated,
       avg(current_compensation) AS avg_current,
       avg(updated_compensation) AS avg_updated,
       avg(updated_compensation) - avg(current_compensation) AS diff_avg,
       coalesce(sum(updated_compensation), 0)
         - coalesce(sum(current_compensation), 0) AS diff_total
FROM ({RAISE_COHORT_SQL}) r
"""

LOCATION_PAY_SQL = f"""
SELECT location, avg(current_compensation) AS current_avg,
       avg(updated_compensation) AS updated_avg
FROM ({RAISE_COHORT_SQL}) r GROUP BY location
"""

LOCATION_PAY_LONG_SQL = f"""
SELECT location, 'current_avg' AS Type, current_avg AS Average_Compensation
FROM ({LOCATION_PAY_SQL}) w
UNION ALL
SELECT location, 'updated_avg', updated_avg FROM ({LOCATION_PAY_SQL}) w
"""

RAISE_COST_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS employees,
       coalesce(sum(current_compensation), 0) AS total_current,
       coalesce(sum(updated_compensation), 0) AS total_updated,
       coalesce(sum(updated_compensation), 0)
         - coalesce(sum(current_compensation), 0) AS additional_cost
FROM ({RAISE_BY_LOCATION_SQL}) r GROUP BY location
"""
