"""Bonus and stock grant scenarios.

``benefit_cost`` is the database estimate: fixed rates on active Managers and
Senior Associates, exact decimals. The remaining operators follow the
dashboard: eligible cohort rows of any status, pay before any raise, per-role
percents or amounts in doubles, and eight financial measures formatted as
rupee crore, lakh and percent text.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import fold_sql, names_equal
from paylens.functions.numeric import (MULTIPLICITY, multiplicity,
                                       multiplied_mean, multiplied_rows,
                                       percent_of, sum_or_zero)
from paylens.functions.text import percent_text, rupees_crore, rupees_lakh
from paylens.operators.roster import DASHBOARD_COHORT_SQL, ELIGIBLE_ROLES
from paylens.operators.staff_cells import as_cells, head_count, total_pay
from paylens.sources.tables import HRTables

# Grant rates of the database estimate, as fractions of payroll.
GRANT_RATES = {"bonus": Decimal("0.10"), "stock": Decimal("0.15")}
DEFAULT_PERCENTS = {"Manager": 10, "Senior Associate": 10}
DEFAULT_AMOUNTS = {"Manager": 100000, "Senior Associate": 100000}
DEFAULT_REVENUE = 600_000_000
KINDS = ("bonus", "stock")


def _kind(kind: str) -> str:
    k = (kind or "").strip().lower()
    if k not in KINDS:
        raise ValueError(f"kind must be bonus or stock, not {kind}")
    return k


def _revised(eligible: DataFrame, pay, revised) -> DataFrame:
    kept = [name for name in eligible.columns if name == MULTIPLICITY]
    return eligible.select("name", "role", "location",
                           pay.alias("current_comp_inr"),
                           revised.alias("revised_compensation"), *kept)


def _role_lookup(values: Mapping[str, float]):
    if not values:
        return F.lit(0.0)
    lookup = F.create_map(*[x for k, v in values.items()
                            for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, F.col("role")), F.lit(0.0))


def benefit_cost(hr: HRTables, kind: str = "bonus") -> DataFrame:
    """Added cost of a bonus (10%) or stock grant (15%) per eligible role,
    over active staff, rounded half away from zero after summing. Case does not
    count, spaces do. Any other kind costs 0.00."""
    roles = hr.job_roles.where(
        names_equal("role_name", F.lit(ELIGIBLE_ROLES[0]))
        | names_equal("role_name", F.lit(ELIGIBLE_ROLES[1])))
    staff = as_cells(hr.employees.where(F.col("active"))).join(roles,
                                                               "role_id")
    rate = GRANT_RATES.get((kind or "").lower())
    if rate is None:
        cost = F.lit(0).cast("decimal(25,2)")
    else:
        cost = F.round(F.col("total_current_comp") * F.lit(rate), 2).cast(
            "decimal(25,2)")
    return (staff.groupBy("role_name")
            .agg(head_count().alias("num_employees"),
                 total_pay().alias("total_current_comp"))
            .withColumn("projected_additional_cost", cost))


def benefit_eligible(cohort: DataFrame, role: str | None = None,
                     location: str | None = None) -> DataFrame:
    """Cohort rows of the eligible roles, optionally one role and one
    location (exact). No status test."""
    rows = cohort.where(F.col("role").isin(*ELIGIBLE_ROLES))
    if role is not None:
        rows = rows.where(F.col("role") == F.lit(role))
    if location is not None:
        rows = rows.where(F.col("location") == F.lit(location))
    return rows


def benefit_percent(eligible: DataFrame, kind: str = "bonus",
                    percents: Mapping[str, float] | None = None
                    ) -> DataFrame:
    """Revised pay under a percent-of-salary grant per role. Bonus:
    pay * (1 + v/100); stock: pay + pay * v/100; doubles, unrounded."""
    k = _kind(kind)
    v = _role_lookup(DEFAULT_PERCENTS if percents is None else percents)
    pay = F.col("current_comp_inr").cast("double")
    revised = pay * (1 + v / 100) if k == "bonus" else pay + pay * v / 100
    return _revised(eligible, pay, revised)


def benefit_fixed(eligible: DataFrame,
                  amounts: Mapping[str, float] | None = None) -> DataFrame:
    """Revised pay under a fixed grant per role (bonus and stock alike)."""
    v = _role_lookup(DEFAULT_AMOUNTS if amounts is None else amounts)
    pay = F.col("current_comp_inr").cast("double")
    return _revised(eligible, pay, pay + v)


def benefit_averages(revised: DataFrame) -> DataFrame:
    """Mean current and revised pay as two chart rows; none when empty."""
    times = multiplicity(revised)
    row = revised.agg(
        multiplied_rows(times).alias("_n"),
        multiplied_mean("current_comp_inr", times).alias("_cur"),
        multiplied_mean("revised_compensation", times).alias("_rev"))
    pairs = F.array(
        F.struct(F.lit("Current Average").alias("Type"),
                 F.col("_cur").alias("Compensation")),
        F.struct(F.lit("Revised Average").alias("Type"),
                 F.col("_rev").alias("Compensation")))
    return row.where(F.col("_n") > 0).select(F.inline(pairs))


def financial_impact(revised: DataFrame, kind: str = "stock",
                     vesting_years: float = 2,
                     revenue: float = DEFAULT_REVENUE) -> DataFrame:
    """The eight measures of a grant scenario; no row for empty input."""
    k = _kind(kind)
    if vesting_years <= 0 or revenue <= 0:
        raise ValueError("vesting_years and revenue must be positive")
    times = multiplicity(revised)
    row = revised.agg(
        multiplied_rows(times).alias("num_employees"),
        sum_or_zero(F.col("current_comp_inr") * times, "double")
        .alias("total_current"),
        sum_or_zero(F.col("revised_compensation") * times, "double")
        .alias("total_updated"))
    added = F.col("total_updated") - F.col("total_current")
    annual = added / float(vesting_years) if k == "stock" else added
    return (row.where(F.col("num_employees") > 0)
            .withColumn("additional_cost", added)
            .withColumn("percent_increase",
                        percent_of("additional_cost", "total_current"))
            .withColumn("annual_pl_impact", annual)
            .withColumn("current_comp_pct_of_revenue",
                        F.col("total_current") / float(revenue) * 100)
            .withColumn("updated_comp_pct_of_revenue",
                        (F.col("total_current") + F.col("annual_pl_impact"))
                        / float(revenue) * 100)
            .select("num_employees", "total_current", "additional_cost",
                    "total_updated", "percent_increase", "annual_pl_impact",
                    "current_comp_pct_of_revenue",
                    "updated_comp_pct_of_revenue"))


# Report rows: label and how the measure is written.
REPORT_ROWS = (
    ("No. of Employees", "num_employees", "count"),
    ("Total Current Compensation", "total_current", "crore"),
    ("Additional Cost", "additional_cost", "lakh"),
    ("Total Updated Compensation", "total_updated", "crore"),
    ("% Increase in Cost", "percent_increase", "percent1"),
    ("Annual P & L Impact", "annual_pl_impact", "lakh"),
    ("Current Compensation Cost (% of Revenue)",
     "current_comp_pct_of_revenue", "percent2"),
    ("Updated Compensation Cost (% of Revenue)",
     "updated_comp_pct_of_revenue", "percent2"),
)


def _written(column: str, style: str):
    if style == "count":
        return F.col(column).cast("string")
    if style == "crore":
        return rupees_crore(column)
    if style == "lakh":
        return rupees_lakh(column)
    return percent_text(column, 1 if style == "percent1" else 2)


def financial_report(impact: DataFrame, kind: str = "stock") -> DataFrame:
    """The eight measures as labelled text rows; no rows for empty input."""
    value_col = ("Stock_Option_Scenario" if _kind(kind) == "stock"
                 else "Bonus_Scenario")
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("Metric"),
                 _written(column, style).alias(value_col))
        for i, (label, column, style) in enumerate(REPORT_ROWS, start=1)])
    return impact.select(F.inline(rows))


def benefit_scenarios_by_location(eligible: DataFrame,
                                  percents: Mapping[str, float] | None = None,
                                  vesting_years: float = 2) -> DataFrame:
    """Bonus and yearly stock cost per location for the eligible rows."""
    if vesting_years <= 0:
        raise ValueError("vesting_years must be positive")
    v = _role_lookup(DEFAULT_PERCENTS if percents is None else percents)
    times = multiplicity(eligible)
    pay = F.col("current_comp_inr").cast("double") * times
    return (eligible.groupBy("location")
            .agg(multiplied_rows(times).alias("employees"),
                 sum_or_zero(pay, "double").alias("total_current"),
                 sum_or_zero(pay * v, "double").alias("_weighted"))
            .select("location", "employees", "total_current",
                    (F.col("_weighted") / 100).alias("bonus_cost"),
                    (F.col("_weighted") / 100 / float(vesting_years))
                    .alias("stock_annual_cost")))


BENEFIT_COST_SQL = f"""
SELECT r.role_name, count(*) AS num_employees,
       CAST(sum(e.current_comp_inr) AS DECIMAL(25,2)) AS total_current_comp,
       CAST(round(sum(e.current_comp_inr) * 0.10, 2) AS DECIMAL(25,2))
         AS projected_additional_cost
FROM employees e JOIN job_roles r USING (role_id)
WHERE e.active AND {fold_sql('r.role_name')} IN
      ({fold_sql("'Manager'")}, {fold_sql("'Senior Associate'")})
GROUP BY r.role_name
"""


_ELIGIBLE_SQL = f"""
SELECT * FROM ({DASHBOARD_COHORT_SQL}) c
WHERE role IN ('Manager', 'Senior Associate')
"""

_PCT_SQL = ("CASE role WHEN 'Manager' THEN 10.0 "
            "WHEN 'Senior Associate' THEN 10.0 ELSE 0.0 END")

BENEFIT_PERCENT_SQL = f"""
SELECT name, role, location, current_comp_inr::DOUBLE AS current_comp_inr,
       current_comp_inr::DOUBLE * (1 + ({_PCT_SQL}) / 100)
         AS revised_compensation
FROM ({_ELIGIBLE_SQL}) e
"""

_STOCK_SQL = f"""
SELECT name, role, location, current_comp_inr::DOUBLE AS current_comp_inr,
       current_comp_inr::DOUBLE
         + current_comp_inr::DOUBLE * ({_PCT_SQL}) / 100
         AS revised_compensation
FROM ({_ELIGIBLE_SQL}) e
"""

BENEFIT_FIXED_SQL = f"""
SELECT name, role, location, current_comp_inr::DOUBLE AS current_comp_inr,
       current_comp_inr::DOUBLE + CASE role WHEN 'Manager' THEN 100000.0
         WHEN 'Senior Associate' THEN 100000.0 ELSE 0.0 END
         AS revised_compensation
FROM ({_ELIGIBLE_SQL}) e
"""

BENEFIT_AVERAGES_SQL = f"""
WITH a AS (SELECT count(*) AS n, avg(current_comp_inr) AS cur,
                  avg(revised_compensation) AS rev
           FROM ({BENEFIT_PERCENT_SQL}) r)
SELECT 'Current Average' AS Type, cur AS Compensation FROM a WHERE n > 0
UNION ALL SELECT 'Revised Average', rev FROM a WHERE n > 0
"""

FINANCIAL_IMPACT_SQL = f"""
WITH a AS (SELECT count(*) AS num_employees,
                  coalesce(sum(current_comp_inr), 0) AS total_current,
                  coalesce(sum(revised_compensation), 0) AS total_updated
           FROM ({_STOCK_SQL}) r),
b AS (SELECT *, total_updated - total_current AS additional_cost FROM a
      WHERE num_employees > 0)
SELECT num_employees, total_current, additional_cost, total_updated,
       CASE WHEN total_current = 0 THEN 0.0
            ELSE additional_cost / total_current * 100 END
         AS percent_increase,
       additional_cost / 2.0 AS annual_pl_impact,
       total_current / 600000000.0 * 100 AS current_comp_pct_of_revenue,
       (total_current + additional_cost / 2.0) / 600000000.0 * 100
         AS updated_comp_pct_of_revenue
FROM b
"""

BENEFIT_SCENARIOS_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS employees,
       coalesce(sum(current_comp_inr::DOUBLE), 0) AS total_current,
       coalesce(sum(current_comp_inr::DOUBLE * ({_PCT_SQL})), 0) / 100
         AS bonus_cost,
       coalesce(sum(current_comp_inr::DOUBLE * ({_PCT_SQL})), 0) / 100 / 2.0
         AS stock_annual_cost
FROM ({_ELIGIBLE_SQL}) e GROUP BY location
"""


def _report_sql(impact_sql: str, value_col: str) -> str:
    def money(expr, scale, unit):
        return f"'₹' || printf('%.2f', {expr} / {scale}) || ' {unit}'"
    rows = [
        ("No. of Employees", "CAST(num_employees AS VARCHAR)"),
        ("Total Current Compensation", money("total_current", "1e7", "Cr")),
        ("Additional Cost", money("additional_cost", "1e5", "L")),
        ("Total Updated Compensation", money("total_updated", "1e7", "Cr")),
        ("% Increase in Cost", "printf('%.1f', percent_increase) || '%'"),
        ("Annual P & L Impact", money("annual_pl_impact", "1e5", "L")),
        ("Current Compensation Cost (% of Revenue)",
         "printf('%.2f', current_comp_pct_of_revenue) || '%'"),
        ("Updated Compensation Cost (% of Revenue)",
         "printf('%.2f', updated_comp_pct_of_revenue) || '%'"),
    ]
    parts = [f"SELECT CAST({i} AS INTEGER) AS position, '{label}' AS Metric, "
             f"{expr} AS {value_col} FROM f"
             for i, (label, expr) in enumerate(rows, start=1)]
    return f"WITH f AS ({impact_sql})\n" + "\nUNION ALL ".join(parts)


FINANCIAL_REPORT_SQL = _report_sql(FINANCIAL_IMPACT_SQL,
                                   "Stock_Option_Scenario")
