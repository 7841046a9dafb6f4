"""Pay against market benchmarks.

The benchmark table is fixed-size (a row per role and location pair at most a
few times over), while the roster grows with head count. Every operator here
therefore aggregates the roster per role and location *before* meeting the
benchmarks, so the join handles at most a few hundred rows on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import (count_where, multiplicity,
                                       multiplied_mean, percent_of)
from paylens.functions.text import millions, millions_label
from paylens.operators.ratings import latest_rating_per_employee
from paylens.operators.roster import (DASHBOARD_COHORT_SQL, ELIGIBLE_ROLES,
                                     roster)
from paylens.operators.staff_cells import (as_cells, head_count, paid_count,
                                           total_pay)
from paylens.sources.tables import HRTables

QUANTILE_ACCURACY = 10000


def _pair_pay(hr: HRTables) -> DataFrame:
    """Sum and count of active pay per role and location id."""
    active = as_cells(hr.employees.where(F.col("active")))
    return (active.groupBy("role_id", "location_id")
            .agg(total_pay().alias("_pay_sum"), paid_count().alias("_pay_n")))


def industry_gap(hr: HRTables) -> DataFrame:
    """Mean active pay beside each distinct benchmark amount of the pair.

    Equal duplicate benchmarks give one row, unequal ones a row each, a null
    amount its own row. Pairs without a benchmark or without active staff
    are absent.
    """
    amounts = (hr.industry_benchmarks
               .select("role_id", "location_id",
                       F.col("average_compensation_inr")
                       .alias("average_industry_comp"))
               .distinct())
    named = (_pair_pay(hr).join(amounts, ["role_id", "location_id"])
             .join(hr.job_roles, "role_id").join(hr.locations, "location_id"))
    grouped = (named.groupBy("role_name", "location_name",
                             "average_industry_comp")
               .agg(F.sum("_pay_sum").alias("_s"), F.sum("_pay_n").alias("_n")))
    internal = F.try_divide(F.col("_s").cast("double"), F.col("_n"))
    return grouped.select(
        "role_name", "location_name",
        internal.alias("average_internal_comp"),
        "average_industry_comp",
        (internal - F.col("average_industry_comp").cast("double"))
        .alias("difference"))


INDUSTRY_GAP_SQL = """
SELECT r.role_name, l.location_name,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr)
         AS average_internal_comp,
       b.average_compensation_inr AS average_industry_comp,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr)
         - b.average_compensation_inr::DOUBLE AS difference
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
JOIN industry_benchmarks b ON b.role_id = e.role_id
                          AND b.location_id = e.location_id
WHERE e.active
GROUP BY r.role_name, l.location_name, b.average_compensation_inr
"""


def role_location_pay(cohort: DataFrame) -> DataFrame:
    """Mean pay (before any raise) per role and location of a cohort."""
    return (cohort.groupBy("role", "location")
            .agg(multiplied_mean("current_comp_inr", multiplicity(cohort))
                 .alias("employee_avg_comp")))


def filter_benchmarks(gap: DataFrame, roles: Sequence[str] = (),
                      locations: Sequence[str] = ()) -> DataFrame:
    """``industry_gap`` rows under the cohort's names (``role``,
    ``location``, ``industry_avg_compensation``), kept when their role and
    location are listed; an empty list keeps every row."""
    market = gap.select(F.col("role_name").alias("role"),
                        F.col("location_name").alias("location"),
                        "average_internal_comp",
                        F.col("average_industry_comp")
                        .alias("industry_avg_compensation"),
                        "difference")
    if roles:
        market = market.where(F.col("role").isin(list(roles)))
    if locations:
        market = market.where(F.col("location").isin(list(locations)))
    return market


def cohort_vs_industry(cohort: DataFrame, gap: DataFrame,
                       roles: Sequence[str] = ELIGIBLE_ROLES,
                       locations: Sequence[str] = ()) -> DataFrame:
    """The cohort's mean pay per role and location beside the active-staff
    mean and the benchmark of ``industry_gap`` (not recomputed).

    ``roles`` and ``locations`` are the cohort's filter lists. The cohort is
    aggregated before the join, so both sides have at most one row per pair
    and benchmark amount.
    """
    market = filter_benchmarks(gap, roles, locations)
    return (role_location_pay(cohort)
            .join(market, ["role", "location"], "inner")
            .select("role", "location", "employee_avg_comp",
                    "average_internal_comp", "industry_avg_compensation",
                    "difference"))


def benchmark_long(wide: DataFrame, internal_label: str = "Internal"
                   ) -> DataFrame:
    """Cohort and market pay in long form with million-rupee labels."""
    pairs = F.array(
        F.struct(F.lit(internal_label).alias("Source"),
                 F.col("employee_avg_comp").alias("Average_Compensation")),
        F.struct(F.lit("Industry Benchmark").alias("Source"),
                 F.col("industry_avg_compensation").cast("double")
                 .alias("Average_Compensation")))
    longer = wide.select("role", "location", F.inline(pairs))
    comp_m = millions("Average_Compensation")
    return (longer.withColumn("Comp_M", comp_m)
            .withColumn("Display_Label", millions_label("Comp_M")))


def compa_ratio(hr: HRTables) -> DataFrame:
    """Each active employee's pay over the single market amount of their
    role and location; pairs with no amount or conflicting amounts are left
    out."""
    amounts = (hr.industry_benchmarks
               .groupBy("role_id", "location_id")
               .agg(F.count_distinct("average_compensation_inr").alias("_k"),
                    F.max("average_compensation_inr").alias("benchmark"))
               .where(F.col("_k") == 1).drop("_k"))
    rows = (roster(hr).where(F.col("active")
                             & F.col("current_comp_inr").isNotNull())
            .join(amounts, ["role_id", "location_id"], "inner"))
    bench = F.col("benchmark")
    ratio = F.when(bench != 0, F.col("current_comp_inr").cast("double")
                   / bench.cast("double"))
    return rows.select("employee_id", "name", "role_name", "location_name",
                       "current_comp_inr", "benchmark",
                       ratio.alias("compa_ratio"),
                       (ratio < 1).alias("below_market"))


COMPA_RATIO_SQL = """
WITH b AS (
  SELECT role_id, location_id, max(average_compensation_inr) AS benchmark
  FROM industry_benchmarks GROUP BY 1, 2
  HAVING count(DISTINCT average_compensation_inr) = 1)
SELECT e.employee_id, e.name, r.role_name, l.location_name,
       e.current_comp_inr, b.benchmark,
       CASE WHEN b.benchmark <> 0
            THEN e.current_comp_inr::DOUBLE / b.benchmark::DOUBLE END
         AS compa_ratio,
       CASE WHEN b.benchmark <> 0
            THEN e.current_comp_inr::DOUBLE / b.benchmark::DOUBLE < 1 END
         AS below_market
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
JOIN b ON b.role_id = e.role_id AND b.location_id = e.location_id
WHERE e.active AND e.current_comp_inr IS NOT NULL
"""


def market_raises(rated: DataFrame) -> DataFrame:
    """The ``compa_ratio`` rows paid below the market amount, with the raise
    that lifts them exactly to it."""
    return (rated.where(F.col("current_comp_inr") < F.col("benchmark"))
            .select("employee_id", "current_comp_inr",
                    F.col("benchmark").alias("raised_comp_inr")))


def market_raise_cost(rated: DataFrame) -> DataFrame:
    """What ``market_raises`` cost per role and location, beside the pay of
    all ``compa_ratio`` rows there."""
    missing = F.greatest(F.col("benchmark") - F.col("current_comp_inr"),
                         F.lit(0).cast("decimal(16,2)"))
    return (rated.groupBy("role_name", "location_name")
            .agg(F.count(F.lit(1)).alias("employees"),
                 count_where(F.col("current_comp_inr") < F.col("benchmark"))
                 .alias("raised_employees"),
                 F.sum("current_comp_inr").cast("decimal(25,2)")
                 .alias("total_current"),
                 F.sum(missing).cast("decimal(25,2)")
                 .alias("additional_cost"))
            .withColumn("percent_increase", percent_of(
                F.col("additional_cost").cast("double"),
                F.col("total_current").cast("double"))))


RAISE_TO_MARKET_SQL = f"""
SELECT role_name, location_name, count(*) AS employees,
       count(*) FILTER (current_comp_inr < benchmark) AS raised_employees,
       sum(current_comp_inr)::DECIMAL(25,2) AS total_current,
       coalesce(sum(benchmark - current_comp_inr)
                FILTER (current_comp_inr < benchmark), 0)::DECIMAL(25,2)
         AS additional_cost,
       CASE WHEN sum(current_comp_inr) = 0 THEN 0 ELSE
         coalesce(sum(benchmark - current_comp_inr)
                  FILTER (current_comp_inr < benchmark), 0)::DOUBLE
         / sum(current_comp_inr)::DOUBLE * 100 END AS percent_increase
FROM ({COMPA_RATIO_SQL}) GROUP BY role_name, location_name
"""


def benchmark_coverage(hr: HRTables) -> DataFrame:
    """Per staffed role and location: head counts, benchmark rows, distinct
    amounts and a status of ok, missing or conflicting."""
    staff = (as_cells(roster(hr))
             .groupBy("role_id", "location_id", "role_name", "location_name")
             .agg(head_count().alias("employees"),
                  head_count(F.col("active")).alias("active_employees")))
    bench = (hr.industry_benchmarks.groupBy("role_id", "location_id")
             .agg(F.count(F.lit(1)).alias("benchmark_rows"),
                  F.collect_set("average_compensation_inr")
                  .alias("amounts")))
    joined = staff.join(bench, ["role_id", "location_id"], "left")
    # Ids that share a name are one pair, with the amounts of all of them.
    per_pair = (joined.groupBy("role_name", "location_name")
                .agg(F.sum("employees").alias("employees"),
                     F.sum("active_employees").alias("active_employees"),
                     F.coalesce(F.sum("benchmark_rows"), F.lit(0))
                     .alias("benchmark_rows"),
                     F.size(F.array_distinct(F.flatten(
                         F.collect_list("amounts")))).cast("long")
                     .alias("distinct_amounts")))
    status = (F.when(F.col("distinct_amounts") == 0, F.lit("missing"))
              .when(F.col("distinct_amounts") >= 2, F.lit("conflicting"))
              .otherwise(F.lit("ok")))
    return per_pair.withColumn("status", status)


BENCHMARK_COVERAGE_SQL = """
WITH s AS (
  SELECT e.role_id, e.location_id, r.role_name, l.location_name,
         count(*) AS employees,
         count(*) FILTER (WHERE e.active) AS active_employees
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id) GROUP BY 1, 2, 3, 4),
b AS (
  SELECT role_id, location_id, count(*) AS benchmark_rows,
         count(DISTINCT average_compensation_inr) AS distinct_amounts
  FROM industry_benchmarks GROUP BY 1, 2)
SELECT s.role_name, s.location_name, s.employees, s.active_employees,
       coalesce(b.benchmark_rows, 0) AS benchmark_rows,
       coalesce(b.distinct_amounts, 0) AS distinct_amounts,
       CASE WHEN coalesce(b.distinct_amounts, 0) = 0 THEN 'missing'
            WHEN b.distinct_amounts >= 2 THEN 'conflicting'
            ELSE 'ok' END AS status
FROM s LEFT JOIN b ON b.role_id = s.role_id AND b.location_id = s.location_id
"""


def approx_pay_quantiles(hr: HRTables,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of active pay per role and
    location, from mergeable per-task sketches (rank error about
    ``1 / accuracy`` of the group size)."""
    rows = roster(hr).where(F.col("active")
                            & F.col("current_comp_inr").isNotNull())
    q = F.percentile_approx("current_comp_inr", [0.5, 0.9], accuracy)
    return (rows.groupBy("role_name", "location_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("role_name", "location_name", "n",
                    F.col("_q")[0].cast("decimal(15,2)").alias("median_pay"),
                    F.col("_q")[1].cast("decimal(15,2)").alias("p90_pay")))


COHORT_VS_INDUSTRY_SQL = f"""
WITH c AS (
  SELECT role, location,
         sum(current_comp_inr)::DOUBLE / count(current_comp_inr)
           AS employee_avg_comp
  FROM ({DASHBOARD_COHORT_SQL}) x GROUP BY 1, 2),
g AS ({INDUSTRY_GAP_SQL})
SELECT c.role, c.location, c.employee_avg_comp, g.average_internal_comp,
       g.average_industry_comp AS industry_avg_compensation, g.difference
FROM c JOIN g ON g.role_name = c.role AND g.location_name = c.location
WHERE g.role_name IN ('Manager', 'Senior Associate')
"""

BENCHMARK_LONG_SQL = f"""
WITH w AS ({COHORT_VS_INDUSTRY_SQL}),
l AS (
  SELECT role, location, 'Internal' AS Source,
         employee_avg_comp AS Average_Compensation FROM w
  UNION ALL
  SELECT role, location, 'Industry Benchmark',
         industry_avg_compensation::DOUBLE FROM w),
m AS (SELECT *, round_even(Average_Compensation / 1e6 * 100, 0) / 100
                  AS Comp_M FROM l)
SELECT *, printf('%.2f', Comp_M) || 'M' AS Display_Label FROM m
"""


def compa_ratio_by_rating(hr: HRTables) -> DataFrame:
    """Whether pay against the market follows performance: per manager
    rating (each employee's latest rating; null for unrated employees),
    employees with a compa-ratio, their mean compa-ratio and how many are
    paid below market."""
    latest = latest_rating_per_employee(hr).select("employee_id",
                                                   "manager_rating_l3q")
    rows = compa_ratio(hr).join(latest, "employee_id", "left")
    return (rows.groupBy("manager_rating_l3q")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.avg("compa_ratio").alias("avg_compa_ratio"),
                 count_where(F.col("below_market")).alias("below_market")))


COMPA_RATIO_BY_RATING_SQL = f"""
WITH c AS ({COMPA_RATIO_SQL}),
x AS (SELECT employee_id, manager_rating_l3q FROM employee_ratings
      QUALIFY row_number() OVER (PARTITION BY employee_id
                                 ORDER BY rating_id DESC) = 1)
SELECT x.manager_rating_l3q, count(*) AS employees,
       avg(c.compa_ratio) AS avg_compa_ratio,
       count(*) FILTER (WHERE c.below_market) AS below_market
FROM c LEFT JOIN x USING (employee_id)
GROUP BY 1
"""
