"""Rating reports: repeat ratings, unrated staff, pay by rating and the
self-versus-manager gap per role and location.

All aggregations are keyed by employee id or a small group key and use
partial aggregation; distinct counts are planned by Spark as a two-level
aggregation keyed by (group, employee id), which spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import count_where, exact_mean
from paylens.operators.roster import roster
from paylens.sources.tables import HRTables


def latest_rating_per_employee(hr: HRTables) -> DataFrame:
    """The rating row with the largest rating id per employee (unknown
    employees included). ``max_by`` keeps this a hash aggregation."""
    r = hr.employee_ratings
    return (r.groupBy("employee_id")
            .agg(F.max("rating_id").alias("rating_id"),
                 F.max_by("self_rating_l3q", "rating_id")
                 .alias("self_rating_l3q"),
                 F.max_by("manager_rating_l3q", "rating_id")
                 .alias("manager_rating_l3q"))
            .select("rating_id", "employee_id", "self_rating_l3q",
                    "manager_rating_l3q"))


LATEST_RATING_PER_EMPLOYEE_SQL = """
SELECT rating_id, employee_id, self_rating_l3q, manager_rating_l3q
FROM employee_ratings
QUALIFY row_number() OVER (PARTITION BY employee_id
                           ORDER BY rating_id DESC) = 1
"""


def repeat_ratings_report(hr: HRTables) -> DataFrame:
    """Employees with two or more rating rows, and how many distinct
    (self, manager) pairs they hold, a null counting as a value."""
    pair = F.struct("self_rating_l3q", "manager_rating_l3q")
    return (hr.employee_ratings.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct(pair).alias("distinct_pairs"))
            .where(F.col("rating_count") >= 2))


REPEAT_RATINGS_REPORT_SQL = """
SELECT employee_id, count(*) AS rating_count,
       count(DISTINCT (coalesce(self_rating_l3q, -999999),
                       coalesce(manager_rating_l3q, -999999))) AS distinct_pairs
FROM employee_ratings GROUP BY employee_id HAVING count(*) >= 2
"""


def unrated_employees(hr: HRTables) -> DataFrame:
    """Roster employees without any rating row."""
    return (roster(hr)
            .join(hr.employee_ratings.select("employee_id"), "employee_id",
                  "left_anti")
            .select("employee_id", "name", F.col("role_name").alias("role"),
                    F.col("location_name").alias("location"), "active"))


UNRATED_EMPLOYEES_SQL = """
SELECT e.employee_id, e.name, r.role_name AS role,
       l.location_name AS location, e.active
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE NOT EXISTS (SELECT 1 FROM employee_ratings x
                  WHERE x.employee_id = e.employee_id)
"""


def pay_by_manager_rating(hr: HRTables) -> DataFrame:
    """Mean active pay per manager rating; an employee rated twice counts
    twice in the rows and once in ``employees``."""
    rows = (hr.employees.where(F.col("active"))
            .select("employee_id", "current_comp_inr")
            .join(hr.employee_ratings.select("employee_id",
                                             "manager_rating_l3q"),
                  "employee_id"))
    return (rows.groupBy("manager_rating_l3q")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count_distinct("employee_id").alias("employees"),
                 exact_mean("current_comp_inr").alias("avg_pay")))


PAY_BY_MANAGER_RATING_SQL = """
SELECT x.manager_rating_l3q, count(*) AS rating_rows,
       count(DISTINCT e.employee_id) AS employees,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr) AS avg_pay
FROM employees e JOIN employee_ratings x USING (employee_id)
WHERE e.active GROUP BY 1
"""


def rating_gap_by_role_location(hr: HRTables) -> DataFrame:
    """Share of rating rows whose self rating exceeds the manager rating,
    per role and location."""
    rows = (roster(hr).select("employee_id", "role_name", "location_name")
            .join(hr.employee_ratings.select(
                "employee_id", "self_rating_l3q", "manager_rating_l3q"),
                "employee_id"))
    above = F.col("self_rating_l3q") > F.col("manager_rating_l3q")
    return (rows.groupBy("role_name", "location_name")
            .agg(F.count_distinct("employee_id").alias("rated_employees"),
                 F.count(F.lit(1)).alias("rating_rows"),
                 count_where(above).alias("self_above_rows"))
            .withColumn("self_above_share",
                        F.col("self_above_rows") / F.col("rating_rows")))


RATING_GAP_BY_ROLE_LOCATION_SQL = """
SELECT r.role_name, l.location_name,
       count(DISTINCT e.employee_id) AS rated_employees,
       count(*) AS rating_rows,
       count(*) FILTER (WHERE x.self_rating_l3q > x.manager_rating_l3q)
         AS self_above_rows,
       (count(*) FILTER (WHERE x.self_rating_l3q > x.manager_rating_l3q))
         ::DOUBLE / count(*) AS self_above_share
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
JOIN employee_ratings x USING (employee_id)
GROUP BY 1, 2
"""
