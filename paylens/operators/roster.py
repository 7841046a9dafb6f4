"""The roster and the dashboard cohort.

The roster is the star join of ``employees`` with ``job_roles`` and
``locations``; employees whose role or location is unknown drop out. The
dimensions are small fixed-size tables, so Spark broadcasts them from their
file statistics and the fact table is never shuffled for these joins.

The dashboard cohort merges ratings into the roster by employee *name*, as the
dashboard always has: namesakes receive each other's ratings and an employee
rated twice appears twice. ``roster_with_ratings_by_id`` is the corrected merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import fold_sql, names_equal
from paylens.functions.numeric import MULTIPLICITY
from paylens.functions.text import yes_no_greater
from paylens.sources.tables import HRTables

# Roles eligible for bonus and stock grants; also the dashboard's default
# role filter.
ELIGIBLE_ROLES = ("Manager", "Senior Associate")

ROSTER_COLUMNS = ["name", "role", "location", "years_of_experience",
                  "current_comp_inr", "active", "last_working_day"]
RATING_COLUMNS = ["self_rating_l3q", "manager_rating_l3q",
                  "self_greater_than_manager"]


def roster(hr: HRTables, role_match: str | None = None,
           location_match: str | None = None) -> DataFrame:
    """Employees with ``role_name`` and ``location_name``.

    ``role_match`` and ``location_match`` keep one role or location, compared
    ignoring case and accents. The comparison runs on the small dimension
    before the join, so the fact scan only meets an equi-join.
    """
    roles = hr.job_roles.select("role_id", "role_name")
    locations = hr.locations.select("location_id", "location_name")
    if role_match is not None:
        roles = roles.where(names_equal("role_name", F.lit(role_match)))
    if location_match is not None:
        locations = locations.where(
            names_equal("location_name", F.lit(location_match)))
    return (hr.employees
            .join(roles, "role_id", "inner")
            .join(locations, "location_id", "inner"))


def filter_employees(hr: HRTables, role: str | None = None,
                     location: str | None = None,
                     include_inactive: bool | None = False) -> DataFrame:
    """Roster rows, optionally narrowed to one role, one location and active
    staff. A null role or location means any; a null ``include_inactive``
    acts as false."""
    df = roster(hr, role, location)
    if not include_inactive:
        df = df.where(F.col("active"))
    return df.select("name", F.col("role_name").alias("role"),
                     F.col("location_name").alias("location"),
                     "years_of_experience", "current_comp_inr", "active",
                     "last_working_day")


def rating_gap(hr: HRTables) -> DataFrame:
    """Each rating with its employee's name and a Yes/No flag for self rating
    above manager rating. Ratings of unknown employees drop."""
    names = hr.employees.select("employee_id", "name")
    return (hr.employee_ratings.join(names, "employee_id", "inner")
            .select("employee_id", "name", "self_rating_l3q",
                    "manager_rating_l3q",
                    yes_no_greater("self_rating_l3q", "manager_rating_l3q")
                    .alias("self_greater_than_manager")))


def with_ratings(left: DataFrame, gap: DataFrame,
                 on: str = "name") -> DataFrame:
    """Left join of ``rating_gap`` columns on ``on`` (``name``, as the
    dashboard does, or ``employee_id``); unmatched rows keep nulls. On names,
    every namesake receives every namesake's ratings."""
    right = gap.select(on, *RATING_COLUMNS)
    return left.join(right, on, "left")


def merge_ratings_by_name(left: DataFrame, gap: DataFrame) -> DataFrame:
    """Left join of rating columns on exact name; unrated rows keep nulls."""
    return with_ratings(left, gap, "name")


def roster_with_ratings(hr: HRTables) -> DataFrame:
    """Every roster row with rating columns matched by exact name."""
    left = filter_employees(hr, None, None, include_inactive=True)
    return (merge_ratings_by_name(left, rating_gap(hr))
            .select(*ROSTER_COLUMNS, *RATING_COLUMNS))


def roster_with_ratings_by_id(hr: HRTables) -> DataFrame:
    """Every roster row with its own ratings, matched by employee id."""
    ratings = hr.employee_ratings.select(
        "employee_id", "self_rating_l3q", "manager_rating_l3q",
        F.lit(True).alias("_rated"))
    joined = roster(hr).join(ratings, "employee_id", "left")
    flag = F.when(F.col("_rated"),
                  yes_no_greater("self_rating_l3q", "manager_rating_l3q"))
    return joined.select("employee_id", "name",
                         F.col("role_name").alias("role"),
                         F.col("location_name").alias("location"),
                         "years_of_experience", "current_comp_inr", "active",
                         "last_working_day", "self_rating_l3q",
                         "manager_rating_l3q",
                         flag.alias("self_greater_than_manager"))


def filter_status(df: DataFrame, status: str | None) -> DataFrame:
    """'active' keeps active rows, 'inactive' inactive rows; 'all' or None
    keeps every row, including unknown status."""
    key = (status or "all").lower()
    if key == "active":
        return df.where(F.col("active"))
    if key == "inactive":
        return df.where(~F.col("active"))
    if key == "all":
        return df
    raise ValueError(f"status must be all, active or inactive, not {status}")


def filter_members(df: DataFrame, roles: Sequence[str] = (),
                   locations: Sequence[str] = ()) -> DataFrame:
    """Keep listed roles and locations, compared exactly; an empty list
    keeps everything."""
    if roles:
        df = df.where(F.col("role").isin(list(roles)))
    if locations:
        df = df.where(F.col("location").isin(list(locations)))
    return df


def filter_band(df: DataFrame, band: str | None) -> DataFrame:
    """Keep one experience band label, compared exactly; None keeps all."""
    if band is None:
        return df
    return df.where(F.col("years_of_experience") == F.lit(band))


def _cohort_staff(hr: HRTables, status: str | None, roles: Sequence[str],
                  locations: Sequence[str], band: str | None) -> DataFrame:
    staff = filter_employees(hr, None, None, include_inactive=True)
    return filter_band(filter_members(filter_status(staff, status), roles,
                                      locations), band)


def dashboard_cohort(hr: HRTables, status: str | None = "active",
                     roles: Sequence[str] = ELIGIBLE_ROLES,
                     locations: Sequence[str] = (),
                     band: str | None = None) -> DataFrame:
    """The dashboard's working rows: status filter, rating merge by name,
    then role, location and band filters.

    The filters only test roster columns, so they are applied before the
    merge; the result is the same and the join sees fewer rows.
    """
    left = _cohort_staff(hr, status, roles, locations, band)
    return (merge_ratings_by_name(left, rating_gap(hr))
            .select(*ROSTER_COLUMNS, *RATING_COLUMNS))


def counted_cohort(hr: HRTables, status: str | None = "active",
                   roles: Sequence[str] = ELIGIBLE_ROLES,
                   locations: Sequence[str] = (),
                   band: str | None = None) -> DataFrame:
    """``dashboard_cohort`` for totals that use no rating column.

    The merge repeats an employee for every rating of that name, so a thousand
    rated namesakes give a million rows. Here each employee is one row, and
    ``cohort_rows`` says how many the merge would give. Cohort reports count it.
    """
    per_employee = hr.employee_ratings.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_ratings"))
    per_name = (per_employee
                .join(hr.employees.select("employee_id", "name"),
                      "employee_id")
                .groupBy("name").agg(F.sum("_ratings").alias("_ratings")))
    left = _cohort_staff(hr, status, roles, locations, band)
    return left.join(per_name, "name", "left").select(
        *ROSTER_COLUMNS,
        F.coalesce("_ratings", F.lit(1)).alias(MULTIPLICITY))


ROSTER_SQL = """
SELECT e.*, r.role_name, l.location_name
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
"""

RATING_GAP_SQL = """
SELECT x.employee_id, e.name, x.self_rating_l3q, x.manager_rating_l3q,
       CASE WHEN x.self_rating_l3q > x.manager_rating_l3q THEN 'Yes'
            ELSE 'No' END AS self_greater_than_manager
FROM employee_ratings x JOIN employees e USING (employee_id)
"""

FILTER_EMPLOYEES_SQL = f"""
SELECT name, role_name AS role, location_name AS location,
       years_of_experience, current_comp_inr, active, last_working_day
FROM ({ROSTER_SQL}) ro
WHERE {fold_sql('location_name')} = {fold_sql("'Harbor Point'")} AND active
"""

ROSTER_WITH_RATINGS_SQL = f"""
WITH g AS ({RATING_GAP_SQL}),
ro AS (SELECT name, role_name AS role, location_name AS location,
              years_of_experience, current_comp_inr, active,
              last_working_day FROM ({ROSTER_SQL}) x)
SELECT ro.*, g.self_rating_l3q, g.manager_rating_l3q,
       g.self_greater_than_manager
FROM ro LEFT JOIN g ON ro.name = g.name
"""

ROSTER_WITH_RATINGS_BY_ID_SQL = f"""
SELECT ro.employee_id, ro.name, ro.role_name AS role,
       ro.location_name AS location, ro.years_of_experience,
       ro.current_comp_inr, ro.active, ro.last_working_day,
       x.self_rating_l3q, x.manager_rating_l3q,
       CASE WHEN x.employee_id IS NULL THEN NULL
            WHEN x.self_rating_l3q > x.manager_rating_l3q THEN 'Yes'
            ELSE 'No' END AS self_greater_than_manager
FROM ({ROSTER_SQL}) ro LEFT JOIN employee_ratings x USING (employee_id)
"""


def dashboard_cohort_sql(status: str = "active",
                         roles: Sequence[str] = ELIGIBLE_ROLES) -> str:
    """Reference SQL of ``dashboard_cohort`` for a status and role list."""
    conds = []
    if status == "active":
        conds.append("active")
    elif status == "inactive":
        conds.append("NOT active")
    if roles:
        listed = ", ".join("'" + r.replace("'", "''") + "'" for r in roles)
        conds.append(f"role IN ({listed})")
    where = " AND ".join(conds) or "TRUE"
    return f"SELECT * FROM ({ROSTER_WITH_RATINGS_SQL}) c WHERE {where}"


DASHBOARD_COHORT_SQL = dashboard_cohort_sql()
