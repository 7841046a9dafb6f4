"""Head-count and pay reports over the roster.

Every report is one aggregation with partial (map-side) aggregation, so a hot
role or location is combined inside each task before the shuffle. Reports
keyed by role and location number their rows with a window over the
aggregated rows, at most one per role and location pair; band reports, whose
free-text labels are unbounded, use range-partitioned numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.collation import fold_sql, folded
from paylens.functions.numeric import (multiplicity, multiplied_mean,
                                       multiplied_rows)
from paylens.functions.text import STANDARD_BANDS, status_label
from paylens.operators.ids import assign_dense_ids
from paylens.operators.roster import (DASHBOARD_COHORT_SQL, dashboard_cohort_sql,
                                     roster)
from paylens.operators.staff_cells import (as_cells, head_count, mean_pay,
                                           paid_count, total_pay)
from paylens.sources.tables import HRTables


def turnover_rates(hr: HRTables, role: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Head count, leavers and turnover percentage per role and location.

    ``turnover_percentage`` is ``100 * inactive / total`` rounded half away
    from zero to two places, computed in integers so that no intermediate
    rounding can move a tie. Unknown status counts in the total only.
    ``role`` and ``location`` then narrow the report (exact names), and
    ``position`` orders it by turnover descending, then role and location.
    """
    return order_turnover(filter_turnover(turnover_by_pair(hr), role,
                                          location))


def turnover_by_pair(hr: HRTables) -> DataFrame:
    """Totals, leavers and turnover percentage per role and location."""
    grouped = (as_cells(roster(hr)).groupBy("role_name", "location_name")
               .agg(head_count().alias("total_employees"),
                    head_count(~F.col("active")).alias("inactive_employees")))
    return grouped.withColumn("turnover_percentage", turnover_percentage())


def turnover_percentage() -> Column:
    """``100 * inactive_employees / total_employees``, rounded half away from
    zero to two places."""
    cents = F.expr("(inactive_employees * 20000 + total_employees)"
                   " div (2 * total_employees)")
    return (cents.cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)")


def filter_turnover(turnover: DataFrame, role: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Keep one role and/or one location (exact names) of a turnover
    report; None keeps all."""
    if role is not None:
        turnover = turnover.where(F.col("role_name") == F.lit(role))
    if location is not None:
        turnover = turnover.where(F.col("location_name") == F.lit(location))
    return turnover


def order_turnover(turnover: DataFrame) -> DataFrame:
    """Number turnover rows: highest turnover first, ties by role, then
    location, in code-point order. The input has one row per role and
    location, so the numbering window sees a bounded number of rows."""
    order = Window.orderBy(F.desc("turnover_percentage"), "role_name",
                           "location_name")
    return turnover.withColumn("position",
                               F.row_number().over(order).cast("int"))


TURNOVER_RATES_SQL = """
WITH g AS (
  SELECT r.role_name, l.location_name, count(*) AS total_employees,
         count(*) FILTER (WHERE e.active = false) AS inactive_employees
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id)
  GROUP BY 1, 2),
p AS (
  SELECT *, CAST(CAST((inactive_employees * 20000 + total_employees)
                      // (2 * total_employees) AS DECIMAL(7,0)) / 100
                 AS DECIMAL(5,2)) AS turnover_percentage
  FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY turnover_percentage DESC,
               role_name, location_name) AS INTEGER) AS position
FROM p
"""


def order_bands(df: DataFrame, column: str = "experience_band",
                bands=STANDARD_BANDS) -> DataFrame:
    """Add ``position`` by place in ``bands``; unlisted labels and null come
    first (null before any label), then labels in code-point order.

    Labels are free text, so their number is not bounded; positions come
    from range-partitioned numbering rather than a one-task window.
    """
    ranks = F.array(*[F.lit(b) for b in bands])
    rank = F.coalesce(F.array_position(ranks, F.col(column)), F.lit(0))
    numbered = assign_dense_ids(df.withColumn("_rank", rank),
                                [F.col("_rank").asc(),
                                 F.col(column).asc_nulls_first()],
                                "position")
    return numbered.withColumn("position",
                               F.col("position").cast("int")).drop("_rank")


def experience_bands(hr: HRTables) -> DataFrame:
    """Head count per experience band over all employees, in the standard
    band order; unlisted and missing bands come first, missing before any
    label, then labels in code-point order."""
    counts = (as_cells(hr.employees)
              .groupBy(F.col("years_of_experience").alias("experience_band"))
              .agg(head_count().alias("employee_count")))
    return order_bands(counts)


_BAND_LIST_SQL = ", ".join(f"'{b}'" for b in STANDARD_BANDS)

EXPERIENCE_BANDS_SQL = f"""
WITH c AS (SELECT years_of_experience AS experience_band,
                  count(*) AS employee_count
           FROM employees GROUP BY 1)
SELECT experience_band, employee_count,
       CAST(row_number() OVER (
         ORDER BY coalesce(list_position([{_BAND_LIST_SQL}], experience_band), 0),
                  experience_band ASC NULLS FIRST) AS INTEGER) AS position
FROM c
"""


def status_summary(hr: HRTables) -> DataFrame:
    """Head count per value of ``active``; unknown status is its own
    'Inactive' row."""
    counts = as_cells(hr.employees).groupBy("active").agg(
        head_count().alias("count"))
    label = F.when(F.col("active"), F.lit("Active")).otherwise(
        F.lit("Inactive"))
    return counts.select(label.alias("status"), "count")


STATUS_SUMMARY_SQL = """
SELECT CASE WHEN active THEN 'Active' ELSE 'Inactive' END AS status,
       count(*) AS count
FROM employees GROUP BY active
"""


def avg_pay_by_role(hr: HRTables, location: str | None = "Harbor Point"
                    ) -> DataFrame:
    """Mean pay per role in one location, any status. The location compares
    ignoring case and accents; a null location matches nothing."""
    if location is None:
        df = roster(hr).where(F.lit(False))
    else:
        df = roster(hr, location_match=location)
    return as_cells(df).groupBy("role_name").agg(
        mean_pay().alias("average_compensation"))


def band_by_role_location(hr: HRTables) -> DataFrame:
    """Head count and active count per role, location and band label."""
    return (as_cells(roster(hr))
            .groupBy("role_name", "location_name", "years_of_experience")
            .agg(head_count().alias("employee_count"),
                 head_count(F.col("active")).alias("active_count")))


BAND_BY_ROLE_LOCATION_SQL = """
SELECT r.role_name, l.location_name, e.years_of_experience,
       count(*) AS employee_count,
       count(*) FILTER (WHERE e.active) AS active_count
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
GROUP BY 1, 2, 3
"""


def payroll_by_role_location(hr: HRTables) -> DataFrame:
    """Head count, active and unknown-status staff, payroll totals, mean pay
    and missing pay per role and location."""
    active, nothing = F.col("active"), F.lit(0).cast("decimal(25,2)")
    return (as_cells(roster(hr)).groupBy("role_name", "location_name")
            .agg(head_count().alias("employees"),
                 head_count(active).alias("active_employees"),
                 head_count(active.isNull()).alias("unknown_status"),
                 F.coalesce(total_pay(), nothing).alias("total_pay"),
                 F.coalesce(total_pay(active), nothing)
                 .alias("active_total_pay"),
                 mean_pay().alias("avg_pay"),
                 (head_count() - paid_count()).alias("missing_pay")))


PAYROLL_BY_ROLE_LOCATION_SQL = """
SELECT r.role_name, l.location_name, count(*) AS employees,
       count(*) FILTER (WHERE e.active) AS active_employees,
       count(*) FILTER (WHERE e.active IS NULL) AS unknown_status,
       CAST(coalesce(sum(e.current_comp_inr), 0) AS DECIMAL(25,2)) AS total_pay,
       CAST(coalesce(sum(e.current_comp_inr) FILTER (WHERE e.active), 0)
            AS DECIMAL(25,2)) AS active_total_pay,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr) AS avg_pay,
       count(*) FILTER (WHERE e.current_comp_inr IS NULL) AS missing_pay
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
GROUP BY 1, 2
"""


def exits_by_month(hr: HRTables) -> DataFrame:
    """Recorded exits per calendar month and location id."""
    leavers = hr.employees.where(~F.col("active")
                                 & F.col("last_working_day").isNotNull())
    return (as_cells(leavers).groupBy(
        F.trunc("last_working_day", "month").alias("exit_month"),
        "location_id").agg(head_count().alias("exits")))


EXITS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', last_working_day) AS DATE) AS exit_month,
       location_id, count(*) AS exits
FROM employees WHERE active = false AND last_working_day IS NOT NULL
GROUP BY 1, 2
"""


def headcount_by_month(hr: HRTables) -> DataFrame:
    """Head count, exits and exit rate per role, location and month.

    Counts active staff and those who left on a known day; everybody counts from
    the first month on. Months run without gaps from the first exit to the last.
    The roster is aggregated first, so the windows see one row per role,
    location and month at most.
    """
    left = ~F.col("active") & F.col("last_working_day").isNotNull()
    exit_month = F.when(left, F.trunc("last_working_day", "month"))
    cells = (as_cells(roster(hr)).where(F.col("active") | left)
             .groupBy("role_name", "location_name", exit_month.alias("month"))
             .agg(head_count().alias("exits")))
    everything = Window.partitionBy()
    pairs = (cells.select("role_name", "location_name", "exits", F.sequence(
        F.min("month").over(everything), F.max("month").over(everything),
        F.expr("INTERVAL 1 MONTH")).alias("months"))
        .groupBy("role_name", "location_name", "months")
        .agg(F.sum("exits").alias("counted")))
    calendar = pairs.select("role_name", "location_name", "counted",
                            F.explode("months").alias("month"))
    keys = ["role_name", "location_name", "month"]
    so_far = F.sum("exits").over(Window.partitionBy(*keys[:2])
                                 .orderBy("month"))
    return (calendar.join(cells, keys, "left")
            .withColumn("exits", F.coalesce("exits", F.lit(0)))
            .withColumn("closing", F.col("counted") - so_far)
            .withColumn("opening", F.col("closing") + F.col("exits"))
            .select("month", "role_name", "location_name", "opening", "exits",
                    "closing", F.try_divide(100 * F.col("exits"), "opening")
                    .alias("exit_rate")))


HEADCOUNT_BY_MONTH_SQL = """
WITH c AS (
  SELECT r.role_name, l.location_name,
         CASE WHEN NOT e.active
              THEN CAST(date_trunc('month', last_working_day) AS DATE) END AS m
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id)
  WHERE e.active OR (NOT e.active AND last_working_day IS NOT NULL)),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m),
                                              INTERVAL 1 MONTH)) AS DATE) AS month
           FROM c),
g AS (
  SELECT month, role_name, location_name,
         count(*) FILTER (m IS NULL OR m >= month) AS opening,
         count(*) FILTER (m = month) AS exits
  FROM months, c GROUP BY ALL)
SELECT *, opening - exits AS closing,
       CASE WHEN opening > 0 THEN 100 * exits / opening END AS exit_rate
FROM g
"""


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values of one column present in ``df``."""
    return (df.select(column).where(F.col(column).isNotNull()).distinct()
            .orderBy(column))


def distinct_filter_values(hr: HRTables) -> DataFrame:
    """Distinct roles, locations, bands and names present in the roster, for
    filter menus. One scan, one aggregation."""
    pairs = F.array(*[
        F.struct(F.lit(label).alias("column_name"),
                 F.col(source).alias("value"))
        for label, source in (("role", "role_name"),
                              ("location", "location_name"),
                              ("years_of_experience", "years_of_experience"),
                              ("name", "name"))])
    return (roster(hr).select(F.inline(pairs))
            .where(F.col("value").isNotNull()).distinct())


DISTINCT_FILTER_VALUES_SQL = """
WITH ro AS (SELECT e.*, r.role_name, l.location_name
            FROM employees e JOIN job_roles r USING (role_id)
            JOIN locations l USING (location_id))
SELECT DISTINCT 'role' AS column_name, role_name AS value FROM ro
UNION SELECT DISTINCT 'location', location_name FROM ro
UNION SELECT DISTINCT 'years_of_experience', years_of_experience FROM ro
      WHERE years_of_experience IS NOT NULL
UNION SELECT DISTINCT 'name', name FROM ro WHERE name IS NOT NULL
"""


def _sorted_names(dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    order = Window.orderBy(folded(name_col), F.col(name_col), F.col(id_col))
    return dim.select(name_col,
                      F.row_number().over(order).cast("int").alias("position"))


def list_roles(hr: HRTables) -> DataFrame:
    """Every role name with its sorted position (case and accents ignored,
    ties by exact name, then id), including roles without staff."""
    return _sorted_names(hr.job_roles, "role_name", "role_id")


def list_locations(hr: HRTables) -> DataFrame:
    """Every location name with its sorted position, as ``list_roles``."""
    return _sorted_names(hr.locations, "location_name", "location_id")


def band_status_profile(cohort: DataFrame) -> DataFrame:
    """Head count and mean pay per band and status of a cohort; rows with a
    missing band or status drop, as the dashboard's grouping does."""
    rows = cohort.where(F.col("years_of_experience").isNotNull()
                        & F.col("active").isNotNull())
    times = multiplicity(rows)
    return (rows.groupBy("years_of_experience", "active")
            .agg(multiplied_rows(times).alias("employee_count"),
                 multiplied_mean("current_comp_inr", times)
                 .alias("avg_compensation"))
            .withColumn("Status", status_label("active")))


def band_profile(cohort: DataFrame) -> DataFrame:
    """Head count and mean pay per band of a single-status cohort."""
    rows = cohort.where(F.col("years_of_experience").isNotNull())
    times = multiplicity(rows)
    return (rows.groupBy("years_of_experience")
            .agg(multiplied_rows(times).alias("employee_count"),
                 multiplied_mean("current_comp_inr", times)
                 .alias("avg_compensation")))


def unlisted_bands(hr: HRTables) -> DataFrame:
    """Band labels outside the standard list, with their head counts."""
    band = F.col("years_of_experience")
    return (as_cells(hr.employees)
            .where(band.isNotNull() & ~band.isin(*STANDARD_BANDS))
            .groupBy(band.alias("band"))
            .agg(head_count().alias("employee_count")))


UNLISTED_BANDS_SQL = f"""
SELECT years_of_experience AS band, count(*) AS employee_count
FROM employees
WHERE years_of_experience IS NOT NULL
  AND years_of_experience NOT IN ({_BAND_LIST_SQL})
GROUP BY 1
"""


AVG_PAY_BY_ROLE_SQL = f"""
SELECT r.role_name,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr)
         AS average_compensation
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE {fold_sql('l.location_name')} = {fold_sql("'Harbor Point'")}
GROUP BY r.role_name
"""


def _sorted_names_sql(table: str, name: str, key: str) -> str:
    return f"""
SELECT {name}, CAST(row_number() OVER (
         ORDER BY {fold_sql(name)}, {name}, {key}) AS INTEGER) AS position
FROM {table}
"""


LIST_ROLES_SQL = _sorted_names_sql("job_roles", "role_name", "role_id")
LIST_LOCATIONS_SQL = _sorted_names_sql("locations", "location_name",
                                       "location_id")

BAND_STATUS_PROFILE_SQL = f"""
SELECT years_of_experience, active, count(*) AS employee_count,
       sum(current_comp_inr)::DOUBLE / count(current_comp_inr)
         AS avg_compensation,
       CASE WHEN active THEN 'Active' ELSE 'Inactive' END AS Status
FROM ({dashboard_cohort_sql("all")}) c
WHERE years_of_experience IS NOT NULL AND active IS NOT NULL
GROUP BY 1, 2
"""

BAND_PROFILE_SQL = f"""
SELECT years_of_experience, count(*) AS employee_count,
       sum(current_comp_inr)::DOUBLE / count(current_comp_inr)
         AS avg_compensation
FROM ({DASHBOARD_COHORT_SQL}) c
WHERE years_of_experience IS NOT NULL
GROUP BY 1
"""


def turnover_by_band(hr: HRTables) -> DataFrame:
    """Head count, leavers and turnover percentage per experience band over
    the roster, in the standard band order (unlisted and missing bands
    first). Percentages round half away from zero, computed in integers."""
    grouped = (as_cells(roster(hr))
               .groupBy(F.col("years_of_experience").alias("experience_band"))
               .agg(head_count().alias("total_employees"),
                    head_count(~F.col("active")).alias("inactive_employees")))
    return order_bands(grouped.withColumn("turnover_percentage",
                                          turnover_percentage()))


TURNOVER_BY_BAND_SQL = f"""
WITH g AS (
  SELECT e.years_of_experience AS experience_band, count(*) AS total_employees,
         count(*) FILTER (WHERE e.active = false) AS inactive_employees
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id)
  GROUP BY 1)
SELECT *, CAST(CAST((inactive_employees * 20000 + total_employees)
                    // (2 * total_employees) AS DECIMAL(7,0)) / 100
               AS DECIMAL(5,2)) AS turnover_percentage,
       CAST(row_number() OVER (
         ORDER BY coalesce(list_position([{_BAND_LIST_SQL}], experience_band), 0),
                  experience_band ASC NULLS FIRST) AS INTEGER) AS position
FROM g
"""


def pay_range_by_role_location(hr: HRTables) -> DataFrame:
    """Pay range of active staff per role and location, for setting pay
    bands: head count, lowest, highest and mean pay, and the spread (highest
    over lowest; null when the lowest is 0 or there is no pay)."""
    grouped = (as_cells(roster(hr)).where(F.col("active"))
               .groupBy("role_name", "location_name")
               .agg(head_count().alias("employees"),
                    F.min("cell_lowest").alias("min_pay"),
                    F.max("cell_highest").alias("max_pay"),
                    mean_pay().alias("avg_pay")))
    spread = F.when(F.col("min_pay") != 0,
                    F.col("max_pay").cast("double")
                    / F.col("min_pay").cast("double"))
    return grouped.withColumn("spread", spread)


PAY_RANGE_BY_ROLE_LOCATION_SQL = """
SELECT r.role_name, l.location_name, count(*) AS employees,
       min(e.current_comp_inr) AS min_pay, max(e.current_comp_inr) AS max_pay,
       sum(e.current_comp_inr)::DOUBLE / count(e.current_comp_inr) AS avg_pay,
       CASE WHEN min(e.current_comp_inr) <> 0
            THEN max(e.current_comp_inr)::DOUBLE
                 / min(e.current_comp_inr)::DOUBLE END AS spread
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE e.active
GROUP BY 1, 2
"""


def leaver_pay_gap_by_band(hr: HRTables) -> DataFrame:
    """Whether people leave from below their band's pay: per experience band
    (null its own group) on the roster, active head count and mean pay,
    leavers (inactive with a recorded exit) and their mean pay, and the gap
    (leavers' mean minus active mean; null when either is missing)."""
    active = F.col("active")
    leaver = ~F.col("active") & F.col("last_working_day").isNotNull()
    grouped = (as_cells(roster(hr))
               .groupBy(F.col("years_of_experience").alias("experience_band"))
               .agg(head_count(active).alias("active_employees"),
                    mean_pay(active).alias("active_avg_pay"),
                    head_count(leaver).alias("leavers"),
                    mean_pay(leaver).alias("leaver_avg_pay")))
    return grouped.withColumn(
        "pay_gap", F.col("leaver_avg_pay") - F.col("active_avg_pay"))


LEAVER_PAY_GAP_BY_BAND_SQL = """
WITH g AS (
  SELECT e.years_of_experience AS experience_band,
         count(*) FILTER (WHERE e.active) AS active_employees,
         sum(e.current_comp_inr) FILTER (WHERE e.active)::DOUBLE
           / count(e.current_comp_inr) FILTER (WHERE e.active)
           AS active_avg_pay,
         count(*) FILTER (WHERE NOT e.active
                          AND e.last_working_day IS NOT NULL) AS leavers,
         sum(e.current_comp_inr) FILTER (WHERE NOT e.active
             AND e.last_working_day IS NOT NULL)::DOUBLE
           / count(e.current_comp_inr) FILTER (WHERE NOT e.active
             AND e.last_working_day IS NOT NULL) AS leaver_avg_pay
  FROM employees e JOIN job_roles r USING (role_id)
  JOIN locations l USING (location_id)
  GROUP BY 1)
SELECT *, leaver_avg_pay - active_avg_pay AS pay_gap FROM g
"""
