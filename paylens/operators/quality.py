"""Data-quality checks of the typed HR tables.

Each check returns finding rows ``(table_name, rule, column_name, row_key)``
where ``row_key`` is the offending row's first column as text. Checks scan
each table once; duplicate detection aggregates keys first (partial
aggregation absorbs a hot key) and joins the few duplicated keys back,
instead of a window that would put every row of a hot key in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import fold_sql, folded
from paylens.sources.schemas import MAX_LENGTHS
from paylens.sources.tables import HRTables

FINDING_COLUMNS = ["table_name", "rule", "column_name", "row_key"]

# Columns that must hold a value, per table.
REQUIRED = {
    "job_roles": ["role_name"],
    "locations": ["location_name"],
    "employees": ["name", "role_id", "location_id"],
    "employee_ratings": ["employee_id"],
    "industry_benchmarks": ["role_id", "location_id"],
}
# Columns whose values must be unique, per table; names compare ignoring
# case and accents.
UNIQUE_IDS = {
    "job_roles": ["role_id"],
    "locations": ["location_id"],
    "employees": ["employee_id"],
    "employee_ratings": ["rating_id"],
    "industry_benchmarks": ["benchmark_id"],
}
UNIQUE_NAMES = {"job_roles": ["role_name"], "locations": ["location_name"]}
# (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("employees", "role_id", "job_roles", "role_id"),
    ("employees", "location_id", "locations", "location_id"),
    ("employee_ratings", "employee_id", "employees", "employee_id"),
    ("industry_benchmarks", "role_id", "job_roles", "role_id"),
    ("industry_benchmarks", "location_id", "locations", "location_id"),
]
RATING_COLUMNS = ["self_rating_l3q", "manager_rating_l3q"]


def _key(df: DataFrame) -> F.Column:
    return F.col(df.columns[0]).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_rows(df: DataFrame, table: str,
               checks: list[tuple[str, str, F.Column]],
               key_col: str | None = None) -> DataFrame:
    """One pass over ``df``: a finding per (row, failed check). The row key
    is ``key_col`` when given, else the first column as text."""
    found = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"),
                              F.lit(column).alias("column_name")))
        for rule, column, cond in checks]))
    key = F.col(key_col) if key_col else _key(df)
    return (df.select(key.alias("row_key"), F.explode(found).alias("f"))
            .select(F.lit(table).alias("table_name"), "f.rule",
                    "f.column_name", "row_key"))


def check_columns(hr: HRTables) -> DataFrame:
    """Missing required values and text over its declared length."""
    frames = []
    for table in REQUIRED:
        checks = [("not_null", c, F.col(c).isNull()) for c in REQUIRED[table]]
        checks += [("max_length", c, F.length(c) > limit)
                   for (t, c), limit in MAX_LENGTHS.items() if t == table]
        frames.append(_rule_rows(hr.table(table), table, checks))
    return _union(frames)


def _duplicates(df: DataFrame, table: str, column: str,
                by_name: bool) -> DataFrame:
    key = folded(column) if by_name else F.col(column)
    counted = (df.where(F.col(column).isNotNull())
               .groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
    rows = df.select(_key(df).alias("row_key"), key.alias("_k"))
    return (rows.join(counted, "_k", "left_semi")
            .select(F.lit(table).alias("table_name"),
                    F.lit("unique").alias("rule"),
                    F.lit(column).alias("column_name"), "row_key"))


def check_unique(hr: HRTables) -> DataFrame:
    """Every row sharing a primary key, or a dimension name, with another
    row of its table."""
    frames = [_duplicates(hr.table(t), t, c, False)
              for t, cols in UNIQUE_IDS.items() for c in cols]
    frames += [_duplicates(hr.table(t), t, c, True)
               for t, cols in UNIQUE_NAMES.items() for c in cols]
    return _union(frames)


def _orphans(df: DataFrame, child: str, column: str, parent: str,
             key: str, hr: HRTables) -> DataFrame:
    """Rows of ``df`` whose non-null ``column`` has no parent: an anti-join,
    which needs no distinct over a large parent."""
    parents = hr.table(parent).select(F.col(key).alias("_p"))
    return (df.select(_key(df).alias("row_key"), F.col(column).alias("_c"))
            .where(F.col("_c").isNotNull())
            .join(parents, F.col("_c") == F.col("_p"), "left_anti")
            .select(F.lit(child).alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit(column).alias("column_name"), "row_key"))


def check_foreign_keys(hr: HRTables) -> DataFrame:
    """Child rows whose non-null reference finds no parent row.

    Each child table is read once. A single reference is an anti-join; with
    several, each is a left join to the parent's distinct keys (small
    dimensions, broadcast by size) and the unmatched references become
    finding rows in one projection.
    """
    frames = []
    children = dict.fromkeys(child for child, *_ in FOREIGN_KEYS)
    for child in children:
        refs = [(c, p, k) for t, c, p, k in FOREIGN_KEYS if t == child]
        df = hr.table(child)
        if len(refs) == 1:
            frames.append(_orphans(df, child, *refs[0], hr))
            continue
        rows = df.select(_key(df).alias("row_key"),
                         *[F.col(c) for c, _, _ in refs])
        checks = []
        for i, (column, parent, key) in enumerate(refs):
            marker = f"_found{i}"
            parents = (hr.table(parent).select(F.col(key).alias(f"_p{i}"))
                       .distinct().withColumn(marker, F.lit(True)))
            rows = rows.join(parents, F.col(column) == F.col(f"_p{i}"),
                             "left")
            checks.append(("foreign_key", column,
                           F.col(column).isNotNull()
                           & F.col(marker).isNull()))
        frames.append(_rule_rows(rows.select("row_key", *[
            cond.alias(f"_bad{i}") for i, (_, _, cond) in enumerate(checks)]),
            child, [(rule, column, F.col(f"_bad{i}"))
                    for i, (rule, column, _) in enumerate(checks)],
            key_col="row_key"))
    return _union(frames)


def check_rating_range(hr: HRTables) -> DataFrame:
    """Ratings outside 1 to 5; null ratings pass."""
    checks = [("range", c, ~F.col(c).between(1, 5)) for c in RATING_COLUMNS]
    return _rule_rows(hr.employee_ratings, "employee_ratings", checks)


def all_findings(hr: HRTables) -> DataFrame:
    """The findings of all four checks, as one plan."""
    return _union([check_columns(hr), check_unique(hr),
                   check_foreign_keys(hr), check_rating_range(hr)])


def quality_summary(findings: DataFrame) -> DataFrame:
    """Number of findings per table, rule and column."""
    return (findings.groupBy("table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def namesake_report(hr: HRTables) -> DataFrame:
    """Exact names held by two or more employees."""
    return (hr.employees.groupBy("name")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 F.count(F.when(F.col("active"), F.lit(1)))
                 .alias("active_count"))
            .where(F.col("employee_count") >= 2))


def status_date_conflicts(hr: HRTables) -> DataFrame:
    """Inactive employees without an exit date and active ones with one."""
    lwd = F.col("last_working_day")
    issue = (F.when(~F.col("active") & lwd.isNull(),
                    F.lit("inactive_without_exit"))
             .when(F.col("active") & lwd.isNotNull(),
                   F.lit("active_with_exit")))
    return (hr.employees
            .select("employee_id", "name", "active", "last_working_day",
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


CHECK_COLUMNS_SQL = """
SELECT 'job_roles' AS table_name, 'not_null' AS rule,
       'role_name' AS column_name, CAST(role_id AS VARCHAR) AS row_key
FROM job_roles WHERE role_name IS NULL
UNION ALL SELECT 'job_roles', 'max_length', 'role_name', CAST(role_id AS VARCHAR)
FROM job_roles WHERE length(role_name) > 100
UNION ALL SELECT 'locations', 'not_null', 'location_name',
       CAST(location_id AS VARCHAR) FROM locations WHERE location_name IS NULL
UNION ALL SELECT 'locations', 'max_length', 'location_name',
       CAST(location_id AS VARCHAR) FROM locations
WHERE length(location_name) > 100
UNION ALL SELECT 'employees', 'not_null', 'name', CAST(employee_id AS VARCHAR)
FROM employees WHERE name IS NULL
UNION ALL SELECT 'employees', 'max_length', 'name', CAST(employee_id AS VARCHAR)
FROM employees WHERE length(name) > 255
UNION ALL SELECT 'employees', 'not_null', 'role_id', CAST(employee_id AS VARCHAR)
FROM employees WHERE role_id IS NULL
UNION ALL SELECT 'employees', 'not_null', 'location_id',
       CAST(employee_id AS VARCHAR) FROM employees WHERE location_id IS NULL
UNION ALL SELECT 'employees', 'max_length', 'years_of_experience',
       CAST(employee_id AS VARCHAR) FROM employees
WHERE length(years_of_experience) > 10
UNION ALL SELECT 'employee_ratings', 'not_null', 'employee_id',
       CAST(rating_id AS VARCHAR) FROM employee_ratings
WHERE employee_id IS NULL
UNION ALL SELECT 'industry_benchmarks', 'not_null', 'role_id',
       CAST(benchmark_id AS VARCHAR) FROM industry_benchmarks
WHERE role_id IS NULL
UNION ALL SELECT 'industry_benchmarks', 'not_null', 'location_id',
       CAST(benchmark_id AS VARCHAR) FROM industry_benchmarks
WHERE location_id IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'employees' AS table_name, 'foreign_key' AS rule,
       'role_id' AS column_name, CAST(employee_id AS VARCHAR) AS row_key
FROM employees e WHERE role_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_roles r WHERE r.role_id = e.role_id)
UNION ALL SELECT 'employees', 'foreign_key', 'location_id',
       CAST(employee_id AS VARCHAR) FROM employees e
WHERE location_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM locations l WHERE l.location_id = e.location_id)
UNION ALL SELECT 'employee_ratings', 'foreign_key', 'employee_id',
       CAST(rating_id AS VARCHAR) FROM employee_ratings x
WHERE employee_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM employees e WHERE e.employee_id = x.employee_id)
UNION ALL SELECT 'industry_benchmarks', 'foreign_key', 'role_id',
       CAST(benchmark_id AS VARCHAR) FROM industry_benchmarks b
WHERE role_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM job_roles r WHERE r.role_id = b.role_id)
UNION ALL SELECT 'industry_benchmarks', 'foreign_key', 'location_id',
       CAST(benchmark_id AS VARCHAR) FROM industry_benchmarks b
WHERE location_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM locations l WHERE l.location_id = b.location_id)
"""

CHECK_RATING_RANGE_SQL = """
SELECT 'employee_ratings' AS table_name, 'range' AS rule,
       'self_rating_l3q' AS column_name, CAST(rating_id AS VARCHAR) AS row_key
FROM employee_ratings WHERE self_rating_l3q NOT BETWEEN 1 AND 5
UNION ALL SELECT 'employee_ratings', 'range', 'manager_rating_l3q',
       CAST(rating_id AS VARCHAR) FROM employee_ratings
WHERE manager_rating_l3q NOT BETWEEN 1 AND 5
"""

NAMESAKE_REPORT_SQL = """
SELECT name, count(*) AS employee_count,
       count(*) FILTER (WHERE active) AS active_count
FROM employees GROUP BY name HAVING count(*) >= 2
"""

STATUS_DATE_CONFLICTS_SQL = """
SELECT employee_id, name, active, last_working_day,
       CASE WHEN NOT active AND last_working_day IS NULL
            THEN 'inactive_without_exit' ELSE 'active_with_exit' END AS issue
FROM employees
WHERE (NOT active AND last_working_day IS NULL)
   OR (active AND last_working_day IS NOT NULL)
"""


def _unique_sql(table: str, column: str, key: str, by_name: bool) -> str:
    value = fold_sql(column) if by_name else column
    return f"""
SELECT '{table}' AS table_name, 'unique' AS rule, '{column}' AS column_name,
       CAST({key} AS VARCHAR) AS row_key
FROM {table}
WHERE {column} IS NOT NULL AND {value} IN (
  SELECT {value} FROM {table} WHERE {column} IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1)"""


_FIRST_COLUMN = {"job_roles": "role_id", "locations": "location_id",
                 "employees": "employee_id", "employee_ratings": "rating_id",
                 "industry_benchmarks": "benchmark_id"}

CHECK_UNIQUE_SQL = "\nUNION ALL".join(
    [_unique_sql(t, c, _FIRST_COLUMN[t], False)
     for t, cols in UNIQUE_IDS.items() for c in cols]
    + [_unique_sql(t, c, _FIRST_COLUMN[t], True)
       for t, cols in UNIQUE_NAMES.items() for c in cols])

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT table_name, rule, column_name, count(*) AS violations
FROM ({CHECK_COLUMNS_SQL}
      UNION ALL {CHECK_UNIQUE_SQL}
      UNION ALL {CHECK_FOREIGN_KEYS_SQL}
      UNION ALL {CHECK_RATING_RANGE_SQL}) f
GROUP BY 1, 2, 3
"""
