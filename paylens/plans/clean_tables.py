"""Clean tables for reports, and quarantine tables for what was taken out.

A faulty row takes along the rows that refer to it: a quarantined role takes its
employees, and they their ratings. Tables are therefore split from parents to
children. Only the quarantined rows, usually few, are joined to the big tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators import quality
from paylens.plans.storage import write_table
from paylens.sources.tables import HRTables

# Parents before the tables that refer to them.
SPLIT_ORDER = ("job_roles", "locations", "employees", "employee_ratings",
               "industry_benchmarks")


def _faulty(df: DataFrame, table: str, findings: DataFrame,
            quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` with findings of their own or a quarantined parent, with
    the number of ``findings``. A key shared by rows is a finding of each, so
    they all carry the findings of their key."""
    key = df.columns[0]
    own = findings.where(F.col("table_name") == table).select(
        F.col("row_key").alias("_key"), "findings")
    rows = df.join(own, F.col(key).cast("string").eqNullSafe(F.col("_key")),
                   "left")
    reasons = [F.col("findings").isNotNull()]
    for child, column, parent, parent_key in quality.FOREIGN_KEYS:
        if child == table:
            lost = f"_lost_{parent}"
            parents = quarantined[parent].select(
                F.col(parent_key).alias(lost)).distinct()
            rows = rows.join(parents, F.col(column) == F.col(lost), "left")
            reasons.append(F.col(lost).isNotNull())
    return rows.where(reduce(lambda a, b: a | b, reasons)).select(
        *df.columns, F.coalesce("findings", F.lit(0)).alias("findings"))


def build_clean_tables(hr: HRTables, out: str) -> DataFrame:
    """Write the five typed tables split in two: ``clean/<table>`` and
    ``quarantine/<table>``. Returns ``table_name``, ``row_key`` and
    ``findings`` of every quarantined row; 0 findings mean that only a
    quarantined parent put it there."""
    found = write_table(quality.all_findings(hr), f"{out}/findings")
    findings = found.groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("findings"))
    quarantined: dict[str, DataFrame] = {}
    for table in SPLIT_ORDER:
        df = hr.table(table)
        key = df.columns[0]
        quarantined[table] = write_table(
            _faulty(df, table, findings, quarantined),
            f"{out}/quarantine/{table}")
        taken = quarantined[table].select(F.col(key).alias("_taken"))
        df.join(taken, F.col(key).eqNullSafe(F.col("_taken")),
                "left_anti").write.mode("overwrite").parquet(
                    f"{out}/clean/{table}")
    return reduce(lambda a, b: a.unionByName(b), [
        rows.select(F.lit(table).alias("table_name"),
                    F.col(rows.columns[0]).cast("string").alias("row_key"),
                    "findings")
        for table, rows in quarantined.items()])


CLEAN_TABLES_SQL = f"""
WITH f AS (
  SELECT table_name, row_key, count(*) AS findings
  FROM (SELECT * FROM ({quality.CHECK_COLUMNS_SQL})
        UNION ALL SELECT * FROM ({quality.CHECK_UNIQUE_SQL})
        UNION ALL SELECT * FROM ({quality.CHECK_FOREIGN_KEYS_SQL})
        UNION ALL SELECT * FROM ({quality.CHECK_RATING_RANGE_SQL}))
  GROUP BY 1, 2),
r AS (SELECT role_id FROM job_roles
      WHERE role_id::VARCHAR IN (
        SELECT row_key FROM f WHERE table_name = 'job_roles')),
l AS (SELECT location_id FROM locations
      WHERE location_id::VARCHAR IN (
        SELECT row_key FROM f WHERE table_name = 'locations')),
e AS (SELECT employee_id FROM employees
      WHERE role_id IN (FROM r) OR location_id IN (FROM l)
         OR employee_id::VARCHAR IN (
        SELECT row_key FROM f WHERE table_name = 'employees')),
q AS (
  SELECT 'job_roles' AS table_name, role_id::VARCHAR AS row_key FROM r
  UNION ALL SELECT 'locations', location_id::VARCHAR FROM l
  UNION ALL SELECT 'employees', employee_id::VARCHAR FROM e
  UNION ALL SELECT 'employee_ratings', rating_id::VARCHAR
  FROM employee_ratings
  WHERE employee_id IN (FROM e) OR rating_id::VARCHAR IN (
    SELECT row_key FROM f WHERE table_name = 'employee_ratings')
  UNION ALL SELECT 'industry_benchmarks', benchmark_id::VARCHAR
  FROM industry_benchmarks
  WHERE role_id IN (FROM r) OR location_id IN (FROM l)
     OR benchmark_id::VARCHAR IN (
    SELECT row_key FROM f WHERE table_name = 'industry_benchmarks'))
SELECT q.table_name, q.row_key, coalesce(f.findings, 0) AS findings
FROM q LEFT JOIN f USING (table_name, row_key)
"""
