"""Turnover and payroll reports that follow each delivery of new hires.

Reports hold sums and counts per role and location, so a delivery is added to
the last report without reading the roster or earlier deliveries again. Only the
``seq`` of loaded rows is kept beside the reports, to tell repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import count_where, sum_or_zero
from paylens.operators import ingest
from paylens.operators.deliveries import utc_day
from paylens.operators.reports import turnover_percentage
from paylens.operators.roster import roster
from paylens.plans.storage import batch_label
from paylens.session import path_exists
from paylens.sources.tables import HRTables

PAIR = ["role_name", "location_name"]
TOTALS = ["total_employees", "inactive_employees", "total_pay"]
COLUMNS = ["delivery_month", *PAIR, "new_hires", *TOTALS[:2],
           "turnover_percentage", "total_pay"]


def _totals(staff: DataFrame, *keys: str) -> DataFrame:
    return staff.groupBy(*keys, *PAIR).agg(
        F.count(F.lit(1)).alias("total_employees"),
        count_where(~F.col("active")).alias("inactive_employees"),
        sum_or_zero("current_comp_inr", "decimal(25,2)").alias("total_pay"))


def add_deliveries(totals: DataFrame, changes: DataFrame, months: list
                   ) -> DataFrame:
    """Reports after each of ``months``, from the ``totals`` before the first
    and the ``changes`` that each month brought. All are small: one row per
    role, location and month at most."""
    nothing = [F.lit(0).cast(changes.schema[name].dataType).alias(name)
               for name in TOTALS]
    every_month = F.explode(F.array(*map(F.lit, months)))
    calendar = totals.select(*PAIR).union(changes.select(*PAIR)).distinct(
        ).select(every_month.alias("delivery_month"), *PAIR, *nothing)
    before = totals.select(F.lit(None).cast("date").alias("delivery_month"),
                           *PAIR, *TOTALS)
    steps = (calendar.union(changes.select(calendar.columns)).union(before)
             .groupBy("delivery_month", *PAIR)
             .agg(*[F.sum(name).alias(name) for name in TOTALS]))
    # The totals before the first month have no month and sort first.
    so_far = Window.partitionBy(*PAIR).orderBy("delivery_month")
    return (steps.select(
        "delivery_month", *PAIR, F.col("total_employees").alias("new_hires"),
        *[F.sum(name).over(so_far).cast(changes.schema[name].dataType)
          .alias(name) for name in TOTALS])
        .where("delivery_month IS NOT NULL AND total_employees > 0")
        .withColumn("turnover_percentage", turnover_percentage())
        .select(*COLUMNS))


def refresh_reports_by_delivery(hr: HRTables, out: str) -> DataFrame:
    """Add the raw employee rows that were not loaded yet to the reports in
    ``out``, month by month of receipt; returns the reports of every month.

    The first run starts from the roster; later ones read the last report and
    the new rows only. A run that was interrupted is repeated as a whole.
    """
    spark = hr.spark
    reports, loaded = f"{out}/delivery_reports", f"{out}/loaded_rows"
    raw = hr.raw_employees.withColumn(
        "delivery_month", F.trunc(utc_day("received_at"), "month"))
    if path_exists(spark, reports):
        known = spark.read.parquet(reports)
        last = known.agg(F.max(F.struct("load_batch", "delivery_month"))
                         ).first()[0]
        totals = known.where((F.col("load_batch") == last.load_batch)
                             & (F.col("delivery_month")
                                == F.lit(last.delivery_month)))
        # Rows of a run that wrote no reports do not count as loaded.
        seen = spark.read.parquet(loaded).join(F.broadcast(
            known.select("load_batch").distinct()), "load_batch", "left_semi")
        raw = raw.join(seen.select("seq"), "seq", "left_anti")
    else:
        totals = _totals(roster(hr))
    months = sorted(row[0] for row in
                    raw.select("delivery_month").distinct().collect())
    if months:
        hires = ingest.accepted(ingest.check_employee_rows(
            raw, hr.job_roles, hr.locations, False, "delivery_month"))
        changes = _totals(roster(hr.replace(employees=hires)),
                          "delivery_month")
        label = batch_label()
        raw.select("seq").distinct().write.parquet(
            f"{loaded}/load_batch={label}")
        (add_deliveries(totals, changes, months)
         .withColumn("load_batch", F.lit(label)).coalesce(1)
         .write.partitionBy("load_batch").mode("append").parquet(reports))
    written = spark.read.parquet(reports)
    newest = written.groupBy("delivery_month").agg(
        F.max("load_batch").alias("load_batch"))
    return written.join(newest, ["delivery_month", "load_batch"]).select(
        *COLUMNS)


REPORTS_BY_DELIVERY_SQL = f"""
WITH raw AS (
  SELECT seq, CAST(date_trunc('month', min(received_at)) AS DATE) AS m
  FROM raw_employees GROUP BY seq),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE)
         AS delivery_month FROM raw_employees),
staff AS (
  SELECT role_id, location_id, active, current_comp_inr, DATE '1900-01-01' AS m
  FROM employees
  UNION ALL SELECT l.role_id, l.location_id, l.active, l.current_comp_inr, m
  FROM ({ingest.LOAD_EMPLOYEES_SQL}) l JOIN raw USING (seq)),
g AS (
  SELECT delivery_month, role_name, location_name,
         count(*) FILTER (m = delivery_month) AS new_hires,
         count(*) AS total_employees,
         count(*) FILTER (NOT active) AS inactive_employees,
         CAST(coalesce(sum(current_comp_inr), 0) AS DECIMAL(25,2)) AS total_pay
  FROM staff JOIN job_roles USING (role_id) JOIN locations USING (location_id)
  JOIN months ON m <= delivery_month GROUP BY 1, 2, 3)
SELECT delivery_month, role_name, location_name, new_hires, total_employees,
       inactive_employees,
       CAST(CAST((inactive_employees * 20000 + total_employees)
                 // (2 * total_employees) AS DECIMAL(7,0)) / 100
            AS DECIMAL(5,2)) AS turnover_percentage, total_pay
FROM g
"""
