"""What each delivery of raw rows brought.

A row may be delivered again, also on a later day. It counts where it came first;
every further copy is a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import count_where
from paylens.operators import ingest
from paylens.sources.tables import HRTables

MICROS_PER_DAY = 86_400_000_000


def utc_day(moment: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int"))


def _by_day(table: str, raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Counts per day of one raw table. Both parts are one row per day before
    they meet."""
    zero = F.lit(0).cast("long")
    delivered = (raw.groupBy("received_day")
                 .agg(F.count(F.lit(1)).alias("delivered_rows"))
                 .withColumns({"accepted_rows": zero, "rejected_rows": zero}))
    fine = F.size("reasons") == 0
    decided = (checked.groupBy("received_day")
               .agg(count_where(fine).alias("accepted_rows"),
                    count_where(~fine).alias("rejected_rows"))
               .withColumn("delivered_rows", zero))
    counts = ("delivered_rows", "accepted_rows", "rejected_rows")
    days = (delivered.unionByName(decided).groupBy("received_day")
            .agg(*[F.sum(name).alias(name) for name in counts]))
    return days.select(
        F.lit(table).alias("source_table"), "received_day", "delivered_rows",
        (F.col("delivered_rows") - F.col("accepted_rows")
         - F.col("rejected_rows")).alias("repeated_rows"),
        "accepted_rows", "rejected_rows")


def load_report_by_day(hr: HRTables) -> DataFrame:
    """Delivered, repeated, accepted and refused rows per raw table and UTC day
    of receipt. A refused row counts once, however many reasons apply."""
    hires = hr.raw_employees.withColumn("received_day",
                                        utc_day("received_at"))
    rated = hr.raw_ratings.withColumn("received_day", utc_day("received_at"))
    return _by_day("raw_employees", hires, ingest.check_employee_rows(
        hires, hr.job_roles, hr.locations, False, "received_day")
    ).unionByName(_by_day("raw_ratings", rated, ingest.check_rating_rows(
        rated, hr.employees, False, "received_day")))


def _by_day_sql(table: str, accepted: str) -> str:
    return f"""
SELECT '{table}' AS source_table, day AS received_day,
       count(*) AS delivered_rows,
       count(*) FILTER (copy > 1) AS repeated_rows,
       count(*) FILTER (copy = 1 AND seq IN (SELECT seq FROM ({accepted})))
         AS accepted_rows,
       count(*) FILTER (copy = 1 AND seq NOT IN (SELECT seq FROM ({accepted})))
         AS rejected_rows
FROM (SELECT seq, CAST(received_at AS DATE) AS day,
             row_number() OVER (PARTITION BY seq ORDER BY received_at) AS copy
      FROM {table})
GROUP BY day"""


LOAD_REPORT_BY_DAY_SQL = (
    _by_day_sql("raw_employees", ingest.LOAD_EMPLOYEES_SQL) + " UNION ALL "
    + _by_day_sql("raw_ratings", ingest.LOAD_RATINGS_SQL))
