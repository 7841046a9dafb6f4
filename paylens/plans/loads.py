"""Load, append and quality jobs that write tables.

Each job writes under its output folder and returns the written table read
back. Loads replace their tables; appends add one batch per run and record
the raw ``seq`` of every loaded row in the table itself (``source_seq``), so
a rerun adds nothing and a failed run leaves no half batch behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import ingest, market, quality, rehires
from paylens.plans.storage import batch_label, write_table
from paylens.session import path_exists
from paylens.sources.tables import HRTables


def load_employees(hr: HRTables, out: str) -> DataFrame:
    """Typed employees from raw rows; refused rows to a quarantine table."""
    checked = ingest.check_employee_rows(hr.raw_employees, hr.job_roles,
                                         hr.locations).checkpoint(eager=True)
    write_table(ingest.rejected(checked), f"{out}/employees_quarantine")
    return write_table(ingest.number_employees(ingest.accepted(checked),
                                               in_order=True, stored=True),
                       f"{out}/employees")


def load_ratings(hr: HRTables, out: str) -> DataFrame:
    """Typed ratings from raw rows; refused rows to a quarantine table."""
    checked = ingest.check_rating_rows(hr.raw_ratings, hr.employees
                                       ).checkpoint(eager=True)
    write_table(ingest.rejected(checked), f"{out}/ratings_quarantine")
    return write_table(ingest.number_ratings(ingest.accepted(checked),
                                             in_order=True, stored=True),
                       f"{out}/employee_ratings")


def load_benchmarks(hr: HRTables, out: str) -> DataFrame:
    """Typed benchmarks from raw rows; refused rows to a quarantine table."""
    checked = ingest.check_benchmark_rows(hr.raw_benchmarks, hr.job_roles,
                                          hr.locations).checkpoint(eager=True)
    write_table(ingest.rejected(checked), f"{out}/benchmarks_quarantine")
    return write_table(ingest.number_benchmarks(ingest.accepted(checked),
                                                in_order=True, stored=True),
                       f"{out}/industry_benchmarks")


def _append(spark: SparkSession, existing: DataFrame, columns: list[str],
            id_col: str, raw: DataFrame, check, number, table: str,
            quarantine: str) -> DataFrame:
    # The first copy of the existing rows is complete only with its success
    # marker; what an interrupted run left is written again.
    first_copy = f"{table}/load_batch=b0-initial"
    if not path_exists(spark, f"{first_copy}/_SUCCESS"):
        (existing.select(*columns)
         .withColumn("source_seq", F.lit(None).cast("long"))
         .write.mode("overwrite").parquet(first_copy))
    current = spark.read.parquet(table)
    loaded = (current.where(F.col("source_seq").isNotNull())
              .select(F.col("source_seq").alias("seq")))
    # Skip loaded rows first, so the checked rows keep their seq order and
    # are numbered without another shuffle.
    fresh = check(raw.join(loaded, "seq", "left_anti")).checkpoint(eager=True)
    start = current.agg(F.max(id_col)).first()[0] or 0
    new_rows = number(ingest.accepted(fresh), start, True, True)
    (new_rows.select(*columns, F.col("seq").alias("source_seq"),
                     F.lit(batch_label()).alias("load_batch"))
     .write.partitionBy("load_batch").mode("append").parquet(table))
    write_table(ingest.rejected(fresh), quarantine)
    return spark.read.parquet(table).select(*columns)


def append_new_hires(hr: HRTables, out: str) -> DataFrame:
    """Existing employees plus accepted raw rows as new employees, ids
    continuing from the largest existing id."""
    return _append(hr.spark, hr.employees, ingest.EMPLOYEE_COLUMNS,
                   "employee_id", hr.raw_employees,
                   lambda raw: ingest.check_employee_rows(
                       raw, hr.job_roles, hr.locations),
                   ingest.number_employees, f"{out}/employees",
                   f"{out}/employees_quarantine")


def append_new_ratings(hr: HRTables, out: str) -> DataFrame:
    """Existing ratings plus accepted raw rating rows, names resolved
    against the existing employees."""
    return _append(hr.spark, hr.employee_ratings, ingest.RATING_COLUMNS,
                   "rating_id", hr.raw_ratings,
                   lambda raw: ingest.check_rating_rows(raw, hr.employees),
                   ingest.number_ratings, f"{out}/employee_ratings",
                   f"{out}/ratings_quarantine")


def append_benchmarks(hr: HRTables, out: str) -> DataFrame:
    """Existing market benchmarks plus accepted raw rows. A pair of role and
    location may then have several amounts, which ``benchmark_coverage``
    reports as conflicting."""
    return _append(hr.spark, hr.industry_benchmarks, ingest.BENCHMARK_COLUMNS,
                   "benchmark_id", hr.raw_benchmarks,
                   lambda raw: ingest.check_benchmark_rows(
                       raw, hr.job_roles, hr.locations),
                   ingest.number_benchmarks, f"{out}/industry_benchmarks",
                   f"{out}/benchmarks_quarantine")


def raise_to_market(hr: HRTables, out: str) -> DataFrame:
    """Write the raises that lift active staff to the market amount; return
    their cost per role and location."""
    rated = market.compa_ratio(hr)
    write_table(market.market_raises(rated), f"{out}/market_raises")
    return market.market_raise_cost(rated)


def hold_possible_rehires(hr: HRTables, out: str) -> DataFrame:
    """Write the incoming rows to review before ``append_new_hires``."""
    return write_table(rehires.possible_rehires(hr),
                       f"{out}/possible_rehires")


def build_location_dimension(hr: HRTables, out: str) -> DataFrame:
    return write_table(ingest.build_location_dimension(hr.raw_employees),
                       f"{out}/locations")


def write_findings(findings: DataFrame, out: str, name: str) -> DataFrame:
    return write_table(findings, f"{out}/{name}")


def data_quality(hr: HRTables, out: str) -> DataFrame:
    """All four checks in one job: findings written once, then counted."""
    findings = write_table(quality.all_findings(hr), f"{out}/dq_findings")
    return write_table(quality.quality_summary(findings), f"{out}/dq_summary")
