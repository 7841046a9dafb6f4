"""The nightly refresh: load raw inserts, validate, rebuild reports.

1. Accepted raw employee, rating and benchmark rows are appended to their
   tables; existing rows stay and a rerun adds nothing.
2. The merged tables are checked by all four quality checks in one job.
3. Every report table is rebuilt from the merged tables and written. Reports of
   counts and pay totals share one reduced roster, which is stored first.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from paylens.operators import (benefits, market, quality, raises, ratings,
                               reports)
from paylens.operators.staff_cells import staff_cells
from paylens.plans import loads
from paylens.plans.storage import table_counts, write_table, write_tables
from paylens.session import bounded_tasks
from paylens.sources.tables import HRTables

# Reports that only add up employees and their pay.
COUNT_REPORTS: dict[str, Callable[[HRTables], DataFrame]] = {
    "turnover_rates": reports.turnover_rates,
    "experience_bands": reports.experience_bands,
    "status_summary": reports.status_summary,
    "avg_pay_by_role": reports.avg_pay_by_role,
    "benefit_cost": benefits.benefit_cost,
    "band_by_role_location": reports.band_by_role_location,
    "payroll_by_role_location": reports.payroll_by_role_location,
    "pay_range_by_role_location": reports.pay_range_by_role_location,
    "exits_by_month": reports.exits_by_month,
    "headcount_by_month": reports.headcount_by_month,
    "unlisted_bands": reports.unlisted_bands,
    "turnover_by_band": reports.turnover_by_band,
    "leaver_pay_gap_by_band": reports.leaver_pay_gap_by_band,
    "industry_gap": market.industry_gap,
    "benchmark_coverage": market.benchmark_coverage,
}
# Reports that look at single employees or ratings.
STAFF_REPORTS: dict[str, Callable[[HRTables], DataFrame]] = {
    "raise_cost_grid": raises.raise_cost_grid,
    "compa_ratio": market.compa_ratio,
    "compa_ratio_by_rating": market.compa_ratio_by_rating,
    "approx_pay_quantiles": market.approx_pay_quantiles,
    "rating_gap_by_role_location": ratings.rating_gap_by_role_location,
    "pay_by_manager_rating": ratings.pay_by_manager_rating,
    "latest_rating_per_employee": ratings.latest_rating_per_employee,
    "repeat_ratings_report": ratings.repeat_ratings_report,
    "unrated_employees": ratings.unrated_employees,
    "namesake_report": quality.namesake_report,
    "status_date_conflicts": quality.status_date_conflicts,
}
REPORTS = COUNT_REPORTS | STAFF_REPORTS
# The tables that grow with the staff.
GROWING = ["employees", "employee_ratings", "raw_employees", "raw_ratings"]


def report_frames(hr: HRTables, out: str) -> dict[str, DataFrame]:
    """Every report; the count reports read the cells stored under ``out``
    instead of the roster."""
    cells = write_table(staff_cells(hr.employees), f"{out}/staff_cells")
    counted = hr.replace(employees=cells)
    return ({name: build(counted) for name, build in COUNT_REPORTS.items()}
            | {name: build(hr) for name, build in STAFF_REPORTS.items()})


def hr_snapshot_refresh(hr: HRTables, out: str) -> DataFrame:
    """Run the nightly refresh under ``out``; return ``(output, rows)`` per
    written table."""
    with bounded_tasks(hr.spark, sum(hr.table(name).count()
                                     for name in GROWING)):
        return table_counts(hr.spark, _refresh(hr, out))


def _refresh(hr: HRTables, out: str) -> dict[str, str]:
    """Write all tables of the refresh; return their paths by name."""
    tables = f"{out}/tables"
    # The three loads read only the inputs (ratings resolve against the
    # existing roster), so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        hires = pool.submit(loads.append_new_hires, hr, tables)
        rated = pool.submit(loads.append_new_ratings, hr, tables)
        priced = pool.submit(loads.append_benchmarks, hr, tables)
        employees, rating_rows = hires.result(), rated.result()
        benchmarks = priced.result()
    merged = hr.replace(employees=employees, employee_ratings=rating_rows,
                        industry_benchmarks=benchmarks)
    paths = {"employees": f"{tables}/employees",
             "employee_ratings": f"{tables}/employee_ratings",
             "industry_benchmarks": f"{tables}/industry_benchmarks"}
    paths["dq_findings"] = f"{out}/quality/dq_findings"
    paths["dq_summary"] = f"{out}/quality/dq_summary"
    report_paths = {name: f"{out}/reports/{name}" for name in REPORTS}
    # Validation and the report rebuild only read the merged tables.
    with ThreadPoolExecutor(max_workers=2) as pool:
        checked = pool.submit(loads.data_quality, merged, f"{out}/quality")
        rebuilt = pool.submit(
            lambda: write_tables(report_frames(merged, out), report_paths))
        checked.result()
        rebuilt.result()
    paths.update(report_paths)
    return paths
