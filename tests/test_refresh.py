"""The refresh plans write the same tables the individual operators give."""

from __future__ import annotations

import os
import tempfile

import pytest

from paylens import session
from paylens.operators import quality, raises, reports, roster
from paylens.operators.staff_cells import staff_cells
from paylens.plans import dashboard, snapshot
from paylens.sources.tables import read_hr
from tests.oracle import normalized


def same_rows(left, right):
    assert left.columns == right.columns
    assert normalized(tuple(r) for r in left.collect()) == normalized(
        tuple(r) for r in right.collect())


def test_dashboard_refresh_outputs(spark, small_dir):
    hr = read_hr(spark, small_dir)
    out = tempfile.mkdtemp(prefix="paylens-dash-")
    counts = {r.output: r.rows for r in
              dashboard.dashboard_refresh(hr, out).collect()}
    cohort = roster.dashboard_cohort(hr)
    raised = raises.raise_cohort(cohort, 10)
    same_rows(spark.read.parquet(os.path.join(out, "pay_kpis")),
              raises.pay_kpis(raised))
    same_rows(spark.read.parquet(os.path.join(out, "location_pay")),
              raises.location_pay(raised))
    same_rows(spark.read.parquet(os.path.join(out, "turnover_rates")),
              reports.turnover_rates(hr))
    assert counts["cohort"] == cohort.count()
    assert counts["export_rows"] == counts["cohort"]
    csv_rows = spark.read.option("header", True).csv(
        os.path.join(out, "export_csv"))
    assert csv_rows.count() == counts["cohort"]


def test_dashboard_refresh_all_statuses_uses_band_and_status(spark,
                                                             small_dir):
    hr = read_hr(spark, small_dir)
    out = tempfile.mkdtemp(prefix="paylens-dash-all-")
    params = dashboard.DashboardParams(status="all", roles=(),
                                       location_percents={"Harbor Point": 8})
    dashboard.dashboard_refresh(hr, out, params)
    cohort = roster.dashboard_cohort(hr, "all", ())
    same_rows(spark.read.parquet(os.path.join(out, "band_profile")),
              reports.band_status_profile(cohort))
    raised = raises.raise_by_location(cohort, {"Harbor Point": 8})
    same_rows(spark.read.parquet(os.path.join(out, "pay_kpis")),
              raises.pay_kpis(raised))


def test_snapshot_refresh_rebuilds_from_merged_tables(spark, small_dir):
    hr = read_hr(spark, small_dir)
    out = tempfile.mkdtemp(prefix="paylens-nightly-")
    counts = {r.output: r.rows for r in
              snapshot.hr_snapshot_refresh(hr, out).collect()}
    tables = os.path.join(out, "tables")
    merged = hr.replace(
        employees=spark.read.parquet(os.path.join(tables, "employees"))
        .drop("source_seq", "load_batch"),
        employee_ratings=spark.read.parquet(
            os.path.join(tables, "employee_ratings"))
        .drop("source_seq", "load_batch"),
        industry_benchmarks=spark.read.parquet(
            os.path.join(tables, "industry_benchmarks")))
    assert counts["employees"] > hr.employees.count()
    for name in ("turnover_rates", "payroll_by_role_location",
                 "industry_gap", "status_summary"):
        same_rows(spark.read.parquet(os.path.join(out, "reports", name)),
                  snapshot.REPORTS[name](merged))
    same_rows(spark.read.parquet(os.path.join(out, "quality", "dq_summary")),
              quality.quality_summary(quality.all_findings(merged)))
    again = {r.output: r.rows for r in
             snapshot.hr_snapshot_refresh(hr, out).collect()}
    assert again["employees"] == counts["employees"]


def test_snapshot_refresh_deals_its_rows_to_bounded_tasks(
        spark, small_dir, tmp_path, monkeypatch):
    hr = read_hr(spark, small_dir)
    rows = sum(table.count() for table in (
        hr.employees, hr.employee_ratings, hr.raw_employees, hr.raw_ratings))
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", rows // 20)
    used, write = [], snapshot.write_tables

    def write_some(outputs, paths):
        used.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        write(outputs, paths)

    monkeypatch.setattr(snapshot, "write_tables", write_some)
    snapshot.hr_snapshot_refresh(hr, str(tmp_path))
    assert used[0] >= 20


@pytest.mark.parametrize("name", snapshot.COUNT_REPORTS)
def test_reports_from_cells_equal_those_from_employees(small_cells, name):
    hr, counted = small_cells
    build = snapshot.COUNT_REPORTS[name]
    assert build(hr).dtypes == build(counted).dtypes
    same_rows(build(hr), build(counted))


@pytest.fixture(scope="module")
def small_cells(spark, small_dir):
    hr = read_hr(spark, small_dir)
    cells = staff_cells(hr.employees)
    assert cells.count() < hr.employees.count()
    return hr, hr.replace(employees=cells.checkpoint())


@pytest.mark.parametrize("status", ["active", "inactive", "all"])
def test_cohort_status_filters(spark, small_dir, status):
    hr = read_hr(spark, small_dir)
    cohort = roster.dashboard_cohort(hr, status, ())
    full = roster.roster_with_ratings(hr)
    expected = {"active": full.where("active"),
                "inactive": full.where("NOT active"), "all": full}[status]
    assert cohort.count() == expected.count()
