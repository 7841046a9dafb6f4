"""Data-quality checks on tables with injected faults (made-up rows)."""

from __future__ import annotations

from decimal import Decimal

from paylens.operators import quality
from tests.fixtures import (BENCHMARKS, EMPLOYEES, LOCATIONS, RATINGS, ROLES,
                            edge_tables)


def findings(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_tables_have_no_findings(spark):
    hr = edge_tables(spark)
    assert quality.all_findings(hr).count() == 0
    assert quality.quality_summary(quality.all_findings(hr)).count() == 0


def test_faults_are_reported(spark):
    hr = edge_tables(
        spark,
        job_roles=ROLES + [(6, "MANAGER")],
        locations=LOCATIONS + [(2, "East")],
        employees=EMPLOYEES + [
            (8, None, 9, 2, "x" * 11, True, Decimal("1.00"), None),
            (8, "y" * 256, 1, None, None, True, None, None)],
        employee_ratings=RATINGS + [(5, 99, 0, 6), (6, None, 3, 3)],
        industry_benchmarks=BENCHMARKS + [(40, 4, 7, None)])
    assert findings(quality.check_columns(hr)) == sorted([
        ("employees", "not_null", "name", "8"),
        ("employees", "max_length", "years_of_experience", "8"),
        ("employees", "max_length", "name", "8"),
        ("employees", "not_null", "location_id", "8"),
        ("employee_ratings", "not_null", "employee_id", "6")])
    assert findings(quality.check_unique(hr)) == sorted([
        ("locations", "unique", "location_id", "2"),
        ("locations", "unique", "location_id", "2"),
        ("employees", "unique", "employee_id", "8"),
        ("employees", "unique", "employee_id", "8"),
        ("job_roles", "unique", "role_name", "3"),
        ("job_roles", "unique", "role_name", "6")])
    assert findings(quality.check_foreign_keys(hr)) == sorted([
        ("employees", "foreign_key", "role_id", "8"),
        ("employee_ratings", "foreign_key", "employee_id", "5"),
        ("industry_benchmarks", "foreign_key", "location_id", "40")])
    assert findings(quality.check_rating_range(hr)) == sorted([
        ("employee_ratings", "range", "self_rating_l3q", "5"),
        ("employee_ratings", "range", "manager_rating_l3q", "5")])
    summary = {(r.table_name, r.rule, r.column_name): r.violations
               for r in quality.quality_summary(
                   quality.all_findings(hr)).collect()}
    assert summary[("employees", "unique", "employee_id")] == 2
    assert sum(summary.values()) == 16
