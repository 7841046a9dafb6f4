"""Splitting the typed tables into clean and quarantined rows. All rows are
made up for the tests."""

from __future__ import annotations

import os

from paylens.operators import quality
from paylens.plans.clean_tables import SPLIT_ORDER, build_clean_tables
from paylens.sources.tables import HRTables, read_hr
from tests.fixtures import (BENCHMARKS, D, EMPLOYEES, RATINGS, ROLES,
                            edge_tables)


def split(hr, out):
    return {(row.table_name, row.row_key): row.findings
            for row in build_clean_tables(hr, str(out)).collect()}


def clean_part(spark, out):
    return HRTables(spark, None, **{
        table: spark.read.parquet(f"{out}/clean/{table}")
        for table in SPLIT_ORDER})


def test_a_bad_role_takes_employees_and_their_ratings_along(spark, tmp_path):
    # Two roles share the name 'Manager' (case ignored); role 3 has staff.
    hr = edge_tables(spark, job_roles=ROLES + [(6, "MANAGER")])
    assert split(hr, tmp_path) == {
        ("job_roles", "3"): 1, ("job_roles", "6"): 1,
        ("employees", "4"): 0, ("employees", "5"): 0,
        ("employee_ratings", "4"): 0,
        ("industry_benchmarks", "31"): 0, ("industry_benchmarks", "32"): 0}
    clean = clean_part(spark, tmp_path)
    assert {row.employee_id for row in clean.employees.collect()} == {
        1, 2, 3, 6, 7}


def test_findings_count_once_per_rule_and_column(spark, tmp_path):
    hr = edge_tables(
        spark,
        employees=EMPLOYEES + [(8, None, 9, 2, "x" * 11, True, D("1"), None)],
        employee_ratings=RATINGS + [(5, 8, 0, 6), (6, 99, 3, 3)],
        industry_benchmarks=BENCHMARKS + [(40, 4, 7, None)])
    assert split(hr, tmp_path) == {
        ("employees", "8"): 3, ("employee_ratings", "5"): 2,
        ("employee_ratings", "6"): 1, ("industry_benchmarks", "40"): 1}


def test_parts_add_up_and_clean_tables_pass_every_check(spark, small_dir,
                                                        tmp_path):
    hr = read_hr(spark, small_dir)
    split(hr, tmp_path)
    clean = clean_part(spark, tmp_path)
    assert quality.all_findings(clean).count() == 0
    for table in SPLIT_ORDER:
        taken = spark.read.parquet(os.path.join(tmp_path, "quarantine",
                                                table)).drop("findings")
        assert sorted(map(repr, clean.table(table).union(taken).collect())) \
            == sorted(map(repr, hr.table(table).collect()))
