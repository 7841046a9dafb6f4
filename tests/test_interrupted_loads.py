"""Appends after an interrupted first copy, and the nightly market table.
All rows are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal
from paylens.operators import export, market
from paylens.plans import loads
from tests.fixtures import BENCHMARKS, EMPLOYEES, ROLES, edge_tables, frame

RAW_EMPLOYEES = [(1, "New One", "Analyst", "North", "0-1", "1", "100", None,
                  None)]
RAW_BENCHMARKS = [(1, "Analyst", "South", "90"), (2, "Nobody", "South", "90")]


def _hr(spark, **tables):
    return edge_tables(
        spark, raw_employees=RAW_EMPLOYEES, raw_benchmarks=RAW_BENCHMARKS,
        raw_ratings=[], **tables)


def test_append_completes_a_half_written_first_copy(spark, tmp_path):
    hr = _hr(spark)
    for left_behind in (None, [], EMPLOYEES[:2]):
        out = str(tmp_path / f"left-{len(left_behind or [])}-{left_behind is None}")
        folder = f"{out}/employees/load_batch=b0-initial"
        if left_behind is not None:
            os.makedirs(folder)
        if left_behind:
            frame(spark, "employees", left_behind).write.mode(
                "overwrite").parquet(folder)
            os.remove(f"{folder}/_SUCCESS")
        for _ in range(2):  # a rerun adds nothing
            names = [row.name for row in
                     loads.append_new_hires(hr, out).collect()]
            assert sorted(names) == sorted(
                [row[1] for row in EMPLOYEES] + ["New One"])


def test_market_rows_stay_when_raw_benchmarks_arrive(spark, tmp_path):
    for _ in range(2):
        rows = loads.append_benchmarks(_hr(spark), str(tmp_path)).collect()
        assert {tuple(row) for row in rows} == {
            *BENCHMARKS, (33, 1, 2, Decimal("90.00"))}


def test_amounts_of_roles_that_share_a_name_conflict(spark):
    staff = [EMPLOYEES[3], (9, "E9", 6, 1, "0-1", True, Decimal("1.00"), None)]
    hr = edge_tables(
        spark, job_roles=[*ROLES, (6, "Manager")], employees=staff,
        industry_benchmarks=[(1, 3, 1, Decimal("2500000.00")),
                             (2, 6, 1, Decimal("9.00"))])
    row, = market.benchmark_coverage(hr).collect()
    assert (row.role_name, row.employees, row.benchmark_rows,
            row.distinct_amounts, row.status) == (
        "Manager", 2, 2, 2, "conflicting")


def test_a_leading_hash_is_written_bare(spark, tmp_path):
    path = str(tmp_path / "csv")
    export.write_csv(spark.createDataFrame(
        [("#x", "r", "l", "0-1", "1", "2", "Active")],
        export.EXPORT_COLUMNS), path, single_file=True)
    part, = [name for name in os.listdir(path) if name.endswith(".csv")]
    with open(f"{path}/{part}", encoding="utf-8") as file:
        assert file.read().splitlines()[1].startswith("#x,r,")
