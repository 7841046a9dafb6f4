"""Loads of raw text rows, with one fault per row. All rows are made up for
the tests, including the deliberately malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paylens.operators import ingest
from paylens.sources.schemas import SCHEMAS
from tests.fixtures import edge_tables

T = dt.datetime(2024, 1, 1)


def raw_employee(seq, name="New Hire", role="Analyst", location="North",
                 band="1-2", active="1", pay="1000", day=None):
    return (seq, name, role, location, band, active, pay, day, T)


RAW_EMPLOYEES = [
    raw_employee(10),
    raw_employee(10),                       # delivered twice
    raw_employee(11, role="ANALYST", pay="1542655.125"),
    raw_employee(28, role="Analyst "),       # trailing space is significant
    raw_employee(12, role="analyst", location="nörth", pay=" 12.5 "),
    raw_employee(13, role="Data Wrangler"),
    raw_employee(14, location="Atlantis"),
    raw_employee(15, name=None),
    raw_employee(16, name="x" * 256),
    raw_employee(17, band="12-13 years"),
    raw_employee(18, active="yes"),
    raw_employee(19, active=" TRUE "),
    raw_employee(20, pay="1e20"),
    raw_employee(21, pay="1,234"),
    raw_employee(22, pay="NULL", day="null"),
    raw_employee(23, day="2024-13-01"),
    raw_employee(24, day="31/12/2023"),
    raw_employee(25, day=""),
    raw_employee(26, day="2024-02-29", active="0"),
    raw_employee(27, name=None, role="Nobody", pay="n/a"),
    raw_employee(9, pay="-0.005"),
]


@pytest.fixture(scope="module")
def hr(spark):
    raw = spark.createDataFrame(RAW_EMPLOYEES, SCHEMAS["raw_employees"])
    return edge_tables(spark).replace(raw_employees=raw)


def test_employee_rejects_list_every_reason(hr):
    got = {(r.seq, r.reason) for r in ingest.load_employees_rejects(
        hr.raw_employees, hr.job_roles, hr.locations).collect()}
    assert got == {(13, "unknown_role"), (14, "unknown_location"),
                   (15, "null_name"), (16, "long_name"), (17, "long_band"),
                   (18, "bad_active"), (20, "bad_pay"), (21, "bad_pay"),
                   (23, "bad_date"), (24, "bad_date"), (25, "bad_date"),
                   (27, "null_name"), (27, "unknown_role"),
                   (27, "bad_pay"), (28, "unknown_role")}


def test_employee_load_types_and_numbers_by_seq(hr):
    rows = {r.seq: r for r in ingest.load_employees(
        hr.raw_employees, hr.job_roles, hr.locations).collect()}
    assert sorted(rows) == [9, 10, 11, 12, 19, 22, 26]
    assert [rows[s].employee_id for s in sorted(rows)] == list(range(1, 8))
    assert rows[11].current_comp_inr == Decimal("1542655.13")
    assert rows[12].current_comp_inr == Decimal("12.50")
    assert rows[12].role_id == 1 and rows[12].location_id == 1
    assert rows[9].current_comp_inr == Decimal("-0.01")
    assert rows[19].active is True and rows[26].active is False
    assert rows[22].current_comp_inr is None
    assert rows[22].last_working_day is None
    assert rows[26].last_working_day == dt.date(2024, 2, 29)


def test_ratings_resolve_names_to_exactly_one_employee(spark):
    raw = spark.createDataFrame([
        (1, "E1", "5", "4", T),
        (2, "e1", " 4", "NULL", T),          # case differs, padded rating
        (3, "Twin", "4", "4", T),            # two employees share the name
        (4, "Nobody", "3", "3", T),
        (5, None, "3", "3", T),
        (6, "E4", "0", "6", T),
        (7, "E4", "4.0", "four", T),
        (8, "E4", "", None, T),
        (8, "E4", "", None, T),              # delivered twice
        (9, "E1 ", "3", "3", T),             # trailing space is significant
    ], SCHEMAS["raw_ratings"])
    hr = edge_tables(spark)
    loaded = {r.seq: r for r in ingest.load_ratings(raw, hr.employees)
              .collect()}
    assert sorted(loaded) == [1, 2]
    assert loaded[2].employee_id == 1 and loaded[2].self_rating_l3q == 4
    assert loaded[2].manager_rating_l3q is None
    assert [loaded[s].rating_id for s in (1, 2)] == [1, 2]
    rejects = {(r.seq, r.reason) for r in
               ingest.load_ratings_rejects(raw, hr.employees).collect()}
    assert rejects == {(3, "ambiguous_name"), (4, "no_match"),
                       (5, "null_name"), (6, "bad_self_rating"),
                       (6, "bad_manager_rating"), (7, "bad_self_rating"),
                       (7, "bad_manager_rating"), (8, "bad_self_rating"),
                       (9, "no_match")}


def test_benchmark_load_rounds_and_rejects(spark):
    raw = spark.createDataFrame([
        (1, "Manager", "North", "2500000.125"),
        (2, "manager", "SOUTH", "NULL"),
        (3, "Manager", "North", "approx 1.2M"),
        (4, "Boss", "Nowhere", "1e20"),
        (4, "Boss", "Nowhere", "1e20"),
    ], SCHEMAS["raw_benchmarks"])
    hr = edge_tables(spark)
    rows = ingest.load_benchmarks(raw, hr.job_roles, hr.locations).collect()
    assert [(r.benchmark_id, r.seq, r.role_id, r.location_id,
             r.average_compensation_inr) for r in
            sorted(rows, key=lambda r: r.seq)] == [
        (1, 1, 3, 1, Decimal("2500000.13")), (2, 2, 3, 2, None)]
    rejects = {(r.seq, r.reason) for r in ingest.load_benchmarks_rejects(
        raw, hr.job_roles, hr.locations).collect()}
    assert rejects == {(3, "bad_amount"), (4, "unknown_role"),
                       (4, "unknown_location"), (4, "bad_amount")}


def test_location_dimension_groups_spellings(spark):
    raw = spark.createDataFrame([
        raw_employee(5, location="Søndervik"),
        raw_employee(3, location="SONDERVIK"),
        raw_employee(3, location="SONDERVIK"),
        raw_employee(4, location="Valdóra"),
        raw_employee(6, location="Valdora "),
        raw_employee(7, location=None),
    ], SCHEMAS["raw_employees"])
    rows = ingest.build_location_dimension(raw).orderBy("location_id")
    assert [tuple(r) for r in rows.collect()] == [
        (1, "SONDERVIK", 3, 3), (2, "Valdóra", 4, 1), (3, "Valdora ", 6, 1)]


def test_unknown_dimension_names(spark):
    hr = edge_tables(spark)
    raw_b = spark.createDataFrame([(1, "Manager", "north", "1"),
                                   (2, "Boss", "North ", "1"),
                                   (2, "Boss", "North ", "1")],
                                  SCHEMAS["raw_benchmarks"])
    raw_e = spark.createDataFrame([raw_employee(1, role="Boss"),
                                   raw_employee(2, role="Boss")],
                                  SCHEMAS["raw_employees"])
    got = {tuple(r) for r in ingest.unknown_dimension_names(
        raw_e, raw_b, hr.job_roles, hr.locations).collect()}
    assert got == {("raw_employees", "role_name", "Boss", 2),
                   ("raw_benchmarks", "role_name", "Boss", 1),
                   ("raw_benchmarks", "location_name", "North ", 1)}


def test_role_dimension_from_raw_rows(spark):
    raw = spark.createDataFrame([
        raw_employee(2, role="analyst"), raw_employee(1, role="Manager"),
        raw_employee(3, role="ANALYST"), raw_employee(4, role=None)],
        SCHEMAS["raw_employees"])
    rows = ingest.build_role_dimension(raw).orderBy("role_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Manager", 1, 1),
                                        (2, "analyst", 2, 2)]


def test_load_numbering_across_many_partitions(spark):
    rows = [raw_employee(s, name=f"N{s}", pay=str(s)) for s in
            list(range(1000, 0, -1)) + [7, 70, 700]]    # three copies
    raw = spark.createDataFrame(rows, SCHEMAS["raw_employees"]).repartition(7)
    hr = edge_tables(spark)
    keys = ("spark.sql.adaptive.coalescePartitions.enabled",
            "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], "13")
    try:
        loaded = ingest.load_employees(raw, hr.job_roles, hr.locations)
        got = sorted((r.seq, r.employee_id) for r in loaded.collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == [(s, s) for s in range(1, 1001)]


def test_hot_group_of_copies_loads_once(spark):
    hot = [raw_employee(5, name="N5")] * 3000         # one row, many copies
    rows = hot + [raw_employee(s, name=f"N{s}") for s in range(1, 11)]
    raw = spark.createDataFrame(rows, SCHEMAS["raw_employees"]).repartition(6)
    hr = edge_tables(spark)
    loaded = ingest.load_employees(raw, hr.job_roles, hr.locations)
    got = sorted((r.seq, r.employee_id, r.name) for r in loaded.collect())
    assert len(got) == 10
    assert got == [(s, s, f"N{s}") for s in range(1, 11)]
