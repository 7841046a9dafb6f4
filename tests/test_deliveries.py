"""Deliveries of raw rows, and head counts by month. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylens.operators.deliveries import load_report_by_day
from paylens.operators.rehires import possible_rehires
from paylens.operators.reports import headcount_by_month
from paylens.plans.delivery_reports import refresh_reports_by_delivery
from paylens.sources.schemas import SCHEMAS
from paylens.sources.tables import read_hr
from tests.fixtures import EMPLOYEES, D, edge_tables


def hire(seq, name, day=1, role="Analyst", hour=0):
    return (seq, name, role, "North", "1-2", "1", "1000", None,
            dt.datetime(2024, 1, day, hour))


def rating(seq, name, day=1):
    return (seq, name, "4", "3", dt.datetime(2024, 1, day, 23, 59))


def with_raw(spark, hires=(), ratings=(), **tables):
    return edge_tables(spark, **tables).replace(
        raw_employees=spark.createDataFrame(list(hires),
                                            SCHEMAS["raw_employees"]),
        raw_ratings=spark.createDataFrame(list(ratings),
                                          SCHEMAS["raw_ratings"]))


def test_names_match_whatever_their_case_accents_and_spaces(spark):
    staff = EMPLOYEES + [
        (20, " José  Søre ", 1, 1, None, False, D("1"), dt.date(2024, 3, 1)),
        (21, "JOSE SORE", 99, 1, None, True, D("1"), dt.date(2024, 2, 1))]
    hires = [hire(1, "josé søre"), hire(1, "josé søre"), hire(2, "TWIN "),
             hire(3, "Someone New"), hire(4, "Jo sé Søre"), hire(5, None),
             hire(6, "E1", role="No Such Role")]
    found = sorted(map(tuple, possible_rehires(
        with_raw(spark, hires, employees=staff)).collect()))
    assert found == [(1, "josé søre", 2, 1, dt.date(2024, 3, 1)),
                     (2, "TWIN ", 2, 1, dt.date(2024, 5, 12))]


def test_changing_how_roster_names_are_written_changes_no_row(spark,
                                                              small_dir):
    hr = read_hr(spark, small_dir)
    rewritten = hr.replace(employees=hr.employees.withColumn(
        "name", F.concat(F.lit("  "), F.upper("name"), F.lit(" "))))
    before = sorted(map(repr, possible_rehires(hr).collect()))
    assert before and before == sorted(
        map(repr, possible_rehires(rewritten).collect()))


def test_a_row_counts_on_its_first_day_only(spark):
    # Row 1 comes on two days, the later one listed first.
    hires = [hire(1, "A", 3), hire(1, "A", 1), hire(1, "A", 1),
             hire(2, None, 1, role="No Such Role"), hire(3, "B", 3, hour=23)]
    ratings = [rating(1, "E1", 2), rating(2, "Twin", 2), rating(2, "Twin", 5)]
    found = sorted(map(tuple, load_report_by_day(
        with_raw(spark, hires, ratings)).collect()))
    day = [dt.date(2024, 1, number) for number in range(1, 6)]
    assert found == [("raw_employees", day[0], 3, 1, 1, 1),
                     ("raw_employees", day[2], 2, 1, 1, 0),
                     ("raw_ratings", day[1], 2, 0, 1, 1),
                     ("raw_ratings", day[4], 1, 1, 0, 0)]


def test_days_follow_utc_in_any_session_zone(spark):
    hr = with_raw(spark, [], [rating(1, "E1", 2)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = load_report_by_day(hr).first().received_day
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert load_report_by_day(hr).first().received_day == day
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_later_delivery_continues_the_reports(spark, small_dir, tmp_path):
    hr = read_hr(spark, small_dir)
    whole = refresh_reports_by_delivery(hr, str(tmp_path / "whole"))
    early = hr.replace(raw_employees=hr.raw_employees.where(
        F.month("received_at") <= 5))
    refresh_reports_by_delivery(early, str(tmp_path / "steps"))
    # The roster is gone by then, and the early rows are delivered again.
    later = hr.replace(employees=hr.employees.where("false"))
    steps = refresh_reports_by_delivery(later, str(tmp_path / "steps"))
    again = refresh_reports_by_delivery(later, str(tmp_path / "steps"))
    expected = sorted(map(repr, whole.collect()))
    assert sorted(map(repr, steps.collect())) == expected
    assert sorted(map(repr, again.collect())) == expected


def test_head_counts_carry_over_from_month_to_month(spark):
    day = dt.date
    staff = [(1, "A", 1, 1, None, True, None, day(2024, 2, 1)),
             (2, "B", 1, 1, None, False, None, day(2024, 1, 31)),
             (3, "C", 1, 1, None, False, None, day(2024, 4, 1)),
             (4, "D", 1, 1, None, False, None, None),
             (5, "E", 3, 2, None, False, None, day(2024, 2, 9)),
             (6, "F", 3, 2, None, None, None, day(2025, 2, 9))]
    found = headcount_by_month(edge_tables(spark, employees=staff)).orderBy(
        "role_name", "month").collect()
    assert [tuple(row)[3:] for row in found] == [
        (3, 1, 2, 100 / 3), (2, 0, 2, 0.0), (2, 0, 2, 0.0), (2, 1, 1, 50.0),
        (1, 0, 1, 0.0), (1, 1, 0, 100.0), (0, 0, 0, None), (0, 0, 0, None)]
    assert headcount_by_month(edge_tables(spark, employees=[])).count() == 0
