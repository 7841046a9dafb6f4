"""Edge cases on a seven-employee roster built by the test (made-up rows):
namesakes, a rounding tie, unlisted and missing bands, unknown status, a
pair without active staff and CSV-hostile names."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paylens.operators import (benefits, export, market, raises, reports,
                               roster)
from tests.fixtures import edge_tables, seven_rows


@pytest.fixture(scope="module")
def hr(spark):
    return edge_tables(spark)


def test_filter_employees_active_only(hr):
    names = sorted(r.name for r in roster.filter_employees(hr).collect())
    assert names == sorted(["E1", "Twin", "E4", 'E "7", Jr'])


def test_filter_employees_location_ignores_case_and_accents(hr):
    rows = roster.filter_employees(hr, None, "nörth", True).collect()
    assert len(rows) == 4


def test_rating_gap_flags(hr):
    flags = {r.employee_id: r.self_greater_than_manager
             for r in roster.rating_gap(hr).collect()}
    assert flags == {1: "Yes", 2: "No", 3: "Yes", 4: "No"}


def test_name_merge_multiplies_namesakes_and_id_merge_does_not(hr):
    assert roster.roster_with_ratings(hr).count() == 9
    by_id = roster.roster_with_ratings_by_id(hr).collect()
    assert len(by_id) == 7
    unrated = [r for r in by_id if r.employee_id in (5, 6, 7)]
    assert all(r.self_greater_than_manager is None for r in unrated)


def test_industry_gap_skips_pairs_without_active_staff(hr):
    rows = {(r.role_name, r.location_name): r
            for r in market.industry_gap(hr).collect()}
    assert set(rows) == {("Analyst", "North"), ("Manager", "North")}
    analyst = rows[("Analyst", "North")]
    assert analyst.average_internal_comp == pytest.approx(200.375)
    assert analyst.difference == pytest.approx(-49.625)
    assert rows[("Manager", "North")].difference == pytest.approx(500000)


def test_experience_band_order(hr):
    rows = reports.experience_bands(hr).orderBy("position").collect()
    assert [(r.experience_band, r.employee_count) for r in rows] == [
        (None, 1), ("5-6", 1), ("0-1", 2), ("1-2", 1), ("5-10", 1),
        ("10+", 1)]


def test_turnover_order_and_rounding(hr):
    rows = reports.turnover_rates(hr).orderBy("position").collect()
    assert [(r.role_name, r.location_name, r.turnover_percentage)
            for r in rows] == [
        ("Manager", "South", Decimal("100.00")),
        ("Analyst", "North", Decimal("33.33")),
        ("Manager", "North", Decimal("0.00")),
        ("Senior Associate", "South", Decimal("0.00"))]


def test_status_summary_keeps_unknown_as_second_inactive(hr):
    rows = sorted((r.status, r["count"])
                  for r in reports.status_summary(hr).collect())
    assert rows == [("Active", 4), ("Inactive", 1), ("Inactive", 2)]


def test_benefit_cost_stock(hr):
    rows = {r.role_name: r for r in
            benefits.benefit_cost(hr, "stock").collect()}
    assert rows["Manager"].num_employees == 1
    assert rows["Manager"].total_current_comp == Decimal("3000000.00")
    assert rows["Manager"].projected_additional_cost == Decimal("450000.00")
    assert rows["Senior Associate"].num_employees == 1
    assert rows["Senior Associate"].total_current_comp is None
    assert rows["Senior Associate"].projected_additional_cost is None


def test_benefit_cost_unknown_kind_is_zero(hr):
    costs = {r.projected_additional_cost
             for r in benefits.benefit_cost(hr, "cash").collect()}
    assert costs == {Decimal("0.00")}


def test_band_profile_drops_missing_band(hr):
    rows = reports.band_profile(seven_rows(hr)).collect()
    assert len(rows) == 5
    assert sum(r.employee_count for r in rows) == 6


def test_exact_and_float_rounding_differ_on_a_tie(hr):
    exact = raises.raise_one(hr, 1, 50).collect()[0]
    assert exact.updated_compensation == Decimal("151.13")
    floated = (raises.raise_cohort(seven_rows(hr), 50)
               .where("name = 'E1'").collect()[0])
    assert floated.updated_compensation == 151.12


def test_raise_one_unknown_id_gives_no_rows(hr):
    assert raises.raise_one(hr, 99, 10).count() == 0


def test_financial_report_stock(hr):
    eligible = benefits.benefit_eligible(seven_rows(hr))
    revised = benefits.benefit_percent(eligible, "stock",
                                       {"Manager": 10,
                                        "Senior Associate": 10})
    impact = benefits.financial_impact(revised, "stock", 2)
    report = benefits.financial_report(impact, "stock").orderBy("position")
    assert [r.Stock_Option_Scenario for r in report.collect()] == [
        "4", "₹0.60 Cr", "₹6.00 L", "₹0.66 Cr", "10.0%", "₹3.00 L",
        "1.00%", "1.05%"]


def test_benefit_outputs_empty_for_empty_input(hr):
    eligible = benefits.benefit_eligible(seven_rows(hr), "Manager", "Nowhere")
    revised = benefits.benefit_percent(eligible, "bonus")
    assert benefits.benefit_averages(revised).count() == 0
    impact = benefits.financial_impact(revised, "bonus")
    assert impact.count() == 0
    assert benefits.financial_report(impact, "bonus").count() == 0


def test_pay_kpis_one_row_for_empty_cohort(hr):
    empty = raises.raise_cohort(seven_rows(hr).where("false"), 10)
    row = raises.pay_kpis(empty).collect()
    assert len(row) == 1
    assert row[0].total_employees == 0 and row[0].total_current == 0
    assert row[0].avg_current is None


def test_export_rows_guard_bands_and_blank_status(hr):
    rows = {r.Name: r for r in
            export.export_rows(raises.raise_cohort(seven_rows(hr), 10))
            .collect()}
    assert rows["E1"].Experience == "'0-1"
    assert rows["E4"].Experience == "10+"
    assert rows["E6"].Experience is None and rows["E6"].Status is None
    assert rows['E "7", Jr'].Updated_Compensation is None


def test_export_rows_without_scenario(hr):
    rows = export.export_rows(raises.raise_cohort(seven_rows(hr), 0),
                              scenario=False).collect()
    assert all(r.Updated_Compensation is None for r in rows)


def test_turnover_filter_keeps_positions_dense(hr):
    rows = reports.turnover_rates(hr, None, "North").orderBy(
        "position").collect()
    assert [(r.role_name, r.position) for r in rows] == [
        ("Analyst", 1), ("Manager", 2)]


def test_distinct_values_sorted_without_nulls(hr):
    values = [r.years_of_experience for r in reports.distinct_values(
        hr.employees, "years_of_experience").collect()]
    assert values == ["0-1", "1-2", "10+", "5-10", "5-6"]


def test_filter_benchmarks_renames_and_filters(hr):
    rows = market.filter_benchmarks(market.industry_gap(hr), ["Manager"],
                                    ["North"]).collect()
    assert [(r.role, r.location, r.industry_avg_compensation)
            for r in rows] == [("Manager", "North", Decimal("2500000.00"))]


def test_role_location_pay(hr):
    rows = {(r.role, r.location): r.employee_avg_comp
            for r in market.role_location_pay(seven_rows(hr)).collect()}
    assert rows[("Analyst", "North")] == pytest.approx(200.25)
    assert rows[("Senior Associate", "South")] == pytest.approx(1000000.0)


def test_with_ratings_by_id_keeps_one_row_per_rating(hr):
    left = roster.roster(hr).select("employee_id", "name")
    merged = roster.with_ratings(left, roster.rating_gap(hr), "employee_id")
    assert merged.count() == 7


def test_bonus_report_column_and_kind_case(hr):
    eligible = benefits.benefit_eligible(seven_rows(hr))
    impact = benefits.financial_impact(
        benefits.benefit_percent(eligible, "BONUS"), "Bonus")
    report = benefits.financial_report(impact, "bonus")
    assert report.columns == ["position", "Metric", "Bonus_Scenario"]
    assert ({tuple(r) for r in benefits.benefit_cost(hr, "BONUS").collect()}
            == {tuple(r) for r in benefits.benefit_cost(hr).collect()})
    assert {r.projected_additional_cost for r in
            benefits.benefit_cost(hr, " bonus ").collect()} == {Decimal("0.00")}


def test_per_name_raise_table_with_a_repeated_name_fails(spark, hr):
    from pyspark.errors import PySparkException
    table = spark.createDataFrame([("E1", 5.0), ("E1", 7.0)],
                                  "name string, percent double")
    raised = raises.raise_by_employee(seven_rows(hr), table)
    with pytest.raises(PySparkException):
        raised.collect()


def test_per_name_raise_applies_to_namesakes(spark, hr):
    table = spark.createDataFrame([("Twin", 10.0)],
                                  "name string, percent double")
    rows = {(r.name, r.current_compensation): r.updated_compensation
            for r in raises.raise_by_employee(seven_rows(hr), table)
            .collect()}
    assert rows[("Twin", 200.0)] == 220.0 and rows[("Twin", 300.0)] == 330.0
    assert rows[("E1", 100.75)] == 100.75


def test_status_date_conflicts(hr):
    from paylens.operators import quality
    rows = {r.employee_id: r.issue
            for r in quality.status_date_conflicts(hr).collect()}
    assert rows == {5: "inactive_without_exit"}


def test_unrated_employees(hr):
    from paylens.operators import ratings
    assert sorted(r.employee_id for r in
                  ratings.unrated_employees(hr).collect()) == [5, 6, 7]


def test_latest_rating_and_repeats(spark):
    from paylens.operators import ratings
    from tests.fixtures import RATINGS
    hr = edge_tables(spark, employee_ratings=RATINGS + [(9, 1, 3, 3),
                                                        (8, 1, 5, 4)])
    latest = {r.employee_id: (r.rating_id, r.self_rating_l3q)
              for r in ratings.latest_rating_per_employee(hr).collect()}
    assert latest[1] == (9, 3) and latest[2] == (2, 4)
    repeats = {r.employee_id: (r.rating_count, r.distinct_pairs)
               for r in ratings.repeat_ratings_report(hr).collect()}
    assert repeats == {1: (3, 2)}
