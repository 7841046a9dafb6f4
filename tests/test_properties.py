"""Properties that must hold on any data, checked on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.operators import benefits, market, raises, reports, roster
from paylens.sources.tables import read_hr


@pytest.fixture(scope="module")
def hr(spark, small_dir):
    return read_hr(spark, small_dir)


def test_zero_raise_changes_nothing(hr):
    raised = raises.raise_cohort(roster.dashboard_cohort(hr), 0)
    changed = raised.where(F.col("updated_compensation")
                           != F.rint(F.col("current_compensation") * 100)
                           / 100)
    assert changed.count() == 0
    kpis = raises.pay_kpis(raised).collect()[0]
    assert kpis.diff_total == pytest.approx(0, abs=0.5)


def test_one_rate_everywhere_equals_uniform_raise(hr):
    cohort = roster.dashboard_cohort(hr)
    places = [r.location for r in cohort.select("location").distinct()
              .collect()]
    by_place = raises.raise_by_location(cohort, {p: 7 for p in places})
    uniform = raises.raise_cohort(cohort, 7)
    cols = ["name", "location", "updated_compensation"]
    assert (by_place.select(cols).exceptAll(uniform.select(cols)).count()
            == 0)


def test_counts_add_up_to_employees(hr):
    total = hr.employees.count()
    assert reports.experience_bands(hr).agg(
        F.sum("employee_count")).first()[0] == total
    assert reports.status_summary(hr).agg(F.sum("count")).first()[0] == total
    on_roster = roster.roster(hr).count()
    assert reports.turnover_rates(hr).agg(
        F.sum("total_employees")).first()[0] == on_roster


def test_stock_over_one_year_costs_as_much_as_bonus(hr):
    eligible = benefits.benefit_eligible(roster.dashboard_cohort(hr))
    bonus = benefits.financial_impact(
        benefits.benefit_percent(eligible, "bonus"), "bonus").first()
    stock = benefits.financial_impact(
        benefits.benefit_percent(eligible, "stock"), "stock", 1).first()
    assert stock.annual_pl_impact == pytest.approx(bonus.annual_pl_impact)


def test_approx_quantiles_within_rank_tolerance(hr):
    active = (roster.roster(hr).where(F.col("active")
                                     & F.col("current_comp_inr").isNotNull())
              .select("role_name", "location_name", "current_comp_inr")
              .collect())
    groups: dict = {}
    for r in active:
        groups.setdefault((r.role_name, r.location_name), []).append(
            r.current_comp_inr)
    result = market.approx_pay_quantiles(hr).collect()
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[(row.role_name, row.location_name)])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.median_pay), (0.9, row.p90_pay)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
