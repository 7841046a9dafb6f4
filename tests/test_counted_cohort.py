"""Cohort totals over counted rows equal those over every namesake pair. All
rows are made up for the tests."""

from __future__ import annotations

import math

import pytest

from paylens.operators import benefits, market, raises, reports, scenarios
from paylens.operators.roster import counted_cohort, dashboard_cohort
from tests.fixtures import EMPLOYEES, RATINGS, D, edge_tables


@pytest.fixture(scope="module")
def hr(spark):
    """Sixty managers share a name and most have several ratings."""
    twins = [(100 + i, "Twin", 3, 1 + i % 2, ("0-1", None)[i % 5 == 0],
              (True, False, None)[i % 3], None if i % 7 == 0 else
              D(f"{1000 + i}.25"), None) for i in range(60)]
    ratings = [(1000 + 3 * i + k, 100 + i, 1 + k, 5 - k)
               for i in range(60) for k in range(i % 4)]
    return edge_tables(spark, employees=EMPLOYEES + twins,
                       employee_ratings=RATINGS + ratings)


def impact(cohort):
    return benefits.financial_impact(benefits.benefit_percent(
        benefits.benefit_eligible(cohort), "stock"))


REPORTS = {
    "kpis": lambda c, hr: raises.pay_kpis(raises.raise_cohort(c)),
    "cards": lambda c, hr: raises.kpi_cards(raises.raise_cohort(c)),
    "location": lambda c, hr: raises.location_pay(raises.raise_cohort(c)),
    "cost": lambda c, hr: raises.raise_cost_by_location(
        raises.raise_by_location(c, {"North": 7})),
    "bands": lambda c, hr: reports.band_profile(c),
    "statuses": lambda c, hr: reports.band_status_profile(c),
    "market": lambda c, hr: market.cohort_vs_industry(
        c, market.industry_gap(hr)),
    "averages": lambda c, hr: benefits.benefit_averages(
        benefits.benefit_fixed(benefits.benefit_eligible(c))),
    "impact": lambda c, hr: impact(c),
    "grants": lambda c, hr: benefits.benefit_scenarios_by_location(
        benefits.benefit_eligible(c)),
    "scenario": lambda c, hr: scenarios.individual_scenario(
        c, hr.spark.createDataFrame([("Twin", 9.0)],
                                    "name string, percent double")),
}


@pytest.mark.parametrize("name", REPORTS)
def test_totals_equal_those_over_every_pair(hr, name):
    pairs = REPORTS[name](dashboard_cohort(hr, "all", ()), hr)
    counted = REPORTS[name](counted_cohort(hr, "all", ()), hr)
    assert pairs.dtypes == counted.dtypes
    # Sums of doubles differ in their last digits by the order of adding.
    for one, other in zip(sorted(pairs.collect(), key=str),
                          sorted(counted.collect(), key=str), strict=True):
        assert all(math.isclose(a, b, rel_tol=1e-12)
                   if isinstance(a, float) else a == b
                   for a, b in zip(one, other)), (one, other)


def test_no_employee_is_repeated(hr):
    counted = counted_cohort(hr, "all", ())
    assert counted.count() == hr.employees.count()
    assert counted.agg({"cohort_rows": "sum"}).first()[0] == dashboard_cohort(
        hr, "all", ()).count()
