"""Headline cards, peer positions, market raises and scenarios on hand-made
rows. All names and amounts are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from paylens.operators import market, peers, raises, scenarios
from paylens.operators.roster import dashboard_cohort
from paylens.plans.dashboard import DashboardParams, dashboard_refresh
from tests.fixtures import edge_tables, seven_rows


def test_cards_group_rupees_and_round_only_when_written(spark):
    cards = raises.kpi_cards(raises.raise_cohort(
        seven_rows(edge_tables(spark)), 10)).orderBy("position").collect()
    # 100.75 + 200 + 300 + 3,000,000 + 2,000,000 + 1,000,000 over six people
    assert [tuple(card)[2:] for card in cards] == [
        ("7", None),
        ("₹6,000,601", None),
        ("₹6,600,661", "₹600,060"),
        ("₹1,000,100", None),
        ("₹1,100,110", "₹100,010")]


def test_cards_of_an_empty_cohort(spark):
    cards = raises.kpi_cards(raises.raise_cohort(
        seven_rows(edge_tables(spark)).where("false"))).orderBy("position")
    assert [tuple(card)[2:] for card in cards.collect()] == [
        ("0", None), ("₹0", None), ("₹0", "₹0"), (None, None), (None, None)]


def test_peers_with_equal_pay_share_a_position(spark):
    pay = [D("5.00"), D("5.00"), D("10000.00"), D("25000.00"), D("25000.01")]
    staff = [(i, f"P{i}", 1, 1, None, True, amount, None)
             for i, amount in enumerate(pay)]
    staff.append((9, "Alone", 1, 2, None, True, D("1.00"), None))
    placed = peers.peer_pay_position(edge_tables(spark, employees=staff))
    assert [(r.employee_id, r.peers, r.lower_paid, r.pay_position)
            for r in placed.orderBy("employee_id").collect()] == [
        (0, 5, 0, 0.0), (1, 5, 0, 0.0), (2, 5, 2, 0.5), (3, 5, 3, 0.75),
        (4, 5, 4, 1.0), (9, 1, 0, None)]


def test_market_raises_lift_exactly_to_the_benchmark(spark):
    rated = market.compa_ratio(edge_tables(spark))
    assert [tuple(r) for r in market.market_raises(rated).collect()] == [
        (1, D("100.75"), D("250.00"))]
    cost = {(r.role_name, r.location_name): tuple(r)[2:6]
            for r in market.market_raise_cost(rated).collect()}
    assert cost == {
        ("Analyst", "North"): (2, 1, D("400.75"), D("149.25")),
        ("Manager", "North"): (1, 0, D("3000000.00"), D("0.00"))}


def test_scenario_prices_raises_and_grants_separately(spark):
    hr = edge_tables(spark, employee_ratings=[])
    percents = spark.createDataFrame([("E4", 10.0)], "name string, percent double")
    rows = scenarios.individual_scenario(
        dashboard_cohort(hr, "all", ()), percents, {"Manager": 1000}).collect()
    value = {tuple(r)[:3]: r.value for r in rows}
    assert len(value) == len(rows) == 7 + 2 * 2 + 8
    assert value["pay", "all", "total_employees"] == 7
    assert value["pay", "all", "diff_total"] == 300000
    assert value["location", "South", "updated_avg"] == 1500000
    assert value["benefit", "bonus", "num_employees"] == 4
    assert value["benefit", "bonus", "total_current"] == 6000000
    # Two managers; a grant without pay to add it to counts nothing.
    assert value["benefit", "bonus", "additional_cost"] == 2000


def test_refresh_takes_raises_by_name_and_fixed_grants(spark, tmp_path):
    percents = spark.createDataFrame([("E4", 10.0)], "name string, percent double")
    dashboard_refresh(edge_tables(spark), str(tmp_path), DashboardParams(
        name_percents=percents, benefit_amounts={"Manager": 500}))
    kpis = spark.read.parquet(f"{tmp_path}/pay_kpis").first()
    impact = spark.read.parquet(f"{tmp_path}/financial_impact").first()
    assert kpis.diff_total == 300000
    assert impact.additional_cost == 500
