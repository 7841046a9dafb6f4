"""A fixed raise budget against a plain search over sorted employees. All pay
is made up for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from paylens.operators.budget import raise_within_budget
from paylens.operators.market import compa_ratio
from paylens.sources.tables import read_hr
from tests.fixtures import edge_tables


def plain_raises(rows, percent):
    """``{employee_id: raised_pay}`` and the level."""
    total = sum(row.current_comp_inr for row in rows)
    budget = Fraction((total * Decimal(str(percent)) / 100).quantize(
        Decimal("0.01"), ROUND_HALF_UP))
    if budget <= 0:
        return {}, None
    ratios = sorted((Fraction(row.current_comp_inr) / Fraction(row.benchmark),
                     Fraction(row.current_comp_inr), Fraction(row.benchmark))
                    for row in rows)
    pay = benchmark = Fraction(0)
    for ratio, own_pay, own_benchmark in ratios:
        if benchmark and (budget + pay) / benchmark <= ratio:
            break
        pay, benchmark = pay + own_pay, benchmark + own_benchmark
    level = (budget + pay) / benchmark
    raised = {row.employee_id: Decimal(int(
        level * Fraction(row.benchmark) * 100)) / 100 for row in rows}
    return {row.employee_id: raised[row.employee_id] for row in rows
            if raised[row.employee_id] > row.current_comp_inr}, level


@pytest.mark.parametrize("percent", [0, 0.01, 1, 60, 900])
def test_raises_equal_a_plain_search(spark, percent):
    pick = random.Random(6)
    staff = [(i, f"P{i}", *pick.choice([(1, 1), (3, 1), (3, 2)]), None, True,
              Decimal(pick.choice([0, 20000, pick.randrange(10**9)])) / 100,
              None) for i in range(200)]
    hr = edge_tables(spark, employees=staff)
    expected, level = plain_raises(compa_ratio(hr).collect(), percent)
    found = raise_within_budget(hr, percent).collect()
    assert {row.employee_id: row.raised_pay for row in found} == expected
    assert {row.pay_level for row in found} <= {float(level or 0)}


def test_raises_use_up_the_budget_but_never_more(spark, small_dir):
    hr = read_hr(spark, small_dir)
    rows = compa_ratio(hr).where("benchmark > 0").collect()
    expected, _ = plain_raises(rows, 1)
    found = raise_within_budget(hr).collect()
    assert {row.employee_id: row.raised_pay for row in found} == expected
    cost = sum(row.raised_pay - row.current_comp_inr for row in found)
    budget = sum(row.current_comp_inr for row in rows) / 100
    assert 0 <= budget - cost <= Decimal("0.01") * (len(found) + 1)
