"""Explained pay against a direct least-squares fit over employees. All pay is
made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from paylens.plans.explained_pay import explain_pay
from tests.fixtures import ROLES, edge_tables


def direct_fit(staff):
    """Expected pay per role, location and band."""
    terms = sorted({term for row in staff for term in
                    (("r", row[2]), ("l", row[3]), ("b", str(row[4])))})
    design = np.array([[term in (("r", row[2]), ("l", row[3]),
                                 ("b", str(row[4]))) for term in terms]
                       for row in staff], dtype=float)
    logs = np.log([float(row[6]) for row in staff])
    fitted = design @ np.linalg.lstsq(design, logs, rcond=None)[0]
    return {row[2:5]: math.exp(value) for row, value in zip(staff, fitted)}


@pytest.mark.parametrize("n_bands", [3, 40])
def test_expected_pay_equals_a_direct_fit(spark, tmp_path, n_bands):
    pick = random.Random(n_bands)
    bands = [None, "None?"] + [f"{i}-{i + 1}" for i in range(n_bands)]
    # Role 5 is met only at location 9, with a band of its own: the factors are
    # then not fixed one by one, but expected pay is.
    staff = [(i, "P", pick.choice([1, 2, 3]), pick.choice([1, 1, 1, 2, 3]),
              pick.choice(bands), True,
              Decimal(pick.randrange(10**4, 10**9)) / 100, None)
             for i in range(300)]
    staff += [(900 + i, "P", 5, 9, "own", True, Decimal(10 + i), None)
              for i in range(3)]
    ignored = [(950, "P", 1, 1, None, False, Decimal(5), None),
               (951, "P", 1, 1, None, None, Decimal(5), None),
               (952, "P", 1, 1, None, True, Decimal(0), None),
               (953, "P", 1, 1, None, True, None, None),
               (954, "P", 77, 1, None, True, Decimal(5), None)]
    hr = edge_tables(spark, employees=staff + ignored, job_roles=ROLES,
                     locations=[(i, f"L{i}") for i in (1, 2, 3, 9)])
    rows = explain_pay(hr, str(tmp_path)).collect()
    expected, members = direct_fit(staff), defaultdict(list)
    for row in staff:
        members[row[2:5]].append(float(row[6]))
    assert len(rows) == len(members)
    for row in rows:
        group = tuple(row[:3])
        typical = math.exp(np.mean(np.log(members[group])))
        assert row.employees == len(members[group])
        assert row.typical_pay == pytest.approx(typical, rel=1e-9)
        assert row.expected_pay == pytest.approx(expected[group], rel=1e-9)
        assert row.pay_ratio == pytest.approx(typical / expected[group],
                                              rel=1e-9)
    for column in ("role_id", "location_id", "years_of_experience"):
        sums = defaultdict(float)
        for row in rows:
            sums[row[column]] += row.employees * math.log(row.pay_ratio)
        assert max(map(abs, sums.values())) < 1e-8


def test_written_factors_give_the_expected_pay(spark, tmp_path):
    found = explain_pay(edge_tables(spark), str(tmp_path)).collect()
    factors = {(row.kind, row.id, row.band): row.factor for row
               in spark.read.parquet(f"{tmp_path}/pay_factors").collect()}
    assert found
    for row in found:
        assert row.expected_pay == pytest.approx(
            factors["role", row.role_id, None]
            * factors["location", row.location_id, None]
            * factors["band", None, row.years_of_experience])


def test_no_paid_employee_gives_no_group(spark, tmp_path):
    hr = edge_tables(spark, employees=[])
    assert explain_pay(hr, str(tmp_path)).collect() == []
