"""Where an employee's pay stands among colleagues in the same position.

A group of peers can hold a large share of all staff, so no task ranks a whole
group. Heads are counted per pay value first; the values are split into bands
of ``PAY_STEP`` rupees, and an employee's place is the heads in lower bands
plus those with lower pay in the same band. A band has at most 100 values per
rupee of its width, however many people it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.roster import roster
from paylens.sources.tables import HRTables

PAY_STEP = 10_000
GROUP = ("role_id", "location_id", "years_of_experience")


def _same(left: DataFrame, right: DataFrame, columns):
    """Equality of all ``columns``, where null equals null."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & left[name].eqNullSafe(right[f"_{name}"])
    return condition


def _prefixed(df: DataFrame, columns) -> DataFrame:
    return df.withColumnsRenamed({name: f"_{name}" for name in columns})


def peer_pay_position(hr: HRTables) -> DataFrame:
    """Per active employee with pay: ``peers`` of the same role, location and
    experience band (the employee included), how many are ``lower_paid``, and
    ``pay_position`` from 0 (lowest) to 1; null without other peers.

    Equal pay gives an equal position. Employees without a band are peers of
    each other.
    """
    staff = roster(hr).where(F.col("active")
                             & F.col("current_comp_inr").isNotNull())
    values = (staff.groupBy(*GROUP, "current_comp_inr")
              .agg(F.count(F.lit(1)).alias("heads"))
              .withColumn("band", F.floor(F.col("current_comp_inr")
                                          / PAY_STEP)))
    before = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*GROUP)
    bands = (values.groupBy(*GROUP, "band").agg(F.sum("heads").alias("heads"))
             .select(*GROUP, "band", F.sum("heads").over(group).alias("peers"),
                     F.sum("heads").over(group.orderBy("band")
                                         .rowsBetween(*before))
                     .alias("in_lower_bands")))
    in_band = (Window.partitionBy(*GROUP, "band").orderBy("current_comp_inr")
               .rowsBetween(*before))
    values = values.withColumn("lower_in_band", F.sum("heads").over(in_band))
    bands = _prefixed(bands, (*GROUP, "band"))
    placed = values.join(bands, _same(values, bands, (*GROUP, "band"))).select(
        *GROUP, "current_comp_inr", "peers",
        (F.coalesce("in_lower_bands", F.lit(0))
         + F.coalesce("lower_in_band", F.lit(0))).alias("lower_paid"))
    key = (*GROUP, "current_comp_inr")
    placed = _prefixed(placed, key)
    return staff.join(placed, _same(staff, placed, key)).select(
        "employee_id", "name", "role_name", "location_name",
        "years_of_experience", "current_comp_inr", "peers", "lower_paid",
        F.when(F.col("peers") > 1, F.col("lower_paid").cast("double")
               / (F.col("peers") - 1)).alias("pay_position"))


PEER_PAY_POSITION_SQL = """
SELECT e.employee_id, e.name, r.role_name, l.location_name,
       e.years_of_experience, e.current_comp_inr,
       count(*) OVER peers AS peers,
       rank() OVER (peers ORDER BY e.current_comp_inr) - 1 AS lower_paid,
       CASE WHEN count(*) OVER peers > 1
            THEN (rank() OVER (peers ORDER BY e.current_comp_inr) - 1)::DOUBLE
                 / (count(*) OVER peers - 1) END AS pay_position
FROM employees e JOIN job_roles r USING (role_id)
JOIN locations l USING (location_id)
WHERE e.active AND e.current_comp_inr IS NOT NULL
WINDOW peers AS (PARTITION BY e.role_id, e.location_id, e.years_of_experience)
"""
