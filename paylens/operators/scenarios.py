"""One what-if scenario of the dashboard as a single long table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators import benefits, raises


def _figures(df: DataFrame, section: str, item: str | Column,
             measures: list[str]) -> DataFrame:
    """One row per row of ``df`` and measure; missing values keep their row."""
    item = F.lit(item) if isinstance(item, str) else item
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"),
                               F.col(name).cast("double").alias("value"))
                      for name in measures])
    return df.select(F.lit(section).alias("section"), item.alias("item"),
                     F.inline(pairs))


def individual_scenario(cohort: DataFrame, percents: DataFrame | None = None,
                        amounts: Mapping[str, float] | None = None,
                        kind: str = "bonus", vesting_years: float = 1,
                        revenue: float = benefits.DEFAULT_REVENUE
                        ) -> DataFrame:
    """Raises per employee name and fixed grants per role, priced together.

    Returns ``section``, ``item``, ``measure`` and ``value``: the headline
    figures of ``pay_kpis`` (section ``pay``), mean pay per location
    (``location``) and the ``financial_impact`` of the grants (``benefit``).
    Grants are priced on pay before the raises.
    """
    raised = raises.raise_by_employee(cohort, percents)
    kpis = raises.pay_kpis(raised)
    granted = benefits.benefit_fixed(benefits.benefit_eligible(cohort),
                                     amounts)
    impact = benefits.financial_impact(granted, kind, vesting_years, revenue)
    return (_figures(kpis, "pay", "all", kpis.columns)
            .unionByName(_figures(raises.location_pay(raised), "location",
                                  F.col("location"),
                                  ["current_avg", "updated_avg"]))
            .unionByName(_figures(impact, "benefit", kind, impact.columns)))
