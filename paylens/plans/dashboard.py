"""Rebuild every dashboard output for one set of parameters.

The cohort feeds almost every output, so it is written once and read back;
each output is then a small plan over that table (or over the base tables
for turnover and the market comparison) and is written to its own table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from paylens.operators import benefits, export, market, raises, reports
from paylens.operators.roster import ELIGIBLE_ROLES, dashboard_cohort
from paylens.plans.storage import table_counts, write_table, write_tables
from paylens.sources.tables import HRTables


@dataclass
class DashboardParams:
    status: str = "active"
    roles: Sequence[str] = ELIGIBLE_ROLES
    locations: Sequence[str] = ()
    band: str | None = None
    percent: float = 10
    location_percents: Mapping[str, float] | None = None
    # Raises per employee as a (name, percent) table; replaces the other two.
    name_percents: DataFrame | None = None
    benefit_kind: str = "stock"
    benefit_percents: Mapping[str, float] = field(
        default_factory=lambda: dict(benefits.DEFAULT_PERCENTS))
    # Fixed amounts per role; they replace the percents.
    benefit_amounts: Mapping[str, float] | None = None
    benefit_role: str | None = None
    benefit_location: str | None = None
    vesting_years: float = 2
    revenue: float = benefits.DEFAULT_REVENUE
    internal_label: str = "Internal"


def dashboard_refresh(hr: HRTables, out: str,
                      params: DashboardParams | None = None) -> DataFrame:
    """Write all dashboard outputs under ``out``; return ``(output, rows)``
    per written table."""
    p = params or DashboardParams()
    cohort = write_table(dashboard_cohort(hr, p.status, p.roles, p.locations,
                                          p.band), f"{out}/cohort")
    if p.name_percents is not None:
        raised = raises.raise_by_employee(cohort, p.name_percents)
    elif p.location_percents is not None:
        raised = raises.raise_by_location(cohort, p.location_percents)
    else:
        raised = raises.raise_cohort(cohort, p.percent)
    raised = write_table(raised, f"{out}/raised")
    wide = raises.location_pay(raised)
    profile = (reports.band_status_profile(cohort) if p.status == "all"
               else reports.band_profile(cohort))
    gap = market.industry_gap(hr)
    versus = market.cohort_vs_industry(cohort, gap, p.roles, p.locations)
    eligible = benefits.benefit_eligible(cohort, p.benefit_role,
                                         p.benefit_location)
    if p.benefit_amounts is not None:
        revised = benefits.benefit_fixed(eligible, p.benefit_amounts)
    else:
        revised = benefits.benefit_percent(eligible, p.benefit_kind,
                                           p.benefit_percents)
    impact = benefits.financial_impact(revised, p.benefit_kind,
                                       p.vesting_years, p.revenue)
    outputs: dict[str, DataFrame] = {
        "pay_kpis": raises.pay_kpis(raised),
        "location_pay": wide,
        "location_pay_long": raises.location_pay_long(wide),
        "band_profile": profile,
        "turnover_rates": reports.turnover_rates(hr),
        "cohort_vs_industry": versus,
        "benchmark_long": market.benchmark_long(versus, p.internal_label),
        "benefit_averages": benefits.benefit_averages(revised),
        "financial_impact": impact,
        "financial_report": benefits.financial_report(impact,
                                                      p.benefit_kind),
        "export_rows": export.export_rows(
            raised, p.name_percents is not None
            or p.location_percents is not None or p.percent != 0),
    }
    paths = {"cohort": f"{out}/cohort", "raised": f"{out}/raised"}
    report_paths = {name: f"{out}/{name}" for name in outputs}
    write_tables(outputs, report_paths)
    paths.update(report_paths)
    export.write_csv(hr.spark.read.parquet(paths["export_rows"]),
                     f"{out}/export_csv")
    return table_counts(hr.spark, paths)
