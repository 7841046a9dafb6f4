"""Every query with an exactly stated result, compared with independent
DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from paylens import jobs
from paylens.operators import (benefits, deliveries, export, ingest, market,
                               peers, quality, raises, ratings, rehires,
                               reports, roster, suggestions)
from paylens.plans import clean_tables, delivery_reports
from tests.oracle import assert_same_rows

CASES = [
    ("filter_employees", jobs.filter_employees, roster.FILTER_EMPLOYEES_SQL),
    ("rating_gap", jobs.rating_gap, roster.RATING_GAP_SQL),
    ("roster_with_ratings", jobs.roster_with_ratings,
     roster.ROSTER_WITH_RATINGS_SQL),
    ("roster_with_ratings_by_id", jobs.roster_with_ratings_by_id,
     roster.ROSTER_WITH_RATINGS_BY_ID_SQL),
    ("dashboard_cohort", jobs.dashboard_cohort, roster.DASHBOARD_COHORT_SQL),
    ("turnover_rates", jobs.turnover_rates, reports.TURNOVER_RATES_SQL),
    ("experience_bands", jobs.experience_bands, reports.EXPERIENCE_BANDS_SQL),
    ("status_summary", jobs.status_summary, reports.STATUS_SUMMARY_SQL),
    ("avg_pay_by_role", jobs.avg_pay_by_role, reports.AVG_PAY_BY_ROLE_SQL),
    ("band_by_role_location", jobs.band_by_role_location,
     reports.BAND_BY_ROLE_LOCATION_SQL),
    ("payroll_by_role_location", jobs.payroll_by_role_location,
     reports.PAYROLL_BY_ROLE_LOCATION_SQL),
    ("pay_range_by_role_location", jobs.pay_range_by_role_location,
     reports.PAY_RANGE_BY_ROLE_LOCATION_SQL),
    ("exits_by_month", jobs.exits_by_month, reports.EXITS_BY_MONTH_SQL),
    ("distinct_filter_values", jobs.distinct_filter_values,
     reports.DISTINCT_FILTER_VALUES_SQL),
    ("list_roles", jobs.list_roles, reports.LIST_ROLES_SQL),
    ("list_locations", jobs.list_locations, reports.LIST_LOCATIONS_SQL),
    ("unlisted_bands", jobs.unlisted_bands, reports.UNLISTED_BANDS_SQL),
    ("turnover_by_band", jobs.turnover_by_band, reports.TURNOVER_BY_BAND_SQL),
    ("leaver_pay_gap_by_band", jobs.leaver_pay_gap_by_band,
     reports.LEAVER_PAY_GAP_BY_BAND_SQL),
    ("band_status_profile", jobs.band_status_profile,
     reports.BAND_STATUS_PROFILE_SQL),
    ("band_profile", jobs.band_profile, reports.BAND_PROFILE_SQL),
    ("raise_active", jobs.raise_active, raises.RAISE_ACTIVE_SQL),
    ("raise_one", jobs.raise_one, raises.RAISE_ONE_SQL),
    ("raise_cohort", jobs.raise_cohort, raises.RAISE_COHORT_SQL),
    ("raise_by_location", jobs.raise_by_location,
     raises.RAISE_BY_LOCATION_SQL),
    ("raise_by_employee", jobs.raise_by_employee,
     raises.RAISE_BY_EMPLOYEE_SQL),
    ("pay_kpis", jobs.pay_kpis, raises.PAY_KPIS_SQL),
    ("location_pay", jobs.location_pay, raises.LOCATION_PAY_SQL),
    ("location_pay_long", jobs.location_pay_long,
     raises.LOCATION_PAY_LONG_SQL),
    ("raise_cost_by_location", jobs.raise_cost_by_location,
     raises.RAISE_COST_BY_LOCATION_SQL),
    ("raise_cost_grid", jobs.raise_cost_grid, raises.RAISE_COST_GRID_SQL),
    ("export_rows", jobs.export_rows, export.EXPORT_ROWS_SQL),
    ("export_roster_csv", jobs.export_roster_csv,
     export.EXPORT_ROSTER_CSV_SQL),
    ("industry_gap", jobs.industry_gap, market.INDUSTRY_GAP_SQL),
    ("cohort_vs_industry", jobs.cohort_vs_industry,
     market.COHORT_VS_INDUSTRY_SQL),
    ("benchmark_long", jobs.benchmark_long, market.BENCHMARK_LONG_SQL),
    ("peer_pay_position", jobs.peer_pay_position,
     peers.PEER_PAY_POSITION_SQL),
    ("raise_to_market", jobs.raise_to_market, market.RAISE_TO_MARKET_SQL),
    ("compa_ratio", jobs.compa_ratio, market.COMPA_RATIO_SQL),
    ("compa_ratio_by_rating", jobs.compa_ratio_by_rating,
     market.COMPA_RATIO_BY_RATING_SQL),
    ("benchmark_coverage", jobs.benchmark_coverage,
     market.BENCHMARK_COVERAGE_SQL),
    ("benefit_cost", jobs.benefit_cost, benefits.BENEFIT_COST_SQL),
    ("benefit_percent", jobs.benefit_percent, benefits.BENEFIT_PERCENT_SQL),
    ("benefit_fixed", jobs.benefit_fixed, benefits.BENEFIT_FIXED_SQL),
    ("benefit_averages", jobs.benefit_averages,
     benefits.BENEFIT_AVERAGES_SQL),
    ("financial_impact", jobs.financial_impact,
     benefits.FINANCIAL_IMPACT_SQL),
    ("financial_report", jobs.financial_report,
     benefits.FINANCIAL_REPORT_SQL),
    ("benefit_scenarios_by_location", jobs.benefit_scenarios_by_location,
     benefits.BENEFIT_SCENARIOS_BY_LOCATION_SQL),
    ("latest_rating_per_employee", jobs.latest_rating_per_employee,
     ratings.LATEST_RATING_PER_EMPLOYEE_SQL),
    ("repeat_ratings_report", jobs.repeat_ratings_report,
     ratings.REPEAT_RATINGS_REPORT_SQL),
    ("unrated_employees", jobs.unrated_employees,
     ratings.UNRATED_EMPLOYEES_SQL),
    ("pay_by_manager_rating", jobs.pay_by_manager_rating,
     ratings.PAY_BY_MANAGER_RATING_SQL),
    ("rating_gap_by_role_location", jobs.rating_gap_by_role_location,
     ratings.RATING_GAP_BY_ROLE_LOCATION_SQL),
    ("check_columns", jobs.check_columns, quality.CHECK_COLUMNS_SQL),
    ("check_unique", jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", jobs.check_foreign_keys,
     quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_rating_range", jobs.check_rating_range,
     quality.CHECK_RATING_RANGE_SQL),
    ("data_quality_summary", jobs.data_quality_summary,
     quality.DATA_QUALITY_SUMMARY_SQL),
    ("namesake_report", jobs.namesake_report, quality.NAMESAKE_REPORT_SQL),
    ("status_date_conflicts", jobs.status_date_conflicts,
     quality.STATUS_DATE_CONFLICTS_SQL),
    ("load_employees", jobs.load_employees, ingest.LOAD_EMPLOYEES_SQL),
    ("load_employees_rejects", jobs.load_employees_rejects,
     ingest.LOAD_EMPLOYEES_REJECTS_SQL),
    ("load_ratings", jobs.load_ratings, ingest.LOAD_RATINGS_SQL),
    ("load_ratings_rejects", jobs.load_ratings_rejects,
     ingest.LOAD_RATINGS_REJECTS_SQL),
    ("load_benchmarks", jobs.load_benchmarks, ingest.LOAD_BENCHMARKS_SQL),
    ("load_benchmarks_rejects", jobs.load_benchmarks_rejects,
     ingest.LOAD_BENCHMARKS_REJECTS_SQL),
    ("append_new_hires", jobs.append_new_hires,
     ingest.APPEND_NEW_HIRES_SQL),
    ("append_new_ratings", jobs.append_new_ratings,
     ingest.APPEND_NEW_RATINGS_SQL),
    ("build_location_dimension", jobs.build_location_dimension,
     ingest.BUILD_LOCATION_DIMENSION_SQL),
    ("headcount_by_month", jobs.headcount_by_month,
     reports.HEADCOUNT_BY_MONTH_SQL),
    ("refresh_reports_by_delivery", jobs.refresh_reports_by_delivery,
     delivery_reports.REPORTS_BY_DELIVERY_SQL),
    ("build_clean_tables", jobs.build_clean_tables,
     clean_tables.CLEAN_TABLES_SQL),
    ("hold_possible_rehires", jobs.hold_possible_rehires,
     rehires.POSSIBLE_REHIRES_SQL),
    ("suggest_rating_names", jobs.suggest_rating_names,
     suggestions.SUGGEST_RATING_NAMES_SQL),
    ("load_report_by_day", jobs.load_report_by_day,
     deliveries.LOAD_REPORT_BY_DAY_SQL),
    ("unknown_dimension_names", jobs.unknown_dimension_names,
     ingest.UNKNOWN_DIMENSION_NAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job,
                                                 sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
