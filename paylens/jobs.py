"""Runnable jobs: one function per report or load, taking ``(spark, folder)``.

``folder`` holds the HR tables as ``<table>.parquet``. Each job reads what it
needs, applies the operators with their standard parameters and returns a
lazy DataFrame. Jobs that maintain tables also write them and return what
they wrote, read back: into ``out_dir`` when given, where a rerun resumes
from the tables already there (appends and stream loads add nothing twice),
or else into a new run folder below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import (benefits, budget, deliveries, export, ingest,
                               market, peers, quality, raises, ratings,
                               reports, roster, scenarios, suggestions)
from paylens.plans import (clean_tables, dashboard, delivery_reports,
                           explained_pay, loads, snapshot)
from paylens.session import (checkpoint_root, job_output_dir, new_run_id,
                             source_tag)
from paylens.sources.tables import read_hr, table_path
from paylens.streaming import loaders


def _out(spark: SparkSession, job: str, folder: str,
         out_dir: str | None) -> str:
    """``out_dir`` when given (reruns then resume the tables there);
    otherwise a new run folder, so every call starts from the inputs."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{job_output_dir(spark, job, folder)}/run-{new_run_id()}"


# Roster and cohort -------------------------------------------------------

def filter_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Active Harbor Point staff with role and location names."""
    return roster.filter_employees(read_hr(spark, folder), None,
                                   "Harbor Point", False)


def rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with its employee's name and a Yes/No flag for self above
    manager."""
    return roster.rating_gap(read_hr(spark, folder))


def roster_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with ratings merged by exact name, as the dashboard
    does."""
    return roster.roster_with_ratings(read_hr(spark, folder))


def roster_with_ratings_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with its own ratings, merged by employee id."""
    return roster.roster_with_ratings_by_id(read_hr(spark, folder))


def dashboard_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard cohort: active Managers and Senior Associates with ratings
    by name."""
    return roster.dashboard_cohort(read_hr(spark, folder))


# Reports -----------------------------------------------------------------

def turnover_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Head count, leavers and turnover percentage per role and location,
    numbered."""
    return reports.turnover_rates(read_hr(spark, folder))


def experience_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per experience band in the standard band order."""
    return reports.experience_bands(read_hr(spark, folder))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per active status, unknown status as its own Inactive row."""
    return reports.status_summary(read_hr(spark, folder))


def avg_pay_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pay per role in Harbor Point (case and accents ignored), any
    status."""
    return reports.avg_pay_by_role(read_hr(spark, folder))


def band_by_role_location(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and active count per role, location and band."""
    return reports.band_by_role_location(read_hr(spark, folder))


def payroll_by_role_location(spark: SparkSession, folder: str) -> DataFrame:
    """Head counts, payroll totals, mean and missing pay per role
    and location."""
    return reports.payroll_by_role_location(read_hr(spark, folder))


def pay_range_by_role_location(spark: SparkSession,
                               folder: str) -> DataFrame:
    """Lowest, highest and mean active pay and their spread per role and
    location."""
    return reports.pay_range_by_role_location(read_hr(spark, folder))


def exits_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded exits per calendar month and location id."""
    return reports.exits_by_month(read_hr(spark, folder))


def headcount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Head count, exits and exit rate per role, location and month."""
    return reports.headcount_by_month(read_hr(spark, folder))


def distinct_filter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roles, locations, bands and names on the roster, for filter
    menus."""
    return reports.distinct_filter_values(read_hr(spark, folder))


def list_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every role name with its sorted position."""
    return reports.list_roles(read_hr(spark, folder))


def list_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every location name with its sorted position."""
    return reports.list_locations(read_hr(spark, folder))


def unlisted_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band labels outside the standard list, with head counts."""
    return reports.unlisted_bands(read_hr(spark, folder))


def turnover_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Head count, leavers and turnover percentage per experience band."""
    return reports.turnover_by_band(read_hr(spark, folder))


def leaver_pay_gap_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Leavers' mean pay against active staff's per experience band."""
    return reports.leaver_pay_gap_by_band(read_hr(spark, folder))


def band_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and mean pay per band and status of the all-status cohort."""
    hr = read_hr(spark, folder)
    return reports.band_status_profile(roster.counted_cohort(hr, "all"))


def band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and mean pay per band of the active cohort."""
    hr = read_hr(spark, folder)
    return reports.band_profile(roster.counted_cohort(hr, "active"))


# Raises ------------------------------------------------------------------

def raise_active(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% raise for active staff in exact decimals."""
    return raises.raise_active(read_hr(spark, folder), 10)


def raise_one(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% raise for the smallest employee id, any status, in
    exact decimals."""
    return raises.raise_one(read_hr(spark, folder), None, 10)


def _raised(spark: SparkSession, folder: str) -> DataFrame:
    return raises.raise_cohort(roster.dashboard_cohort(read_hr(spark, folder)),
                               10)


def _raised_totals(spark: SparkSession, folder: str) -> DataFrame:
    return raises.raise_cohort(roster.counted_cohort(read_hr(spark, folder)),
                               10)


def raise_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% raise on the dashboard cohort in doubles rounded to cents."""
    return _raised(spark, folder)


def raise_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Harbor Point +10% and Kestrel Bay +5% on the dashboard cohort."""
    cohort = roster.dashboard_cohort(read_hr(spark, folder))
    return raises.raise_by_location(cohort)


def raise_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name raises (names starting Ka +12%, Ri +5%) on the dashboard
    cohort."""
    cohort = roster.dashboard_cohort(read_hr(spark, folder))
    return raises.raise_by_employee(cohort)


def pay_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and means of current and raised pay for the cohort at +10%."""
    return raises.pay_kpis(_raised_totals(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The five headline figures at +10% as card texts."""
    return raises.kpi_cards(_raised_totals(spark, folder))


def individual_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Raises by employee name and fixed grants over the whole roster, every
    figure of the scenario as a row."""
    cohort = roster.counted_cohort(read_hr(spark, folder), "all", ())
    return scenarios.individual_scenario(cohort)


def peer_pay_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each active employee's pay position among peers."""
    return peers.peer_pay_position(read_hr(spark, folder))


def location_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current and raised pay per location for the cohort at +10%."""
    return raises.location_pay(_raised_totals(spark, folder))


def location_pay_long(spark: SparkSession, folder: str) -> DataFrame:
    """Per-location current and raised means in long form."""
    return raises.location_pay_long(location_pay(spark, folder))


def raise_cost_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll, raised payroll and added cost per location, per-location
    raises."""
    cohort = roster.counted_cohort(read_hr(spark, folder))
    return raises.raise_cost_by_location(raises.raise_by_location(cohort))


def raise_cost_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of 0% to 50% raises for active staff per location."""
    return raises.raise_cost_grid(read_hr(spark, folder))


# Export ------------------------------------------------------------------

def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The downloadable report rows of the cohort at +10%."""
    return export.export_rows(_raised(spark, folder), True)


def export_roster_csv(spark: SparkSession, folder: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write the report rows as CSV files and return them read back."""
    path = f"{_out(spark, 'export_roster_csv', folder, out_dir)}/csv"
    export.write_csv(export.export_rows(_raised(spark, folder), True), path)
    return export.read_csv_text(spark, path)


# Market ------------------------------------------------------------------

def industry_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean active pay beside each benchmark amount per role and location."""
    return market.industry_gap(read_hr(spark, folder))


def cohort_vs_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort mean pay beside the active mean and the benchmark."""
    hr = read_hr(spark, folder)
    return market.cohort_vs_industry(roster.counted_cohort(hr),
                                     market.industry_gap(hr))


def benchmark_long(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort and market pay in long form with million-rupee labels."""
    return market.benchmark_long(cohort_vs_industry(spark, folder))


def compa_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each active employee's pay over the single market amount of
    their pair."""
    return market.compa_ratio(read_hr(spark, folder))


def raise_to_market(spark: SparkSession, folder: str,
                    out_dir: str | None = None) -> DataFrame:
    """Cost of lifting active staff to the market amount; the raises are
    written per employee."""
    return loads.raise_to_market(read_hr(spark, folder), _out(
        spark, "raise_to_market", folder, out_dir))


def raise_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Raises for those paid least against the market, for 1% of their pay."""
    return budget.raise_within_budget(read_hr(spark, folder))


def compa_ratio_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compa-ratio and below-market count per manager rating."""
    return market.compa_ratio_by_rating(read_hr(spark, folder))


def benchmark_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark rows, distinct amounts and status per staffed pair."""
    return market.benchmark_coverage(read_hr(spark, folder))


def approx_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile active pay per pair."""
    return market.approx_pay_quantiles(read_hr(spark, folder))


# Benefits ----------------------------------------------------------------

def benefit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Added cost of a 10% bonus for active Managers and Senior Associates."""
    return benefits.benefit_cost(read_hr(spark, folder), "bonus")


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    cohort = roster.dashboard_cohort(read_hr(spark, folder))
    return benefits.benefit_eligible(cohort)


def _eligible_totals(spark: SparkSession, folder: str) -> DataFrame:
    cohort = roster.counted_cohort(read_hr(spark, folder))
    return benefits.benefit_eligible(cohort)


def benefit_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Revised pay of eligible cohort rows under a 10% bonus."""
    return benefits.benefit_percent(_eligible(spark, folder), "bonus")


def benefit_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Revised pay of eligible cohort rows under a fixed 100,000 grant."""
    return benefits.benefit_fixed(_eligible(spark, folder))


def benefit_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current and revised pay under the 10% bonus, as two rows."""
    return benefits.benefit_averages(benefits.benefit_percent(
        _eligible_totals(spark, folder), "bonus"))


def _stock_impact(spark: SparkSession, folder: str) -> DataFrame:
    revised = benefits.benefit_percent(_eligible_totals(spark, folder),
                                       "stock")
    return benefits.financial_impact(revised, "stock", 2)


def financial_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The eight measures of a 10% stock grant vesting over two years."""
    return _stock_impact(spark, folder)


def financial_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stock grant's measures as formatted report rows."""
    return benefits.financial_report(_stock_impact(spark, folder), "stock")


def benefit_scenarios_by_location(spark: SparkSession,
                                  folder: str) -> DataFrame:
    """Bonus and yearly stock cost per location for the eligible rows."""
    return benefits.benefit_scenarios_by_location(
        _eligible_totals(spark, folder), None, 2)


# Ratings -----------------------------------------------------------------

def latest_rating_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """The latest rating row per employee."""
    return ratings.latest_rating_per_employee(read_hr(spark, folder))


def repeat_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Employees rated more than once, with distinct rating pairs."""
    return ratings.repeat_ratings_report(read_hr(spark, folder))


def unrated_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Roster employees without any rating row."""
    return ratings.unrated_employees(read_hr(spark, folder))


def pay_by_manager_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean active pay per manager rating."""
    return ratings.pay_by_manager_rating(read_hr(spark, folder))


def rating_gap_by_role_location(spark: SparkSession,
                                folder: str) -> DataFrame:
    """Share of ratings with self above manager per role and location."""
    return ratings.rating_gap_by_role_location(read_hr(spark, folder))


# Data quality --------------------------------------------------------------

def _findings(spark, folder, out_dir, name, build) -> DataFrame:
    out = _out(spark, name, folder, out_dir)
    return loads.write_findings(build(read_hr(spark, folder)), out, name)


def check_columns(spark: SparkSession, folder: str,
                  out_dir: str | None = None) -> DataFrame:
    """Missing required values and over-long text; written to a
    findings table."""
    return _findings(spark, folder, out_dir, "check_columns",
                     quality.check_columns)


def check_unique(spark: SparkSession, folder: str,
                 out_dir: str | None = None) -> DataFrame:
    """Rows sharing a key or dimension name; written to a findings table."""
    return _findings(spark, folder, out_dir, "check_unique",
                     quality.check_unique)


def check_foreign_keys(spark: SparkSession, folder: str,
                       out_dir: str | None = None) -> DataFrame:
    """References without a parent row; written to a findings table."""
    return _findings(spark, folder, out_dir, "check_foreign_keys",
                     quality.check_foreign_keys)


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings outside 1 to 5."""
    return quality.check_rating_range(read_hr(spark, folder))


def data_quality_summary(spark: SparkSession, folder: str,
                         out_dir: str | None = None) -> DataFrame:
    """All four checks in one job: findings and their counts, written."""
    out = _out(spark, "data_quality_summary", folder, out_dir)
    return loads.data_quality(read_hr(spark, folder), out)


def build_clean_tables(spark: SparkSession, folder: str,
                       out_dir: str | None = None) -> DataFrame:
    """Clean tables that reports can trust and quarantine tables; returns the
    quarantined rows."""
    out = _out(spark, "build_clean_tables", folder, out_dir)
    return clean_tables.build_clean_tables(read_hr(spark, folder), out)


def namesake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by two or more employees."""
    return quality.namesake_report(read_hr(spark, folder))


def status_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose status and exit date disagree."""
    return quality.status_date_conflicts(read_hr(spark, folder))


# Loads -------------------------------------------------------------------

def load_employees(spark: SparkSession, folder: str,
                   out_dir: str | None = None) -> DataFrame:
    """Typed employees from raw rows, with a quarantine of
    refusals; written."""
    out = _out(spark, "load_employees", folder, out_dir)
    return loads.load_employees(read_hr(spark, folder), out)


def load_employees_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw employee rows the load refuses, one row per reason."""
    hr = read_hr(spark, folder)
    return ingest.load_employees_rejects(hr.raw_employees, hr.job_roles,
                                         hr.locations)


def load_ratings(spark: SparkSession, folder: str,
                 out_dir: str | None = None) -> DataFrame:
    """Typed ratings from raw rows, with a quarantine of refusals; written."""
    out = _out(spark, "load_ratings", folder, out_dir)
    return loads.load_ratings(read_hr(spark, folder), out)


def load_ratings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows the load refuses, one row per reason."""
    hr = read_hr(spark, folder)
    return ingest.load_ratings_rejects(hr.raw_ratings, hr.employees)


def load_benchmarks(spark: SparkSession, folder: str,
                    out_dir: str | None = None) -> DataFrame:
    """Typed benchmarks from raw rows, with a quarantine of
    refusals; written."""
    out = _out(spark, "load_benchmarks", folder, out_dir)
    return loads.load_benchmarks(read_hr(spark, folder), out)


def load_benchmarks_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw benchmark rows the load refuses, one row per reason."""
    hr = read_hr(spark, folder)
    return ingest.load_benchmarks_rejects(hr.raw_benchmarks, hr.job_roles,
                                          hr.locations)


def append_new_hires(spark: SparkSession, folder: str,
                     out_dir: str | None = None) -> DataFrame:
    """Existing employees plus accepted raw rows as new hires; written."""
    out = _out(spark, "append_new_hires", folder, out_dir)
    return loads.append_new_hires(read_hr(spark, folder), out)


def append_new_ratings(spark: SparkSession, folder: str,
                       out_dir: str | None = None) -> DataFrame:
    """Existing ratings plus accepted raw rating rows; written."""
    out = _out(spark, "append_new_ratings", folder, out_dir)
    return loads.append_new_ratings(read_hr(spark, folder), out)


def explain_pay(spark: SparkSession, folder: str,
                out_dir: str | None = None) -> DataFrame:
    """Typical beside expected pay per role, location and band; writes the
    factors."""
    out = _out(spark, "explain_pay", folder, out_dir)
    return explained_pay.explain_pay(read_hr(spark, folder), out)


def suggest_rating_names(spark: SparkSession, folder: str) -> DataFrame:
    """Roster names for refused ratings whose name matches nobody."""
    return suggestions.suggest_rating_names(read_hr(spark, folder))


def hold_possible_rehires(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Incoming employees whose name is on the roster, for review; written."""
    out = _out(spark, "hold_possible_rehires", folder, out_dir)
    return loads.hold_possible_rehires(read_hr(spark, folder), out)


def load_report_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows delivered, repeated, accepted and refused per day of receipt."""
    return deliveries.load_report_by_day(read_hr(spark, folder))


def build_location_dimension(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """A location dimension from raw location spellings; written."""
    out = _out(spark, "build_location_dimension", folder, out_dir)
    return loads.build_location_dimension(read_hr(spark, folder), out)


def unknown_dimension_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw role and location spellings that match no dimension row."""
    hr = read_hr(spark, folder)
    return ingest.unknown_dimension_names(hr.raw_employees, hr.raw_benchmarks,
                                          hr.job_roles, hr.locations)


# Streaming -----------------------------------------------------------------

def _stream_paths(spark, folder, job, out_dir):
    """Output folder and stream checkpoint of a stream job. The checkpoint
    is keyed by the output folder, so progress always describes the table
    it was written with."""
    out = _out(spark, job, folder, out_dir)
    ckpt = f"{checkpoint_root(spark)}/paylens-streams/{source_tag(out)}"
    return out, ckpt


def stream_load_employees(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Run the employee stream load until the raw table is consumed, then
    return the loaded rows. A rerun resumes from its checkpoint."""
    hr = read_hr(spark, folder)
    out, ckpt = _stream_paths(spark, folder, "stream_load_employees", out_dir)
    query = loaders.stream_load_employees(
        spark, table_path(folder, "raw_employees"), hr.job_roles,
        hr.locations, f"{out}/employees", f"{out}/employees_quarantine",
        ckpt, available_now=True)
    query.awaitTermination()
    return loaders.loaded_table(spark, f"{out}/employees",
                                loaders.LOADED_EMPLOYEES)


def stream_load_ratings(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    """Run the rating stream load until the raw table is consumed, then
    return the loaded rows. A rerun resumes from its checkpoint."""
    hr = read_hr(spark, folder)
    out, ckpt = _stream_paths(spark, folder, "stream_load_ratings", out_dir)
    query = loaders.stream_load_ratings(
        spark, table_path(folder, "raw_ratings"), hr.employees,
        f"{out}/employee_ratings", f"{out}/ratings_quarantine", ckpt,
        available_now=True)
    query.awaitTermination()
    return loaders.loaded_table(spark, f"{out}/employee_ratings",
                                loaders.LOADED_RATINGS)


# Refresh plans -------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, folder: str,
                      out_dir: str | None = None) -> DataFrame:
    """Every dashboard output for the standard parameters, written."""
    out = _out(spark, "dashboard_refresh", folder, out_dir)
    return dashboard.dashboard_refresh(read_hr(spark, folder), out)


def refresh_reports_by_delivery(spark: SparkSession, folder: str,
                                out_dir: str | None = None) -> DataFrame:
    """Turnover and payroll after each month's delivery of new hires;
    written."""
    out = _out(spark, "refresh_reports_by_delivery", folder, out_dir)
    return delivery_reports.refresh_reports_by_delivery(
        read_hr(spark, folder), out)


def hr_snapshot_refresh(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    """The nightly run: appends, validation and every report, written."""
    out = _out(spark, "hr_snapshot_refresh", folder, out_dir)
    return snapshot.hr_snapshot_refresh(read_hr(spark, folder), out)
