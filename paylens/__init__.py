"""Workforce pay analytics on Apache Spark.

The package loads and validates HR tables (roster, roles, locations, ratings and
market benchmarks), builds the dashboard cohort, prices raises and benefits,
reports turnover, experience and rating gaps, compares pay with the market and
exports the results. Every operator takes and returns lazy DataFrames built from
built-in Spark expressions, so Catalyst plans the work and nothing is collected
on the driver.
"""

from paylens.sources.tables import HRTables, read_hr

__all__ = ["HRTables", "read_hr"]
