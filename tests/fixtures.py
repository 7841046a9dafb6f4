"""Small hand-made HR tables for edge tests. All names and amounts are made
up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from paylens.sources.schemas import SCHEMAS
from paylens.sources.tables import HRTables

ROLES = [(1, "Analyst"), (2, "Associate"), (3, "Manager"),
         (4, "Senior Analyst"), (5, "Senior Associate")]
LOCATIONS = [(1, "North"), (2, "South")]

D = Decimal
EMPLOYEES = [
    (1, "E1", 1, 1, "0-1", True, D("100.75"), None),
    (2, "Twin", 1, 1, "1-2", False, D("200.00"), dt.date(2024, 5, 12)),
    (3, "Twin", 1, 1, "5-6", True, D("300.00"), None),
    (4, "E4", 3, 1, "10+", True, D("3000000.00"), None),
    (5, "E5", 3, 2, "5-10", False, D("2000000.00"), None),
    (6, "E6", 5, 2, None, None, D("1000000.00"), None),
    (7, 'E "7", Jr', 5, 2, "0-1", True, None, None),
]
RATINGS = [(1, 1, 5, 4), (2, 2, 4, 4), (3, 3, 5, 3), (4, 4, None, 3)]
BENCHMARKS = [(11, 1, 1, D("250.00")), (31, 3, 1, D("2500000.00")),
              (32, 3, 2, D("2400000.00"))]


def frame(spark: SparkSession, name: str, rows):
    """Rows under the table's schema with every column nullable, as a file
    reader would give them, so faulty rows can be built."""
    schema = StructType([StructField(f.name, f.dataType, True)
                         for f in SCHEMAS[name].fields])
    return spark.createDataFrame(rows, schema)


def edge_tables(spark: SparkSession, **overrides) -> HRTables:
    data = {"job_roles": ROLES, "locations": LOCATIONS,
            "employees": EMPLOYEES, "employee_ratings": RATINGS,
            "industry_benchmarks": BENCHMARKS}
    data.update(overrides)
    return HRTables(spark, None, **{k: frame(spark, k, v)
                                    for k, v in data.items()})


def seven_rows(hr: HRTables):
    """The seven roster rows in cohort form, without the rating merge."""
    from paylens.operators.roster import filter_employees
    return filter_employees(hr, None, None, include_inactive=True)
