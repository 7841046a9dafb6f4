"""Declared schemas of the HR tables.

Typed tables carry the roster and its dimensions; ``raw_*`` tables hold insert
statements as delivered, all text, before names are resolved to ids. Reading
with a declared schema keeps types fixed at analysis time instead of inferring
them from files.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(15, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, nullable)
                       for name, dtype, nullable in fields])


JOB_ROLES = _struct(("role_id", IntegerType(), False),
                    ("role_name", StringType(), False))

LOCATIONS = _struct(("location_id", IntegerType(), False),
                    ("location_name", StringType(), False))

EMPLOYEES = _struct(("employee_id", LongType(), False),
                    ("name", StringType(), False),
                    ("role_id", IntegerType(), False),
                    ("location_id", IntegerType(), False),
                    ("years_of_experience", StringType(), True),
                    ("active", BooleanType(), True),
                    ("current_comp_inr", MONEY, True),
                    ("last_working_day", DateType(), True))

EMPLOYEE_RATINGS = _struct(("rating_id", LongType(), False),
                           ("employee_id", LongType(), False),
                           ("self_rating_l3q", IntegerType(), True),
                           ("manager_rating_l3q", IntegerType(), True))

INDUSTRY_BENCHMARKS = _struct(("benchmark_id", IntegerType(), False),
                              ("role_id", IntegerType(), False),
                              ("location_id", IntegerType(), False),
                              ("average_compensation_inr", MONEY, True))

RAW_EMPLOYEES = _struct(("seq", LongType(), False),
                        ("name", StringType(), True),
                        ("role_name", StringType(), True),
                        ("location_name", StringType(), True),
                        ("years_of_experience", StringType(), True),
                        ("active", StringType(), True),
                        ("current_comp_inr", StringType(), True),
                        ("last_working_day", StringType(), True),
                        ("received_at", TimestampType(), False))

RAW_RATINGS = _struct(("seq", LongType(), False),
                      ("name", StringType(), True),
                      ("self_rating_l3q", StringType(), True),
                      ("manager_rating_l3q", StringType(), True),
                      ("received_at", TimestampType(), False))

RAW_BENCHMARKS = _struct(("seq", LongType(), False),
                         ("role_name", StringType(), True),
                         ("location_name", StringType(), True),
                         ("average_compensation_inr", StringType(), True))

SCHEMAS = {
    "job_roles": JOB_ROLES,
    "locations": LOCATIONS,
    "employees": EMPLOYEES,
    "employee_ratings": EMPLOYEE_RATINGS,
    "industry_benchmarks": INDUSTRY_BENCHMARKS,
    "raw_employees": RAW_EMPLOYEES,
    "raw_ratings": RAW_RATINGS,
    "raw_benchmarks": RAW_BENCHMARKS,
}

# Declared text limits of the typed tables, in characters.
MAX_LENGTHS = {
    ("job_roles", "role_name"): 100,
    ("locations", "location_name"): 100,
    ("employees", "name"): 255,
    ("employees", "years_of_experience"): 10,
}
