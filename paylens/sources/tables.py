"""Scans of the HR tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Scans are lazy, so filters and column selections of later operators reach the
Parquet reader (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


def scan_table(spark: SparkSession, name: str, path: str,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one HR table at ``path`` with its declared schema, in any file
    format Spark reads (``parquet``, ``orc``, ``csv``, ``json``); ``options``
    go to the reader, such as ``header="true"`` for CSV. Names carry leading
    and trailing spaces that matter, so CSV copies should be written and read
    with ``ignoreLeadingWhiteSpace`` and ``ignoreTrailingWhiteSpace`` off."""
    return (spark.read.schema(SCHEMAS[name]).format(fmt).options(**options)
            .load(path))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class HRTables:
    """The HR tables: given DataFrames, or scans of one folder on first use."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown HR tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = scan_table(
                self.spark, name, table_path(self.folder, name))
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "HRTables":
        """A copy with some tables swapped, for example freshly loaded ones."""
        return HRTables(self.spark, self.folder, **{**self._frames, **frames})

    job_roles = property(lambda self: self.table("job_roles"))
    locations = property(lambda self: self.table("locations"))
    employees = property(lambda self: self.table("employees"))
    employee_ratings = property(lambda self: self.table("employee_ratings"))
    industry_benchmarks = property(
        lambda self: self.table("industry_benchmarks"))
    raw_employees = property(lambda self: self.table("raw_employees"))
    raw_ratings = property(lambda self: self.table("raw_ratings"))
    raw_benchmarks = property(lambda self: self.table("raw_benchmarks"))


def read_hr(spark: SparkSession, folder: str) -> HRTables:
    """Lazy handle on every HR table in ``folder``."""
    return HRTables(spark, folder)
