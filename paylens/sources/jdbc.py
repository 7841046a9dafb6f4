"""Copy the HR base tables from the operational database into Parquet.

Large tables are read in parallel: Spark splits the id range into
``partitions`` slices and each task reads one slice with its own query. The
id bounds come from one small aggregate query run by the database. The
fixed-size dimension and benchmark tables are read by one task each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Table name and the numeric column that splits its reads, largest first.
SPLIT_COLUMNS = {
    "employees": "employee_id",
    "employee_ratings": "rating_id",
    "industry_benchmarks": None,
    "job_roles": None,
    "locations": None,
}


def partitioned_read_options(table: str, column: str, lower: int,
                             upper: int, partitions: int) -> dict[str, str]:
    """JDBC options that split ``table`` into ``partitions`` id ranges."""
    if upper < lower:
        upper = lower
    slices = max(1, min(partitions, upper - lower + 1))
    return {"dbtable": table, "partitionColumn": column,
            "lowerBound": str(lower), "upperBound": str(upper + 1),
            "numPartitions": str(slices)}


def _bounds(spark: SparkSession, url: str, table: str, column: str,
            properties: Mapping[str, str]) -> tuple[int, int]:
    query = (f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
             f"FROM {table}) bounds")
    row = (spark.read.format("jdbc").options(**properties)
           .option("url", url).option("dbtable", query).load().first())
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(spark: SparkSession, url: str, table: str,
               properties: Mapping[str, str],
               partitions: int = 64) -> DataFrame:
    """One base table as a DataFrame, read in parallel when it is large."""
    reader = spark.read.format("jdbc").options(**properties).option("url",
                                                                    url)
    column = SPLIT_COLUMNS.get(table)
    if column is None:
        return reader.option("dbtable", table).load()
    lower, upper = _bounds(spark, url, table, column, properties)
    options = partitioned_read_options(table, column, lower, upper,
                                       partitions)
    return reader.options(**options).load()


def copy_tables_from_database(spark: SparkSession, url: str, out_dir: str,
                              properties: Mapping[str, str] | None = None,
                              partitions: int = 64) -> dict[str, str]:
    """Write every HR base table to ``out_dir/<table>.parquet``; returns the
    written paths. ``properties`` carries the driver class, user and
    password settings of the database."""
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    written = {}
    for table in SPLIT_COLUMNS:
        path = f"{out_dir.rstrip('/')}/{table}.parquet"
        read_table(spark, url, table, props, partitions).write.mode(
            "overwrite").parquet(path)
        written[table] = path
    return written
