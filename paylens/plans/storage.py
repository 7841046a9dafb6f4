"""Writing job outputs as Parquet tables.

A written table is also how a job cuts lineage: downstream steps read the
files back instead of recomputing the plan, and the files survive the loss
of any executor.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df``; return it read
    back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_label() -> str:
    """A sortable label for one load, from the current UTC time."""
    return datetime.now(timezone.utc).strftime("b%Y%m%dT%H%M%S%f")


def table_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``(output, rows)`` for each written table, counted by Spark."""
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), "rows")
              for name, path in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_tables(outputs: dict[str, DataFrame], paths: dict[str, str],
                 parallel: int = 4) -> None:
    """Write independent outputs as concurrent Spark jobs.

    Small report tables each leave most of a cluster idle; submitting a few
    at once keeps executors busy. Only job submission happens on the driver;
    the rows never leave the executors.
    """
    def write(name: str) -> None:
        outputs[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(write, name) for name in outputs]:
            done.result()
