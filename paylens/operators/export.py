"""The downloadable roster report and its CSV sink.

CSV files are written by the executors, one file per partition, each with a
header line; nothing passes through the driver. Fields with a comma, a double
quote or a line break are quoted with inner quotes doubled, nulls are empty
fields and spaces are kept, as spreadsheet exports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylens.functions.text import guard_band, status_label
from paylens.operators.raises import RAISE_COHORT_SQL

EXPORT_COLUMNS = ["Name", "Role", "Location", "Experience",
                  "Current_Compensation", "Updated_Compensation", "Status"]
# Header labels of the written file, with spaces.
CSV_HEADER = ["Name", "Role", "Location", "Experience",
              "Current Compensation", "Updated Compensation", "Status"]

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_rows(raised: DataFrame, scenario: bool = True) -> DataFrame:
    """Report columns of a raised cohort. Band labels with a hyphen get a
    leading apostrophe; updated pay is rounded half away from zero to cents,
    or null for every row when there is no raise scenario."""
    updated = (F.col("updated_compensation").cast("decimal(17,2)")
               if scenario else F.lit(None).cast("decimal(17,2)"))
    return raised.select(
        F.col("name").alias("Name"), F.col("role").alias("Role"),
        F.col("location").alias("Location"),
        guard_band("years_of_experience").alias("Experience"),
        F.col("current_comp_inr").alias("Current_Compensation"),
        updated.alias("Updated_Compensation"),
        status_label("active").alias("Status"))


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write report rows as UTF-8 CSV with a header, replacing ``path``.

    ``single_file`` funnels all rows through one task; use it only for
    reports known to be small.
    """
    out = rows.toDF(*CSV_HEADER)
    if single_file:
        out = out.coalesce(1)
    # Without a comment mark the writer would quote fields that start with #.
    out.write.mode("overwrite").options(**CSV_OPTIONS, comment="\u0001").csv(
        path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Data rows of written report files, every field as its written text
    (an empty field reads as empty text)."""
    schema = StructType([StructField(c, StringType(), True)
                         for c in EXPORT_COLUMNS])
    options = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
               "nullValue": "\u0000"}
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                        for c in EXPORT_COLUMNS])


def export_rows_sql(raised_sql: str) -> str:
    """Reference SQL of ``export_rows`` over a raised cohort."""
    return f"""
SELECT name AS Name, role AS Role, location AS Location,
       CASE WHEN contains(years_of_experience, '-')
            THEN '''' || years_of_experience ELSE years_of_experience END
         AS Experience,
       current_comp_inr AS Current_Compensation,
       CAST(updated_compensation AS DECIMAL(17,2)) AS Updated_Compensation,
       CASE WHEN active THEN 'Active' WHEN NOT active THEN 'Inactive' END
         AS Status
FROM ({raised_sql}) r
"""


def export_text_sql(rows_sql: str) -> str:
    """Reference SQL of the report rows as written CSV text."""
    fields = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}"
                       for c in EXPORT_COLUMNS)
    return f"SELECT {fields} FROM ({rows_sql}) x"


EXPORT_ROWS_SQL = export_rows_sql(RAISE_COHORT_SQL)
EXPORT_ROSTER_CSV_SQL = export_text_sql(EXPORT_ROWS_SQL)
