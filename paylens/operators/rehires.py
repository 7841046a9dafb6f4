"""Incoming employees who may already be on the roster.

People who return are often delivered as new hires, written in capitals, without
accents or with other spaces. Rows are held back when their name equals that of
somebody on the roster, so that a person decides before they are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import fold_sql, names_equal
from paylens.functions.numeric import count_where
from paylens.operators import ingest
from paylens.sources.tables import HRTables


def evenly_spaced(name: str | Column) -> Column:
    """A name without outer spaces and with single spaces inside."""
    return F.regexp_replace(F.trim(name), " +", " ")


def possible_rehires(hr: HRTables) -> DataFrame:
    """Accepted incoming rows whose name is on the roster, one row per ``seq``.

    ``matches`` and ``active_matches`` count the roster rows with that name and
    ``last_exit`` is their latest exit. Case, accents and additional spaces do
    not count. Both sides are reduced to distinct spellings before names meet
    under the collation, so a name held by thousands is one row there.
    """
    roster = (hr.employees
              .groupBy(evenly_spaced("name").alias("_roster_name"))
              .agg(F.count(F.lit(1)).alias("matches"),
                   count_where(F.col("active")).alias("active_matches"),
                   F.max("last_working_day").alias("last_exit")))
    names = hr.raw_employees.select(
        evenly_spaced("name").alias("_name")).distinct()
    known = (names.join(roster, names_equal("_name", "_roster_name"))
             .groupBy("_name")
             .agg(F.sum("matches").alias("matches"),
                  F.sum("active_matches").alias("active_matches"),
                  F.max("last_exit").alias("last_exit")))
    incoming = ingest.accepted(ingest.check_employee_rows(
        hr.raw_employees, hr.job_roles, hr.locations, ordered=False))
    return (incoming.select("seq", "name", evenly_spaced("name")
                            .alias("_name"))
            .join(known, "_name").drop("_name"))


def _key_sql(name: str) -> str:
    return fold_sql(f"regexp_replace(trim({name}, ' '), ' +', ' ', 'g')")


POSSIBLE_REHIRES_SQL = f"""
WITH incoming AS (SELECT l.seq, l.name FROM ({ingest.LOAD_EMPLOYEES_SQL}) l),
roster AS (
  SELECT {_key_sql('name')} AS k, count(*) AS matches,
         count(*) FILTER (active) AS active_matches,
         max(last_working_day) AS last_exit
  FROM employees GROUP BY 1)
SELECT i.seq, i.name, r.matches, r.active_matches, r.last_exit
FROM incoming i JOIN roster r ON r.k = {_key_sql('i.name')}
"""
