"""Loads of raw insert rows into the typed HR tables.

Raw rows arrive as text, possibly twice (same ``seq``), naming roles,
locations and employees instead of giving ids. A load:

1. resolves names ignoring case and accents; a name matching no row or
   several rows is refused;
2. keeps one row per ``seq`` (copies are dropped before any shuffle) and
   range-partitions the rows by ``seq``;
3. validates and types every field (see ``paylens.functions.parsing``);
4. numbers accepted rows densely by ``seq`` in that same order, so the
   numbering needs no further shuffle;
5. lists refused rows with every reason that applies.

Names are resolved on their distinct spellings only: each spelling is
matched against the dimension (or the roster, for ratings) under the
collation and counted, then attached to the raw rows with an exact-text
join, so no raw row can multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import (NameIndex, attach_matches, fold_sql,
                                         folded, index_names)
from paylens.functions.parsing import (parse_flag, parse_iso_date,
                                       parse_money, parse_rating)
from paylens.operators.ids import assign_dense_ids, number_in_order

EMPLOYEE_COLUMNS = ["employee_id", "name", "role_id", "location_id",
                    "years_of_experience", "active", "current_comp_inr",
                    "last_working_day"]
RATING_COLUMNS = ["rating_id", "employee_id", "self_rating_l3q",
                  "manager_rating_l3q"]
BENCHMARK_COLUMNS = ["benchmark_id", "role_id", "location_id",
                     "average_compensation_inr"]


RAW_EMPLOYEE_FIELDS = ["seq", "name", "role_name", "location_name",
                       "years_of_experience", "active", "current_comp_inr",
                       "last_working_day"]
RAW_RATING_FIELDS = ["seq", "name", "self_rating_l3q", "manager_rating_l3q"]
RAW_BENCHMARK_FIELDS = ["seq", "role_name", "location_name",
                        "average_compensation_inr"]


def in_seq_order(df: DataFrame) -> DataFrame:
    """One row per ``seq``, range-partitioned and sorted by ``seq``.

    Copies are exact, so a hash ``distinct`` removes them; its partial
    aggregation already drops copies inside each map task, so even a ``seq``
    delivered millions of times reaches the shuffle a few times at most.
    The unique rows are then range-partitioned by ``seq``: that order is
    what dense numbering needs, so accepted rows are numbered in place.
    """
    return (df.distinct().repartitionByRange(F.col("seq"))
            .sortWithinPartitions("seq"))


def _unique(df: DataFrame, ordered: bool, earliest: str | None = None
            ) -> DataFrame:
    """One row per ``seq``; in order only where rows will be numbered. Copies
    may differ in the column ``earliest``, of which the least value is kept."""
    if earliest:
        fields = [name for name in df.columns if name != earliest]
        df = df.groupBy(*fields).agg(F.min(earliest).alias(earliest))
    elif not ordered:
        df = df.distinct()
    return in_seq_order(df) if ordered else df


def _dimension_lookups(roles: DataFrame, locations: DataFrame):
    return [("role_name", roles, "role_name", "role_id", "role"),
            ("location_name", locations, "location_name", "location_id",
             "location")]


def _roster_lookup(employees: DataFrame):
    return [("name", employees, "name", "employee_id", "employee")]


def index_dimensions(roles: DataFrame, locations: DataFrame) -> NameIndex:
    """What ``check_employee_rows`` needs of the dimensions, stored once."""
    return index_names(_dimension_lookups(roles, locations))


def index_roster(employees: DataFrame) -> NameIndex:
    """What ``check_rating_rows`` needs of the roster, stored once."""
    return index_names(_roster_lookup(employees))


def _reasons(*pairs) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason))
                                     for reason, cond in pairs]))


def check_employee_rows(raw: DataFrame, roles: DataFrame,
                        locations: DataFrame,
                        ordered: bool = True,
                        earliest: str | None = None,
                        index: NameIndex | None = None) -> DataFrame:
    """Typed employee columns plus ``reasons`` (empty when accepted).
    ``earliest`` names a further raw column to keep; a row delivered several
    times keeps its least value. ``index`` is a stored ``index_dimensions``."""
    kept = [earliest] if earliest else []
    df = _unique(attach_matches(raw.select(*RAW_EMPLOYEE_FIELDS, *kept),
                                _dimension_lookups(roles, locations), index),
                 ordered, earliest)
    active, active_ok = parse_flag("active")
    pay, pay_ok = parse_money("current_comp_inr")
    exit_day, date_ok = parse_iso_date("last_working_day")
    name = F.col("name")
    reasons = _reasons(
        ("null_name", name.isNull()),
        ("long_name", F.length(name) > 255),
        ("unknown_role", F.col("role_matches") != 1),
        ("unknown_location", F.col("location_matches") != 1),
        ("long_band", F.length("years_of_experience") > 10),
        ("bad_active", ~active_ok),
        ("bad_pay", ~pay_ok),
        ("bad_date", ~date_ok))
    return df.select("seq", "name", F.col("role_id").cast("int"),
                     F.col("location_id").cast("int"), "years_of_experience",
                     active.alias("active"), pay.alias("current_comp_inr"),
                     exit_day.alias("last_working_day"),
                     reasons.alias("reasons"), *kept)


def check_rating_rows(raw: DataFrame, employees: DataFrame,
                      ordered: bool = True,
                      earliest: str | None = None,
                      index: NameIndex | None = None) -> DataFrame:
    """Typed rating columns plus ``reasons`` (empty when accepted).
    ``earliest`` names a further raw column to keep; a row delivered several
    times keeps its least value. ``index`` is a stored ``index_roster``."""
    kept = [earliest] if earliest else []
    df = _unique(attach_matches(raw.select(*RAW_RATING_FIELDS, *kept),
                                _roster_lookup(employees), index),
                 ordered, earliest)
    hits = F.col("employee_matches")
    self_r, self_ok = parse_rating("self_rating_l3q")
    mgr_r, mgr_ok = parse_rating("manager_rating_l3q")
    name = F.col("name")
    reasons = _reasons(
        ("null_name", name.isNull()),
        ("no_match", name.isNotNull() & (hits == 0)),
        ("ambiguous_name", hits >= 2),
        ("bad_self_rating", ~self_ok),
        ("bad_manager_rating", ~mgr_ok))
    return df.select("seq", "employee_id",
                     self_r.alias("self_rating_l3q"),
                     mgr_r.alias("manager_rating_l3q"),
                     reasons.alias("reasons"), *kept)


def check_benchmark_rows(raw: DataFrame, roles: DataFrame,
                         locations: DataFrame,
                         ordered: bool = True) -> DataFrame:
    """Typed benchmark columns plus ``reasons`` (empty when accepted)."""
    df = _unique(attach_matches(raw.select(*RAW_BENCHMARK_FIELDS),
                                _dimension_lookups(roles, locations)), ordered)
    amount, amount_ok = parse_money("average_compensation_inr")
    reasons = _reasons(
        ("unknown_role", F.col("role_matches") != 1),
        ("unknown_location", F.col("location_matches") != 1),
        ("bad_amount", ~amount_ok))
    return df.select("seq", F.col("role_id").cast("int"),
                     F.col("location_id").cast("int"),
                     amount.alias("average_compensation_inr"),
                     reasons.alias("reasons"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    """One row per refused ``seq`` and reason."""
    return checked.select("seq", F.explode("reasons").alias("reason"))


def _number(rows: DataFrame, id_col: str, start, in_order: bool,
            stored: bool):
    if in_order:
        return number_in_order(rows, id_col, start, stored)
    return assign_dense_ids(rows, "seq", id_col, start)


def number_employees(rows: DataFrame, start=0,
                     in_order: bool = False,
                     stored: bool = False) -> DataFrame:
    """Employee ids ``start + 1 ...`` by ``seq``. ``in_order`` says the rows
    still have the partitioning and order of ``check_employee_rows``."""
    return _number(rows, "employee_id", start, in_order, stored).select(
        "employee_id", "seq", *EMPLOYEE_COLUMNS[1:])


def number_ratings(rows: DataFrame, start=0,
                   in_order: bool = False,
                   stored: bool = False) -> DataFrame:
    return _number(rows, "rating_id", start, in_order, stored).select(
        "rating_id", "seq", *RATING_COLUMNS[1:])


def number_benchmarks(rows: DataFrame, start=0,
                      in_order: bool = False,
                      stored: bool = False) -> DataFrame:
    numbered = _number(rows, "benchmark_id", start, in_order, stored)
    return numbered.select(F.col("benchmark_id").cast("int"), "seq",
                           *BENCHMARK_COLUMNS[1:])


def load_employees(raw: DataFrame, roles: DataFrame,
                   locations: DataFrame) -> DataFrame:
    """Accepted employee rows with ids 1..n by ``seq``."""
    checked = check_employee_rows(raw, roles, locations)
    return number_employees(accepted(checked), in_order=True)


def load_employees_rejects(raw: DataFrame, roles: DataFrame,
                           locations: DataFrame) -> DataFrame:
    return rejected(check_employee_rows(raw, roles, locations,
                    ordered=False))


def load_ratings(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """Accepted rating rows with ids 1..n by ``seq``."""
    return number_ratings(accepted(check_rating_rows(raw, employees)),
                          in_order=True)


def load_ratings_rejects(raw: DataFrame, employees: DataFrame) -> DataFrame:
    return rejected(check_rating_rows(raw, employees,
                    ordered=False))


def load_benchmarks(raw: DataFrame, roles: DataFrame,
                    locations: DataFrame) -> DataFrame:
    """Accepted benchmark rows with ids 1..n by ``seq``."""
    checked = check_benchmark_rows(raw, roles, locations)
    return number_benchmarks(accepted(checked), in_order=True)


def load_benchmarks_rejects(raw: DataFrame, roles: DataFrame,
                            locations: DataFrame) -> DataFrame:
    return rejected(check_benchmark_rows(raw, roles, locations,
                    ordered=False))


def build_dimension(raw: DataFrame, name_col: str, id_col: str,
                    order_col: str = "seq") -> DataFrame:
    """A dimension from raw names: spellings equal ignoring case and accents
    form one row, named as on its earliest raw row and numbered by that
    row's ``order_col``. Returns ``id_col``, ``name_col``, ``first_seq``
    and ``raw_rows``.

    Exact spellings are counted first (hash aggregation), so the collated
    grouping only sees distinct spellings.
    """
    spellings = (raw.where(F.col(name_col).isNotNull())
                 .groupBy(name_col)
                 .agg(F.min(order_col).alias("first_seq"),
                      F.count(F.lit(1)).alias("raw_rows")))
    groups = (spellings.groupBy(folded(name_col).alias("_k"))
              .agg(F.min_by(name_col, "first_seq").alias(name_col),
                   F.min("first_seq").alias("first_seq"),
                   F.sum("raw_rows").alias("raw_rows"))
              .drop("_k"))
    numbered = assign_dense_ids(groups, "first_seq", id_col)
    return numbered.select(F.col(id_col).cast("int"), name_col, "first_seq",
                           "raw_rows")


def build_location_dimension(raw_employees: DataFrame) -> DataFrame:
    """The location dimension implied by raw employee rows."""
    return build_dimension(raw_employees, "location_name", "location_id")


def build_role_dimension(raw_employees: DataFrame) -> DataFrame:
    """The role dimension implied by raw employee rows."""
    return build_dimension(raw_employees, "role_name", "role_id")


def unknown_dimension_names(raw_employees: DataFrame,
                            raw_benchmarks: DataFrame, roles: DataFrame,
                            locations: DataFrame) -> DataFrame:
    """Raw role and location spellings that match no dimension row, with
    the number of distinct ``seq`` holding each.

    Each raw table is read once: its role and location names are unpivoted
    into (column, value) pairs, counted per exact spelling, and only the
    distinct spellings meet the dimension names under the collation.
    """
    def pairs(raw: DataFrame, source: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).alias("value"))
                          for c in ("role_name", "location_name")])
        return raw.select(F.lit(source).alias("source_table"), "seq",
                          F.inline(cells))

    counts = (pairs(raw_employees, "raw_employees")
              .unionByName(pairs(raw_benchmarks, "raw_benchmarks"))
              .where(F.col("value").isNotNull())
              .groupBy("source_table", "column_name", "value")
              .agg(F.count_distinct("seq").alias("occurrences")))
    known = (roles.select(F.lit("role_name").alias("_column"),
                          F.col("role_name").alias("_name"))
             .unionByName(locations.select(
                 F.lit("location_name").alias("_column"),
                 F.col("location_name").alias("_name"))))
    match = ((F.col("column_name") == F.col("_column"))
             & (folded("value") == folded("_name")))
    return counts.join(known, match, "left_anti")


# Reference SQL of the loads (DuckDB), used by tests.

_NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _absent_sql(col: str) -> str:
    return f"({col} IS NULL OR upper({col}) = 'NULL')"


def _money_sql(col: str) -> tuple[str, str]:
    num = (f"(CASE WHEN regexp_full_match(trim({col}), '{_NUMBER_RE}') "
           f"THEN TRY_CAST(trim({col}) AS DECIMAL(38,2)) END)")
    fits = f"(abs({num}) < 10000000000000)"
    value = (f"CASE WHEN NOT {_absent_sql(col)} AND {fits} "
             f"THEN CAST({num} AS DECIMAL(15,2)) END")
    ok = f"({_absent_sql(col)} OR coalesce({fits}, false))"
    return value, ok


def _match_sql(alias: str, col: str, dim: str, dim_col: str,
               dim_id: str) -> str:
    return f"""
{alias} AS (
  SELECT r.seq, count(d.{dim_id}) AS n, min(d.{dim_id}) AS id
  FROM raw r LEFT JOIN {dim} d
    ON {fold_sql('r.' + col)} = {fold_sql('d.' + dim_col)}
  GROUP BY r.seq)"""


_PAY_VALUE, _PAY_OK = _money_sql("r.current_comp_inr")
_DATE_OK = ("(" + _absent_sql("r.last_working_day") + " OR ("
            "regexp_full_match(r.last_working_day, "
            "'[0-9]{4}-[0-9]{2}-[0-9]{2}') AND "
            "TRY_CAST(r.last_working_day AS DATE) IS NOT NULL))")
_FLAG = "lower(trim(r.active))"

EMPLOYEE_CHECKS_SQL = f"""
WITH raw AS (SELECT DISTINCT seq, name, role_name, location_name,
                    years_of_experience, active, current_comp_inr,
                    last_working_day FROM raw_employees),
{_match_sql('rm', 'role_name', 'job_roles', 'role_name', 'role_id')},
{_match_sql('lm', 'location_name', 'locations', 'location_name',
            'location_id')}
SELECT r.seq, r.name, CAST(rm.id AS INTEGER) AS role_id,
       CAST(lm.id AS INTEGER) AS location_id, r.years_of_experience,
       CASE WHEN {_absent_sql('r.active')} THEN NULL
            WHEN {_FLAG} IN ('1', 'true') THEN true
            WHEN {_FLAG} IN ('0', 'false') THEN false END AS active,
       {_PAY_VALUE} AS current_comp_inr,
       CASE WHEN NOT {_absent_sql('r.last_working_day')} AND {_DATE_OK}
            THEN TRY_CAST(r.last_working_day AS DATE) END AS last_working_day,
       r.name IS NULL AS null_name,
       coalesce(length(r.name) > 255, false) AS long_name,
       rm.n <> 1 AS unknown_role,
       lm.n <> 1 AS unknown_location,
       coalesce(length(r.years_of_experience) > 10, false) AS long_band,
       NOT ({_absent_sql('r.active')}
            OR {_FLAG} IN ('1', '0', 'true', 'false')) AS bad_active,
       NOT {_PAY_OK} AS bad_pay,
       NOT {_DATE_OK} AS bad_date
FROM raw r JOIN rm USING (seq) JOIN lm USING (seq)
"""

_EMPLOYEE_REASONS = ("null_name", "long_name", "unknown_role",
                     "unknown_location", "long_band", "bad_active",
                     "bad_pay", "bad_date")


def _accepted_where(reasons) -> str:
    return " AND ".join(f"NOT {r}" for r in reasons)


def _rejects_sql(checks_sql: str, reasons) -> str:
    parts = [f"SELECT seq, '{r}' AS reason FROM c WHERE {r}"
             for r in reasons]
    return f"WITH c AS ({checks_sql})\n" + "\nUNION ALL ".join(parts)


LOAD_EMPLOYEES_SQL = f"""
SELECT row_number() OVER (ORDER BY seq) AS employee_id, seq, name, role_id,
       location_id, years_of_experience, active, current_comp_inr,
       last_working_day
FROM ({EMPLOYEE_CHECKS_SQL}) c WHERE {_accepted_where(_EMPLOYEE_REASONS)}
"""

LOAD_EMPLOYEES_REJECTS_SQL = _rejects_sql(EMPLOYEE_CHECKS_SQL,
                                          _EMPLOYEE_REASONS)


def _rating_sql(col: str) -> tuple[str, str]:
    num = (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]+') "
           f"THEN TRY_CAST(trim({col}) AS INTEGER) END)")
    ok = f"({_absent_sql(col)} OR coalesce({num} BETWEEN 1 AND 5, false))"
    value = (f"CASE WHEN NOT {_absent_sql(col)} AND {num} BETWEEN 1 AND 5 "
             f"THEN {num} END")
    return value, ok


_SELF_VALUE, _SELF_OK = _rating_sql("r.self_rating_l3q")
_MGR_VALUE, _MGR_OK = _rating_sql("r.manager_rating_l3q")

RATING_CHECKS_SQL = f"""
WITH raw AS (SELECT DISTINCT seq, name, self_rating_l3q, manager_rating_l3q
             FROM raw_ratings),
en AS (SELECT {fold_sql('name')} AS k, count(*) AS n,
              min(employee_id) AS id FROM employees GROUP BY 1)
SELECT r.seq, en.id AS employee_id, {_SELF_VALUE} AS self_rating_l3q,
       {_MGR_VALUE} AS manager_rating_l3q,
       r.name IS NULL AS null_name,
       r.name IS NOT NULL AND coalesce(en.n, 0) = 0 AS no_match,
       coalesce(en.n, 0) >= 2 AS ambiguous_name,
       NOT {_SELF_OK} AS bad_self_rating,
       NOT {_MGR_OK} AS bad_manager_rating
FROM raw r LEFT JOIN en ON {fold_sql('r.name')} = en.k
"""

_RATING_REASONS = ("null_name", "no_match", "ambiguous_name",
                   "bad_self_rating", "bad_manager_rating")

LOAD_RATINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY seq) AS rating_id, seq, employee_id,
       self_rating_l3q, manager_rating_l3q
FROM ({RATING_CHECKS_SQL}) c WHERE {_accepted_where(_RATING_REASONS)}
"""

LOAD_RATINGS_REJECTS_SQL = _rejects_sql(RATING_CHECKS_SQL, _RATING_REASONS)

_AMOUNT_VALUE, _AMOUNT_OK = _money_sql("r.average_compensation_inr")

BENCHMARK_CHECKS_SQL = f"""
WITH raw AS (SELECT DISTINCT seq, role_name, location_name,
                    average_compensation_inr FROM raw_benchmarks),
{_match_sql('rm', 'role_name', 'job_roles', 'role_name', 'role_id')},
{_match_sql('lm', 'location_name', 'locations', 'location_name',
            'location_id')}
SELECT r.seq, CAST(rm.id AS INTEGER) AS role_id,
       CAST(lm.id AS INTEGER) AS location_id,
       {_AMOUNT_VALUE} AS average_compensation_inr,
       rm.n <> 1 AS unknown_role, lm.n <> 1 AS unknown_location,
       NOT {_AMOUNT_OK} AS bad_amount
FROM raw r JOIN rm USING (seq) JOIN lm USING (seq)
"""

_BENCHMARK_REASONS = ("unknown_role", "unknown_location", "bad_amount")

LOAD_BENCHMARKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS benchmark_id,
       seq, role_id, location_id, average_compensation_inr
FROM ({BENCHMARK_CHECKS_SQL}) c WHERE {_accepted_where(_BENCHMARK_REASONS)}
"""

LOAD_BENCHMARKS_REJECTS_SQL = _rejects_sql(BENCHMARK_CHECKS_SQL,
                                           _BENCHMARK_REASONS)

APPEND_NEW_HIRES_SQL = f"""
WITH n AS ({LOAD_EMPLOYEES_SQL}),
m AS (SELECT max(employee_id) AS top FROM employees)
SELECT employee_id, name, role_id, location_id, years_of_experience, active,
       current_comp_inr, last_working_day FROM employees
UNION ALL
SELECT m.top + n.employee_id, n.name, n.role_id, n.location_id,
       n.years_of_experience, n.active, n.current_comp_inr,
       n.last_working_day
FROM n, m
"""

APPEND_NEW_RATINGS_SQL = f"""
WITH n AS ({LOAD_RATINGS_SQL}),
m AS (SELECT max(rating_id) AS top FROM employee_ratings)
SELECT rating_id, employee_id, self_rating_l3q, manager_rating_l3q
FROM employee_ratings
UNION ALL
SELECT m.top + n.rating_id, n.employee_id, n.self_rating_l3q,
       n.manager_rating_l3q
FROM n, m
"""

BUILD_LOCATION_DIMENSION_SQL = f"""
WITH s AS (SELECT location_name, min(seq) AS first_seq, count(*) AS raw_rows
           FROM raw_employees WHERE location_name IS NOT NULL GROUP BY 1),
g AS (SELECT {fold_sql('location_name')} AS k,
             arg_min(location_name, first_seq) AS location_name,
             min(first_seq) AS first_seq, sum(raw_rows) AS raw_rows
      FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER)
         AS location_id,
       location_name, first_seq, CAST(raw_rows AS BIGINT) AS raw_rows
FROM g
"""


def _unknown_sql(source: str, column: str, dim: str, dim_col: str) -> str:
    return f"""
SELECT '{source}' AS source_table, '{column}' AS column_name,
       {column} AS value, count(DISTINCT seq) AS occurrences
FROM {source} r
WHERE {column} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {dim} d
  WHERE {fold_sql('d.' + dim_col)} = {fold_sql('r.' + column)})
GROUP BY {column}"""


UNKNOWN_DIMENSION_NAMES_SQL = "\nUNION ALL".join(
    _unknown_sql(s, c, d, c)
    for s in ("raw_employees", "raw_benchmarks")
    for c, d in (("role_name", "job_roles"),
                 ("location_name", "locations")))
