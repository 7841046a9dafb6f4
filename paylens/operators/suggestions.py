"""Roster names for refused ratings whose name matches nobody.

A misspelt name is usually one letter away from the right one. Two texts are
within one edit exactly when they are equal after at most one character is taken
out of each, so names meet on hashes of their shortened forms instead of being
compared with the whole roster. Very long names meet on halves, one of which an
edit leaves as it is.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.collation import (attach_matches, fold_sql,
                                         names_equal)
from paylens.operators.rehires import evenly_spaced
from paylens.session import checkpoint_root
from paylens.sources.tables import HRTables

# Up to this length (and one more) a name meets others on shortened forms.
SHORT_NAME = 64


def plain_letters(names: DataFrame) -> tuple[str, str, dict[str, str]]:
    """How to write the characters of ``name`` so that case and accents are
    gone: two texts for ``translate`` and the letters that stand for two others
    (``ß``: ``ss``). The collation itself decides which are equal.

    At most one row per Unicode character reaches the driver. Characters that
    equal three or more others stay as they are.
    """
    spark = names.sparkSession
    letters = (names.select(F.explode(F.regexp_extract_all(
                   "name", F.lit("(?s)."), F.lit(0))).alias("letter"))
               .union(spark.createDataFrame([(c,) for c in ascii_lowercase],
                                            "letter string"))
               .distinct().checkpoint())
    pairs = spark.createDataFrame(
        [("",)] + [(a + b,) for a in ascii_lowercase for b in ascii_lowercase],
        "plain string")
    plain = letters.select(F.col("letter").alias("plain")).union(pairs)
    # Nothing comes before any letter, a single one before a pair.
    rows = (letters.join(plain, names_equal("letter", "plain"))
            .groupBy("letter")
            .agg(F.min(F.struct(F.length("plain"), "plain")).plain
                 .alias("single"),
                 F.max(F.struct(F.length("plain"), "plain")).plain
                 .alias("longest"))
            .orderBy("letter").collect())
    double = {row.letter: row.longest for row in rows if len(row.longest) > 1}
    # ``translate`` drops the characters that have no counterpart.
    single = sorted((row for row in rows if row.letter not in double),
                    key=lambda row: not row.single)
    return ("".join(row.letter for row in single),
            "".join(row.single for row in single), double)


def written_plainly(name: Column, letters: tuple[str, str, dict[str, str]]
                    ) -> Column:
    """``name`` with the replacements of ``plain_letters``, evenly spaced."""
    before, after, double = letters
    for letter, pair in double.items():
        name = F.replace(name, F.lit(letter), F.lit(pair))
    return evenly_spaced(F.translate(name, before, after))


def _meeting_keys(plain: str) -> Column:
    """Hashes of which two texts within one edit share at least one."""
    return F.expr(f"""array_distinct(concat(
        CASE WHEN length({plain}) <= {SHORT_NAME + 1} THEN transform(
            sequence(0, length({plain})), i -> xxhash64(concat(
                left({plain}, greatest(i - 1, 0)),
                substring({plain}, i + 1)))) ELSE array() END,
        CASE WHEN length({plain}) > {SHORT_NAME} THEN flatten(transform(
            array(length({plain}) DIV 2, (length({plain}) - 1) DIV 2),
            half -> array(xxhash64('first', left({plain}, half)),
                          xxhash64('last', right({plain}, half)))))
            ELSE array() END))""")


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_text``, ``right_text`` and ``edits`` for all pairs of distinct
    texts (column ``plain``) that differ by at most one character."""
    sides = [side.select("plain").distinct()
             .select(F.col("plain").alias(name),
                     F.explode(_meeting_keys("plain")).alias("_key"))
             for side, name in ((left, "left_text"), (right, "right_text"))]
    edits = F.levenshtein("left_text", "right_text", 1)
    return (sides[0].join(sides[1], "_key")
            .select("left_text", "right_text", edits.alias("edits"))
            .where("edits >= 0").distinct())


def suggest_rating_names(hr: HRTables) -> DataFrame:
    """Roster names within one edit of each refused name, as stored.

    Case, accents and additional spaces do not count as edits.
    ``rating_rows`` counts the ratings delivered under the refused name;
    ``matching_employees`` those who bear the suggested one, so a corrected
    rating loads where that is 1.
    """
    checkpoint_root(hr.spark)
    delivered = (hr.raw_ratings.where(F.col("name").isNotNull())
                 .groupBy("name")
                 .agg(F.count_distinct("seq").alias("rating_rows")))
    refused = (attach_matches(delivered, [
        ("name", hr.employees, "name", "employee_id", "employee")])
        .where("employee_matches = 0").select("name", "rating_rows"))
    roster = hr.employees.select("name").distinct()
    letters = plain_letters(refused.select("name").union(roster))
    plain = written_plainly(F.col("name"), letters).alias("plain")
    refused = refused.select("*", plain).checkpoint()
    roster = roster.select("*", plain)
    suggested = (within_one_edit(refused, roster)
                 .join(refused.select(F.col("name").alias("raw_name"),
                                      F.col("plain").alias("left_text"),
                                      "rating_rows"), "left_text")
                 .join(roster.select(F.col("name").alias("suggested_name"),
                                     F.col("plain").alias("right_text")),
                       "right_text").checkpoint())
    return (attach_matches(suggested, [
        ("suggested_name", hr.employees, "name", "employee_id", "employee")])
        .select("raw_name", "suggested_name", "edits", "rating_rows",
                F.col("employee_matches").alias("matching_employees")))


SUGGEST_RATING_NAMES_SQL = f"""
WITH roster AS (
  SELECT name, {fold_sql('name')} AS known, count(*) AS employees
  FROM employees GROUP BY name),
bearers AS (
  SELECT known, sum(employees)::BIGINT AS employees FROM roster GROUP BY known),
refused AS (
  SELECT name, count(DISTINCT seq) AS rating_rows FROM raw_ratings
  WHERE name IS NOT NULL AND {fold_sql('name')} NOT IN (
    SELECT known FROM bearers)
  GROUP BY name),
a AS (SELECT *, regexp_replace(trim({fold_sql('name')}, ' '), ' +', ' ', 'g')
             AS plain FROM refused),
b AS (SELECT *, regexp_replace(trim(known, ' '), ' +', ' ', 'g') AS plain
      FROM roster)
SELECT a.name AS raw_name, b.name AS suggested_name,
       levenshtein(a.plain, b.plain)::INT AS edits, a.rating_rows,
       bearers.employees AS matching_employees
FROM a JOIN b ON abs(length(a.plain) - length(b.plain)) <= 1
             AND levenshtein(a.plain, b.plain) <= 1
JOIN bearers USING (known)
"""
