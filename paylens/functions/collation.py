"""Name matching under the Unicode root collation at primary strength.

Role, location and employee names typed by people differ in case and accents
(``VALDORA`` for ``Valdóra``, ``Sondervik`` for ``Søndervik``). Spark's
``UNICODE_CI_AI`` collation compares them the way the operational database
does: case and accents are ignored, spaces are significant.

Spark plans joins and groupings on collated keys as sort-merge joins and sort
aggregates, which compute collation keys for every comparison. Names made of
ASCII characters and accented Latin letters are therefore written plainly first
(``plain_name``) and matched as ordinary text; only names with other characters
are matched under the collation. The lookups here resolve the *distinct* names,
then attach the result to the big table with an exact-text join.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def folded(col: str | Column) -> Column:
    """``col`` under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, CI_AI)


def names_equal(left: str | Column, right: str | Column) -> Column:
    """True when two names are equal ignoring case and accents."""
    return folded(left) == folded(right)


def _plain_characters() -> dict[str, str]:
    """Latin letters and signs that the collation holds equal to one printable
    ASCII character, with that character."""
    plain = dict(zip("øØđĐłŁħĦ", "oOdDlLhH"))
    for code in range(0xA0, 0x2000):
        parts = unicodedata.normalize("NFKD", chr(code))
        base = "".join(c for c in parts if not unicodedata.combining(c))
        # Free-standing accents decompose to a space but do not equal it.
        if (len(base) == 1 and " " <= base <= "~"
                and (base != " " or parts == " ")):
            plain[chr(code)] = base
    return plain


PLAIN_CHARACTERS = _plain_characters()
# Accents written as characters of their own; the collation ignores them.
ACCENTS = "".join(map(chr, range(0x300, 0x363)))
PLAIN_PAIRS = {"ß": "ss", "æ": "ae", "Æ": "ae", "œ": "oe", "Œ": "oe"}


def plain_name(name: str | Column) -> Column:
    """``name`` in lower case without accents; null if it has characters that
    cannot be written in ASCII. Two names for which this is not null are equal
    under the collation exactly if their plain names are the same text."""
    name = F.col(name) if isinstance(name, str) else name

    def lowered(text: Column) -> Column:
        return F.when(text.rlike(r"\A[ -~]*\z"), F.lower(text))

    # ``translate`` drops the accents, which have no counterpart.
    written = F.translate(name, "".join(PLAIN_CHARACTERS) + ACCENTS,
                          "".join(PLAIN_CHARACTERS.values()))
    pairs = reduce(lambda text, item: F.replace(text, *map(F.lit, item)),
                   PLAIN_PAIRS.items(), written)
    return F.coalesce(lowered(name), lowered(written), lowered(pairs))


# Bytes that a resolved spelling takes in a broadcast besides its text.
SPELLING_OVERHEAD = 64


def fits_broadcast(hits: DataFrame) -> bool:
    """Whether the resolved spellings stay within the session's
    ``spark.sql.autoBroadcastJoinThreshold``, by their measured size."""
    limit = (hits.sparkSession._jsparkSession.sessionState().conf()
             .autoBroadcastJoinThreshold())
    size = hits.agg(F.sum(F.octet_length("_name")
                          + F.lit(SPELLING_OVERHEAD))).first()[0]
    return (size or 0) <= limit


class NameIndex(NamedTuple):
    """Lookup tables reduced to what ``attach_matches`` needs of them."""
    rows: DataFrame
    all_plain: bool


def _keyed(rows: DataFrame, name: str) -> DataFrame:
    """Add ``_key``, equal to ``name`` under the collation, and whether it is
    a plain name."""
    return (rows.withColumn("_written", plain_name(name))
            .withColumn("_key", F.coalesce("_written", name))
            .withColumn("_plain", F.col("_written").isNotNull())
            .drop("_written"))


def _all_plain(rows: DataFrame) -> bool:
    return rows.where(~F.col("_plain")).isEmpty()


def index_names(lookups) -> NameIndex:
    """Count the rows of each name in the dimensions of ``lookups`` (as in
    ``attach_matches``) and store the counts in the checkpoint folder. Pass the
    index on where several tables are resolved against the same dimensions."""
    parts = [_keyed(dim.where(F.col(name_col).isNotNull())
                    .select(F.col(name_col).alias("_name"),
                            F.col(id_col).cast("long").alias("_id")), "_name")
             .groupBy("_key", "_plain")
             .agg(F.count("_id").alias("_dim_rows"),
                  F.min("_id").alias("_dim_id"))
             .select(F.lit(i).alias("_dim_lookup"),
                     F.col("_key").alias("_dim_key"), "_plain", "_dim_rows",
                     "_dim_id")
             for i, (_column, dim, name_col, id_col, _prefix)
             in enumerate(lookups)]
    rows = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)
    return NameIndex(rows, _all_plain(rows))


def _matches(names: DataFrame, index: NameIndex) -> DataFrame:
    """``_matches`` and ``_match_id`` of each ``_name`` that is in the index."""
    found = ["_lookup", "_name", "_dim_rows", "_dim_id"]
    same_lookup = F.col("_lookup") == F.col("_dim_lookup")
    plain_names = names.where("_plain").drop("_plain")
    plain_rows = index.rows.where("_plain").drop("_plain")
    parts = [plain_names.join(plain_rows, same_lookup & (
        F.col("_key") == F.col("_dim_key"))).select(*found)]
    same = same_lookup & names_equal("_key", "_dim_key")
    if not _all_plain(names):
        parts.append(names.where(~F.col("_plain")).drop("_plain")
                     .join(index.rows.drop("_plain"), same).select(*found))
    if not index.all_plain:
        parts.append(plain_names.join(
            index.rows.where(~F.col("_plain")).drop("_plain"), same)
            .select(*found))
    return (reduce(DataFrame.unionByName, parts).groupBy("_lookup", "_name")
            .agg(F.sum("_dim_rows").alias("_matches"),
                 F.min("_dim_id").alias("_match_id")))


def attach_matches(df: DataFrame, lookups,
                   index: NameIndex | None = None) -> DataFrame:
    """Resolve several name columns of ``df`` against their dimensions.

    ``lookups`` is a list of ``(column, dim, dim_name_col, dim_id_col,
    prefix)``. For each, ``<prefix>_matches`` (dimension rows with an equal
    name, ignoring case and accents) and ``<prefix>_id`` (the smallest such
    id) are added; a null or unknown name gets 0 matches and a null id.
    ``index`` is the result of ``index_names`` for the same lookups.

    All lookups share one pass over ``df``: the distinct spellings of every
    column are resolved together, materialized once in the checkpoint folder
    and measured. Within Spark's size limit for broadcasts they are broadcast,
    so the big table is joined without being shuffled.
    """
    index = index or index_names(lookups)
    cells = F.array(*[F.struct(F.lit(i).alias("_lookup"),
                               F.col(column).alias("_name"))
                      for i, (column, *_rest) in enumerate(lookups)])
    names = (df.select(F.inline(cells)).where(F.col("_name").isNotNull())
             .distinct())
    names = _keyed(names, "_name").checkpoint(eager=True)
    hits = _matches(names, index).checkpoint(eager=True)
    small = fits_broadcast(hits)
    out = df
    for i, (column, _dim, _name_col, _id_col, prefix) in enumerate(lookups):
        found = hits.where(F.col("_lookup") == i).select(
            F.col("_name").alias("_hit"), "_matches", "_match_id")
        if small:
            found = F.broadcast(found)
        out = (out.join(found, out[column] == found["_hit"], "left")
               .withColumn(f"{prefix}_matches",
                           F.coalesce("_matches", F.lit(0)))
               .withColumn(f"{prefix}_id", F.col("_match_id"))
               .drop("_hit", "_matches", "_match_id"))
    return out


def fold_sql(expr: str) -> str:
    """DuckDB text of the same comparison key, for reference SQL in tests:
    lower case with accents removed (``ø`` has no decomposition, so it is
    mapped to ``o`` explicitly)."""
    return (f"lower(strip_accents(replace(replace({expr}, 'ø', 'o'), "
            f"'Ø', 'O')))")
