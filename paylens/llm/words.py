"""Word patterns and column helpers shared by the corpus operators.

Two kinds of words are used: *spaced words* are runs of characters other than
space and the control characters tab to carriage return; *plain words* are
runs of ASCII digits, lower-case ASCII letters and any character beyond ASCII,
taken after lower-casing A-Z only.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words found in text whose A-Z are not lower-cased yet.
PLAIN_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Lower-cases A-Z and leaves every other character alone.
LOWER_ASCII = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

LABEL_FOLDS = 5

# Texts that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def map_texts(texts: DataFrame, function, schema) -> DataFrame:
    """``texts.mapInArrow(function, schema)`` with small batches.

    Spark's own limit of 64 MB a batch counts several times per task: while
    the batch is filled, in the worker, and for the batches that come back.
    The lower limit is set on the session and stays in force there.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch",
                                str(BATCH_BYTES))
    return texts.mapInArrow(function, schema)


def spaced_word_count(text: Column) -> Column:
    """Number of spaced words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)),
                      F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % LABEL_FOLDS == 0


def text_slices(texts: pa.Array, max_bytes: int):
    """Row ranges ``(first, end)`` of an Arrow text column that hold at most
    ``max_bytes`` of text each; a longer text forms a range of its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield first, row
            first, total = row, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)
