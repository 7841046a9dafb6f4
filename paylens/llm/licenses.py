"""License notices in documents.

Two findings are combined. Fixed phrases are located word by word. Notices
that were reworded, cut or extended are found by an exact set-similarity join
between the lines of the documents and notice templates: a line matches when
it holds at least ``CONTAINMENT`` of a template's distinct words close together
(``SPREAD``). Notices that are wrapped over several lines are found in
overlapping runs of words that cross line breaks. Everything runs on built-in
expressions.

The join orders template words by how rare they are in the corpus. A line that
matches must hold one of the template's rarest words (its prefix), so only
lines with such a word are taken apart; the length and positional filters drop
most of the rest before words are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import PLAIN_WORD, PLAIN_WORD_ANY_CASE

CONTAINMENT = 0.8
# The words that count stand no farther apart than this many template lengths.
SPREAD = 2

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notice wordings by label; words as the plain-word pattern takes them.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or "
            "without modification are permitted"),
    ("cc-by-4.0", "licensed under cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person "
            "obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license"),
    ("public-domain", "released into the public domain"),
)

# Notices that exist in variants or share their wording with others: the notice
# of which a label is a variant, and the word that tells the label apart.
VARIANTS = {
    "apache-2.0": ("apache", "apache"),
    "cc-by-4.0": ("cc", "cc"),
    "cc-by-nc-4.0": ("cc", "nc"),
    "cc-by-sa-4.0": ("cc", "sa"),
    "gpl-3.0": ("gnu", "gnu"),
    "lgpl": ("gnu", "lesser"),
    "mit": ("mit", "mit"),
    "mpl-2.0": ("mozilla", "mozilla"),
    "public-domain": ("domain", "domain"),
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _either(phrases) -> str:
    """A pattern for any of the phrases as whole words, in any case."""
    wording = "|".join(GAP.join(phrase.split()) for phrase in phrases)
    return f"(?i)(?<!{LETTER})(?:{wording})(?!{LETTER})"


def _plain_words(text):
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER),
                                F.lit(PLAIN_WORD), F.lit(0))


def _runs(text, longest: int):
    """Runs of ``3 * longest`` words that cross a line break, one starting
    every ``longest`` words: a notice of twice that length lies whole in one."""
    word = f"(?:{PLAIN_WORD_ANY_CASE}+{GAP[:-1]}*+)"
    pattern = f"(?=({word}{{1,{3 * longest}}})){word}{{1,{longest}}}"
    return F.when(F.contains(text, F.lit("\n")), F.filter(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)),
        lambda run: F.contains(run, F.lit("\n")))).otherwise(
        F.expr("CAST(array() AS ARRAY<STRING>)"))


def template_words(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """Every distinct word of every template with its place in the global
    order, rarest in ``docs`` first: ``template``, ``label``, ``word``,
    ``place`` (from 0), ``n_template`` words and the ``needed`` overlap.

    Word frequencies count all lines of all documents. The result has one row
    per template word, whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    rows = [(number, label, word) for number, (label, wording)
            in enumerate(templates) for word in sorted(set(wording.split()))]
    words = spark.createDataFrame(rows, "template int, label string, word string")
    vocabulary = sorted({word for _, _, word in rows})
    seen = (docs.select(F.explode(F.regexp_extract_all(
                "text", F.lit(_either(vocabulary)), F.lit(0))).alias("word"))
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).count())
    own = W.partitionBy("template")
    n_words = F.count(F.lit(1)).over(own)
    return (words.join(seen, "word", "left").select(
        "template", "label", "word",
        (F.row_number().over(own.orderBy(
            F.coalesce("count", F.lit(0)), "word")) - 1).alias("place"),
        n_words.alias("n_template")))


def matching_notices(docs: DataFrame, templates=TEMPLATES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label``, ``score`` of all templates that the
    document contains; ``score`` is the share of the template's words. The hash
    of the text keeps rows apart that share a ``doc_id``.

    Of the variants of one notice, a line is labelled by the one it holds most
    of (several, if equal). A template without the word that tells it apart
    counts only in a line that holds no other template to a larger share: its
    words may be those of the other notice.
    """
    spark = docs.sparkSession
    # At most one row per template word: small by construction.
    rows = template_words(docs, templates).collect()
    needed = {row.template: math.ceil(containment * row.n_template - 1e-9)
              for row in rows}
    prefix = {row.word for row in rows
              if row.place <= row.n_template - needed[row.template]}
    marked = {row.template for row in rows
              if row.word == VARIANTS.get(row.label, ("", ""))[1]}
    ordered = F.broadcast(spark.createDataFrame(
        [(*row, needed[row.template],
          *((VARIANTS[row.label][0], row.word == VARIANTS[row.label][1])
            if row.template in marked else (f"{row.template}", True)))
         for row in rows],
        "template int, label string, word string, place int, "
        "n_template long, needed int, notice string, tells boolean"))
    longest = max(len(wording.split()) for _, wording in templates)
    has_prefix = _either(sorted(prefix))
    lines = (docs.where(F.col("text").rlike(has_prefix))
             .select("doc_id", F.xxhash64("text").alias("text_hash"),
                     F.posexplode(F.concat(
                         F.split("text", "\n"),
                         _runs(F.col("text"), longest)))
                     .alias("line", "block"))
             .where(F.col("block").rlike(has_prefix))
             .select("doc_id", "text_hash", "line",
                     F.contains("block", F.lit("\n")).alias("crosses"),
                     _plain_words(F.col("block")).alias("words"))
             .where(F.size("words") >= min(needed.values())))
    line = ["doc_id", "text_hash", "line"]
    # The words of the template from here on, as far as the spread allows.
    near = (W.partitionBy(*line, "template")
            .orderBy(F.col("at") / F.col("n_template"))
            .rangeBetween(0, SPREAD))
    shared = (lines.select(*line, "crosses", F.size("words").alias("n_block"),
                           F.posexplode("words").alias("at", "word"))
              .join(ordered, "word")
              .where(F.col("n_block") >= F.col("needed"))
              .select("*", F.size(F.collect_set("word").over(near))
                      .alias("overlap"), F.max("tells").over(near)
                      .alias("told"), F.min("place").over(near)
                      .alias("first_place"))
              # The rarest shared word bounds how many can follow it.
              .where(F.col("n_template") - F.col("first_place")
                     >= F.col("needed"))
              .where(F.col("overlap") >= F.col("needed"))
              .groupBy(*line, "crosses", "template", "label", "n_template",
                       "notice")
              .agg(F.max("overlap").alias("overlap"),
                   F.max("told").alias("told")))
    scored = shared.withColumn("score", F.col("overlap") / F.col("n_template"))
    best = F.max("score").over(W.partitionBy(*line))
    best_variant = F.max("score").over(W.partitionBy(*line, "notice"))
    # A run may cut a notice in two, so what it lacks says nothing.
    return (scored.withColumn("best", best)
            .withColumn("best_variant", best_variant)
            .where((F.col("told") & (F.col("score") == F.col("best_variant")))
                   | (~F.col("crosses") & (F.col("score") == F.col("best"))))
            .groupBy("doc_id", "text_hash", "label")
            .agg(F.max("score").alias("score")))


def scan_phrases(docs: DataFrame, phrases=PHRASES) -> DataFrame:
    """Places where a phrase's words stand consecutively, per document:
    ``text_hash``, ``n_words``, ``n_base`` places, ``first_word`` and
    ``last_word`` (smallest and largest start, null without a place) and
    ``base_labels`` (array)."""
    # Only texts that hold a phrase are taken apart into words.
    words = F.when(F.col("text").rlike(_either(phrases)),
                   _plain_words(F.col("text")))
    found = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(PLAIN_WORD_ANY_CASE)), F.lit(0))
        .cast("long").alias("n_words"), words.alias("words"))
    places = []
    for number, phrase in enumerate(phrases):
        same = " AND ".join(f"get(words, i + {k}) = '{word}'"
                            for k, word in enumerate(phrase.split()))
        found = found.withColumn(f"at_{number}", F.expr(
            "CASE WHEN words IS NOT NULL THEN filter("
            f"sequence(0, size(words) - 1), i -> {same}) "
            "ELSE CAST(array() AS ARRAY<INT>) END"))
        places.append(f"at_{number}")
    labels = F.array_compact(F.array(*[
        F.when(F.size(place) > 0, F.lit(label))
        for place, label in zip(places, phrases.values())]))
    starts = F.concat(*places)
    return found.select(
        "doc_id", "text_hash", "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.sort_array(F.array_distinct(labels)).alias("base_labels"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases, labels and the best template containment of every document.

    Null and empty texts have no words and no labels. Rows that share a
    ``doc_id`` are labelled by their own text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text")
    notices = (matching_notices(docs)
               .groupBy(F.col("doc_id").alias("found_in"), "text_hash")
               .agg(F.collect_set("label").alias("found"),
                    F.max("score").alias("best")))
    base = scan_phrases(docs)
    joined = base.join(notices, F.col("doc_id").eqNullSafe(F.col("found_in"))
                       & (base["text_hash"] == notices["text_hash"]), "left")
    every = F.concat("base_labels", F.coalesce(
        "found", F.expr("CAST(array() AS ARRAY<STRING>)")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(every)), ",")
        .alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
