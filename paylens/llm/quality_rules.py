"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned choice of rules)
is applied later with a bitwise AND, and the effect of leaving a rule out is
computed from the bits without reading a text again. Everything runs on
built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACED_WORD

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named failure condition, an SQL expression over the measurements."""

    name: str
    fails: str


# A rule's place in the list is its bit. Append new rules; never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words AND n_symbols > 0"),
    Rule("shouting", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 40 * n_words"),
)

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "shouting",
           "repeated_lines", "long_words"),
}


def rule_mask(names) -> int:
    """The bits of the named rules."""
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per row of ``docs`` (``doc_id``, ``text``).

    ``n_repeat_words`` counts the words covered by three-word windows that
    occur at least twice in the text. Windows are compared by a 64-bit hash
    seeded word by word. A null text measures as an empty one; other columns
    of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
        .alias("words"),
        F.filter(F.split("text", "\n"),
                 lambda line: line.rlike(SPACED_WORD)).alias("lines"))
    windows = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long")
        .alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long")
        .alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
        .alias("n_dup_lines"),
        F.expr("""
            CASE WHEN size(words) > 3 THEN transform(
                sequence(0, size(words) - 3),
                i -> xxhash64(words[i], words[i + 1], words[i + 2]))
            END""").alias("hashes"))
    # Only texts that repeat a window pay for sorting.
    placed = windows.withColumn("placed", F.expr("""
        CASE WHEN size(array_distinct(hashes)) < size(hashes)
        THEN sort_array(transform(hashes, (h, i) -> struct(h, i))) END"""))
    repeats = placed.drop("hashes").withColumn("repeats", F.expr("""
        sort_array(transform(filter(placed, (x, k) ->
            (k > 0 AND placed[k - 1].h = x.h)
            OR (k < size(placed) - 1 AND placed[k + 1].h = x.h)), x -> x.i))
        """)).drop("placed")
    return repeats.withColumn("n_repeat_words", F.expr("""
        coalesce(aggregate(
            transform(repeats, (p, k) -> CASE
                WHEN k = size(repeats) - 1 THEN 3L
                ELSE least(3L, CAST(repeats[k + 1] - p AS BIGINT)) END),
            0L, (total, n) -> total + n), 0L)""")).drop("repeats")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document with ``failures``, the bit mask of
    the rules that it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(0)
            for place, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total.cast("long"))


def rejected(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` documents and
    ``n_only``, those that no other rule of the policy rejects."""
    mask = rule_mask(POLICIES[policy])
    names = [rule.name for rule in RULES if rule.name in POLICIES[policy]]
    caught = F.col("failures").bitwiseAND(F.lit(mask))
    # Equal masks are counted once: at most 2 ** rules rows leave a task.
    masks = rows.groupBy(caught.alias("mask")).count()
    sums = []
    for name in names:
        bit = rule_mask([name])
        sums.append(F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0,
                                    F.col("count"))), F.lit(0))
            .alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("mask") == bit, F.col("count"))),
                       F.lit(0)).alias("n_only")))
    return masks.agg(F.array(*sums).alias("rules")).select(
        F.inline("rules"))


def quality_rules(spark: SparkSession, folder: str,
                  policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and the policy's verdict per document of
    ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", rejected("base").alias("base_failed"),
        (~rejected("base") & ~rejected(policy)).alias("kept"), "failures")
