"""Mixing sources to target weights by Pareto order sampling.

Each source gets a number of words to contribute. All of its documents are
taken as many whole times as fit into that target; the rest is filled by a
sample without replacement. Documents are ranked by random odds divided by
their inclusion odds and taken in that order until the source's quota of words
is used up, so the sample has a fixed size although its documents have unequal
chances: short fragments are picked less often.

Only one row per source and rank bin is ever ordered as a whole, so a source
that holds most of the corpus costs no more than partial sums. The decision
for a document then depends on its own columns and its source's row alone. Rows
with the same id rank equally; where the quota ends among them, each is taken by
its own draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .words import spaced_word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Texts much shorter than this are sampled less often.
SHORT_WORDS = 100
RANK_BINS = 4096
# Bytes that a source's row takes in a broadcast besides its name.
ROW_BYTES = 200
SEED = 11


def source_targets(sizes: DataFrame, weights=WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source.

    The words of all sources are shared out by weight (``weights`` repeat over
    the sources in code point order, null last). A target stops at
    ``max_copies`` times its source's size and the excess goes to the others
    by weight. Sources are ordered by how soon they reach that stop, which
    settles every target in one pass over one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * _preference()).alias("preferred"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sources.withColumn("weight", F.get(
        F.array(*[F.lit(float(weight)) for weight in weights]),
        place % len(weights))).withColumn(
            "stop", (max_copies * F.col("source_size")).cast("double"))
    by_stop = W.orderBy(F.col("stop") / F.col("weight"),
                        F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(W.unboundedPreceding, -1)
    after = by_stop.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    rest = listed.withColumn(
        "left", total - F.coalesce(F.sum("stop").over(before), F.lit(0.0))
    ).withColumn("stopped", F.col("stop") * F.sum("weight").over(after)
                 <= F.col("left") * F.col("weight"))
    free = ~F.col("stopped")
    level = (total - F.coalesce(
        F.sum(F.when(F.col("stopped"), F.col("stop"))).over(everything),
        F.lit(0.0))) / F.sum(F.when(free, F.col("weight"))).over(everything)
    return rest.select(
        "source", "source_size", "preferred",
        F.when(F.col("stopped"), F.col("stop"))
        .otherwise(level * F.col("weight")).alias("target"))


def _preference() -> Column:
    return F.col("size") / (F.col("size") + SHORT_WORDS)


def _rank() -> Column:
    """Place of a document in the sampling order, from 0 to 1: random odds
    over inclusion odds, put on a bounded scale."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 40))
               + 0.5) / float(1 << 40)
    chance = F.least(F.lit(1 - 1e-9), F.greatest(
        F.lit(1e-12), F.col("part") * _preference()))
    odds = uniform / (1 - uniform) * (1 - chance) / chance
    return odds / (1 + odds)


def plan_mix(sizes: DataFrame, weights=WEIGHTS,
             max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source that settles how often each document is taken.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The result adds to
    ``source_targets`` the ``whole`` copies of every document, ``part`` (the
    scale of inclusion chances), the last sampled document's ``cut_rank`` and
    ``cut_id``, and ``cut_share``, the share of the rows with that id to take.
    """
    size, target = F.col("source_size"), F.col("target")
    shares = F.when(size > 0, target / size).otherwise(0.0)
    whole = F.least(F.lit(max_copies), F.floor(shares + 1e-9))
    sources = source_targets(sizes, weights, max_copies).withColumn(
        "whole", whole.cast("long")).withColumn(
        "quota", F.greatest(F.lit(0.0), target - F.col("whole") * size)
    ).withColumn("part", F.when(F.col("preferred") > 0,
                                F.col("quota") / F.col("preferred"))
                 .otherwise(0.0))
    sources = sources.drop("preferred")
    ranked = with_source(sizes.where("size > 0"), sources).select(
        "source", "quota", "size", "doc_id", _rank().alias("rank"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    bins = ranked.groupBy("source", "quota", "bin").agg(
        F.sum("size").alias("words"))
    up_to = F.sum("words").over(W.partitionBy("source").orderBy("bin"))
    # The bin in which a source's quota runs out.
    last = (bins.withColumn("before", up_to - F.col("words"))
            .where((F.col("before") < F.col("quota"))
                   & (F.col("before") + F.col("words") >= F.col("quota")))
            .select(F.col("source").alias("cut_source"),
                    F.col("bin").alias("cut_bin"), "before"))
    same = (F.col("source").eqNullSafe(F.col("cut_source"))
            & (F.col("bin") == F.col("cut_bin")))
    order = W.partitionBy("source").orderBy("rank", "doc_id")
    # Rows of one id first become one row. It is taken if the quota reaches at
    # least its middle; of several rows, the share that fits is.
    cuts = (ranked.join(small_broadcast(last, "cut_source"), same)
            .groupBy("source", "quota", "before", "rank", "doc_id")
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
            .withColumn("room", F.col("quota") - F.col("before")
                        + F.col("size") - F.sum("size").over(order))
            .withColumn("share", F.when(
                F.col("rows") == 1,
                (F.col("room") >= F.col("size") / 2).cast("double"))
                .otherwise(F.least(F.lit(1.0), F.col("room") / F.col("size"))))
            .where("share > 0")
            .groupBy("source").agg(F.max(F.struct("rank", "doc_id", "share"))
                                   .alias("cut")))
    starts = last.select("cut_source", (F.col("cut_bin") / RANK_BINS)
                         .alias("bin_start"))
    cuts = cuts.withColumnRenamed("source", "source_of_cut")
    return (sources
            .join(starts, F.col("source").eqNullSafe(F.col("cut_source")),
                  "left")
            .join(cuts, F.col("source").eqNullSafe(F.col("source_of_cut")),
                  "left")
            .select("source", "source_size", "target", "whole", "part",
                    F.coalesce("cut.rank", "bin_start", F.lit(-1.0))
                    .alias("cut_rank"), F.col("cut.doc_id").alias("cut_id"),
                    F.coalesce("cut.share", F.lit(0.0)).alias("cut_share")))


def small_broadcast(sources: DataFrame, name: str) -> DataFrame:
    """``sources``, stored, and marked for broadcast if its measured size is
    within the session's limit. Documents then stay where they are, however
    many one source holds."""
    stored = sources.checkpoint()
    limit = (sources.sparkSession._jsparkSession.sessionState().conf()
             .autoBroadcastJoinThreshold())
    size = stored.agg(F.sum(F.coalesce(F.octet_length(name), F.lit(0))
                            + ROW_BYTES)).first()[0]
    return F.broadcast(stored) if (size or 0) <= limit else stored


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach each document's source row; a null source is a source too."""
    named = small_broadcast(sources, "source").withColumnRenamed(
        "source", "named_source")
    return docs.join(named, F.col("source").eqNullSafe(F.col("named_source")),
                     "left").drop("named_source")


def copies() -> Column:
    """How often the mix takes a document that carries its ``size`` and its
    source's row."""
    rank = _rank()
    tied = rank == F.col("cut_rank")
    # Null ids sort first.
    before = F.coalesce(F.col("doc_id") < F.col("cut_id"),
                        F.col("doc_id").isNull() & F.col("cut_id").isNotNull())
    last = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (
        F.rand(SEED) < F.col("cut_share"))
    sampled = (F.col("size") > 0) & (
        (rank < F.col("cut_rank")) | (tied & (before | last)))
    return F.col("whole") + sampled.cast("long")


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored so that the texts
    are counted once."""
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", "source", spaced_word_count(
        F.col("text")).alias("size")).checkpoint()


def mix(docs: DataFrame, weights=WEIGHTS,
        max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it.
    Documents without words follow their source's whole copies."""
    sources = plan_mix(word_sizes(docs), weights, max_copies)
    # Documents travel as one column, so none of theirs can clash.
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source",
                        spaced_word_count(F.col("text")).alias("size"))
    return with_source(sized, sources).withColumn("copies", copies()).where(
        "copies > 0").select("document", F.explode(F.sequence(
            F.lit(1), F.col("copies"))).alias("copy")).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from every document of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = word_sizes(docs)
    return with_source(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target",
        (copies() * F.col("size")).alias("taken"), "source")
