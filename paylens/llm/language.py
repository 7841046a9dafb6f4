"""Language identification with multinomial naive Bayes.

A language is described by how often each hashed character n-gram occurs in
its training texts. The n-grams of all training documents are counted on the
executors; what reaches the driver is one number per language and bucket. The
log-probability matrix is broadcast, and texts are scored in numpy batches.

Languages are handled in blocks of bounded size. Usually there is one; a ``lang``
column with thousands of values takes one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .ngrams import hashed_ngrams
from .words import held_out, text_slices

SIZES = (2, 3)
BUCKETS = 1 << 15
# Languages per block; the broadcast matrix of 128 takes 32 MB.
BLOCK_LANGUAGES = 128
SLICE_BYTES = 1 << 20
# Scoring holds a number for each character and language of a slice.
SCORED_BYTES = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageBlock:
    """``log_probs[size]`` is a (bucket, language) matrix per n-gram size."""

    languages: list[str]
    log_prior: np.ndarray
    log_probs: np.ndarray

    def log_scores(self, texts: list[str]) -> np.ndarray:
        """Log-probability of each text together with each language."""
        starts, ids = hashed_ngrams(texts, SIZES, BUCKETS)
        total = np.tile(self.log_prior, (len(texts), 1))
        for table, of_size in zip(self.log_probs, ids):
            if len(texts) > 1:
                total += np.add.reduceat(table[of_size], starts, axis=0,
                                         dtype=np.float64)
                continue
            for first in range(0, len(of_size), SCORED_BYTES):
                total += table[of_size[first:first + SCORED_BYTES]].sum(
                    axis=0, dtype=np.float64)
        return total


@dataclass
class LanguageModel:
    """``texts`` is the number of training texts per language, ``counts`` has
    the n-grams of each ``lang`` and ``bucket``."""

    texts: dict[str, int]
    counts: DataFrame

    def blocks(self) -> Iterator[LanguageBlock]:
        languages = sorted(self.texts)
        everything = sum(self.texts.values())
        for first in range(0, len(languages), BLOCK_LANGUAGES):
            own = languages[first:first + BLOCK_LANGUAGES]
            table = self.counts.where(
                F.col("lang").isin(own) & (F.col("bucket") >= 0)).toArrow()
            places = {lang: place for place, lang in enumerate(own)}
            seen = np.full((len(SIZES) * BUCKETS, len(own)), 0.5)
            seen[table.column("bucket").to_numpy(),
                 [places[name] for name in table.column("lang").to_pylist()]
                 ] += table.column("n").to_numpy()
            seen = seen.reshape(len(SIZES), BUCKETS, len(own))
            yield LanguageBlock(
                own, np.log([self.texts[lang] / everything for lang in own]),
                np.log(seen / seen.sum(axis=1, keepdims=True))
                .astype(np.float32))


def _count_batches(batches):
    """Counts of one task: (lang, bucket, n); bucket -1 counts texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        column = batch.column("text")
        for first, end in text_slices(column, SLICE_BYTES):
            texts = [text.lower() for text
                     in column.slice(first, end - first).to_pylist()]
            starts, ids = hashed_ngrams(texts, SIZES, BUCKETS)
            stops = [*starts[1:], len(ids[0])]
            for row, lang in enumerate(langs[first:end]):
                own = totals.setdefault(
                    lang, np.zeros(1 + len(SIZES) * BUCKETS, np.int64))
                own[0] += 1
                for place, of_size in enumerate(ids):
                    at = 1 + place * BUCKETS
                    own[at:at + BUCKETS] += np.bincount(
                        of_size[starts[row]:stops[row]], minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used - 1),
             pa.array(counts[used])], names=["lang", "bucket", "n"])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of every row where both are given."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "text", "lang")
    checkpoint_root(docs.sparkSession)
    counts = (known.mapInArrow(_count_batches,
                               "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .checkpoint())
    return LanguageModel({row.lang: row.n for row in
                          counts.where("bucket = -1").collect()}, counts)


def _score_block(rows: DataFrame, block: LanguageBlock) -> DataFrame:
    """``rows`` with the best language so far (``lang_pred``), its
    log-probability ``best`` and that of all languages so far, ``every``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def score_batches(batches):
        block = shared.value
        for batch in batches:
            column = batch.column("text")
            labels = batch.column("lang_pred").to_pylist()
            best, every = (np.array(batch.column(name)) for name in
                           ("best", "every"))
            for first, end in text_slices(column, SCORED_BYTES):
                texts = column.slice(first, end - first).to_pylist()
                total = block.log_scores([(text or "").lower()
                                          for text in texts])
                own, top = total.argmax(axis=1), total.max(axis=1)
                every[first:end] = np.logaddexp(every[first:end], top + np.log(
                    np.exp(total - top[:, None]).sum(axis=1)))
                for row in np.flatnonzero(top > best[first:end]).tolist():
                    if texts[row]:
                        labels[first + row] = block.languages[own[row]]
                        best[first + row] = top[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), column, pa.array(labels, pa.string()),
                 pa.array(best), pa.array(every)], names=batch.schema.names)

    return rows.mapInArrow(score_batches, rows.schema)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (posterior probability) per
    row. Null texts, texts without a letter, and every text when the model
    knows no language, are ``und`` with score 0."""
    has_letter = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    nothing = F.lit(float("-inf"))
    rows = docs.select("doc_id", has_letter.alias("text"),
                       F.lit(UNKNOWN).alias("lang_pred"),
                       nothing.alias("best"), nothing.alias("every"))
    for number, block in enumerate(model.blocks()):
        # Only one block at a time is held by the executors.
        rows = _score_block(rows.checkpoint() if number else rows, block)
    known = F.col("best") > nothing
    return rows.select("doc_id", "lang_pred", F.when(
        known, F.exp(F.col("best") - F.col("every"))).otherwise(0.0)
        .alias("score"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four of five
    folds of ``documents``; ``held_out`` marks the fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
        "score")
