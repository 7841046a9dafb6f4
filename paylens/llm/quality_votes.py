"""Document quality by nearest-neighbour voting.

Labelled documents become latent-semantic vectors: weighted counts of hashed
character n-grams and of words that follow themselves, reduced by a truncated
singular value decomposition. Every document is compared with all labelled vectors by exact cosine products in
blocks, and its nearest neighbours vote with their similarity as weight.

The labelled vectors are a sample of at most ``MAX_EXAMPLES`` documents, the
ones with the smallest hashes of their id, so the broadcast model has a fixed
size limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .ngrams import hashed_ngrams
from .words import held_out, map_texts, text_slices

SIZES = (1, 2)
BUCKETS = 1 << 11
DIMENSIONS = 48
NEIGHBOURS = 15
MAX_EXAMPLES = 5000
SLICE_BYTES = 1 << 19
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """``projection`` maps term shares to latent dimensions;
    ``vectors`` are the labelled unit vectors and ``labels`` their 0 or 1."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def echoes(text: str) -> float:
    """Share of words that repeat the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / max(1, len(words))


def term_shares(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of each term's share, per kind."""
    starts, ids = hashed_ngrams(texts, SIZES, BUCKETS)
    lengths = np.diff(np.append(starts, len(ids[0])))
    row = np.repeat(np.arange(len(texts)) * BUCKETS, lengths)
    counts = np.concatenate(
        [np.bincount(row + of_size, minlength=len(texts) * BUCKETS)
         .reshape(len(texts), BUCKETS) for of_size in ids], axis=1)
    shares = counts / np.maximum(lengths, 1)[:, None]
    repeated = np.array([[echoes(text)] for text in texts])
    return np.sqrt(np.hstack([shares, repeated]), dtype=np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _share_batches(batches):
    for batch in batches:
        column = batch.column("text")
        for first, end in text_slices(column, SLICE_BYTES):
            rows = term_shares(column.slice(first, end - first).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, end - first),
                 pa.array([row.astype(np.float16).tobytes() for row in rows],
                          pa.binary())], names=["label", "shares"])


def train(docs: DataFrame, labels: DataFrame,
          max_examples: int = MAX_EXAMPLES) -> QualityModel | None:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``label`` 0 or 1). None if no labelled document has a text."""
    chosen = (labels.where("label IS NOT NULL")
              .select(F.col("doc_id").alias("labelled"),
                      F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label")
              .limit(max_examples))
    labelled = docs.where("text != ''").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    examples = map_texts(labelled.select("label", "text"), _share_batches,
                         "label int, shares binary").toArrow()
    if not examples.num_rows:
        return None
    rows = [np.frombuffer(row.as_buffer(), np.float16)
            for row in examples.column("shares")]
    # The same model however rows arrive.
    order = np.lexsort(np.stack([row[:8] for row in rows], axis=1))
    own_labels = examples.column("label").to_numpy()[order].astype(np.float32)
    # The one large array of the training; it is changed in place.
    weighted = np.stack([rows[row] for row in order], dtype=np.float32)
    del rows, examples
    # Terms found in every document tell little, as in any tf-idf weighting.
    rarity = np.log((1 + len(weighted)) / (
        1 + np.count_nonzero(weighted, axis=0))) + 0.3
    weighted *= rarity
    weighted /= np.maximum(np.sqrt(np.einsum(
        "ij,ij->i", weighted, weighted)), 1e-9)[:, None]
    random = np.random.default_rng(7)
    basis = random.standard_normal(
        (min(DIMENSIONS + 10, *weighted.shape), weighted.shape[0]),
        dtype=np.float32) @ weighted
    for _ in range(3):
        basis = np.linalg.qr(basis.T)[0].T
        basis = (basis @ weighted.T) @ weighted
    basis = np.linalg.qr(basis.T)[0]
    _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
    axes = basis @ turned[:DIMENSIONS].T
    return QualityModel(
        (rarity[:, None] * axes).astype(np.float32),
        _unit(weighted @ axes).astype(np.float32),
        own_labels)


def vote(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Similarity-weighted share of good neighbours per text."""
    own = _unit(term_shares(texts) @ model.projection)
    near = min(NEIGHBOURS, len(model.labels))
    scores = []
    for first in range(0, len(own), 256):
        cosines = own[first:first + 256] @ model.vectors.T
        best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weights = np.maximum(np.take_along_axis(cosines, best, 1), 1e-6) ** 8
        scores.append((weights * model.labels[best]).sum(axis=1)
                      / weights.sum(axis=1))
    return np.clip(np.concatenate(scores), 0, 1).astype(np.float64)


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with a ``quality_score`` from 0 to 1. Null and empty texts,
    and all texts when there is no model, score 0. Other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = "quality_score"
    kept = [column for column in docs.columns if column != name]

    def score_batches(batches):
        model = shared.value
        for batch in batches:
            column, scores = batch.column("text"), np.zeros(batch.num_rows)
            for first, end in text_slices(column, SLICE_BYTES) if model else ():
                texts = column.slice(first, end - first).to_pylist()
                full = [row for row, text in enumerate(texts) if text]
                if full:
                    scores[[first + row for row in full]] = vote(
                        model, [texts[row] for row in full])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores)], names=[*kept, name])

    rows = docs.select(*kept)
    schema = StructType([*rows.schema.fields, StructField(name, DoubleType())])
    return map_texts(rows, score_batches, schema)


def train_on_labels(spark: SparkSession, folder: str) -> QualityModel | None:
    """The model learned from ``documents`` and ``labels`` outside the
    held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return train(docs.select("doc_id", "text"), labels.where(
        ~held_out(F.col("doc_id"))).select(
            "doc_id", F.col("quality").alias("label")))


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and the resulting class."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs.select("doc_id", "text"),
                   train_on_labels(spark, folder))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
