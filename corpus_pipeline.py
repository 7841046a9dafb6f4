"""From raw documents to token files, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; all but
the last return the columns of ``documents``. ``run`` stores every stage's
result as Parquet and reads it back for the next, so a failed run can be
inspected and no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (decontamination, mixing, quality_votes, simhash,
                         token_files)
from paylens.session import job_output_dir, new_run_id


def reject_low_quality(spark: SparkSession, docs: DataFrame,
                       folder: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote down."""
    model = quality_votes.train_on_labels(spark, folder)
    return quality_votes.score(docs, model).where(
        F.col("quality_score") >= quality_votes.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame,
                         folder: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame,
                     folder: str) -> DataFrame:
    """Cut benchmark passages; drop documents that mostly consist of them."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    cleaned = decontamination.remove_items(
        docs, decontamination.build_automaton(items))
    return cleaned.withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame,
                folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame,
                 folder: str) -> DataFrame:
    """Write the token files and return where each document's ids lie."""
    return token_files.tokenize(docs, folder)


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    out = f"{job_output_dir(spark, 'corpus', folder)}/{new_run_id()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
