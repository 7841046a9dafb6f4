"""Whitening of embeddings: uncorrelated components of equal variance.

Corpora hold many copies of the same vector. Equal vectors are therefore grouped
first, and everything after that works on distinct vectors: their covariance,
with each vector weighted by its number of copies (or by one), and the whitening
itself. The whitened vectors are then joined back to the rows.

Entries are compared on a fixed grid of ``STEPS`` steps a unit. Grid values are
whole numbers, so sums over them are exact in any order. Products are formed by
matrix multiplication of centred vectors inside each task; only one matrix of
dimensions x dimensions is added up and reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StructField,
                               StructType)

from ..session import checkpoint_root

STEPS = 64
# Keeps grid values positive for entries of usual size.
ORIGIN = 1_000_000
# Entries this many steps from 0, or more, count as lying there.
FARTHEST = 1 << 30
MAX_COMPONENTS = 32
# Vectors that make up a larger share of all rows are joined by broadcast, so
# there are never more of them than this.
HOT_GROUPS = 1000
# Eigenvalues below this share of the largest are rounding errors of 0.
ZERO = 1e-12


@dataclass
class Moments:
    """Number, sums and covariance (divisor ``n``) of weighted vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """``axes`` maps centred grid vectors to whitened components;
    ``explained`` is each component's share of the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def grid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``grid``, the vector's entries as whole steps.

    Rows whose vector is null or holds null, infinite or undefined entries are
    left out."""
    # An undefined entry counts as larger than any number.
    usable = F.forall(column, lambda entry: F.coalesce(
        F.abs(entry) < float("inf"), F.lit(False)))

    def step(entry):
        place = F.floor(entry.cast("double") * STEPS)
        return (F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), place))
                + ORIGIN).cast("int")

    steps = F.transform(column, step)
    return vectors.where(F.col(column).isNotNull() & usable).withColumn(
        "grid", steps)


def _matrix(batch, name: str) -> np.ndarray:
    """A list column without nulls as rows of a matrix."""
    column = batch.column(name)
    return column.flatten().to_numpy().reshape(batch.num_rows, -1)


def moments(vectors: DataFrame, column: str, weight: str = "weight"
            ) -> Moments | None:
    """``Moments`` of an array column whose rows count ``weight`` times.
    None if there are no vectors. All vectors must have the same length."""
    places = (vectors.select(weight, F.posexplode(column))
              .groupBy("pos").agg(F.sum(weight).alias("n"), F.sum(
                  F.col(weight) * F.col("col")).alias("total"))
              .orderBy("pos").collect())
    if not places:
        return None
    n, sums = places[0].n, np.array([row.total for row in places])
    centre = sums / n

    def products(batches):
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch, column) - centre
                weights = batch.column(weight).to_numpy()
                total += (centred * weights[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())],
            names=["cell", "product"])

    cells = (vectors.select(column, weight)
             .mapInArrow(products, "cell long, product double")
             .groupBy("cell").agg(F.sum("product").alias("product"))
             .orderBy("cell").toArrow())
    products_sum = cells.column("product").to_numpy()
    return Moments(n, sums, products_sum.reshape(len(centre), -1) / n)


def fit(found: Moments, max_components: int = MAX_COMPONENTS) -> Whitening:
    """The whitening for the given moments, strongest components first.
    Components without variance are left out."""
    values, vectors = np.linalg.eigh(found.covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(max_components, int((values > ZERO * values[0]).sum()))
    values, vectors, trace = values[:count], vectors[:, :count], values.sum()
    # Either sign would do; the largest entry is made positive.
    largest = np.abs(vectors).argmax(axis=0)
    vectors = vectors * np.sign(vectors[largest, np.arange(count)])
    return Whitening(found.n, found.sums, vectors / np.sqrt(values),
                     values / trace if count else values)


def whiten(groups: DataFrame, model: Whitening) -> DataFrame:
    """``groups`` with ``whitened`` and ``deviation``, one row per ``grid``.

    ``deviation`` is the exact sum of squares of ``n * grid - sums``; null where
    that exceeds a 64-bit number."""
    schema = StructType([*groups.schema.fields,
                         StructField("deviation", LongType()),
                         StructField("whitened", ArrayType(DoubleType()))])

    def turn(batches):
        centre = model.sums / model.n
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = _matrix(batch, "grid").astype(np.int64)
            apart = model.n * grid - model.sums
            fits = np.square(apart, dtype=np.float64).sum(axis=1) < 2.0 ** 62.99
            turned = (grid - centre) @ model.axes
            width = turned.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array((apart * apart).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(grid) + 1) * width, pa.int32()),
                     pa.array(turned.ravel()))], names=schema.fieldNames())

    return groups.mapInArrow(turn, schema)


def join_groups(rows: DataFrame, groups: DataFrame, n_rows: int) -> DataFrame:
    """Attach to every row its group, also if one group holds most rows.

    Groups of over ``n_rows / HOT_GROUPS`` rows are broadcast: there are fewer
    than ``HOT_GROUPS`` of them. The others are small enough for a shuffle."""
    hot = F.col("copies") * HOT_GROUPS > n_rows
    large = F.broadcast(groups.where(hot))
    return rows.join(large, "grid").unionByName(
        rows.join(F.broadcast(groups.where(hot).select("grid")), "grid",
                  "left_anti").join(groups.where(~hot), "grid"))


def whitened_components(vectors: DataFrame, column: str = "embedding",
                        id_column: str = "vec_id",
                        max_components: int = MAX_COMPONENTS,
                        weigh_copies: bool = True) -> DataFrame:
    """One row per usable vector and component.

    Returns the id, ``component`` (from 1, strongest first), ``n`` (the weight of
    all vectors), ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``: how far the covariance of all whitened vectors is from
    the identity at most. With ``weigh_copies`` off, equal vectors count once.

    Vectors shorter than the longest one lack entries and are left out like those
    with null entries. Repeated and null ids keep their rows. Without any
    variance, as in a table with one distinct vector, there are no components and
    no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = grid_vectors(vectors.select(id_column, column), column).select(
        id_column, "grid")
    groups = rows.groupBy("grid").agg(
        F.count(F.lit(1)).alias("copies")).checkpoint()
    longest, n_rows = groups.agg(F.max(F.size("grid")),
                                 F.sum("copies")).first()
    groups = groups.where(F.size("grid") == F.lit(longest)).withColumn(
        "weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    found = moments(groups, "grid")
    model = fit(found, max_components) if found else None
    if model is None or not len(model.explained):
        empty = ("component int, n long, deviation long, whitened double, "
                 "explained double, identity_error double")
        return rows.select(id_column).where(F.lit(False)).select(
            id_column, *[F.lit(None).cast(kind).alias(name) for name, kind in
                         (part.split() for part in empty.split(", "))])
    turned = whiten(groups, model)
    spread = moments(turned, "whitened").covariance
    error = float(np.abs(spread - np.eye(len(spread))).max())
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    joined = join_groups(rows, turned, n_rows)
    return joined.select(
        id_column, "deviation", F.posexplode("whitened")).select(
        id_column, (F.col("pos") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"),
        F.get(shares, F.col("pos")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every row of ``embeddings``."""
    return whitened_components(
        spark.read.parquet(f"{folder}/embeddings.parquet"))
