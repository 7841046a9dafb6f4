"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest one: the larger
    neighbours if ``upward``, else the smaller ones and the node itself."""
    if upward:
        links = links.union(links.select("low", "high").toDF("high", "low"))
    smallest = links.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest"))
    smallest = smallest.withColumn("smallest", F.least("node", "smallest"))
    joined = links.join(smallest, F.col("high") == F.col("node"))
    if upward:
        moved = joined.where("low > high").select(
            F.col("low").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"),
                              F.col("smallest").alias("low")).union(
            joined.select("high", "smallest"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node
    that is linked to a smaller one, from ``links`` with ``high > low``.

    Each round halves the distance to the root, roughly. Links are stored
    between rounds, so a lost executor repeats one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("high", "low").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "root")
        seen = state
        links = _contract(_contract(links, True), False).checkpoint()
