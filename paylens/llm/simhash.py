"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Fingerprints link when few bits differ. Links are found
by the generalised pigeonhole principle: bits are grouped into partitions, and
each partition gets its own threshold such that two fingerprints within the
distance agree within the threshold in at least one partition. Correlated bits
go into one partition, and dynamic programming picks the thresholds with the
fewest estimated candidates.

Equal fingerprints are one node. Partition values shared by many nodes are not
compared pair by pair: two fingerprints that differ in at most two bits always
meet in a fingerprint one flip away from both, which finds the same links with
a fixed number of rows per node.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components
from .words import map_texts, text_slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SLICE_BYTES = 1 << 20
SAMPLE = 2000
# Nodes per partition value up to which pairs are compared directly.
DIRECT_PAIRS = 50
PROBE_COST = 1.0


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(size, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.append(0, ends)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end
                       in zip(starts, (ends[size - 1:] - 1).tolist())],
                      np.uint64)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(
            hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8),
            axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little")
               .view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit number) per row."""
    def hash_batches(batches):
        for batch in batches:
            column = batch.column("text")
            for first, end in text_slices(column, SLICE_BYTES):
                found = np.array([fingerprint(text.as_py(), size) for text in
                                  column.slice(first, end - first)], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first),
                     pa.array(found.view(np.int64))],
                    names=["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), hash_batches,
        f"doc_id {doc_id}, fingerprint long")


def group_bits(bits: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split 64 bit places into equal partitions of correlated bits, given a
    sample of fingerprints as rows of 0 and 1."""
    spread = bits.astype(np.float64) - bits.mean(axis=0)
    scale = np.maximum(np.linalg.norm(spread, axis=0), 1e-9)
    related = np.abs((spread / scale).T @ (spread / scale))
    free, parts = set(range(64)), []
    for number in range(n_parts):
        room = len(free) // (n_parts - number)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < room:
            nearest = max(free, key=lambda bit: (related[bit, part].sum(), -bit))
            part.append(nearest)
            free.discard(nearest)
        parts.append(sorted(part))
    return parts


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost. ``costs[part][k]`` is the cost of
    threshold k - 1 (-1 skips the partition); the k add up to ``total``."""
    best = {0: (0.0, [])}
    for options in costs:
        reached = {}
        for used, (cost, chosen) in best.items():
            for k, extra in enumerate(options[:total - used + 1]):
                option = (cost + extra, [*chosen, k - 1])
                if used + k not in reached or option < reached[used + k]:
                    reached[used + k] = option
        best = reached
    return best[total]


def plan_partitions(sample: np.ndarray, n_nodes: int,
                    max_distance: int = MAX_DISTANCE):
    """``[(bit places, threshold)]`` with the fewest estimated candidates and
    probes for ``n_nodes`` distinct fingerprints like those of ``sample``."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    best = None
    for n_parts in range(1, max_distance + 3):
        parts, costs = group_bits(bits, n_parts), []
        for part in parts:
            own = bits[:, part].astype(np.float32)
            apart = own.sum(1)[:, None] + own.sum(1) - 2 * own @ own.T
            near = apart[np.triu_indices(len(own), 1)]
            options = [0.0]
            for threshold in range(max_distance + 1):
                probes = sum(comb(len(part), k) for k in range(threshold + 1))
                # A sample without such a pair still allows for random ones.
                share = max(probes / 2.0 ** len(part),
                            (near <= threshold).mean() if len(near) else 0.0)
                options.append(PROBE_COST * probes + n_nodes * share)
            costs.append(options)
        cost, thresholds = allocate(costs, max_distance + 1)
        if best is None or cost < best[0]:
            best = (cost, [(part, threshold) for part, threshold
                           in zip(parts, thresholds) if threshold >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _flips(places: list[int], most: int) -> list[int]:
    return [_signed(sum(1 << place for place in chosen))
            for k in range(most + 1) for chosen in combinations(places, k)]


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("high"),
                        F.least("a", "b").alias("low")).where("high != low")


def link_fingerprints(nodes: DataFrame,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``high``, ``low``) that connect all distinct ``fingerprint``
    values within ``max_distance`` bits (at most 2)."""
    if max_distance > 2:
        raise ValueError("max_distance is at most 2")
    sample = nodes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    if len(sample) < 2:
        return nodes.select(F.col("fingerprint").alias("high"),
                            F.col("fingerprint").alias("low")).limit(0)
    plan = plan_partitions(np.array([row[0] for row in sample], np.int64)
                           .view(np.uint64), nodes.count(), max_distance)
    value = F.col("fingerprint")
    kept = F.array(*[F.struct(
        F.lit(number).alias("part"), value.bitwiseAND(F.lit(_signed(sum(
            1 << place for place in places)))).alias("value"))
        for number, (places, _) in enumerate(plan)])
    index = nodes.select(value.alias("a"), F.inline(kept))
    crowded = index.groupBy("part", "value").count().withColumn(
        "crowded", F.col("count") > DIRECT_PAIRS).drop("count")
    index = index.join(crowded, ["part", "value"])
    probes = None
    for number, (places, threshold) in enumerate(plan):
        own = nodes.select(
            value.alias("b"), F.lit(number).alias("part"),
            F.explode(F.array(*map(F.lit, _flips(places, threshold))))
            .alias("flip")).select("b", "part", F.col("b").bitwiseAND(F.lit(
                _signed(sum(1 << place for place in places))))
                .bitwiseXOR(F.col("flip")).alias("value"))
        probes = own if probes is None else probes.union(own)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    direct = index.where("NOT crowded").join(
        probes, ["part", "value"]).where(near)
    # Nodes that look into a crowded value, or lie in one, meet one flip away.
    values = index.where("crowded").select("part", "value").distinct()
    meeting = (probes.join(values, ["part", "value"], "left_semi")
               .select(F.col("b").alias("a")).distinct())
    reach = _flips(list(range(64)), 1 if max_distance > 1 else max_distance)
    met = meeting.select("a", F.explode(F.array(*map(F.lit, reach)))
                         .alias("flip")).withColumn(
        "meeting", F.col("a").bitwiseXOR(F.col("flip")))
    groups = met.groupBy("meeting").agg(
        F.collect_list("a").alias("members")).where(F.size("members") > 1)
    if max_distance == 2:
        # All members of a meeting point are within two bits of each other.
        indirect = groups.select(F.explode("members").alias("a"),
                                 F.array_min("members").alias("b"))
    else:
        indirect = groups.select("members", F.explode("members").alias(
            "a")).select("a", F.explode("members").alias("b")).where(near)
    return _links(direct.select("a", "b")).union(_links(indirect)).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` per row: the smallest
    ``doc_id`` that links reach. Texts without words form one group."""
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, size).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(
        link_fingerprints(nodes.select("fingerprint"), max_distance))
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"),
                        "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(
        F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint",
                                                  "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of every group of near-duplicates: the one
    with the smallest id. Rows are told apart by id and text, so a different
    text under a repeated id stays, and null ids come last."""
    named = docs.withColumn("_text_key", F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   "_text_key")
    groups = near_duplicates(named.select(row.alias("doc_id"), "text"), size,
                             max_distance)
    first = F.col("doc_id") == F.col("component_id")

    def same(rows: DataFrame):
        return (named["doc_id"].eqNullSafe(rows["key.doc_id"])
                & (named["_text_key"] == rows["key._text_key"]))

    surplus = groups.where(~first).select(F.col("doc_id").alias("key"))
    kept = named.join(surplus, same(surplus), "left_anti")
    # The first row of a group may itself be there several times.
    copied = (groups.where(first).groupBy(F.col("doc_id").alias("key")).count()
              .where("count > 1").checkpoint())
    if not copied.isEmpty():
        kept = kept.join(copied, same(copied), "left_anti").union(
            kept.join(copied, same(copied), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        .alias("fingerprint"), "component_id")
