"""Removal of passages that already occurred earlier in the corpus.

A window is a run of ``WINDOW`` consecutive words. Every window that also
starts earlier (in a document with a smaller id, or further up in the same
one) is removed, and with it the words it covers.

Windows that are equal pick the same *anchor*, the word sequence inside them
with the smallest hash. Consecutive windows with one anchor form a stretch.
Only stretches whose anchor occurs again are looked at, and they go to the
shard of their anchor, so everything that could be equal meets there. A shard
indexes its distinct stretches in an FM-index, streams them through it by
backward search and learns where each window occurs first. The documents then
compare their own places with those.

Copies of a stretch are combined before the shuffle. An anchor that holds more
than a ``1 / HOT_SHARE`` part of all stretches, or more than a shard should, is
dealt out by whole windows instead, so no shard gathers a frequent passage's
surroundings.

Documents are told apart by id and a hash of their text, so rows that share an id
keep their own texts. Equal rows count as one document.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .fm_index import FMIndex

WINDOW = 20
ANCHOR_WORDS = 6
HOT_SHARE = 10_000
# The repeated anchors are broadcast as one bit each in a map of this many
# bits (16 MB). A full map only lets more stretches through.
MAP_BITS = 1 << 27
# Stretches per shard; one takes about 27 words.
SHARD_STRETCHES = 60_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
NO_NUMBERS = np.zeros(0, np.int64)
# Room for a word's place in its document.
PLACE_BITS = np.uint64((1 << 30) - 1)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def anchored(words: list[bytes]):
    """``(anchors, first, end)``: hash of each stretch's anchor and the range
    of its windows' starts."""
    n_windows = len(words) - WINDOW + 1
    if n_windows < 1:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    # 32 bits per word are enough: unequal anchors that collide cost time only.
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n_grams = len(words) - ANCHOR_WORDS + 1
    grams = np.zeros(n_grams, np.uint64)
    for place in range(ANCHOR_WORDS):
        grams = (grams ^ hashes[place:place + n_grams]) * MIXER
        grams ^= grams >> np.uint64(29)
    # The smallest hash in each window, with its place in the low bits; the
    # minimum over a range comes from two overlapping ranges of half its size.
    smallest = (grams & ~PLACE_BITS) | np.arange(n_grams, dtype=np.uint64)
    width, inside = 1, WINDOW - ANCHOR_WORDS + 1
    while width < inside:
        step = min(width, inside - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    at = (smallest & PLACE_BITS).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return grams[at[first]], first, np.append(first[1:], n_windows)


def count_anchors(docs: DataFrame) -> DataFrame:
    """``anchor`` and its number ``n`` of stretches in all documents."""
    def anchor_batches(batches):
        for batch in batches:
            found = [anchored(split_words(text.as_py()))[0]
                     for text in batch.column("text")]
            anchors, counts = np.unique(
                np.concatenate([np.zeros(0, np.uint64), *found]),
                return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(counts)],
                names=["anchor", "n"])

    return docs.select("text").mapInArrow(
        anchor_batches, "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n"))


class Candidates:
    """Which stretches can hold a repeated window. ``repeated`` is a bit map
    of anchors, ``hot`` the anchors that are dealt out by window."""

    def __init__(self, repeated: np.ndarray, hot: np.ndarray):
        self.repeated = repeated
        # In order, with an end that is no anchor.
        self.hot, self.n_hot = np.append(np.sort(hot), np.uint64(0)), len(hot)

    def stretches(self, words: list[bytes]):
        """``(keys, digests, starts, texts)`` of a document's candidates: the
        key decides on the shard, the start is the first word's place."""
        anchors, firsts, ends = anchored(words)
        bits = anchors & np.uint64(MAP_BITS - 1)
        again = np.flatnonzero(self.repeated[bits >> np.uint64(3)]
                               >> (bits & np.uint64(7)).astype(np.uint8) & 1)
        if not len(again):
            return NO_NUMBERS, NO_NUMBERS, NO_NUMBERS, []
        keys = anchors[again].view(np.int64)
        starts, ends = firsts[again], ends[again]
        place = np.searchsorted(self.hot[:self.n_hot], anchors[again])
        hot = (self.hot[place] == anchors[again]) & (place < self.n_hot)
        if hot.any():
            # A hot anchor's stretch is dealt out as one piece per window.
            pieces = np.where(hot, ends - starts, 1)
            nth = np.arange(pieces.sum()) - np.repeat(
                np.cumsum(pieces) - pieces, pieces)
            keys, hot = np.repeat(keys, pieces), np.repeat(hot, pieces)
            starts = np.repeat(starts, pieces) + nth
            ends = np.where(hot, starts + 1, np.repeat(ends, pieces))
        joined = b" ".join(words)
        places = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        texts = list(map(joined.__getitem__, map(
            slice, places[starts].tolist(),
            (places[ends + WINDOW - 1] - 1).tolist())))
        digests = (np.array(list(map(xxhash.xxh64_intdigest, texts)), np.uint64)
                   ^ np.uint64(1 << 63)).view(np.int64)
        return np.where(hot, digests, keys), digests, starts, texts


def find_candidates(docs: DataFrame) -> tuple[Candidates, int]:
    """The candidates and the number of their stretches. What reaches the
    driver is the bit map, at most ``HOT_SHARE`` anchors and one more for every
    ``SHARD_STRETCHES`` stretches (8 bytes for about 10 MB of text)."""
    counts = count_anchors(docs).checkpoint()
    again = counts.where("n > 1")
    total = counts.agg(F.sum("n")).first()[0] or 0
    n_stretches = again.agg(F.sum("n")).first()[0] or 0
    place = F.col("anchor").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    repeated = np.zeros(MAP_BITS // 8, np.uint8)
    for row in again.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place))
            .alias("bits")).toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        repeated[(row.part - 1) * len(own):row.part * len(own)] = own
    hot = again.where((F.col("n") > SHARD_STRETCHES) | (
        (F.col("n") * HOT_SHARE > total) & (F.col("n") > 100)))
    anchors = np.array([row.anchor for row in hot.select("anchor").collect()],
                       np.int64).view(np.uint64)
    return Candidates(repeated, anchors), n_stretches


def first_places(texts: list[bytes], doc_ids: np.ndarray,
                 text_keys: np.ndarray, starts: np.ndarray):
    """Where the windows of distinct stretches occur first among them.

    Returns rows ``(stretch, offset, n_windows, first_doc, first_key,
    first_start)``: the windows from ``offset`` on occur first in the document
    ``first_doc`` with the text ``first_key``, from word ``first_start`` on.
    """
    numbers: dict[bytes, int] = {}
    coded, lengths = [0], []
    for text in texts:
        words = text.split(b" ")
        coded += [numbers.setdefault(word, len(numbers) + 1) for word in words]
        coded.append(0)
        lengths.append(len(words))
    text = np.array(coded, np.int64)
    lengths = np.array(lengths)
    begins = 1 + np.append(0, np.cumsum(lengths + 1)[:-1])
    index = FMIndex(text, WINDOW)
    # Order all word places by document and place in it.
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    place = np.arange(1, len(text)) - begins[owner] + starts[owner]
    order = np.lexsort((place, text_keys[owner], doc_ids[owner]))
    rank = np.empty(len(text), np.int64)
    rank[0] = len(text)
    rank[1 + order] = np.arange(len(order))
    earliest = order[np.minimum(np.minimum.reduceat(
        rank[index.suffixes], index.starts), len(order) - 1)]
    found = [np.stack([who, offset, earliest[classes]]) for who, offset, classes
             in index.match_classes(text, begins, begins + lengths)]
    who, offset, first = np.concatenate(found, axis=1)[
        :, np.lexsort(np.concatenate(found, axis=1)[1::-1])]
    docs, keys = doc_ids[owner[first]], text_keys[owner[first]]
    places = place[first]
    # Windows whose first places follow each other make one row.
    new = np.append(True, (who[1:] != who[:-1]) | (docs[1:] != docs[:-1])
                    | (keys[1:] != keys[:-1])
                    | (places[1:] != places[:-1] + 1))
    at = np.flatnonzero(new)
    return (who[at], offset[at], np.diff(np.append(at, len(who))), docs[at],
            keys[at], places[at])


def index_shard(batches):
    """First places of all windows of one shard's stretches."""
    seen: dict[int, tuple] = {}
    for batch in batches:
        for digest, *place, text in zip(*[
                batch.column(name).to_pylist() for name
                in ("digest", "doc_id", "text_key", "start", "text")]):
            known = seen.get(digest)
            if known is None or place < known[0]:
                seen[digest] = (place, text)
    if not seen:
        return
    found, texts = zip(*seen.values())
    who, offset, n_windows, docs, keys, places = first_places(
        list(texts), *np.array(found, np.int64).T)
    digests = np.array(list(seen), np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(digests[who]), pa.array(offset), pa.array(n_windows),
         pa.array(docs), pa.array(keys, pa.int32()), pa.array(places)],
        names=["digest", "offset", "n_windows", "first_doc", "first_key",
               "first_start"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``ranges``, the document's word ranges that
    occurred earlier, for documents with a ``text_key``."""
    candidates, n_stretches = find_candidates(docs)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(candidates)

    def stretch_batches(batches):
        """Each distinct stretch of a batch once, at its first place."""
        candidates = shared.value
        for batch in batches:
            seen = {}
            for doc_id, text_key, text in zip(
                    batch.column("doc_id").to_pylist(),
                    batch.column("text_key").to_pylist(),
                    batch.column("text")):
                keys, digests, starts, texts = candidates.stretches(
                    split_words(text.as_py()))
                for key, digest, start, own in zip(
                        keys.tolist(), digests.tolist(), starts.tolist(),
                        texts):
                    known = seen.get(digest)
                    if known is None or (doc_id, text_key, start) < known[1:4]:
                        seen[digest] = (key, doc_id, text_key, start, own)
            keys, doc_ids, text_keys, starts, texts = zip(
                *seen.values()) if seen else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(list(seen), pa.int64()),
                 pa.array(doc_ids, pa.int64()), pa.array(text_keys, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
                names=["key", "digest", "doc_id", "text_key", "start", "text"])

    def place_batches(batches):
        candidates = shared.value
        for batch in batches:
            found = [candidates.stretches(split_words(text.as_py()))[1:3]
                     for text in batch.column("text")]
            owner = pa.array(np.repeat(np.arange(len(found)), [
                len(digests) for digests, _ in found]))
            digests, starts = (np.concatenate([NO_NUMBERS, *column])
                               for column in zip((NO_NUMBERS,) * 2, *found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests), batch.column("doc_id").take(owner),
                 batch.column("text_key").take(owner), pa.array(starts)],
                names=["digest", "doc_id", "text_key", "start"])

    named = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text_key", "text")
    n_shards = max(context.defaultParallelism,
                   -(-n_stretches // SHARD_STRETCHES))
    firsts = named.mapInArrow(
        stretch_batches, "key long, digest long, doc_id long, text_key int, "
        "start long, text binary").repartition(n_shards, "key").mapInArrow(
        index_shard, "digest long, offset long, n_windows long, "
        "first_doc long, first_key int, first_start long")
    places = named.mapInArrow(
        place_batches, "digest long, doc_id long, text_key int, start long")
    begin = F.col("start") + F.col("offset")
    later = (F.struct("first_doc", "first_key", "first_start")
             < F.struct("doc_id", "text_key", begin))
    return (places.join(firsts, "digest").where(later)
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
                begin.alias("begin"),
                (begin + F.col("n_windows") + WINDOW - 1).alias("end")))
                .alias("ranges")))


def keep_first(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    words that stay, joined by one space. Null texts have no words; rows
    without an id keep all their words."""
    def cut_batches(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text"),
                                    batch.column("ranges").to_pylist()):
                words = split_words(text.as_py())
                stay = np.ones(len(words), bool)
                for own in ranges or ():
                    stay[own["begin"]:own["end"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(
                    [words[place] for place in np.flatnonzero(stay)]
                    if ranges else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    docs = docs.select("doc_id", "text", F.hash("text").alias("text_key"))
    ranges = repeated_ranges(docs).withColumnsRenamed(
        {"doc_id": "found_in", "text_key": "found_key"})
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    # The ranges are far smaller than the texts, which then need no sorting.
    return docs.join(
        ranges.hint("shuffle_hash"), (F.col("doc_id") == F.col("found_in"))
        & (F.col("text_key") == F.col("found_key")), "left").select("doc_id", "text", "ranges").mapInArrow(
        cut_batches, f"doc_id {doc_id}, n_words long, n_removed long, "
        "kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of
    the rest."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return keep_first(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"))
