"""Packing of documents into full training sequences of related texts.

Documents are encoded once. Whole windows of long documents become sequences of
their own; what is left of every document is dealt to shards of bounded size.
Each shard has an inverted index over its texts' tokens. A window starts with
one text, which is looked up in the index as a BM25 query, and the most similar
texts that are still unused fill the window. The last one is cut where the
window ends, and its rest starts the next window, so no window needs padding.
What remains at a shard's end is cut into sequences whose lengths are powers of
two, which need none either.

How rare a token is, and how long a text usually is, is counted over all shards.
"""

from __future__ import annotations

import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StructField, StructType)

from ..session import job_output_dir, new_run_id
from .token_files import WordwiseEncoder, cut_ids, tokenizer_definition
from .words import map_texts, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
# Tokens that a shard's index covers, on average.
SHARD_TOKENS = 1 << 20
SLICE_BYTES = 4 << 20
# The usual BM25 constants: how soon repeated terms stop to count, and how much
# a text's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms in more than one of so many texts are common in an index.
COMMON_SHARE = 16
WORD_END = "</w>"
# Its small form depends on the letters around it.
SIGMA = "Σ"

# Encoders by tokenizer definition; a worker process keeps its own.
_encoders: dict[str, WordEncoder] = {}


class WordEncoder(WordwiseEncoder):
    """For tokenizers that drop white space, lower-case letters and never join
    what white space parts.

    Texts on which lower-casing depends on more than single letters, and those
    with special tokens, are left to the tokenizer as a whole.
    """

    letters = r"\A\p{L}+\z"

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_unit = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_unit[[number for token, number in vocabulary.items()
                        if token.endswith(WORD_END)]] = True

    def _parted(self, texts: list[str]) -> list[str | None]:
        return [None if SIGMA in text
                or not unicodedata.is_normalized("NFC", text)
                or any(token in text for token in self.special)
                else text.lower().replace("\n", " ") for text in texts]

    def _letter_ids(self, words: list[str]) -> pa.LargeBinaryArray:
        """Each word of letters is one unit of the model."""
        ids = self._unit_ids(words)
        ends = np.flatnonzero(self.ends_unit[ids])
        return cut_ids(ids, np.append(0, ends[:-1] + 1))

    def _other_ids(self, words: list[str]) -> list[bytes]:
        return self._ids(words)


def encode_pieces(docs: DataFrame, definition: str, end_id: int = END_ID,
                  window: int = WINDOW) -> DataFrame:
    """Token ids of every row, cut after every ``window`` ids.

    Returns ``doc_id``, ``doc_tokens`` (all ids of the document, with the end
    id), ``start`` (ids before the piece), ``ids`` (little-endian 32-bit) and
    ``part`` and ``piece``, which number the pieces. Null texts count as empty.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = StructType([docs.schema["doc_id"], *[
        StructField(name, kind) for name, kind in
        [("doc_tokens", LongType()), ("start", LongType()),
         ("ids", BinaryType()), ("part", LongType()), ("piece", LongType())]]])

    def encode_batches(batches):
        definition = shared.value
        if definition not in _encoders:
            _encoders[definition] = WordEncoder(definition)
        encoder, part = _encoders[definition], TaskContext.get().partitionId()
        before, size = 0, 4 * window
        for batch in batches:
            column = batch.column("text").fill_null("")
            for first, stop in text_slices(column, SLICE_BYTES):
                texts = column.slice(first, stop - first).to_pylist()
                encoded = [ids + end for ids in encoder.encode(texts)]
                cuts = [(first + row, len(ids), at, ids[at:at + size])
                        for row, ids in enumerate(encoded)
                        for at in range(0, len(ids), size)]
                rows, lengths, starts, pieces = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)),
                     pa.array(np.array(lengths, np.int64) // 4),
                     pa.array(np.array(starts, np.int64) // 4),
                     pa.array(pieces, pa.binary()),
                     pa.array(np.full(len(cuts), part)),
                     pa.array(before + np.arange(len(cuts)))],
                    names=schema.fieldNames())
                before += len(cuts)

    return map_texts(docs.select("doc_id", "text"), encode_batches, schema)


@dataclass
class TermStatistics:
    """``rarity`` per token id and the mean length of a text in tokens."""

    rarity: np.ndarray
    mean_length: float


def term_statistics(pieces: DataFrame, n_texts: int, n_tokens: int
                    ) -> TermStatistics:
    """Token statistics over all rows of ``pieces``, which are ``n_texts`` texts
    of ``n_tokens`` tokens. At most one row per entry of the tokenizer's
    vocabulary reaches the driver."""
    def count_terms(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                terms = np.unique(np.frombuffer(ids.as_buffer(), "<u4"))
                if terms[-1] >= len(counts):
                    counts = np.pad(counts, (0, int(terms[-1]) + 1000
                                             - len(counts)))
                counts[terms] += 1
        terms = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms), pa.array(counts[terms])],
            names=["term", "texts"])

    rows = (pieces.select("ids").mapInArrow(count_terms,
                                            "term long, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts")).toArrow())
    terms = rows.column("term").to_numpy()
    texts = np.zeros(1 + terms.max(initial=0))
    texts[terms] = rows.column("texts").to_numpy()
    return TermStatistics(np.log1p((n_texts - texts + 0.5) / (texts + 0.5)),
                          n_tokens / max(n_texts, 1))


class ShardIndex:
    """Inverted index of a shard's texts with BM25 weights."""

    def __init__(self, texts: list[np.ndarray], statistics: TermStatistics):
        lengths = np.array([len(text) for text in texts])
        size = len(statistics.rarity)
        keys, repeats = np.unique(
            np.repeat(np.arange(len(texts)) * size, lengths)
            + np.concatenate(texts), return_counts=True)
        owners, terms = np.divmod(keys, size)
        longer = lengths[owners] / statistics.mean_length
        weights = statistics.rarity[terms] * repeats * (SATURATION + 1) / (
            repeats + SATURATION * (1 - LENGTH_WEIGHT
                                    + LENGTH_WEIGHT * longer))
        self.terms = np.split(terms, np.searchsorted(
            owners, np.arange(1, len(texts))))
        self.n_texts = len(texts)
        # Terms of many texts have a row with a weight for every text, the
        # others a list of the texts that hold them.
        counts = np.bincount(terms, minlength=size)
        common = np.flatnonzero(counts * COMMON_SHARE > len(texts))
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(texts)))
        dense = self.row[terms] >= 0
        self.rows[self.row[terms[dense]], owners[dense]] = weights[dense]
        terms, owners, weights = terms[~dense], owners[~dense], weights[~dense]
        by_term = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[by_term], weights[by_term]
        self.first = np.searchsorted(terms[by_term], np.arange(size + 1))

    def similarity(self, text: int) -> np.ndarray:
        """BM25 score of every text for the distinct terms of one of them."""
        rows = self.row[self.terms[text]]
        rare = self.terms[text][rows < 0]
        scores = self.rows[rows[rows >= 0]].sum(axis=0)
        spans = list(map(slice, self.first[rare].tolist(),
                         self.first[rare + 1].tolist()))
        if spans:
            scores += np.bincount(
                np.concatenate([self.owners[span] for span in spans]),
                np.concatenate([self.weights[span] for span in spans]),
                self.n_texts)
        return scores


def best_first(scores: np.ndarray, lengths: np.ndarray, room: int
               ) -> np.ndarray:
    """The places with the highest scores, enough of them to fill ``room``."""
    count = 16 + int(2 * room / lengths.mean())
    while count < len(scores):
        best = np.sort(np.argpartition(-scores, count)[:count])
        best = best[np.argsort(-scores[best], kind="stable")]
        if lengths[best].sum() >= room:
            return best
        count *= 4
    return np.argsort(-scores, kind="stable")


def fill_windows(texts: list[np.ndarray], statistics: TermStatistics,
                 window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Deal all texts to windows of ``window`` tokens: lists of ``(text, start,
    length)``. Only the last window may stay shorter."""
    index = ShardIndex(texts, statistics)
    lengths = np.array([len(text) for text in texts])
    unused = np.ones(len(texts), bool)
    windows, seed, start, next_seed = [], None, 0, 0
    while True:
        if seed is None:
            while next_seed < len(texts) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(texts):
                return windows
            seed, start = next_seed, 0
            unused[seed] = False
        filled = [(seed, start, int(lengths[seed]) - start)]
        room, seed_of_window, seed = window - filled[0][2], seed, None
        free = np.flatnonzero(unused)
        if room and len(free):
            scores = index.similarity(seed_of_window)[free]
            for place in free[best_first(scores, lengths[free],
                                         room)].tolist():
                taken = min(room, int(lengths[place]))
                filled.append((place, 0, taken))
                unused[place] = False
                room -= taken
                if taken < lengths[place]:
                    seed, start = place, taken
                if not room:
                    break
        windows.append(filled)


def split_last(filled: list[tuple[int, int, int]]
               ) -> list[list[tuple[int, int, int]]]:
    """Cut a window into sequences whose lengths are powers of two."""
    left = sum(length for _, _, length in filled)
    sequences, room = [], 0
    for text, start, length in filled:
        while length:
            if not room:
                room = 1 << (left.bit_length() - 1)
                left -= room
                sequences.append([])
            taken = min(room, length)
            sequences[-1].append((text, start, taken))
            start, length, room = start + taken, length - taken, room - taken
    return sequences


def pack(docs: DataFrame, definition: str, path: str, end_id: int = END_ID,
         window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack ``docs`` into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``doc_tokens`` (all ids of the document),
    ``sequence_id``, ``offset`` (its place there) and ``ids`` (little-endian
    32-bit). Every id of every document lies in exactly one piece. The encoded
    pieces are stored in the new folder ``path``.

    Each row of ``docs`` is packed once, also if ids repeat or are null; null
    texts have just the end id. Other columns are ignored.
    """
    spark = docs.sparkSession
    encode_pieces(docs, definition, end_id, window).write.parquet(path)
    pieces = spark.read.parquet(path)
    full = F.col("doc_tokens") - F.col("start") >= window
    rests = pieces.where(~full)
    n_texts, n_tokens = rests.agg(F.count(F.lit(1)), F.sum(
        F.col("doc_tokens") - F.col("start"))).first()
    n_shards = (n_tokens or 0) // shard_tokens + 1
    statistics = term_statistics(rests, n_texts, n_tokens or 0)
    shared = spark.sparkContext.broadcast(statistics)
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
    # Sequences of whole windows have even numbers, those of shards odd ones.
    whole = pieces.where(full).withColumns({
        "sequence_id": (F.shiftleft("part", 32) + F.col("piece")) * 2,
        "offset": F.lit(0).cast("long")}).select(*names)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("piece", "ascending")])
        ids = table.column("ids").to_pylist()
        windows = fill_windows([np.frombuffer(text, "<u4") for text in ids],
                               shared.value, window)
        last = sum(length for _, _, length in windows[-1])
        if last < window:
            windows[-1:] = split_last(windows[-1])
        rows, starts, places, offsets, cut = [], [], [], [], []
        for place, filled in enumerate(windows):
            offset = 0
            for text, start, length in filled:
                rows.append(text)
                starts.append(start)
                places.append(place)
                offsets.append(offset)
                cut.append(ids[text][4 * start:4 * (start + length)])
                offset += length
        owners = table.select(["doc_id", "start", "doc_tokens"]).take(
            pa.array(rows))
        shard = table.column("shard")[0].as_py()
        return pa.table([
            owners.column("doc_id"),
            pa.array(owners.column("start").to_numpy() + np.array(starts)),
            owners.column("doc_tokens"),
            pa.array(((shard << 32) + np.array(places)) * 2 + 1),
            pa.array(np.array(offsets, np.int64)), pa.array(cut, pa.binary())],
            names=names)

    dealt = rests.withColumn("shard", F.pmod(
        F.xxhash64("part", "piece"), F.lit(n_shards)))
    return whole.unionByName(dealt.groupBy("shard").applyInArrow(
        pack_shard, whole.schema))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    path = f"{job_output_dir(spark, 'packing', folder)}/{new_run_id()}"
    definition = tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"),
                  definition, path)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long")
        .alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
