"""Token ids of a corpus as Parquet files, and reading them back.

Documents are range-partitioned by id, encoded where they lie and written in
id order, one row per document with its ids as a list column. Ids are
dictionary-encoded (delta-encoded where the dictionary would not pay), row
groups and pages are kept small, and the writer adds page indexes, so a reader
can fetch a few documents, or only the counts, without reading all ids.
"""

from __future__ import annotations

import json
import os
import zlib
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_output_dir, new_run_id
from .words import map_texts, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SLICE_BYTES = 4 << 20
CACHED_WORDS = 600_000
CACHED_BYTES = 64 << 20
CACHED_MARKS = 10_000

PARQUET_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}

# White space of which a byte-level tokenizer makes pieces longer than one
# character; elsewhere it parts a text at every single one.
SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))
LONG_SPACE = rf"(?:\A|[{SPACES}])[{SPACES}](?:[{SPACES}]|\z)"
LONGEST_CACHED = 40
# Letters before Armenian have long been letters for every library.
OLD_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def _byte_letters() -> dict[int, str]:
    """How byte-level models write each byte: as itself if it is a visible
    Latin-1 character, else as one of the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + place) for place, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()
SPACE_LETTER, LINE_LETTER = BYTE_LETTERS[ord(" ")], BYTE_LETTERS[ord("\n")]
# Parts the units of a text in byte letters.
UNIT_BREAK = "\t"
UNIT_LETTERS = np.array([ord(BYTE_LETTERS.get(byte, chr(byte)))
                         for byte in range(256)], "<u2")
UNIT_LETTERS[ord(UNIT_BREAK)] = ord(UNIT_BREAK)


def in_byte_letters(units: list[str]) -> str:
    """``units`` as a byte-level model writes them, parted by ``UNIT_BREAK``."""
    data = UNIT_BREAK.join(units).encode("utf-8", "surrogatepass")
    return UNIT_LETTERS[np.frombuffer(data, np.uint8)].tobytes().decode(
        "utf-16-le")


def uncached_model(definition: str):
    """The model of a tokenizer without its own memory of words, which costs
    time where each word is met once."""
    from tokenizers.models import BPE

    model = json.loads(definition)["model"]
    model["merges"] = [tuple(pair.split(" ") if isinstance(pair, str)
                             else pair) for pair in model["merges"]]
    return BPE(cache_capacity=0, **{
        name: value for name, value in model.items()
        if name != "type" and value is not None})


def cut_ids(ids: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """Little-endian 32-bit ids as one value from each start to the next."""
    stops = 4 * np.append(starts, len(ids)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts),
        [None, pa.py_buffer(stops), pa.py_buffer(ids.astype("<u4"))])


def split_marks(words: pa.LargeStringArray, letters: str
                ) -> tuple[pa.LargeStringArray, pa.LargeStringArray]:
    """Part words that match ``letters`` from the punctuation marks after them.
    Other words stay whole, with an empty text for their marks."""
    starts = pc.ascii_rtrim(words, characters=punctuation)
    starts = pc.if_else(pc.match_substring_regex(starts, letters),
                        starts, words)
    cuts = np.repeat(np.frombuffer(words.buffers()[1], np.int64)[
        words.offset:words.offset + len(words) + 1], 2)[:-1]
    cuts[1::2] += pc.binary_length(starts).to_numpy()
    halves = pa.Array.from_buffers(
        pa.large_string(), 2 * len(words),
        [None, pa.py_buffer(cuts), words.buffers()[2]])
    return starts, halves.take(pa.array(np.arange(1, 2 * len(words), 2)))


class WordwiseEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Each different word of a list of texts is looked up once. A word of letters
    keeps its ids whatever punctuation marks follow it, as these are a unit of
    their own. When too many words are remembered, those that were not met for
    the longest time are forgotten.

    Subclasses say how a text is parted and how new words are encoded.
    """

    # What words of letters look like.
    letters: str
    # Bytes of ids before those of a text's first word that are not the text's.
    surplus = 0

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        # The same model for a list of units that need no further splitting.
        self.units = Tokenizer(uncached_model(definition))
        self.units.pre_tokenizer = CharDelimiterSplit(UNIT_BREAK)
        self.special = [token.content for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.last_met, self.now = np.zeros(0, np.int64), 0
        self.marks: dict[str, bytes] = {}

    def _parted(self, texts: list[str]) -> list[str | None]:
        """Every text with a space between its words; None if it can only be
        encoded as a whole."""
        raise NotImplementedError

    def _letter_ids(self, words: list[str]) -> pa.LargeBinaryArray:
        """Ids of words of letters."""
        raise NotImplementedError

    def _other_ids(self, words: list[str]) -> list[bytes]:
        """Ids of any words."""
        raise NotImplementedError

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(encoded.ids, "<u4").tobytes() for encoded in
                self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False)]

    def _unit_ids(self, units: list[str]) -> np.ndarray:
        return np.array(self.units.encode_batch_fast(
            [in_byte_letters(units)], add_special_tokens=False)[0].ids, "<u4")

    def _new_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        of_letters = pc.match_substring_regex(words, self.letters)
        letters = words.filter(of_letters).to_numpy(False).tolist()
        others = words.filter(pc.invert(of_letters)).to_pylist()
        ids = pa.concat_arrays([
            self._letter_ids(letters) if letters
            else pa.array([], pa.large_binary()),
            pa.array(self._other_ids(others), pa.large_binary())])
        order = np.argsort(~of_letters.to_numpy(False), kind="stable")
        return ids.take(pa.array(np.argsort(order)))

    def _known_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of words, of which new ones are encoded and remembered."""
        before = len(self.known)
        # Known words come first, so they keep their places.
        places = pa.concat_arrays([self.known, words]).dictionary_encode()
        known, met = places.dictionary, places.indices[before:]
        ids = self.ids
        if len(known) > before:
            ids = pa.concat_arrays([ids, self._new_ids(known[before:])])
        found = ids.take(met)
        self.now += 1
        last_met = np.pad(self.last_met, (0, len(known) - before))
        last_met[met.to_numpy()] = self.now
        if len(known) > CACHED_WORDS or known.nbytes + ids.nbytes > CACHED_BYTES:
            short = np.flatnonzero(
                pc.binary_length(known).to_numpy() < LONGEST_CACHED)
            kept = short[np.argsort(-last_met[short], kind="stable")
                         [:CACHED_WORDS * 2 // 3]]
            known, ids = known.take(pa.array(kept)), ids.take(pa.array(kept))
            last_met = last_met[kept]
        self.known, self.ids, self.last_met = known, ids, last_met
        return found

    def _mark_ids(self, marks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        places = marks.dictionary_encode()
        different = places.dictionary.to_pylist()
        if len(self.marks) > CACHED_MARKS:
            self.marks = {}
        new = [mark for mark in different if mark not in self.marks]
        ids = self.marks | dict(zip(new, self._ids(new)))
        self.marks.update((mark, ids[mark]) for mark in new
                          if len(mark) < LONGEST_CACHED)
        return pa.array(map(ids.__getitem__, different),
                        pa.large_binary()).take(places.indices)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        parted = self._parted(texts)
        words = pc.split_pattern(pa.array(
            [text or "" for text in parted], pa.large_string()), " ")
        places = words.flatten().dictionary_encode()
        starts, marks = split_marks(places.dictionary, self.letters)
        ids = pc.binary_join_element_wise(
            self._known_ids(starts), self._mark_ids(marks),
            pa.scalar(b"", pa.large_binary())).take(places.indices)
        stops = np.frombuffer(ids.buffers()[1], np.int64)[
            words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [self._ids([text])[0] if known is None
                else data[first + self.surplus:stop].tobytes()
                for text, known, first, stop
                in zip(texts, parted, stops, stops[1:])]


# Encoders by tokenizer definition; a worker process keeps its own.
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder(WordwiseEncoder):
    """For byte-level tokenizers.

    They never join a space or line break to the word before it, so a text can
    be cut before each of them. Texts that hold longer runs of white space or
    special tokens are encoded in one piece.

    A word that starts with a line break stands for itself; any other stands
    for a space and the word.
    """

    letters = rf"\A\n?[{OLD_LETTERS}]+\z"

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.opens_word[[number for token, number in vocabulary.items()
                         if token.startswith(SPACE_LETTER)
                         or token == LINE_LETTER]] = True
        self.line = self._ids(["\n"])[0]
        # The first word counts as the start of a line, whose break is dropped.
        self.surplus = len(self.line)

    def _parted(self, texts: list[str]) -> list[str | None]:
        spaced = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), LONG_SPACE).to_pylist()
        return [None if long or any(token in text for token in self.special)
                else "\n" + text.replace("\n", " \n")
                for text, long in zip(texts, spaced)]

    def _letter_ids(self, words: list[str]) -> pa.LargeBinaryArray:
        """With the space before it, a word of letters is one unit of the
        model; after a line break, break and word are two."""
        ids = self._unit_ids(["\n" + UNIT_BREAK + word[1:]
                              if word[0] == "\n" else " " + word
                              for word in words])
        return cut_ids(ids, np.flatnonzero(self.opens_word[ids]))

    def _line_ids(self, words: list[str]) -> list[bytes]:
        """Encode printable words together, one per line, and part the ids at
        the line breaks."""
        ids = self._ids(["".join([word if word[0] == "\n" else "\n " + word
                                  for word in words])])[0]
        line = int.from_bytes(self.line, "little")
        starts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == line)
                  ).tolist()
        return [ids[start if word[0] == "\n" else start + 4:end] for
                word, start, end in zip(words, starts, [*starts[1:], len(ids)])]

    def _other_ids(self, words: list[str]) -> list[bytes]:
        plain = [word for word in words if word not in ("", "\n")
                 and len(word) < LONGEST_CACHED
                 and word.removeprefix("\n").isprintable()]
        ids = dict(zip(plain, self._line_ids(plain)))
        alone = [word for word in words if word not in ids]
        ids.update(zip(alone, self._ids(
            [word if word[:1] == "\n" else " " + word for word in alone])))
        return list(map(ids.__getitem__, words))


def encode_documents(docs: DataFrame, definition: str,
                     end_id: int = END_ID) -> DataFrame:
    """Token ids of every row in ascending ``doc_id`` order.

    ``definition`` is the JSON text of a byte-level tokenizer. ``part`` and
    ``part_start`` place a document: the number of its partition, and the ids
    that precede it there. A null text is encoded as an empty one, which has
    only the end id. Equal ids stay next to each other, ordered by text.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_batches(batches):
        definition = shared.value
        if definition not in _encoders:
            _encoders[definition] = PieceEncoder(definition)
        encoder, before = _encoders[definition], 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            column = batch.column("text")
            for first, end_row in text_slices(column, SLICE_BYTES):
                n = end_row - first
                rows = [ids + end for ids in encoder.encode(
                    column.slice(first, n).to_pylist())]
                counts = np.array([len(ids) // 4 for ids in rows], np.int64)
                stops = np.cumsum(counts)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.append(0, stops), pa.int32()),
                    pa.array(np.frombuffer(b"".join(rows), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n),
                     pa.array(np.full(n, part)),
                     pa.array(before + stops - counts), pa.array(counts),
                     tokens],
                    names=["doc_id", "part", "part_start", "n_tokens",
                           "tokens"])
                before += int(stops[-1])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    ordered = (docs.select("doc_id", text).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return map_texts(ordered, encode_batches,
                     f"doc_id {doc_id}, part long, part_start long, "
                     "n_tokens long, tokens array<int>")


def write_token_files(docs: DataFrame, path: str, definition: str,
                      end_id: int = END_ID) -> None:
    """Write the token files of ``docs`` to a new folder ``path``."""
    encode_documents(docs, definition, end_id).write.options(
        **PARQUET_LAYOUT).parquet(path)


def _checksum_batches(batches):
    for batch in batches:
        tokens = batch.column("tokens")
        offsets = tokens.offsets.to_numpy()
        values = np.ascontiguousarray(tokens.values.to_numpy(), "<i4")
        sums = [zlib.crc32(values[start:stop]) for start, stop
                in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"),
             batch.column("part_start"), pa.array(np.diff(offsets), pa.int64()),
             pa.array(sums, pa.int64())],
            names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole sequence, and their CRC-32,
    taken from the token files: ``doc_id``, ``start``, ``n_tokens``,
    ``ids_crc32``."""
    files = spark.read.parquet(path)
    # One row per partition; its running total places the partition's ids.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    offsets = parts.select("part", (F.sum("ids").over(
        Window.orderBy("part")) - F.col("ids")).alias("offset"))
    doc_id = files.schema["doc_id"].dataType.simpleString()
    read = files.select("doc_id", "part", "part_start", "tokens").mapInArrow(
        _checksum_batches, f"doc_id {doc_id}, part long, part_start long, "
        "n_tokens long, ids_crc32 long")
    return read.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"),
        "n_tokens", "ids_crc32")


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default the byte-level one in the
    folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, source_folder: str) -> DataFrame:
    """Write token files of ``docs`` to a new run folder in the warehouse and
    return their index."""
    spark = docs.sparkSession
    path = (job_output_dir(spark, "token_files", source_folder)
            + f"/{new_run_id()}")
    write_token_files(docs, path, tokenizer_definition())
    return read_token_index(spark, path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of ``documents`` and their index."""
    return tokenize(spark.read.parquet(f"{folder}/documents.parquet"), folder)
