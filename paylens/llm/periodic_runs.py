"""Runs of words that repeat periodically, and texts without the repeats.

A run is a stretch of words in which words a fixed distance apart are the same,
at least four periods long and as long as possible. Runs come from templates,
broken exports and language models that got stuck.

Runs are found with string synchronising sets. For every scale of 4, 8, 16 ...
words, hashes select positions such that equal surroundings select alike, and
every stretch of one scale's length holds a selected position. In a run, a
selected position is therefore selected again one period later. Nearest pairs
with equal contexts propose that distance as a period, and each proposal is then
extended word by word, so a result never rests on a hash alone.

Regions that repeat with a period far below the scale would select nothing or
everything. They are known from the smaller scales and left out; the smallest
periods, which no scale covers, are read off a direct comparison.

Memory grows with the longest text: about 100 bytes for each of its words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from .words import map_texts, text_slices

# A run holds its period at least this often, and this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
# Scales start here; smaller periods are compared directly.
FIRST_SCALE = 4
SLICE_BYTES = 1 << 20

NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)
RUN = StructType([StructField(name, LongType())
                  for name in ("start", "length", "period")])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(
        0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(
        0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _matching(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``place`` whose words equal the ones a
    period later, as (first, end). Empty if ``place`` itself differs."""
    end, step = place, 2 * period
    while end < len(words) - period:
        stop = min(end + step, len(words) - period)
        differs = words[end:stop] != words[end + period:stop + period]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = stop, 2 * step
    first, step = place, 2 * period
    while first > 0 and end > place:
        stop = max(first - step, 0)
        differs = (words[stop:first] != words[stop + period:first + period]
                   )[::-1]
        if differs.any():
            first -= int(differs.argmax())
            break
        first, step = stop, 2 * step
    return first, end


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with a period below the first scale."""
    found = []
    for period in range(1, FIRST_SCALE):
        same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
        same[1:-1] = words[period:] == words[:len(words) - period]
        edges = np.flatnonzero(np.diff(same))
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - first >= (MIN_REPEATS - 1) * period:
                found.append((first, end - first + period, period))
    return found


def _selected(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own hash, or the one ``scale`` later, is the least of
    all hashes from here to there."""
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    last = hashes[scale:]
    least = np.minimum(least[:len(last)], last)
    return np.flatnonzero(((least == hashes[:len(last)]) | (least == last))
                          & (least != NO_HASH))


def _proposals(places: np.ndarray, contexts: np.ndarray, scale: int):
    """``(place, period)`` of nearest positions with equal contexts, one for
    every chain of overlapping pairs with the same period."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    periods = np.diff(places)
    paired = ((contexts[1:] == contexts[:-1]) & (periods >= scale)
              & (periods < 2 * scale))
    places, periods = places[:-1][paired], periods[paired]
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    opens = np.ones(len(places), bool)
    opens[1:] = ((np.diff(periods) != 0)
                 | (np.diff(places) > 2 * scale))
    return zip(places[opens].tolist(), periods[opens].tolist())


def find_runs(words: np.ndarray, longest: int | None = None
              ) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of word numbers, by
    start, then period.

    Texts can be searched together if a number that occurs nowhere else follows
    each; ``longest`` is then the length of the longest one.
    """
    found = _small_periods(words)
    longest = len(words) if longest is None else longest
    scale, hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while MIN_REPEATS * scale <= longest:
        wider = _mixed(hashes[:-scale] * np.uint64(3)
                       + _mixed(hashes[scale:] + np.uint64(scale)))
        if scale >= FIRST_SCALE:
            usable = hashes.copy()
            for start, length, period in found:
                if length >= scale >= MIN_REPEATS * period:
                    usable[start:start + length - scale + 1] = NO_HASH
            places = _selected(usable, scale)
            for place, period in _proposals(places, wider[places], scale):
                first, end = _matching(words, place, period)
                if end - first >= (MIN_REPEATS - 1) * period:
                    found.append((first, end - first + period, period))
        scale, hashes = 2 * scale, wider
    # A stretch also has the multiples of its period; the smallest counts.
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        if length >= MIN_WORDS:
            known = smallest.get((start, length), period)
            smallest[start, length] = min(known, period)
    return sorted((start, length, period)
                  for (start, length), period in smallest.items())


def runs_of_texts(texts: list[bytes | None]):
    """``(runs, kept)`` of each text: its runs, and its words without those
    that any run holds after its first period, joined by single spaces."""
    split = [(text or b"").split() for text in texts]
    numbers: dict[bytes, int] = {}
    sizes = [len(words) for words in split]
    starts = np.cumsum([0, *[size + 1 for size in sizes]])
    sequence = np.empty(starts[-1], np.int64)
    for row, words in enumerate(split):
        sequence[starts[row]:starts[row + 1] - 1] = [
            numbers.setdefault(word, len(numbers)) for word in words]
    # Every text ends with a number of its own.
    sequence[starts[1:] - 1] = np.arange(len(split)) + len(numbers)
    runs = [[] for _ in split]
    found = find_runs(sequence, max(sizes, default=0))
    rows = np.searchsorted(starts, [start for start, _, _ in found],
                           "right") - 1
    for row, (start, length, period) in zip(rows.tolist(), found):
        runs[row].append((start - int(starts[row]), length, period))
    kept = []
    for words, own in zip(split, runs):
        if own:
            keep = np.ones(len(words), bool)
            for start, length, period in own:
                keep[start + period:start + length] = False
            words = compress(words, keep.tolist())
        kept.append(b" ".join(words))
    return runs, kept


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists each run's ``start`` (a word's place, from 0), ``length`` and
    ``period``; ``collapsed`` is the text without the repeats. Null and empty
    texts have no runs and an empty ``collapsed``. Rows are judged one by one,
    so equal ids stay apart; further columns of ``docs`` are ignored.
    """
    doc_id = docs.schema["doc_id"]
    schema = StructType([doc_id, StructField("runs", ArrayType(RUN)),
                         StructField("collapsed", StringType())])

    def search(batches):
        for batch in batches:
            column = batch.column("text")
            for first, end in text_slices(column, SLICE_BYTES):
                texts = column.slice(first, end - first).cast(pa.binary())
                runs, kept = runs_of_texts(texts.to_pylist())
                flat = np.array([run for own in runs for run in own],
                                np.int64).reshape(-1, 3)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(np.ascontiguousarray(part))
                         for part in flat.T], RUN.fieldNames()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), lists,
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return map_texts(docs.select("doc_id", "text"), search, schema)
