"""Benchmark items found in documents, and removed from them.

Benchmark items go into a generalised suffix automaton over words. The
words of a document are streamed through it; its state is the longest run of
words up to here that also stands in some item. Where that run reaches the
window length (or a whole shorter item), the document repeats the benchmark.

Words compare as plain words: A-Z lower-cased, punctuation ignored. The items
are broadcast as text, in parts of at most ``MAX_PART_WORDS`` words. Workers
build the automaton of one part at a time and match every document against all
parts, so memory does not grow with the number of parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import map_texts

WINDOW = 10
MAX_PART_WORDS = 250_000
# Texts matched against one part before the next one is built.
GROUP_BYTES = 32 << 20
# A document with more than this share of benchmark words is dropped whole.
MAX_COVERAGE = 0.5

# Plain words in lower-cased UTF-8: every byte beyond ASCII belongs to a word.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton of word sequences.

    ``follow[state]`` maps a word to the next state, ``link`` is the suffix
    link and ``longest`` the longest run of words of a state. ``reports`` is
    the shortest match at a state that counts as a hit.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]],
                 window: int = WINDOW):
        self.window = window
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        n_states = len(self.link)
        # Items by the state that holds one of their windows.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, int] = {}
        for name, words in items:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.at_length(self.follow[state][word],
                                       min(place, window))
                if place >= window:
                    self._own(state, name)
            if 0 < len(words) < window:
                self.short[state] = len(words)
                self._own(state, name)
        self.reports = [1 << 60] * n_states
        for state in sorted(range(1, n_states), key=self.longest.__getitem__):
            own = self.short.get(state, 1 << 60)
            if self.longest[state] >= window:
                own = min(own, window)
            self.reports[state] = min(own, self.reports[self.link[state]])

    def _own(self, state: int, name: str | None) -> None:
        names = self.items.setdefault(state, set())
        if name is not None:
            names.add(name)

    def _new_state(self, longest: int, follow: dict, link: int) -> int:
        self.longest.append(longest)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Part the runs that end after ``before`` from the longer ones."""
        copy = self._new_state(self.longest[before] + 1,
                               dict(self.follow[state]), self.link[state])
        self.link[state] = copy
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.follow[last].get(word)
        if known is not None:
            if self.longest[known] == self.longest[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._new_state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.follow[last][word]
            self.link[state] = (
                known if self.longest[known] == self.longest[last] + 1
                else self._split(last, word, known))
        return state

    def at_length(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run at ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]):
        """``(spans, names)``: merged (first, end) word ranges that repeat an
        item's window, and the names of all items that own such a window.

        A match is cut back to the window length after every word, so the links
        walked for a word are few, however long its run goes on."""
        follow, link, longest = self.follow, self.link, self.longest
        reports, spans, names = self.reports, [], set()
        state = length = 0
        for place, word in enumerate(words):
            following = follow[state].get(word)
            while following is None and state:
                state = link[state]
                length = longest[state]
                following = follow[state].get(word)
            if following is None:
                continue
            state = following
            length += 1
            covered = 0
            if length >= self.window:
                covered = length = self.window
                state = self.at_length(state, length)
                names |= self.items[state]
            elif length < reports[state]:
                continue
            end = state
            while end > 0:
                short = self.short.get(end)
                if short and short <= length:
                    covered = max(covered, short)
                    names |= self.items[end]
                end = link[end]
            first = place + 1 - covered
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append((first, place + 1))
        return spans, names


def _words(text: str | None) -> list[bytes]:
    return WORD_BYTES.findall((text or "").encode().lower())


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and merged[-1][1] >= first:
            first, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((first, end))
    return merged


class PartedAutomaton:
    """The automata of any number of items, built one at a time when used.

    An item longer than a part is dealt to several; its pieces overlap, so
    that each of its windows lies whole in one of them.
    """

    def __init__(self, items, window: int = WINDOW,
                 part_words: int = MAX_PART_WORDS):
        self.window = window
        self.parts: list[list[tuple[str | None, bytes]]] = [[]]
        self.built: tuple[int, ItemAutomaton | None] = (-1, None)
        size, part_words = 0, max(part_words, window)
        for name, text in items:
            words = _words(text)
            for first in range(0, max(1, len(words) - window + 1),
                               part_words - window + 1):
                piece = words[first:first + part_words]
                if size + len(piece) > part_words:
                    self.parts.append([])
                    size = 0
                self.parts[-1].append((name, b" ".join(piece)))
                size += len(piece)

    def _part(self, number: int) -> ItemAutomaton:
        if self.built[0] != number:
            self.built = (-1, None)  # frees the last one first
            self.built = (number, ItemAutomaton(
                [(name, words.split(b" ") if words else [])
                 for name, words in self.parts[number]], self.window))
        return self.built[1]

    def matches(self, texts: list[str | None]):
        """``(n_words, spans, names)`` per text, over all parts."""
        found = [(0, [], set())] * len(texts)
        # The part in memory comes first.
        for number in sorted(range(len(self.parts)),
                             key=lambda number: number != self.built[0]):
            automaton = self._part(number)
            for place, text in enumerate(texts):
                words = _words(text)
                spans, names = automaton.matches(words)
                _, before, named = found[place]
                found[place] = (len(words), _merge(before + spans)
                                if before else spans, named | names)
        return found

    def match_batches(self, batches, column: str):
        """Every batch with the matches of its texts in ``column``. With
        several parts, batches are gathered so that each part serves many."""
        limit = GROUP_BYTES if len(self.parts) > 1 else 0
        group, size = [], 0

        def matched():
            texts = [text for batch in group
                     for text in batch.column(column).to_pylist()]
            found, at = self.matches(texts), 0
            for batch in group:
                yield batch, found[at:at + batch.num_rows]
                at += batch.num_rows

        for batch in batches:
            group.append(batch)
            size += batch.nbytes
            if size >= limit:
                yield from matched()
                group, size = [], 0
        if group:
            yield from matched()


def build_automaton(items: DataFrame, window: int = WINDOW,
                    part_words: int = MAX_PART_WORDS) -> PartedAutomaton:
    """The automaton of ``items`` (``item_id``, ``text``). Items without words
    match nothing; items without an id mark words but are not named."""
    rows = items.select(F.col("item_id").cast("string"), "text").where(
        "text IS NOT NULL").toLocalIterator()
    return PartedAutomaton(rows, window, part_words)


def find_items(docs: DataFrame, automaton: PartedAutomaton) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit`` words inside benchmark
    windows, ``n_items`` and ``items``, the sorted names of the items hit. A
    null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def match_batches(batches):
        for batch, found in shared.value.match_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([n_words for n_words, _, _ in found], pa.int64()),
                 pa.array([sum(end - first for first, end in spans)
                           for _, spans, _ in found], pa.int64()),
                 pa.array([sorted(names) for _, _, names in found],
                          pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "items"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), match_batches,
        f"doc_id {doc_id}, n_words long, n_hit long, "
        "items array<string>")


def cut_spans(text: str | None, n_words: int, spans: list[tuple[int, int]],
              max_coverage: float = MAX_COVERAGE) -> str | None:
    """``text`` without the word ranges ``spans``; None if they cover more
    than ``max_coverage`` of its words. Clean texts return unchanged."""
    if not spans:
        return text
    if sum(end - first for first, end in spans) > max_coverage * n_words:
        return None
    encoded = text.encode()
    places = [found.span() for found in WORD_BYTES.finditer(encoded.lower())]
    kept, at = [], 0
    for first, end in spans:
        kept.append(encoded[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, encoded[at:]]).decode()


def remove_items(docs: DataFrame, automaton: PartedAutomaton,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark spans cut out of ``text``; documents that
    mostly repeat the benchmark are dropped. Other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    place = docs.columns.index("text")

    def clean_batches(batches):
        for batch, found in shared.value.match_batches(batches, "text"):
            had = batch.column(place)
            texts = [cut_spans(text, n_words, spans, max_coverage)
                     for text, (n_words, spans, _)
                     in zip(had.to_pylist(), found)]
            keep = [text is not None or not before.is_valid
                    for text, before in zip(texts, had)]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                columns, names=batch.schema.names).filter(pa.array(keep, pa.bool_()))

    return map_texts(docs, clean_batches, docs.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats items of ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_items(docs, build_automaton(items))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long")
        .alias("n_items"), F.sha2(F.array_join("items", ","), 256)
        .alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
