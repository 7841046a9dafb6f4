"""Packing: exact round trip of all token ids, and BM25 against a plain
computation. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paylens.llm.packing import (ShardIndex, TermStatistics, WordEncoder,
                                 fill_windows, pack, split_last)
from paylens.llm.token_files import tokenizer_definition

TOPICS = ["river boat fish water net", "code bug test loop stack",
          "bread oven flour salt yeast"]
ODD = [None, "", " \n\t", "Dé日本.", "x<|endoftext|>Y", "ΑΣ. Σ", "é ́",
       "don't !!' 4a5b 12.", "a\x85b\x1cc"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"],
                                             "word_bpe_49k.json"))


def made_up_texts():
    pick = random.Random(8)
    return ODD + [" ".join(pick.choice(TOPICS[place % 3].split())
                           for _ in range(pick.choice([3, 40, 90, 700])))
                  for place in range(150)]


def test_words_encode_like_whole_texts(definition):
    encoder, pick = WordEncoder(definition), random.Random(2)
    texts = [text or "" for text in made_up_texts()] + [
        "".join(pick.choice("aB.,'é́ \n\tΣß1–İ<|>!") for _ in range(25))
        for _ in range(500)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in
            encoder.encode(texts)] == [encoded.ids for encoded in whole]


def test_every_token_is_packed_once_and_no_sequence_is_padded(spark, tmp_path,
                                                              definition):
    texts = made_up_texts()
    # Ids repeat, one is null, and an extra column has a clashing name.
    rows = [(None if place == 3 else place // 2, text, "x")
            for place, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    pieces = pack(docs, definition, str(tmp_path / "pieces"), window=256,
                  shard_tokens=5000).collect()
    tokenizer = WordEncoder(definition).tokenizer
    expected = Counter(
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False)
                       .ids + [2])) for doc_id, text, _ in rows)
    assert sum(len(piece.ids) // 4 for piece in pieces) == sum(
        len(ids) * count for (_, ids), count in expected.items())
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece.doc_id, piece.doc_tokens].append(piece)
    for (doc_id, ids), count in expected.items():
        own = by_length[doc_id, len(ids)]
        if count == 1 and sum(len(piece.ids) // 4 for piece in own) == len(ids):
            own.sort(key=lambda piece: piece.start)
            data = b"".join(piece.ids for piece in own)
            assert tuple(np.frombuffer(data, "<u4")) == ids
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset,
                                             len(piece.ids) // 4))
    short = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end and length > 0
            end += length
        assert end <= 256 and end & (end - 1) == 0
        short += end < 256
    assert short < len(sequences) / 3


def test_similarity_equals_plain_bm25():
    pick = random.Random(1)
    texts = [np.array([pick.randrange(12) for _ in range(pick.randrange(1, 9))],
                      np.uint32) for _ in range(30)]
    n, mean = len(texts), sum(map(len, texts)) / len(texts)
    found = [sum(term in text for text in texts) for term in range(12)]
    rarity = [math.log(1 + (n - k + 0.5) / (k + 0.5)) for k in found]
    index = ShardIndex(texts, TermStatistics(np.array(rarity), mean))
    for seed in range(n):
        for other, score in zip(texts, index.similarity(seed)):
            counts = Counter(other.tolist())
            plain = sum(
                rarity[term] * counts[term] * 2.2
                / (counts[term] + 1.2 * (0.25 + 0.75 * len(other) / mean))
                for term in set(texts[seed].tolist()))
            assert abs(plain - score) < 1e-9


def test_windows_hold_related_texts():
    texts = [np.array([10 * (place % 3) + k for k in range(8)] * 2, np.uint32)
             for place in range(60)]
    windows = fill_windows(texts, TermStatistics(np.ones(40), 16.0), 80)
    alike = [len({text % 3 for text, _, _ in filled}) == 1
             for filled in windows]
    assert sum(alike) >= len(windows) - 3


def test_a_short_window_is_cut_at_powers_of_two():
    assert split_last([(4, 3, 5), (7, 0, 6)]) == [
        [(4, 3, 5), (7, 0, 3)], [(7, 3, 2)], [(7, 5, 1)]]


def test_an_empty_table_gives_no_sequences(spark, tmp_path, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = pack(docs, definition, str(tmp_path / "none"))
    assert packed.count() == 0
    assert packed.columns == ["doc_id", "start", "doc_tokens", "sequence_id",
                              "offset", "ids"]
