"""Word-by-word encoders give a tokenizer's own ids and reuse known words."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paylens.llm import token_files
from paylens.llm.packing import WordEncoder
from paylens.llm.token_files import PieceEncoder, tokenizer_definition


@pytest.fixture(scope="module", params=[(PieceEncoder, "byte_bpe_50k.json"),
                                        (WordEncoder, "word_bpe_49k.json")])
def encoder(request):
    kind, name = request.param
    return kind(tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], name)))


def test_words_with_marks_and_accents_get_the_tokenizers_ids(encoder):
    pick = random.Random(3)
    texts = ["Äpfel, (so) it's' _a a_\nÉlan...\n!!\n12, слово; λόγος.", "Ġa Ċ",
             *["".join(pick.choices("aéßЖ \n'.,-_19sİŉ日", k=40))
               for _ in range(500)]]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in
            encoder.encode(texts)] == [encoded.ids for encoded in whole]


def test_a_known_word_is_not_encoded_again_for_the_marks_after_it(encoder,
                                                                  monkeypatch):
    encoder.encode(["so tamóra valdo, and ."])
    expected = np.array(encoder.tokenizer.encode(
        "so tamóra, valdo", add_special_tokens=False).ids, "<u4").tobytes()

    def only_empty(texts):
        assert not any(texts)
        return [b""] * len(texts)

    monkeypatch.setattr(encoder, "_ids", only_empty)
    assert encoder.encode(["so tamóra, valdo"]) == [expected]


def test_words_in_use_stay_known_while_others_are_forgotten(encoder,
                                                            monkeypatch):
    """All words are made up."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 60)
    encode, encoded = encoder._letter_ids, []
    monkeypatch.setattr(encoder, "_letter_ids", lambda words: (
        encoded.extend(words), encode(words))[1])
    pick = random.Random(6)
    for _ in range(30):
        text = "so velmira, torbenax " + " ".join(
            "".join(pick.choices("bcdfgé", k=12)) for _ in range(10))
        assert encoder.encode([text]) == [np.array(encoder.tokenizer.encode(
            text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(encoder.known) <= 60
    assert encoded.count("velmira") == encoded.count("torbenax") == 1
