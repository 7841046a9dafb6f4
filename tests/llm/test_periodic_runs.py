"""Periodic runs against a brute-force search. All texts are made up for the
tests."""

from __future__ import annotations

import random

import numpy as np

from paylens.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words):
    """Every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        first = None
        for at in range(len(words) - period + 1):
            same = (at < len(words) - period
                    and words[at] == words[at + period])
            if same and first is None:
                first = at
            elif not same and first is not None:
                length = at - first + period
                if length >= max(6, 4 * period):
                    found.setdefault((first, length), period)
                first = None
    return sorted((*key, period) for key, period in found.items())


def test_runs_equal_brute_force_on_random_and_periodic_sequences():
    pick = random.Random(3)
    for _ in range(1500):
        n, letters = pick.randrange(130), pick.choice([1, 2, 3, 9, 50])
        words = [pick.randrange(letters) for _ in range(n)]
        for _ in range(pick.randrange(3)):
            if n > 8:
                start = pick.randrange(n)
                period = pick.randrange(1, 2 + (n - start) // 3)
                words[start:] = [words[start + at % period]
                                 for at in range(n - start)]
                words[pick.randrange(n)] = 99
        assert find_runs(np.array(words, np.int64)) == all_runs(words)


def test_texts_keep_the_first_period_of_every_run(spark):
    loop = "to be or not " * 9
    long_loop = " ".join(f"w{at}" for at in range(700)) + " "
    texts = [None, "", " \n\t", "one", "a " * 5, "a " * 6, f"x {loop}end",
             "ha\nha\tha ha  ha ha", long_loop * 5, "日本 語 " * 4]
    # Two rows share an id, and an extra column has a clashing name.
    rows = [(place, text, "extra") for place, text in enumerate(texts)]
    rows += [(6, "plain", None), (None, loop, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for (doc_id, text, _), row in zip(rows, found):
        assert row.doc_id == doc_id
        assert [tuple(run) for run in row.runs] == all_runs(
            (text or "").split())
    kept = [row.collapsed for row in found]
    assert kept[:8] == ["", "", "", "one", "a a a a a", "a",
                        "x to be or not end", "ha"]
    assert kept[8] == long_loop.strip() and kept[9] == "日本 語"


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    found = periodic_runs(docs)
    assert found.count() == 0
    assert found.columns == ["doc_id", "runs", "collapsed"]
