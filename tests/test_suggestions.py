"""Suggested names against a comparison of every pair. All names are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from paylens.operators.suggestions import suggest_rating_names, within_one_edit
from tests.fixtures import edge_tables


def tables(spark, roster, rated):
    staff = [(i, name, 1, 1, None, True, None, None)
             for i, name in enumerate(roster)]
    day = dt.datetime(2024, 1, 1)
    return edge_tables(spark, employees=staff, raw_ratings=[
        (seq, name, "3", "3", day) for seq, name in rated])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        row, above = [i], row
        for j, right in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1,
                           above[j - 1] + (left != right)))
    return row[-1]


def plain(name: str, spaces: bool = True) -> str:
    name = name.replace("ø", "o").replace("Ø", "o").replace("ß", "ss")
    name = "".join(c for c in unicodedata.normalize("NFD", name)
                   if not unicodedata.combining(c)).lower()
    return " ".join(filter(None, name.split(" "))) if spaces else name


def test_suggestions_equal_a_comparison_of_every_pair(spark):
    pick = random.Random(4)
    letters = ["a", "b", "A", "é", "e", "ø", "o", "ß", "s", " ", "é"]
    names = ["".join(pick.choices(letters, k=pick.randrange(7)))
             for _ in range(160)]
    roster, rated = names[:60] + names[:9], list(enumerate(names[50:] * 2))
    rated += rated[:5] + [(999, None)]
    known = [plain(name, spaces=False) for name in roster]
    expected = {
        (name, other, edits(plain(name), plain(other)),
         len({seq for seq, given in rated if given == name}),
         known.count(plain(other, spaces=False)))
        for _, name in rated if name is not None
        and plain(name, spaces=False) not in known
        for other in roster if edits(plain(name), plain(other)) <= 1}
    found = suggest_rating_names(tables(spark, roster, rated)).collect()
    assert len(found) == len(expected) > 50
    assert {tuple(row) for row in found} == expected


def test_edits_are_found_around_the_length_where_keys_change(spark):
    pick = random.Random(5)
    texts = set()
    for length in (0, 1, 63, 64, 65, 66, 67, 300):
        text = "".join(pick.choices("xyz", k=length))
        texts.add(text)
        for at in {0, length // 2 - 1, length // 2, length // 2 + 1, length}:
            at = max(at, 0)
            texts |= {text[:at] + text[at + 1:], text[:at] + "q" + text[at:],
                      text[:at] + "q" + text[at + 1:]}
    frame = spark.createDataFrame([(text,) for text in texts], "plain string")
    found = [tuple(row) for row in within_one_edit(frame, frame).collect()]
    expected = {(a, b, edits(a, b)) for a in texts for b in texts
                if abs(len(a) - len(b)) < 2 and edits(a, b) < 2}
    assert len(found) == len(expected) and set(found) == expected


def test_nobody_on_the_roster_gives_no_suggestion(spark):
    assert not suggest_rating_names(tables(spark, [], [(1, "Ann")])).collect()
    assert not suggest_rating_names(tables(spark, ["Ann"], [])).collect()
