"""Corpus operators against brute-force versions and hand-written results.
All texts and labels are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import (decontamination, language, licenses, main_text,
                         mixing, quality_rules, quality_votes,
                         repeated_passages, simhash, token_files)
from paylens.llm.components import connected_components

SCHEMA = ("doc_id long, text string, lang string, source string, "
          "n_chars long, label int")


def docs_frame(spark, texts, langs=None, sources=None):
    return spark.createDataFrame(
        [(place, text, (langs or {}).get(place), (sources or {}).get(place),
          len(text or ""), 1) for place, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    pick = random.Random(4)
    words = [pick.choice(["a", "Be", "see,", "dé", "e"]) for _ in range(900)]
    passage = " ".join(f"w{place}" for place in range(60))
    return [None, "", " \n\t", "one", passage, f"x {passage} y", passage,
            "same " * 70, " ".join(words), " ".join(words[:400]) + "\n tail",
            "All rights reserved.\nAll rights reserved.", "日本 語\n" * 30]


def test_rules_measure_repeats_like_brute_force(spark, odd_texts):
    found = {row.doc_id: row for row in
             quality_rules.ledger(docs_frame(spark, odd_texts)).collect()}
    for doc_id, text in enumerate(odd_texts):
        words = (text or "").encode().split()
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        covered = {at + k for at, window in enumerate(windows)
                   if windows.count(window) > 1 for k in range(3)}
        assert (found[doc_id].n_words, found[doc_id].n_repeat_words) == (
            len(words), len(covered))
    assert found[10].n_dup_lines == 1


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    rows = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failures long")
    found = {row.rule: (row.n_failed, row.n_only)
             for row in quality_rules.ablation(rows, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_notices_are_found_reworded_but_not_by_chance(spark):
    docs = docs_frame(spark, [
        "x\nThis is released under the well-known MIT license!", "the license",
        "General  public\nLICENSE and cc-by", None])
    found = {row.doc_id: row for row in licenses.scan_phrases(docs).collect()}
    assert (found[2].n_base, found[2].first_word, found[2].last_word,
            found[2].base_labels) == (2, 0, 4, ["cc-by", "gpl"])
    assert found[3].n_words == 0 and found[3].first_word is None
    assert [(row.doc_id, row.label, row.score) for row in
            licenses.matching_notices(docs).collect()] == [(0, "mit", 1.0)]


def test_repeated_passages_match_brute_force(spark, odd_texts):
    seen, expected = set(), {}
    for doc_id, text in enumerate(odd_texts):
        words = (text or "").encode().split()
        stay = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                stay[at:at + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = b" ".join(
            word for word, kept in zip(words, stay) if kept).decode()
    found = repeated_passages.keep_first(docs_frame(spark, odd_texts))
    assert {row.doc_id: row.kept_text for row in found.collect()} == expected


def test_passages_are_removed_from_their_own_text_when_ids_repeat(spark):
    passage = " ".join(f"p{at}" for at in range(30))
    own = " ".join(f"u{at}" for at in range(30))
    # Both rows of id 7 are equal, so neither is earlier than the other.
    rows = [(1, passage), (5, own), (5, passage), (7, f"{own} x"),
            (7, f"{own} x"), (8, "z " + " ".join(f"q{at}" for at in range(25))),
            (None, passage)]
    found = repeated_passages.keep_first(
        spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((row.doc_id, row.kept_text) for row in found.collect()),
                  key=str) == sorted(
        [(1, passage), (5, own), (5, ""), (7, "x"), (7, "x"), rows[5],
         (None, passage)], key=str)


def test_simhash_links_match_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        start = pick.getrandbits(64)
        values |= {start ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64))
                   for _ in range(12)} | {start}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    nodes = spark.createDataFrame([(value,) for value in signed],
                                  "fingerprint long")
    root = {value: value for value in signed}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    for direct_pairs in (50, 2):  # compared in pairs, and met one flip away
        monkeypatch.setattr(simhash, "DIRECT_PAIRS", direct_pairs)
        found = connected_components(simhash.link_fingerprints(nodes))
        assert {row.node: row.root for row in found.collect()} == {
            value: find(value) for value in signed if find(value) != value}


def test_one_of_each_group_stays(spark, odd_texts):
    kept = simhash.keep_one_per_group(docs_frame(spark, odd_texts))
    ids = {row.doc_id for row in kept.collect()}
    assert 0 in ids and 4 in ids and not ids & {1, 2, 6}
    assert kept.columns == docs_frame(spark, []).columns


def test_benchmark_windows_match_brute_force():
    pick = random.Random(6)
    for _ in range(500):
        items = [(str(name), [pick.choice([b"a", b"b", b"c"]) for _ in
                              range(pick.randrange(9))]) for name in range(4)]
        words = [pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(25)]
        hit, names = set(), set()
        for name, item in items:
            size = min(4, len(item))
            for window in ([item[at:at + size] for at in
                            range(len(item) - size + 1)] if item else []):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window:
                        hit |= set(range(at, at + size))
                        names.add(name)
        spans, found = decontamination.ItemAutomaton(items, 4).matches(words)
        assert (sum(end - first for first, end in spans), found) == (
            len(hit), names)


def test_benchmark_spans_are_cut_from_text(spark):
    item = " ".join(f"q{place}" for place in range(12))
    items = spark.createDataFrame([(1, item), (2, None)],
                                  "item_id long, text string")
    clean = "clean, text " * 10
    docs = docs_frame(spark, [clean, f"{clean}{item.upper()}! end", item, None])
    found = decontamination.remove_items(
        docs, decontamination.build_automaton(items)).collect()
    assert {row.doc_id: row.text for row in found} == {
        0: clean, 1: f"{clean}! end", 3: None}


def test_mix_meets_targets_and_repeats(spark):
    texts = ["word " * (5 + place % 40) for place in range(600)] + [None, ""]
    sources = {place: ["a", "b", None][place % 3] for place in range(600)}
    docs = docs_frame(spark, texts, sources=sources)
    sizes = mixing.word_sizes(docs)
    taken = {}
    for row in mixing.mix(docs).collect():
        taken[row.source] = taken.get(row.source, 0) + len(
            (row.text or "").split())
    for row in mixing.source_targets(sizes).collect():
        assert abs(taken[row.source] - row.target) <= 45
        assert row.target <= 3 * row.source_size


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    copied = "one two three four five six seven eight nine ten"
    own = "a text of its own that nothing else is like, under a used id"
    rows = [(1, copied, 1), (5, copied, 2), (5, own, 3), (7, "x y z", 4),
            (7, "x y z", 5), (None, copied, 6), (None, "q r s", 7),
            (None, "q r s", 8), (9, None, 9), (8, "", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = simhash.keep_one_per_group(docs)
    assert kept.schema == docs.schema
    assert sorted(((row.doc_id, row.text) for row in kept.collect()),
                  key=str) == sorted([(1, copied), (5, own), (7, "x y z"),
                                      (None, "q r s"), (8, "")], key=str)


@pytest.mark.parametrize("doc_id", [7, None])
def test_mix_meets_targets_when_rows_share_an_id(spark, doc_id):
    rows = [(doc_id, "word " * 100, "a", "size", 1.5) for _ in range(400)]
    rows += [(place, "word " * 100, "b", "size", 2.5) for place in range(400)]
    # Two further columns are named like columns of the mix itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, "
                                 "source string, size string, target double")
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema
    taken = {row.source: 100 * row["count"] for row in
             mixed.groupBy("source").count().collect()}
    for row in mixing.source_targets(mixing.word_sizes(docs)).collect():
        assert abs(taken[row.source] - row.target) < 0.1 * row.target


def test_mix_takes_as_many_words_as_the_targets_by_plain_rule(spark):
    sizes = {"a": 900, "b": 300, "c": 60, None: 140}
    docs = docs_frame(spark, ["w " * size for size in sizes.values()],
                      sources=dict(enumerate(sizes)))
    # Weights 5, 2, 1, 5 in name order, null last; targets stop at threefold.
    left, weights, targets = 1400.0, dict(zip("abc", (5, 2, 1))), {}
    weights[None] = 5
    while weights:
        level = left / sum(weights.values())
        full = [name for name in weights
                if level * weights[name] > 3 * sizes[name]]
        for name in full or list(weights):
            targets[name] = (3.0 * sizes[name] if full
                             else level * weights[name])
        for name in full or list(weights):
            left -= targets[name]
            del weights[name]
    found = {row.source: row.target for row in
             mixing.source_targets(mixing.word_sizes(docs)).collect()}
    assert found == pytest.approx(targets)


def test_tokens_equal_the_library(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    definition = token_files.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    path = str(tmp_path / "tokens")
    texts = [*odd_texts, "a \n b   c\xa0 d", "x <|endoftext|> y"]
    token_files.write_token_files(docs_frame(spark, texts), path, definition)
    start = 0
    for row, text in zip(token_files.read_token_index(spark, path).orderBy(
            "doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(
            np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_remembered_words_encode_like_whole_texts():
    """Made-up texts with runs of white space, marks and special tokens."""
    encoder = token_files.PieceEncoder(token_files.tokenizer_definition())
    parts = ["a", "b'c", "Ab", "12", ".", "\u00e9", "x" * 45, " ", " ", " ",
             "  ", "\n", "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u00ad",
             "\u2028", "<|endoftext|>"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(parts, k=choose.randrange(10)))
             for _ in range(5000)]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids
             for text in texts]
    for _ in range(2):  # with new and with remembered words
        assert [np.frombuffer(ids, "<u4").tolist()
                for ids in encoder.encode(texts)] == whole


def test_language_and_quality_on_held_out_rows(spark, small_dir):
    lang = {row.doc_id: row.lang for row in spark.read.parquet(
        os.path.join(small_dir, "documents.parquet")).collect()}
    rows = language.language_id(spark, small_dir).where("held_out").collect()
    right = sum(row.lang_pred == lang[row.doc_id] for row in rows)
    assert right >= 0.9 * len(rows)
    model = quality_votes.train_on_labels(spark, small_dir)
    docs = docs_frame(spark, [None, "", "x"])
    scores = [row.quality_score for row in
              quality_votes.score(docs, model).orderBy("doc_id").collect()]
    assert scores[:2] == [0.0, 0.0] and 0 <= scores[2] <= 1
    found = language.predict(docs_frame(spark, [None, "12 !"]),
                             language.train(docs_frame(spark, [])))
    assert {row.lang_pred for row in found.collect()} == {"und"}


def test_any_number_of_languages_is_scored_like_one_block(spark, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"{a}{b}{a} {b}{b}{a} " * 4 for a in letters for b in letters
             if a != b] * 2
    langs = {place: f"l{place % 650:03}" for place in range(len(texts))}
    docs = docs_frame(spark, [*texts, "abab " * 40_000, None], langs)
    model = language.train(docs)
    found = []
    for block in (1000, 300):
        monkeypatch.setattr(language, "BLOCK_LANGUAGES", block)
        found.append(language.predict(docs, model).orderBy("doc_id").collect())
    assert len(model.texts) == 650
    for one, other in zip(*found):
        assert one.lang_pred == other.lang_pred
        assert abs(one.score - other.score) < 1e-9
    assert sum(row.lang_pred == langs.get(row.doc_id)
               for row in found[0]) == 1300
    assert found[0][-1].lang_pred == "und" and found[0][-2].lang_pred != "und"


def test_naive_bayes_equals_a_plain_computation(spark):
    texts = ["aab abb", "bba", "ccd dcc c", "dd cd"]
    langs = dict(enumerate(["x", "x", "y", "y"]))
    docs = docs_frame(spark, texts, langs)
    found = language.predict(docs, language.train(docs)).orderBy("doc_id")

    def grams(text):
        starts, ids = language.hashed_ngrams([text], language.SIZES,
                                             language.BUCKETS)
        return [of_size.tolist() for of_size in ids]

    for text, row in zip(texts, found.collect()):
        scores = {}
        for lang in "xy":
            own = [grams(t) for t, k in zip(texts, langs.values()) if k == lang]
            scores[lang] = 0.5
            for size, wanted in enumerate(grams(text)):
                seen = [gram for of_text in own for gram in of_text[size]]
                for gram in wanted:
                    scores[lang] *= (seen.count(gram) + 0.5) / (
                        len(seen) + 0.5 * language.BUCKETS)
        best = max(scores, key=scores.get)
        assert row.lang_pred == best
        assert abs(row.score - scores[best] / sum(scores.values())) < 1e-4


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>t</title></head><body>
      <header>Site</header><div class="cookie notice">We use cookies</div>
      <nav><a href="/">Home</a></nav><script>var a = "</p>";</script>
      <article><h1>Tea &amp; cake</h1><p>First  <b>bold</b>
      line.<p>Second.<aside>Buy</aside><p>Third.</article>
      <div id="comments"><p>Nice post, thank you for writing it.</p></div>
      </body>"""
    assert main_text.extract_main_text(page) == (
        "Tea & cake\nFirst bold line.\nSecond.\nThird.")
    assert main_text.extract_main_text(None) == ""
    plain = re.sub("</?article>", "", page)
    assert "First bold line." in main_text.extract_main_text(plain)


def test_main_text_keeps_all_parts_of_an_indented_article():
    first, second = "First part. " * 9, "Second part. " * 5
    parts = [first.strip(), "Heading", second.strip()]
    page = f"""<body>
      <article>
        <p>{first}</p>

        <aside>Advert</aside>

        <h2>Heading</h2>

        <p>{second}</p>
      </article>
    </body>"""
    assert main_text.extract_main_text(page).split("\n") == parts
    plain = re.sub("</?article>", "", page)
    assert main_text.extract_main_text(plain).split("\n") == parts
    links = "<p><a href='/'>Elsewhere</a></p>" * 6
    parted = plain.replace("<aside>", f"{links}<aside>")
    assert main_text.extract_main_text(parted).split("\n") == parts


@pytest.mark.parametrize("page", [
    "<p class=notice>Advert<p>Article",
    "<p class=notice>Advert<div>Article</div>",
    "<div><p class=notice>Advert</div>Article",
    "<ul><li class=ad>Advert<ul><li>More<li>More</ul><li>Article</ul>",
    "<ul><li class=ad><div>Advert</div>More</ul>Article",
    "<dl><dt class=ad>Advert<dd>Article</dl>",
    "<table><tr><td class=ad><table><tr><td>Advert</table><td>Article</table>",
    "<table><tr class=ad><td>Advert<td>More<tr><td>Article</table>",
    "<div class=ad><div>Advert</div><p>More</div><p>Article",
    "<head><title>Title</title><body><p>Article",
])
def test_skipped_elements_end_without_their_end_tag(page):
    assert main_text.extract_main_text(page) == "Article"


@pytest.mark.parametrize("page", [
    '<article><header class="entry-header"><h1>Article</h1></header></article>',
    '<div class="content has-sidebar"><p>Article</div>',
    '<form action="/"><nav>Menu</nav><main>Article</main></form>',
    "<main></main><p>Article",
    '<main>Article<article class="comment">Nice post</article></main>',
    "<p title=it's>Article</p><p class='ad'>Buy</p>",
    '<p title="a > b" data-x=\'"\'>Article',
    "<form><label>Your name</label></form><p>Article",
])
def test_pages_keep_their_article_whatever_surrounds_it(page):
    assert main_text.extract_main_text(page) == "Article"


def test_a_benchmark_in_parts_matches_like_a_whole_one(spark):
    pick = random.Random(7)

    def text(most):
        return " ".join(pick.choices("abc", k=pick.randrange(most)))

    items = spark.createDataFrame([(place, text(40)) for place in range(9)],
                                  "item_id long, text string")
    docs = docs_frame(spark, [None, *[text(90) for _ in range(60)]])
    whole = decontamination.build_automaton(items, 6)
    parted = decontamination.build_automaton(items, 6, part_words=15)
    assert len(whole.parts) == 1 and len(parted.parts) > 5
    for operator in (decontamination.find_items, decontamination.remove_items):
        assert (operator(docs, parted).collect()
                == operator(docs, whole).collect())


def test_a_benchmark_beyond_one_part_is_compared(spark):
    passage = " ".join(f"q{place}" for place in range(12))
    filler = " ".join(f"w{place}" for place in range(130_000))
    items = spark.createDataFrame(
        [(1, filler), (2, filler), (3, passage)], "item_id long, text string")
    found = decontamination.find_items(
        docs_frame(spark, [passage]), decontamination.build_automaton(items))
    assert [(row.n_hit, row.items) for row in found.collect()] == [(12, ["3"])]


def labels_by_text(spark, texts):
    labels = {place: set() for place in range(len(texts))}
    for row in licenses.matching_notices(docs_frame(spark, texts)).collect():
        labels[row.doc_id].add(row.label)
    return list(labels.values())


def test_wrapped_notices_are_found(spark):
    assert labels_by_text(spark, [
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that",
        "one two\n" * 30 + "# Released\n# under\n# the\n# MIT\n# license",
        "x\n" * 12 + "Licensed under the GNU General Public License version 3",
    ]) == [{"bsd"}, {"mit"}, {"gpl-3.0"}]


def test_all_notices_of_a_line_are_found(spark):
    assert labels_by_text(spark, [
        "Licensed under the Apache License 2.0, also released under the MIT "
        "License", "Released under the Apache License, version 2.0",
        "Available under CC BY-NC 4.0"]) == [
        {"apache-2.0", "mit"}, {"apache-2.0"}, {"cc-by-nc-4.0"}]


def test_words_scattered_over_a_long_line_are_no_notice(spark):
    scattered = ["w"] * 400
    for at, word in ((3, "released"), (90, "into"), (180, "the"),
                     (270, "public"), (399, "domain")):
        scattered[at] = word
    line = " ".join(scattered)
    assert labels_by_text(spark, [
        line, f"{line} released into the public domain {line}"]) == [
        set(), {"public-domain"}]


def test_rows_that_share_an_id_are_labelled_by_their_own_text(spark, tmp_path):
    texts = ["released under the MIT license", "plain text", None]
    docs_frame(spark, texts).withColumn("doc_id", F.lit(7)).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = licenses.license_scan(spark, str(tmp_path)).collect()
    assert sorted((row.n_words, row.labels) for row in found) == [
        (0, ""), (2, ""), (5, "mit")]


def test_long_runs_of_one_word_match_in_linear_time():
    words = [b"a"] * 200_000
    automaton = decontamination.ItemAutomaton([("1", words), ("2", [b"a"] * 3)])
    assert automaton.matches(words) == ([(0, 200_000)], {"1", "2"})
