"""Operators that judge, score or choose texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from dimloom.llm.alignment import align
from dimloom.llm.decontamination import contaminated, uncontaminated
from dimloom.llm.language_id import learn, predict
from dimloom.llm.licenses import TEMPLATES, license_spans
from dimloom.llm.mixing import mixture
from dimloom.llm.quality import accepted_documents, fit, grade_documents, train
from dimloom.llm.url_rules import RULES, judge_urls
from dimloom.llm.vector_links import vector_links

from llm.conftest import TEXTS, sentence


def test_edited_benchmark_items_are_found(spark, corpus, nothing):
    item = sentence(40, 500)
    edited = list(item)
    edited[10], edited[25:26] = "other", ["two", "more"]
    texts = {900: " ".join(sentence(60, 501) + item + sentence(60, 502)), 903: " ".join(edited), 906: " ".join(item[:9])}
    documents = corpus.union(spark.createDataFrame([(i, x, None, None, 0) for i, x in texts.items()], TEXTS))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated(documents, benchmark).collect()}
    assert set(found) == {900, 903}
    assert (found[900].score, found[900].first_word, found[900].last_word) == (1.0, 60, 99)
    assert 0.8 < found[903].score < 1
    assert contaminated(nothing, benchmark).count() == 0


def test_short_and_long_benchmark_items(spark):
    # Made-up items: few common words are no leak, and a long item is found as one.
    long = sentence(900, 31)
    items = spark.createDataFrame([(1, "What is the capital of France"), (2, " ".join(long))], "item_id long, text string")
    texts = ["Madrid is the capital of Spain and a large city", "Well: what is the capital of France?",
             " ".join([*sentence(50, 32), *long[:300], *sentence(9, 33), *long[300:]])]
    found = {(r.doc_id, r.item_id): r for r in contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                            items).collect()}
    assert set(found) == {(1, 1), (2, 2)}
    assert found[2, 2].score > 0.99 and (found[2, 2].first_word, found[2, 2].last_word) == (50, 958)


def test_copies_with_regular_edits_are_found(spark):
    items = {i: sentence(40, 600 + i) for i in range(8)}
    rows = []
    for i, words in items.items():
        for step in range(4, 9):
            copy = [f"edit{chr(97 + step)}" if k % step == step - 1 else x for k, x in enumerate(words)]
            rows.append((step, 100 * i + step, " ".join(sentence(50, 700 + i) + copy + sentence(50, 800 + i))))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")
    # Copies with one distance between edits at a time, so that no other copy has the runs they lack.
    for step in range(4, 9):
        documents = spark.createDataFrame([r[1:] for r in rows if r[0] == step], "doc_id long, text string")
        found = contaminated(documents, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(100 * i + step, i) for i in items}


def test_leaks_without_an_id_go_and_clean_documents_stay(spark, tmp_path):
    item = " ".join(sentence(30, 900))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(None, item), (None, "clean and short"), (None, None), (1, f"before {item} after"), (2, " ".join(sentence(50, 901))),
             (2, " ".join(sentence(50, 901)))]
    documents = spark.createDataFrame([(i, text, "own") for i, text in texts], "doc_id long, text string, leaky string")
    kept = uncontaminated(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert Counter(tuple(r) for r in kept.collect()) == Counter((i, text, "own") for i, text in texts if item not in (text or ""))


def test_alignment_against_a_full_table():
    random = np.random.default_rng(3)
    for _ in range(40):
        text, item = random.integers(0, 5, 20).astype(np.uint64), random.integers(0, 5, 8).astype(np.uint64)
        table = np.zeros((21, 9), int)
        for i in range(20):
            for j in range(8):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if text[i] == item[j] else -1),
                                          table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert align(text, item)[0] == table.max() / 16


def test_licenses_are_found_with_their_place(spark):
    texts = [f"alpha beta\n{x}\ngamma" for x in TEMPLATES.values()] + [None, "", "a license of my own", "All rights"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r for r in license_spans(rows).collect()}
    for i, name in enumerate(TEMPLATES):
        assert found[i, name].coverage == 1 and found[i, name].first_word == 2
    assert max(i for i, _ in found) < len(TEMPLATES)


def test_related_and_repeated_licenses(spark):
    texts = ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "All rights reserved.\n" * 3,
             TEMPLATES["LGPL-3.0 header"]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.first_word, r.license) for r in license_spans(rows).collect())
    assert found == [(0, 0, "CC-BY-NC-4.0 name"), *[(1, i, "All rights reserved") for i in (0, 3, 6)],
                     (2, 0, "LGPL-3.0 header")]


def test_languages_are_told_apart(spark):
    # Made-up languages: words of different letters.
    def text(letters: str, seed: int) -> str:
        chosen = np.random.default_rng(seed)
        return " ".join("".join(chosen.choice(list(letters), 4)) for _ in range(60))

    rows = [(i, text("abcde" if i % 2 else "fghéi", i), "x" if i % 2 else "y") for i in range(60)]
    frame = spark.createDataFrame([*rows, (90, None, "x"), (91, "12 !", None), (92, "", "y")],
                                  "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in predict(frame, learn(frame.where("doc_id < 40"))).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert [(found[i].lang_pred, found[i].score) for i in (90, 91, 92)] == [("und", 0.0)] * 3


def test_mixture_meets_its_budget(corpus, nothing):
    drawn = mixture(corpus, 60_000, evenness=0.9, repeats=3).collect()
    tokens = {r.doc_id: len((r.text or "").split()) for r in corpus.collect()}
    assert all(r.tokens == tokens[r.doc_id] > 0 for r in drawn)
    by_source, whole = Counter(), Counter()
    for r in drawn:
        by_source[r.source] += r.tokens
    for r in corpus.collect():
        whole[r.source] += tokens[r.doc_id]
    assert sum(by_source.values()) >= 60_000
    # The most repeated source stays at the limit but for the last document drawn.
    assert all(by_source[s] <= 3 * whole[s] + max(tokens.values()) for s in whole)
    assert all(n == 1 for n in Counter((r.doc_id, r.epoch) for r in drawn).values())
    assert mixture(nothing).count() == 0


def test_grades_are_learned_in_order(spark):
    random = np.random.default_rng(0)
    grades = random.integers(0, 3, 600)
    features = [np.unique(np.append(random.integers(100, 5000, 40), [g, g + 10])).astype(np.int32) for g in grades]
    tails = fit(features[:400], grades[:400]).tails(features[400:])
    assert ((tails[:, 0] >= 0.5).astype(int) + (tails[:, 1] >= 0.5) == grades[400:]).mean() > 0.9
    assert (tails[:, 0] >= tails[:, 1]).all()


def test_quality_of_odd_rows(corpus, nothing, tmp_path):
    spark = corpus.sparkSession
    model = train(corpus, spark.createDataFrame([(1, 2), (4, 0)], "doc_id long, grade int"))
    assert grade_documents(corpus, model).where("good BETWEEN 0 AND 1").count() == corpus.count()
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert accepted_documents(spark, nothing, str(tmp_path)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    urls = {"http://a.example.net/en/1": "example.net/en/", "http://A.Example.NET/de/": "net/", "http://x.net": None,
            "http://example.com/de/?q#f": "example.com/de/", "http://badexample.com/de/": None, "x.org/fr/": None,
            "ftp://my.org/fr/a/b/c": "org/fr/", "": None, None: None, "http://x.org/fr": None}
    rows = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    found = judge_urls(rows, rules).collect()
    assert len(found) == 2 * len(urls) and all(r.rule == urls[r.url] for r in found)
    assert {r.verdict for r in found if r.rule in ("net/", "example.com/de/")} == {"block"}


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((6, 8))
    table = [(centres[i % 6] + 0.25 * random.standard_normal(8)).tolist() for i in range(90)]
    table += [table[0], table[0], None, [0.0] * 8, [math.nan] * 8, [None] * 8]
    frame = spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")
    unit = np.array([x if x and None not in x and np.isfinite(x).all() else [0.0] * 8 for x in table])
    unit /= np.maximum(np.linalg.norm(unit, axis=1), 1e-9)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    root = np.arange(len(table))
    for _ in table:
        root = np.minimum(root, np.where(close, root[None, :], len(table)).min(1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(frame).collect()}
    assert found == {i: (int(close[i].sum()), int(root[i])) for i in range(len(table))}
    assert vector_links(frame.limit(0)).count() == 0
