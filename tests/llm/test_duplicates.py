"""Document groups and line removal against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dimloom.llm import similar_sets, tables
from dimloom.llm.components import components
from dimloom.llm.document_groups import one_of_each_group, similar_documents


def word_runs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked(a: frozenset, b: frozenset) -> bool:
    return bool(a & b) and 100 * len(a & b) >= 80 * len(a | b)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    sets = {i: word_runs(text) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and linked(sets[a], sets[b]):
                    root[a] = root[b]
                    changed = True
    return sorted((i, len(sets[i]), root[i]) for i in sets)


@pytest.mark.parametrize("listed", [32, 2])
def test_groups_match_all_pairs(corpus, monkeypatch, listed):
    """Crowded columns (more than two rows here) take another way to the same groups."""
    monkeypatch.setattr(similar_sets, "LISTED_ROWS", listed)
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    assert sorted(map(tuple, similar_documents(corpus).collect())) == expected_groups(rows)


def test_large_groups_are_cut_into_blocks(corpus, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", 2)
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    assert sorted(map(tuple, similar_documents(corpus).collect())) == expected_groups(rows)


def test_one_document_of_each_group_stays(corpus):
    kept = {r.doc_id for r in one_of_each_group(corpus.sparkSession, corpus, "").collect()}
    assert kept == {root for _, _, root in expected_groups([(r.doc_id, r.text) for r in corpus.collect()])}


def test_rows_without_an_id_stay_and_repeated_ids_give_one_row(corpus):
    rows = corpus.where("doc_id = 1").selectExpr(
        "explode(array(1L, 9001L, 9001L, null, null)) AS doc_id", "text", "lang", "source", "n_chars")
    other = corpus.sparkSession.createDataFrame(
        [(9004, None, None, None, 0), (9004, "words of its own that nothing else here has", None, None, 0)], corpus.schema)
    before = [r.doc_id for r in one_of_each_group(corpus.sparkSession, corpus, "").collect()]
    found = one_of_each_group(corpus.sparkSession, corpus.union(rows).union(other), "").collect()
    assert Counter(r.doc_id for r in found) == Counter([*before, 9004, None, None])
    assert next(r.text for r in found if r.doc_id == 9004).startswith("words")


def test_a_missing_id_has_no_group(corpus):
    row = corpus.limit(1).selectExpr("cast(null AS long) AS doc_id", "text", "lang", "source", "n_chars")
    found = [r for r in similar_documents(corpus.union(row)).collect() if r.doc_id is None]
    assert len(found) == 1 and found[0].component_id is None and found[0].n_shingles > 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_overlaps_match_set_intersections():
    sets = [np.unique(np.random.default_rng(i).integers(0, 40, 25)).astype(np.uint64) for i in range(6)]
    block = similar_sets.Block(list(range(6)), list(range(6)), [len(x) for x in sets], sets)
    found = block.overlaps()
    assert all(found[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(6) for j in range(6) if i != j)


def test_columns_of_one_set_alone_are_not_exchanged(spark):
    columns = [np.array(x, np.int64) << 10 for x in ([1, 2, 3], [3, 4], [5])]
    sets = spark.createDataFrame([(bytearray(x.tobytes()), i, 10) for i, x in enumerate(columns)],
                                 "columns binary, set_id long, size int")
    assert {tuple(r) for r in similar_sets.shared_columns(sets).collect()} == {(3 << 10, 0, 10), (3 << 10, 1, 10)}


def test_near_copies_do_not_list_all_their_pairs():
    """Thirty sets that share all of ten columns are tied by 29 pairs, and no other pair follows."""
    columns, sets = np.repeat(np.arange(10), 30), np.tile(np.arange(30), 10)
    rows = pa.record_batch([pa.array(x) for x in (columns, sets, np.full(300, 40), np.full(300, 10))],
                           ["column", "set_id", "size", "matches"])
    lists = [x.select(["width", "lists", "counts"]) for x in similar_sets._column_rows(iter([rows]), 32)]
    tied = pa.Table.from_batches(similar_sets._shared_columns(iter(lists))).to_pylist()
    assert [(x["a"], x["b"], x["shared"]) for x in tied] == [(0, i, 10) for i in range(1, 30)]
    nothing = np.zeros((tables.PARTS, 8), np.uint8)
    assert not sum(map(len, similar_sets._shared_columns(iter(lists), nothing, nothing)))
