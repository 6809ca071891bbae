"""Near-duplicate documents against all pairs of whole shingle sets."""

from __future__ import annotations

import pytest

from tests.llm.rows import DOCUMENTS, changed, least_reachable, odd_documents, prose, shingles
from tidewater.llm import near_text
from tidewater.llm.near_text import drop_near_copies, near_copies


def expected(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, n) for i, t in texts.items()}

    def linked(a: int, b: int) -> bool:
        x, y = sets[a], sets[b]
        return bool(x) and bool(y) and 100 * len(x & y) >= percent * len(x | y)

    return least_reachable(sorted(texts), linked)


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    texts: dict[int, str | None] = {}
    for group in range(12):
        base = prose(group, 20 + 40 * group)
        for copy in range(8):
            texts[100 - len(texts)] = changed(base, min(copy * (1 + group // 4), 15), seed=copy)
    # one line that all these share, and chains whose ends differ
    texts |= {200 + i: "a line that everyone has here " + prose(500 + i, 12) for i in range(40)}
    link = prose(77, 400)
    for i in range(10):
        link = changed(link, 7, seed=i)
        texts[300 + i] = link
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in near_copies(docs, n, percent).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected(texts, n, percent)
    assert all(r.n_shingles == len(shingles(texts[i], n)) and r.kept == (i == r.component_id) for i, r in found.items())


def test_copies_that_each_changed_much_are_not_compared_pair_by_pair(spark, monkeypatch):
    base = prose(5, 400)
    # every copy has words of its own in other places
    texts = {i: changed(base, 14, seed=i).replace("new", f"own{i}x") for i in range(80)}
    # two of them have a near copy each
    texts |= {100 + i: changed(texts[i], 2, seed=900 + i) for i in (7, 31)}
    compared = []
    links = near_text._links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(near_text, "_links", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies(docs, 3, 85).collect()}
    assert found == expected(texts, 3, 85)
    assert found[107] == 7 and found[131] == 31 and found[8] == 8
    assert compared[-1] < len(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).selectExpr("*", "1 as node", "2 as gone_id", "3 as kept")
    rows = near_copies(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id != 9}
    assert group == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 10: 10, 11: 10, None: None, 12: 12, -5: -5, 13: 13, 14: 14}
    assert sorted(r.component_id for r in rows if r.doc_id == 9) == [-5, 8]
    assert all(r.kept for r in rows if r.doc_id is None)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [-5, 1, 3, 4, 5, 6, 8, 10, 12, 13, 14]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCUMENTS)).collect() == []
