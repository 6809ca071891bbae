"""Repeated passages against a comparison of every run of words."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.rows import DOCUMENTS, odd_documents, prose
from tests.test_plans import plan_text
from tidewater.llm.passages import repeated_passages, stretches


def repeated_words(texts: dict[int, str], n: int) -> dict[int, set[int]]:
    """Positions of words that lie in a run of ``n`` words that another document has."""
    holders = defaultdict(set)
    for i, t in texts.items():
        words = t.lower().split()
        for a in range(len(words) - n + 1):
            holders[tuple(words[a : a + n])].add(i)
    found = defaultdict(set)
    for i, t in texts.items():
        words = t.lower().split()
        for a in range(len(words) - n + 1):
            if len(holders[tuple(words[a : a + n])]) > 1:
                found[i] |= set(range(a, a + n))
    return {i: w for i, w in found.items() if w}


def test_every_shared_stretch_is_found(spark):
    texts = {i: prose(i, 150) for i in range(60)}
    for k, size in enumerate((49, 50, 51, 64, 90, 140)):
        shared = prose(900 + k, size)
        for i in range(k * 8, k * 8 + 2 + k):
            cut = texts[i].split()
            texts[i] = " ".join([*cut[: 10 * (i % 8)], shared.upper() if i % 2 else shared, *cut[10 * (i % 8) :]])
    texts |= {70: prose(3, 150), 71: texts[59]}  # a text inside another, and a copy
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = defaultdict(set)
    for r in repeated_passages(docs).collect():
        assert r.n_words >= 50 and r.first_doc_id <= r.doc_id
        found[r.doc_id] |= set(range(r.start_word, r.start_word + r.n_words))
    assert dict(found) == repeated_words(texts, 50)


def test_a_passage_that_very_many_share(spark):
    shared = prose(5, 60)
    texts = {i: f"{prose(100 + i, 30)} {shared} {prose(600 + i, 30)}" for i in range(400)}
    rows = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    # what stays of a longer stretch, shared by chance, is a row of its own
    found = {r.doc_id: set(range(r.start_word, r.start_word + r.n_words)) for r in rows if r.first_doc_id != r.doc_id or not r.doc_id}
    right = repeated_words(texts, 50)
    assert all(set(range(30, 90)) <= found[i] for i in found) and {r.doc_id for r in rows} == set(texts)
    assert sorted(r.doc_id for r in rows if r.first_doc_id != r.doc_id) == sorted(set(texts) - {0})
    assert all(set(range(r.start_word, r.start_word + r.n_words)) <= right[r.doc_id] for r in rows)


def test_all_who_share_a_passage_name_the_same_first_document(spark):
    shared = prose(5, 60)
    texts = {i: f"{prose(100 + i, 30)} {shared} {prose(600 + i, 30)}" for i in range(300)}
    rows = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    cut = [r for r in rows if r.first_doc_id != r.doc_id]
    assert {r.doc_id for r in cut} == set(texts) - {0} and {r.first_doc_id for r in cut} == {0}
    assert all(w is None for i, words in after_cutting(texts, rows).items() if i for w in words[30:90])


def after_cutting(texts: dict[int, str], rows) -> dict[int, list[str | None]]:
    """Words of each text, with a gap for every stretch that an earlier document keeps."""
    left = {i: t.lower().split() for i, t in texts.items()}
    for r in rows:
        if r.first_doc_id != r.doc_id:
            left[r.doc_id][r.start_word : r.start_word + r.n_words] = [None] * r.n_words
    return left


def shared_places(texts: dict[int, str], n: int) -> dict[tuple, tuple]:
    """For every place of a word, a name that all places linked with it by equal runs of ``n`` words have."""
    name: dict[tuple, tuple] = {}

    def root(x):
        while name.setdefault(x, x) != x:
            x = name[x]
        return x

    first: dict[tuple, tuple] = {}
    for i, t in texts.items():
        words = t.lower().split()
        for a in range(len(words) - n + 1):
            j, b = first.setdefault(tuple(words[a : a + n]), (i, a))
            for k in range(n):
                name[root((i, a + k))] = root((j, b + k))
    return {x: root(x) for x in name}


def test_every_word_cut_is_left_where_it_is_shared(spark):
    p, q, r = (prose(n, 60) for n in (5, 6, 7))
    mixed = prose(9, 400).split()
    texts = {1: f"{prose(1, 30)} {p}", 2: f"{p} {q}", 3: f"{q} {prose(3, 30)} {r}", 4: f"{r} {p} {q}", 5: f"{r} {p} {q}"}
    # stretches of one text that overlap each other in every way
    texts |= {10 + i: " ".join(mixed[a : a + n]) for i, (a, n) in enumerate([(90, 80), (0, 130), (140, 100), (60, 300), (200, 75), (0, 70)])}
    rows = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    left = after_cutting(texts, rows)
    places = shared_places(texts, 50)
    assert {places[i, a] for i, a in places if left[i][a]} == set(places.values())
    assert all(w is None for i in (4, 5, 15) for w in left[i])
    assert left[2] == [None] * 60 + q.lower().split()


def test_a_passage_many_times_in_one_text_and_once_in_another(spark):
    shared = prose(5, 60)
    texts = {1: " ".join(f"{prose(100 + i, 30)} {shared}" for i in range(100)), 2: f"{prose(7, 30)} {shared} {prose(8, 30)}"}
    rows = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {i: {w for r in rows if r.doc_id == i for w in range(r.start_word, r.start_word + r.n_words)} for i in texts}
    assert found == repeated_words(texts, 50)


def test_passages_inside_copies(spark):
    shared, copied = prose(5, 60), prose(11, 70)
    twice = f"{prose(7, 30)} {shared} {prose(8, 30)}"
    texts = {3: f"{prose(6, 20)} {shared}", 10: twice, 11: twice, 4: f"{copied} {prose(9, 20)}", 20: copied, 21: copied}
    rows = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == [
        (3, 20, 60, 3), (4, 0, 70, 4), (10, 0, 120, 10), (10, 30, 60, 3), (11, 0, 120, 10), (20, 0, 70, 4), (21, 0, 70, 4)
    ]


def test_pairs_that_share_more_than_a_common_line(spark):
    line = prose(5, 14)
    texts = {i: f"{prose(100 + i, 45)} {line} {prose(900 + i, 45)}" for i in range(300)}
    for i in range(0, 60, 2):  # the line ends, begins or divides what two texts share
        before, after = ((40, 0), (0, 40), (20, 20))[i % 3]
        a, b = texts[i].split(), texts[i + 1].split()
        b[45 - before : 45], b[59 : 59 + after] = a[45 - before : 45], a[59 : 59 + after]
        texts[i + 1] = " ".join(b)
    found = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(60)) == set(repeated_words(texts, 50))


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).selectExpr("*", "1 as node", "2 as at")
    ids = {r.doc_id for r in repeated_passages(docs).collect()}
    assert ids == {8, 9, 10, 11, -5}
    assert repeated_passages(docs.where("false")).collect() == []


def test_runs_between_others_are_cut_without_reading_ahead(spark):
    rows = [(1, at, 0, at in (10, 70)) for at in range(0, 100, 5)]
    found = stretches(spark.createDataFrame(rows, "node long, at long, other_doc long, goes boolean"), 20)
    # a frame that ends with the text is summed up again for each row
    assert "unboundedfollowing" not in plan_text(found).lower()
    got = {r.at: (r.start, r.stop) for r in found.collect()}
    right = {0: (0, 10), 5: (5, 10), 10: (10, 30), 70: (70, 90), 75: (90, 95), 80: (90, 100), 85: (90, 105), 90: (90, 110), 95: (95, 115)}
    right |= {at: (max(at, 30), min(at + 20, 70)) for at in range(15, 70, 5)}
    assert got == right
