"""Toxicity on made-up texts and on labelled documents held out from learning."""

from __future__ import annotations

import pandas as pd

from tests.conftest import data_dir
from tests.llm.rows import DOCUMENTS, odd_documents, prose
from tidewater.llm import toxicity
from tidewater.llm.queries import toxic_documents
from tidewater.llm.toxicity import Lexicon, automaton, fold, learn, score, with_toxicity

LEXICON = Lexicon(("trash", "idiot"), (8.0, 8.0), ("trash can",))


def test_disguised_words_are_folded():
    assert fold("You 1D10T, іdіоt id​iot!") == ["you", "idiot", "idiot", "idiot"]
    assert fold("In 2013, 404 of 5") == ["in", "2013", "404", "of", "5"]


def test_exceptions_and_length():
    found = automaton(LEXICON)
    assert score("such an 1diot", found) > 0.5
    assert score("put it in the trash can", found) < 0.1 < 0.5 < score("this trash can idiot", found)
    long = "harmless " * 50_000
    assert score(long + "idiot", found) < score("harmless idiot", found)
    assert score(None, found) == score("", found) == score("harmless", found)


def test_counts_are_handed_over_in_lots(monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED", 500, raising=False)
    texts = pd.DataFrame({"text": [prose(i, 60) for i in range(100)], "toxic": [i % 2 for i in range(100)]})
    lots = list(toxicity._beginnings([texts]))
    assert max(map(len, lots)) < 1000
    counts = pd.concat(lots).groupby("entry").sum()
    words = [set(fold(t)) for t in texts.text]
    for entry in ("bame", "kosar", "tuvi"):
        has = [any(w.startswith(entry) for w in found) for found in words]
        assert counts.loc[entry].tolist() == [sum(has[::2]), sum(has[1::2])]


def test_learned_words_mark_other_texts(spark):
    rows = [(i, prose(i, 60) + (" vileword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows += [(500, None, 1), (501, "text", None), (None, "text", 0)]
    lexicon = learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    found = automaton(lexicon)
    assert any("vileword".startswith(e) for e in lexicon.entries)
    assert score(prose(900, 50) + " VILEW0RDS", found) >= 0.3 > score(prose(900, 50), found)


def test_short_words_count_as_whole_words(spark):
    # "zug" is a made-up insult
    rows = [(i, prose(i, 60) + (" zug" if i % 4 == 0 else " zugabe"), int(i % 4 == 0)) for i in range(400)]
    found = automaton(learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int")))
    assert score("what a Zug!", found) >= 0.3 > score("what a zugabe, zu gut", found)


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).selectExpr("*", "1 as toxicity")
    rows = with_toxicity(docs, LEXICON).collect()
    assert len(rows) == docs.count() and all(0 <= r.toxicity <= 0.3 for r in rows)
    nothing = learn(docs.selectExpr("doc_id", "text", "cast(null as int) as toxic"))
    assert not nothing.entries and with_toxicity(docs.where("false"), nothing).collect() == []


def test_held_out_documents(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    rows = toxic_documents(spark, base).join(labels, "doc_id").where("held_out").collect()
    bad, good = ([r for r in rows if r.toxic == k] for k in (1, 0))
    above = sum((b.score > g.score) + (b.score == g.score) / 2 for b in bad for g in good)
    assert above / len(bad) / len(good) > 0.9
    assert sum(r.predicted for r in bad) > 0.8 * len(bad) and sum(r.predicted for r in good) < 0.01 * len(good)
