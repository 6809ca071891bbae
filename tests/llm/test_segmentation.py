"""N-best segmentations against all segmentations, and round trips of whole texts."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import DOCUMENTS, odd_documents, prose
from tidewater.llm.segmentation import Segmenter, encode_pieces


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every(segmenter: Segmenter, part: str) -> list[float]:
    """Scores of all segmentations of ``part``, best first."""
    if not part:
        return [0.0]
    heads = [(len(part[:n]), segmenter.pieces[part[:n]][1]) for n in range(1, len(part) + 1) if part[:n] in segmenter.pieces]
    return sorted((s + rest for n, s in heads for rest in every(segmenter, part[n:])), reverse=True)


def test_best_of_all_segmentations(path):
    segmenter = Segmenter(path, best=5)
    for part in ("▁there", "▁hello", "▁a", "abcab", "▁running"):
        assert [s for s, _ in segmenter.search(part)] == pytest.approx(every(segmenter, part)[:5])
    for text in ("the end", "there there"):
        found = segmenter(text)
        assert [s for s, _ in found] == pytest.approx(every(segmenter, "▁" + text.replace(" ", "▁"))[:5])
        assert len({ids for _, ids in found}) == len(found) and {segmenter.decode(ids) for _, ids in found} == {text}


def test_few_words_of_a_text_are_searched_for_all_choices(path, monkeypatch):
    searched = []
    search = Segmenter.search
    monkeypatch.setattr(Segmenter, "search", lambda self, part: searched.append(part) or search(self, part))
    text = prose(1, 2000)
    segmenter = Segmenter(path, best=3)
    (score, ids), *others = segmenter(text)
    assert len(searched) <= 2 and segmenter.decode(ids) == text and len(others) == 2
    found = [search(segmenter, "▁" + word) for word in text.split(" ")]
    assert ids == tuple(i for choices in found for i in choices[0][1])
    assert score == pytest.approx(sum(choices[0][0] for choices in found))
    assert score - others[0][0] == pytest.approx(min(a - b for (a, _), (b, _), *_ in found))


def test_odd_rows(spark, path):
    given = odd_documents()
    docs = spark.createDataFrame(given, DOCUMENTS).selectExpr("*", "1 as ids")
    rows = encode_pieces(docs, path, best=3).collect()
    model = SentencePieceProcessor(model_file=path)
    texts = {}
    for i, t, *_ in given:
        texts.setdefault(i, []).append(t or "")
    assert len(rows) == len(given)
    for r in rows:
        assert r.round_trip and model.decode(r.ids) in [t for t in texts[r.doc_id]] and r.n_pieces == len(r.ids)
        assert all(s <= r.score for s in r.other_scores)
        for other in r.others:
            assert model.decode(r.ids[: other.start] + other.ids + r.ids[other.stop :]) == model.decode(r.ids)
    assert encode_pieces(docs.where("false"), path).collect() == []
