"""Token files against the tokenizer's own ids, and exact round trips of the grammar."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.rows import DOCUMENTS, odd_documents, prose
from tidewater.llm import token_files
from tidewater.llm.token_files import WordEncoder, compress, expand, token_index, write_token_files
from tidewater.sources.sinks import fresh_dir

BASE = 50


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=400), st.integers(2, 6), st.integers(0, 400), st.integers(0, 400))
def test_grammar_gives_back_any_stretch(ids, least, a, b):
    ids = np.array(ids, np.int32)
    pairs, lengths, body = compress(ids, BASE, least)
    assert expand(pairs, lengths, body, BASE).tolist() == ids.tolist()
    a, b = sorted((min(a, len(ids)), min(b, len(ids))))
    assert expand(pairs, lengths, body, BASE, a, b).tolist() == ids[a:b].tolist()


def test_repetition_shrinks():
    ids = np.tile(np.arange(40, dtype=np.int32), 1000)
    pairs, lengths, body = compress(ids, BASE)
    assert len(body) + len(pairs) < len(ids) / 50
    assert int(lengths.max()) > 40


def test_words_encode_like_whole_texts(spark, path):
    texts = [t for _, t, *_ in odd_documents() if t] + [
        "<|EndOfText|> <|endoftext|>The end", "It's WE'LL 'tis 12.5 a_b x--y", "é ́e Å K İx ßS",
        "a b​c\u0085d\x1ce\x00f", "ꙮ་ำ", "end.</w> ,,. a.,b c.!",
    ]
    texts += [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").where("text is not null").collect()]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, ids, right in zip(texts, WordEncoder(path)(texts), whole, strict=True):
        assert ids.tolist() == right.ids, text[:80]


def test_a_word_is_learned_once_whatever_marks_end_it(path):
    words = [a + b for a in ("stone", "river", "wood", "lake") for b in ("s", "land", "side", "man", "field", "bed")]
    marks = ("", ".", ",", "!!", "$$$", "***", ".&&&", "'")
    texts = [" ".join(w + m for w in words) for m in marks] + ["end<|endoftext|> end|> end.> <|endoftext|>!! a.!é !a!b! 5!! é!!"]
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    found = [ids.tolist() for ids in encoder(texts)]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert len(encoder.known) <= len(words) + len(marks) + 12


def test_known_words_stay_few_within_one_batch(path, monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_HELD", 1000)
    monkeypatch.setattr(token_files, "LOT_CHARS", 5000, raising=False)
    texts = [" ".join(f"word{i}x{j}" for j in range(50)) for i in range(200)]
    encoder, tokenizer, most = WordEncoder(path), Tokenizer.from_file(path), 0
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        most = max(most, len(encoder.known))
    assert 1000 < most < 2500


def test_accented_words_need_merges_only(path):
    words = ["déjà", "Über,", "naïve.", "ÉCOLE", "слово", "λόγος", "straße", "ÅngstrÖm.,", "ſtill", "ŉ"]
    encoder = WordEncoder(path)
    whole = encoder.tokenizer

    class MergesOnly:
        model = whole.model

        def encode_batch_fast(self, texts, **kwargs):
            assert not texts
            return []

    encoder.tokenizer = MergesOnly()
    for word, ids in zip(words, encoder(words), strict=True):
        assert ids.tolist() == whole.encode(word, add_special_tokens=False).ids, word


def test_every_letter_encodes_like_the_library(path):
    texts = [f"{a}{chr(c)}{b}" for c in range(0xA0, 0x600) for a, b in (("", ""), ("a", ""), ("", "e."), ("é", "я"))]
    encoder = WordEncoder(path)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, right in zip(texts, encoder(texts), whole, strict=True):
        assert ids.tolist() == right.ids, ascii(text)


def test_index_from_files(spark, path):
    rows = odd_documents() + [(100 + i, prose(i, 40), None, None, None) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = token_index(write_token_files(docs, path, fresh_dir(spark, "test"), block_ids=2000)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    crcs = sorted(
        (-(10**9) if i is None else i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
        for i, t, *_ in rows
    )
    ids = [-(10**9) if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    assert sorted((i, r.ids_crc32) for i, r in zip(ids, found, strict=True)) == crcs
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]


def test_empty_table(spark, path):
    assert token_index(write_token_files(spark.createDataFrame([], DOCUMENTS), path, fresh_dir(spark, "test"))).collect() == []
