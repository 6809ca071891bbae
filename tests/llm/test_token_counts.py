"""Token counts against those of the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import DOCUMENTS, odd_documents
from tidewater.llm.queries import document_token_counts, tokenizer_file
from tidewater.llm.token_counts import TokenCounter, count_tokens, splitting_classes


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path, splitting_classes())


def test_odd_texts_count_as_in_the_library(counter, library):
    texts = [
        "", " ", "a", "aaa", "a" * 5001, "don't we'll 's''s I'M", " 's x", "a  b\n\n\tc  ", " " * 77, "x\x1c\x85　y",
        "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", "日本語の" * 99, "\U0001f600\U0001f600 hi \U00020000x", "déjà 3½ ٣", "1234567 " * 9,
    ]
    assert counter(texts) == library(texts)
    assert counter([None]) == [0]


def test_every_kind_of_sign_is_split_as_in_the_library(counter, library):
    signs = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x110000, 997))]
    texts = ["".join(f"a{c}1{c}!{c} {c}{c}\n" for c in signs[i : i + 50]) for i in range(0, len(signs), 50)]
    assert counter(texts) == library(texts)


def test_random_texts_and_long_ones_cut_into_chunks(counter, library, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabetns'  \n.1é") for _ in range(rng.randrange(400))) for _ in range(300)]
    monkeypatch.setattr("tidewater.llm.token_counts.CHUNK", 40)
    assert counter(texts) == library(texts)


def test_rows_of_any_kind_keep_their_row(spark, path, library):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, 5) for r in rows], f"{DOCUMENTS}, n_tokens long")
    out = count_tokens(docs, path, limit=100)
    assert out.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    sizes = library([r[1] or "" for r in rows])
    expected = [(r[0], len((r[1] or "").encode()), n, n > 100) for r, n in zip(rows, sizes, strict=True)]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)
    assert count_tokens(docs.limit(0), path).collect() == []


def test_the_query_reads_the_whole_table(spark, scratch, library):
    spark.createDataFrame(odd_documents(), DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    rows = document_token_counts(spark, scratch).collect()
    assert sum(r.n_tokens for r in rows) == sum(library([t or "" for _, t, *_ in odd_documents()]))


def test_other_kinds_of_tokenizers_are_refused(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    rules["normalizer"] = {"type": "Lowercase"}
    other = os.path.join(tmp_path, "other.json")
    with open(other, "w", encoding="utf-8") as file:
        json.dump(rules, file)
    with pytest.raises(ValueError, match="changes texts"):
        TokenCounter(other, splitting_classes())
