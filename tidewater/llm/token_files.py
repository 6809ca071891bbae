"""Token-id files compressed by a grammar, readable from any position.

A file holds blocks of token ids of whole documents, in document order. In each
block, pairs of neighbouring symbols that occur often are replaced by new
symbols again and again. The block stores what every new symbol stands for, how
many ids it expands to, and the short sequence that is left. The lengths tell
which symbols cover a stretch of ids, so that any stretch is decoded alone.

Files are Parquet, one row per block:

=========  =======================================================
shard      number of the file's range of documents, ascending
before     ids in earlier blocks of the shard
doc_ids    documents in the block, in order
sizes      ids of each document, its end id included
pairs      left and right symbol of each rule, flattened; rule ``i``
           defines symbol ``base + i``
base       first symbol that is not a token id
lengths    ids that each rule expands to
body       symbols of the block
=========  =======================================================
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.words import Numbers
from tidewater.sources.sinks import write_new_table

BLOCK_IDS = 1 << 20
# A pair is worth a rule if it occurs this often in its block.
LEAST_PAIRS = 64
BLOCKS = (
    "shard int, before long, doc_ids array<long>, sizes array<long>, "
    "pairs array<int>, base int, lengths array<int>, body array<int>"
)
CELL_BITS = 18
# Distinct words whose ids a worker remembers.
WORDS_HELD = 1 << 20
# Characters of texts that are split into words at once; a longer text is split alone.
LOT_CHARS = 1 << 21


# Turn every white-space byte into a blank; the second one also lower-cases A-Z.
_SPACED = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in _SPACED)


def _parts(texts: list[bytes], marks: np.ndarray) -> tuple[pa.DictionaryArray, list[int]]:
    """Words of all texts in a row, with the blanks behind them, and how many there are up to each text's end.

    Bytes of ``marks`` that end a word after one of a-z are a word of their own.
    """
    data = b" ".join([b"", *texts, b""])
    signs = np.frombuffer(data, np.uint8)
    blank, mark = signs == 32, marks[signs]
    begins = np.concatenate(([False], blank[:-1] & ~blank[1:]))
    first, behind = (np.flatnonzero(mark[1:] != mark[:-1]) + 1).reshape(-1, 2).T
    begins[first[blank[behind] & (signs[first - 1] >= 97) & (signs[first - 1] <= 122)]] = True
    begins = np.flatnonzero(begins)
    offsets = np.append(begins, len(data))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words.dictionary_encode(), np.searchsorted(begins, ends).tolist()


class WordEncoder:
    """Ids of whole texts, one library call per distinct word.

    For tokenizers that lower-case, drop white space and part letters from
    marks: a text's ids are then its words' ids in a row, and a word of plain
    letters, with or without final marks, needs the library's merges only.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # letters other than a-z as the merges spell them: those that neither part a word nor join with a neighbour
        tidy, parted = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        spelled = {c: parted(tidy(f"a{c}a")) for c in map(chr, range(0xC0, 0x530)) if c.isalpha()}
        self.letters = str.maketrans({c: found[0][0][1:-1] for c, found in spelled.items() if len(found) == 1})
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # marks that a word may end with: no special token has them, and they stay together behind a letter
        marks = "".join(
            c for c in punctuation
            if c.encode() not in b"".join(self.special) and [p for p, _ in parted(tidy(f"a{c}.{c}"))] == ["a", f"{c}.{c}"]
        )
        self.plain = re.compile(f"([a-z{''.join(map(chr, self.letters))}]*)([{re.escape(marks)}]*)")
        self.marks = np.isin(np.arange(256), list(marks.encode()))
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.ids, self.start, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        merged = self.tokenizer.model.tokenize
        plain = [self.plain.fullmatch(w) for w in words]
        others = iter(
            self.tokenizer.encode_batch_fast(
                [w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False
            )
        )
        # one list for all words: many small ones would keep Python's garbage collector busy
        ids, ends = [], []
        for p in plain:
            if not p:
                ids += next(others).ids
            else:
                for part in p.groups():
                    if part:
                        ids += [t.id for t in merged(part if part.isascii() else part.translate(self.letters))]
            ends.append(len(ids))
        size = np.diff(ends, prepend=0)
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(size) - size))
        self.size = np.concatenate((self.size, size))
        self.ids = np.concatenate((self.ids, np.array(ids, np.int32)))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn. Only the words of one lot of texts are held besides the known ones."""
        lot, chars = [], 0
        for text in texts:
            lot.append(text or "")
            chars += len(lot[-1])
            if chars >= LOT_CHARS:
                yield from self._encode(lot)
                lot, chars = [], 0
        yield from self._encode(lot)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.known) > WORDS_HELD:
            self._forget()
        texts = [self._plain(text.encode("utf-8", "replace")) for text in texts]
        words, ends = _parts(texts, self.marks)
        # a word that is frequent among these texts is looked up once
        distinct = [self.known[w.rstrip()] for w in words.dictionary.to_numpy(zero_copy_only=False)]
        at = np.array(distinct, np.int64)[words.indices.to_numpy()]
        if self.known.new:
            self._learn([w.decode() for w in self.known.new])
            self.known.new.clear()
        return (self._ids(at[i:j]) for i, j in pairwise((0, *ends)))

    def _plain(self, text: bytes) -> bytes:
        lower = text.translate(_LOWER)
        # the library tells special tokens by case
        return text.translate(_SPACED) if any(s in lower for s in self.special) else lower

    def _ids(self, at: np.ndarray) -> np.ndarray:
        size = self.size[at]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.start[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def compress(ids: np.ndarray, base: int, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(pairs, lengths, body)`` of a grammar that expands to ``ids``.

    Each round replaces the most frequent pairs, those at least a quarter as frequent as
    the first, from left to right without overlaps, until no pair occurs ``least`` times.
    """
    body = ids.astype(np.uint32)
    pairs: list[np.ndarray] = []
    lengths = np.empty(0, np.int64)
    top = len(body)
    while len(body) > 1:
        # cells of a small table bound each pair's count from above: few pairs are left to count exactly
        cell = (body[:-1] * np.uint32(0x9E3779B1) + body[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - CELL_BITS)
        bound = np.bincount(cell, minlength=1 << CELL_BITS)
        top = min(top, int(bound.max()))
        if top < least:
            break
        floor = max(least, top // 4)
        hits = np.flatnonzero((bound >= floor)[cell])
        keys = (body[hits].astype(np.int64) << 32) | body[hits + 1]
        found, often = np.unique(keys, return_counts=True)
        chosen = found[often >= floor]
        if not len(chosen):
            top = floor - 1
            continue
        place = np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)
        real = chosen[place] == keys
        hits, place = hits[real], place[real]
        # in a run of overlapping pairs, every other one from the left
        begins = np.concatenate(([True], np.diff(hits) > 1))
        run = np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))
        free = (np.arange(len(hits)) - run) % 2 == 0
        hits, place = hits[free], place[free]
        body[hits] = base + len(lengths) + place
        left = np.ones(len(body), bool)
        left[hits + 1] = False
        body = body[left]
        new = np.column_stack((chosen >> 32, chosen & 0xFFFFFFFF))
        sizes = np.concatenate((np.ones(1, np.int64), lengths))
        lengths = np.concatenate((lengths, sizes[np.maximum(new - base + 1, 0)].sum(axis=1)))
        pairs.append(new)
    flat = np.concatenate(pairs).ravel() if pairs else np.empty(0, np.int64)
    return flat.astype(np.int32), lengths.astype(np.int32), body.astype(np.int32)


def expand(
    pairs: np.ndarray, lengths: np.ndarray, body: np.ndarray, base: int, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the sequence; only the symbols that cover them are expanded."""
    sizes = np.concatenate((np.ones(1, np.int64), lengths))
    ends = np.cumsum(sizes[np.maximum(body.astype(np.int64) - base + 1, 0)])
    stop = int(ends[-1] if len(ends) else 0) if stop is None else stop
    if stop <= start:
        return np.empty(0, np.int32)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = start - (ends[first - 1] if first else 0)
    part = np.asarray(body[first : last + 1])
    # every symbol is expanded once, then copied to where it stands
    used = np.zeros(base + len(lengths), bool)
    used[part] = True
    symbols = np.flatnonzero(used)
    size = sizes[np.maximum(symbols - base + 1, 0)]
    begins = np.cumsum(size) - size
    flat = _expanded(symbols.astype(np.int32), np.asarray(pairs).reshape(-1, 2), base)
    which = (np.cumsum(used) - 1)[part]
    size = size[which]
    at = np.cumsum(size) - size
    ids = flat[np.repeat(begins[which] - at, size) + np.arange(size.sum())]
    return ids[skipped : skipped + stop - start]


def _expanded(part: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Ids of the symbols ``part``, in a row."""
    while (is_rule := part >= base).any():
        size = np.where(is_rule, 2, 1)
        at = np.cumsum(size) - size
        wider = np.empty(int(size.sum()), part.dtype)
        wider[at] = part
        where = at[is_rule]
        wider[where], wider[where + 1] = rules[part[is_rule] - base].T
        part = wider
    return part


def _blocks(tokenizer_path: str, end_id: int, block_ids: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_path)
        base = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        end = np.array([end_id], np.int32)
        shard, before, total, held, names, sizes = 0, 0, 0, [], [], []

        def block() -> pd.DataFrame:
            pairs, lengths, body = compress(np.concatenate(held), base)
            row = (shard, before, names, sizes, pairs, base, lengths, body)
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for shard, name, ids in zip(batch.shard, batch.doc_id, encode(batch.text), strict=True):
                held += [ids, end]
                names.append(None if pd.isna(name) else int(name))
                sizes.append(len(ids) + 1)
                total += sizes[-1]
                if total >= block_ids:
                    yield block()
                    before, total, held, names, sizes = before + total, 0, [], [], []
        if names:
            yield block()

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, target: str, end_id: int = 2, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode the whole texts of ``docs`` and write them to the new folder ``target`` by ascending ``doc_id``.

    Every document's ids are followed by ``end_id``. A missing text counts as
    empty; a missing ``doc_id`` comes first; rows of one id follow each other in
    the order of their texts' hashes. Only ``doc_id`` and ``text`` are read. The
    tokenizer must drop white space; its file must be readable on every executor.
    Returns the blocks as read back.
    """
    tie = F.xxhash64("text")
    ordered = (
        docs.select("doc_id", "text", tie.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    return write_new_table(ordered.mapInPandas(_blocks(tokenizer_path, end_id, block_ids), BLOCKS), target)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            ids = expand(b.pairs, b.lengths, b.body, b.base).astype("<u4")
            ends = np.cumsum(b.sizes)
            starts = ends - b.sizes
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                    "start": starts + b.offset,
                    "n_tokens": b.sizes,
                    "ids_crc32": [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(starts, ends, strict=True)],
                }
            )


def token_index(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in token files.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the decoded ids as little-endian unsigned 32-bit integers. Of a shard, only
    its number of ids leaves its tasks.
    """
    shards = blocks.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    totals = sorted((r.shard, r.n) for r in shards.groupBy("shard").agg(F.sum("n").alias("n")).collect())
    offsets, total = [], 0
    for shard, n in totals:
        offsets.append((shard, total))
        total += n
    known = blocks.sparkSession.createDataFrame(offsets, "shard int, offset long")
    placed = blocks.join(F.broadcast(known), "shard").withColumn("offset", F.col("offset") + F.col("before"))
    return placed.mapInPandas(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
