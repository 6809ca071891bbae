"""Number of tokens of whole texts under a byte-level BPE tokenizer.

Texts are cut where the tokenizer cuts them. The symbols of all parts that are new
lie one after another in one array; each step finds the pair of lowest rank of every
part and merges it wherever it stands there, in all parts at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# Parts whose lengths a worker remembers, and characters that are cut into parts at a time.
PARTS_HELD, CHUNK = 1 << 20, 1 << 20
UNMERGED = np.iinfo(np.int32).max


def _ranges(signs: list[str], chosen: np.ndarray) -> str:
    """The chosen of ``signs``, which ascend, as the inside of a character class."""
    codes = np.array([ord(c) for c in signs])[chosen]
    breaks = np.flatnonzero(np.diff(codes) > 1) + 1
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in np.split(codes, breaks))


@lru_cache(maxsize=1)
def splitting_classes() -> tuple[str, str, str, str]:
    """Letters, numbers, other signs and white space up to U+FFFF, as the installed library tells them apart.

    Asking it keeps the counts right whatever version of Unicode either side knows.
    """
    signs = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    begins = np.zeros(7 * len(signs), bool)
    text = "".join(f"a{c}1{c}!{c}\n" for c in signs)
    begins[[start for _, (start, _) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]] = True
    # a sign that begins no part of its own is of the kind of the sign before it
    letter, number, other = (~begins.reshape(-1, 7)[:, [1, 3, 5]]).T
    return (
        _ranges(signs, letter), _ranges(signs, number), _ranges(signs, other), _ranges(signs, ~(letter | number | other))
    )


class TokenCounter:
    """Counts tokens as ``tokenizers`` does without adding special tokens, truncating or padding."""

    def __init__(self, path: str, classes: tuple[str, str, str, str]):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, cut = rules["model"], rules["pre_tokenizer"] or {}
        marks = [t for t in rules["added_tokens"] if t["content"]]
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in marks)
        odd = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut["add_prefix_space"]:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer that cuts texts by its own pattern")
        if rules["normalizer"] or odd or not plain:
            raise ValueError(f"{path} changes texts or merges in a way that is not counted here")

        # printable bytes stand for themselves, the others for the characters from U+0100 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        vocabulary = model["vocab"]
        self.symbols = np.array([vocabulary[names[b]] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [vocabulary[a + b] for a, b in pairs]
        if len(set(made)) < len(made):
            # then a new symbol could rank before the pair that is being merged
            raise ValueError(f"{path} makes one symbol by several merges")
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.made = np.array(made, np.int64)

        letter, number, other, blank = classes
        self.parts = re.compile(
            rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[{other}]+|[{blank}]+(?![^{blank}])|[{blank}]+"
        )
        self.seam = re.compile(f"[^{blank}][{blank}]")
        self.rare = re.compile("[\U00010000-\U0010ffff]")
        self.library = Tokenizer.from_file(path).pre_tokenizer
        longest_first = sorted((t["content"] for t in marks), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, longest_first))) if marks else None
        self.held: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.ranks[place], UNMERGED)

    def merged_sizes(self, parts: list[bytes]) -> np.ndarray:
        """Symbols left of each part, none of which is empty, when nothing more can be merged."""
        sizes = np.array([len(p) for p in parts], np.int64)
        symbol = self.symbols[np.frombuffer(b"".join(parts), np.uint8)]
        home = np.repeat(np.arange(len(parts)), sizes)
        rank = np.full(len(symbol), UNMERGED, np.int32)
        rank[:-1] = np.where(home[:-1] == home[1:], self._rank(symbol[:-1], symbol[1:]), UNMERGED)
        while len(symbol):
            starts = np.flatnonzero(np.diff(home, prepend=-1))
            lengths = np.diff(starts, append=len(symbol))
            lowest = np.minimum.reduceat(rank, starts)
            lowest_here = np.repeat(lowest, lengths)
            sizes[home[starts]] = lengths
            open_ = lowest_here < UNMERGED
            symbol, home, rank, lowest_here = symbol[open_], home[open_], rank[open_], lowest_here[open_]
            hits = np.flatnonzero(rank == lowest_here)
            if not len(hits):
                break
            # of pairs that overlap, as in "aaaa", every other one is merged, from the left
            first = np.diff(hits, prepend=-2) > 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbol[hits] = self.made[rank[hits]]
            stays = np.ones(len(symbol), bool)
            stays[hits + 1] = False
            symbol, home, rank = symbol[stays], home[stays], rank[stays]
            touched = np.zeros(len(symbol) + 1, bool)
            place = hits - np.arange(len(hits))
            # the entry before the first symbol is the spare one at the end
            touched[place] = touched[place - 1] = True
            changed = np.flatnonzero(touched[:-1])
            after = np.minimum(changed + 1, len(symbol) - 1)
            joined = (home[changed] == home[after]) & (after > changed)
            rank[changed] = np.where(joined, self._rank(symbol[changed], symbol[after]), UNMERGED)
        return sizes

    def _chunks(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
        """Each text's number with its stretches between special tokens, long ones cut where a word ends anyway."""
        for number, text in enumerate(texts):
            for stretch in self.marks.split(text or "") if self.marks else [text or ""]:
                at = 0
                while at < len(stretch):
                    seam = self.seam.search(stretch, at + CHUNK) if len(stretch) - at > CHUNK else None
                    end = seam.start() + 1 if seam else len(stretch)
                    yield number, stretch[at:end]
                    at = end

    def _cut(self, chunk: str) -> list[str]:
        if self.rare.search(chunk):
            return [chunk[i:j] for _, (i, j) in self.library.pre_tokenize_str(chunk)]
        return self.parts.findall(chunk)

    def __call__(self, texts: Sequence[str | None]) -> list[int]:
        """Tokens of each whole text; a special token written out in it counts as that one token."""
        totals = [len(self.marks.findall(t)) if t and self.marks else 0 for t in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for number, chunk in self._chunks(texts):
            waiting.append((number, self._cut(chunk)))
            size += len(chunk)
            if size >= CHUNK:
                self._add(waiting, totals)
                waiting, size = [], 0
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        held = self.held
        if len(held) > PARTS_HELD:
            held.clear()
        if new := list(set().union(*(parts for _, parts in waiting)).difference(held)):
            held.update(zip(new, self.merged_sizes([p.encode() for p in new]).tolist(), strict=True))
        for number, parts in waiting:
            totals[number] += sum(map(held.__getitem__, parts))


@lru_cache(maxsize=1)
def token_counter(path: str, classes: tuple[str, str, str, str]) -> TokenCounter:
    """One per worker, so that later tasks know the parts of earlier ones."""
    return TokenCounter(path, classes)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    ``n_bytes`` counts the text in UTF-8 and ``over_limit`` says whether it has more than
    ``limit`` tokens. Missing and empty texts have 0 of both. Repeated rows and ids give one
    row each, and a missing id stays missing; other columns are not read. The tokenizer's
    file must be readable on every executor.
    """
    classes = splitting_classes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(tokenizer_path, classes)
        for batch in batches:
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=count(batch.text))

    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "text",
    )
    counted = sized.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
