"""N-best segmentations of whole texts with the pieces and scores of a SentencePiece model.

A first pass over the lattice of pieces finds the best score up to every position.
These scores are exact estimates for a second search, from the end backwards, which
therefore meets complete segmentations in order of their scores.

Most parts of texts are words, and of most words only the best segmentation is ever used.
It is found for many words at a time, with the score of the second best; the second search
is left for the few parts of a text where a change costs least.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidewater.llm.words import Numbers

BLANK = "▁"
# Distinct parts whose best segmentations a worker remembers, and ids of all of these.
PARTS_HELD, IDS_HELD = 1 << 20, 1 << 25
# Characters of parts with all their segmentations that are kept for later texts.
CHARS_HELD = 1 << 19
# Characters of texts that are taken apart at once; a longer text is taken alone.
LOT_CHARS = 1 << 21
# Parts searched at once, and the length from which each is searched alone.
ROWS, LONG = 1 << 12, 48
Choice = tuple[float, tuple[int, ...]]


class Segmenter:
    """Best segmentations of texts; parts between blanks are searched once each and remembered."""

    def __init__(self, model_path: str, best: int):
        self.model = SentencePieceProcessor(model_file=model_path)
        count = self.model.get_piece_size()
        ids = [i for i in range(count) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.names = self.model.id_to_piece(list(range(count)))
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if self.model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelling = [byte_of.get(i) or name.encode() for i, name in enumerate(self.names)]
        self.pieces = {self.names[i]: (i, self.model.get_score(i)) for i in ids if not self.model.is_byte(i)}
        self.longest = max(map(len, self.pieces), default=1)
        # scores of about minus a billion mark pieces that are only there to be spelled with
        self.worst = min((s for _, s in self.pieces.values() if s > -1e8), default=0.0) - 10.0
        # a text falls apart before blanks unless some piece holds a blank after another sign
        whole = any(BLANK in p.lstrip(BLANK) for p in self.pieces)
        self.parts = re.compile(r"(?s).+" if whole else f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.best = best
        self.held: dict[str, list[Choice]] = {}
        self.chars_held = 0
        self._plant()
        self._forget()

    def _plant(self) -> None:
        """Numbers the beginnings of pieces, and of signs spelled by one byte.

        ``edges`` are beginnings with a next sign, ``ends`` what they lead to.
        """
        spelled = {chr(b): (i, self.worst) for b, i in self.bytes.items() if b < 128 and chr(b) not in self.pieces}
        single = self.pieces | spelled
        nodes = {"": 0}
        for piece in single:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        edges = [(nodes[p[:-1]] << 21 | ord(p[-1]), node) for p, node in nodes.items() if p]
        keys, self.ends = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        self.edges = pd.Index(keys)
        self.piece_of, self.score_of = np.full(len(nodes), -1, np.int32), np.full(len(nodes), -np.inf)
        for piece, (number, score) in single.items():
            self.piece_of[nodes[piece]], self.score_of[nodes[piece]] = number, score

    def _forget(self) -> None:
        self.known, self.names_known = Numbers(), []
        # of each part: where its best ids lie, their score, and what the second best loses
        self.ids = np.empty(0, np.int32)
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.score, self.loss = np.empty(0), np.empty(0)

    def _arcs(self, part: str) -> list[list[tuple[int, tuple[int, ...], float]]]:
        """For every position, the pieces that end there: ``(start, ids, score)``."""
        arcs: list[list] = [[] for _ in range(len(part) + 1)]
        known = self.pieces
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - self.longest), end):
                if (piece := part[start:end]) in known:
                    number, score = known[piece]
                    arcs[end].append((start, (number,), score))
            sign = part[end - 1]
            if sign not in self.pieces:
                spelled = tuple(self.bytes.get(b, self.model.unk_id()) for b in sign.encode("utf-8", "replace"))
                arcs[end].append((end - 1, spelled, self.worst * len(spelled)))
        return arcs

    def search(self, part: str) -> list[Choice]:
        """The ``best`` segmentations of ``part``, best first."""
        arcs = self._arcs(part)
        ahead = [0.0] + [-np.inf] * len(part)
        for end in range(1, len(part) + 1):
            ahead[end] = max(ahead[start] + score for start, _, score in arcs[end])
        if self.best == 1:
            ids: tuple[int, ...] = ()
            end = len(part)
            while end:
                start, piece, _ = max(arcs[end], key=lambda a: (ahead[a[0]] + a[2], a[0]))
                ids, end = piece + ids, start
            return [(ahead[-1], ids)]
        found: list[Choice] = []
        # pieces taken so far are chained from the newest, the first in the text, to the oldest
        agenda, count = [(-ahead[-1], len(part), 0, 0.0, None)], 0
        while agenda and len(found) < self.best:
            total, end, _, behind, chain = heapq.heappop(agenda)
            if not end:
                ids = []
                while chain:
                    piece, chain = chain
                    ids += piece
                found.append((-total, tuple(ids)))
                continue
            for start, piece, score in arcs[end]:
                count += 1
                # equal sums must compare as equal, or very many orders of the same pieces are tried
                reached = round(ahead[start] + score + behind, 6)
                heapq.heappush(agenda, (-reached, start, count, behind + score, (piece, chain)))
        return found

    def _best(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best score, second best score, number of ids and all ids of parts of one length, given as rows of code points.

        A part with a sign that takes several bytes to spell has a score of minus infinity.
        """
        rows, length = codes.shape
        longest = min(self.longest, length)
        scores = np.full((longest + 1, length + 1, rows), -np.inf)
        pieces = np.full((longest + 1, length + 1, rows), -1, np.int32)
        codes = codes.ravel()
        at = np.arange(len(codes))
        row, end = np.divmod(at, length)
        node = np.zeros(len(codes), np.int64)
        for size in range(1, longest + 1):
            edge = self.edges.get_indexer(node << 21 | codes[at])
            real = np.flatnonzero(edge >= 0)
            at, row, end, node = at[real] + 1, row[real], end[real] + 1, self.ends[edge[real]]
            scores[size, end, row] = self.score_of[node]
            pieces[size, end, row] = self.piece_of[node]
            inside = np.flatnonzero(end < length)
            at, row, end, node = at[inside], row[inside], end[inside], node[inside]
        first, second = np.full((2, length + 1, rows), -np.inf)
        first[0] = 0.0
        last = np.zeros((length + 1, rows), np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(longest, end) + 1):
                score = scores[size, end]
                total = first[end - size] + score
                # of equal ones, the search takes the longest last piece, or the shortest if it looks for one only
                better = total > first[end] + 1e-6 if self.best == 1 else total >= first[end] - 1e-6
                last[end][better] = size
                other = np.maximum(second[end - size] + score, np.minimum(total, first[end]))
                np.maximum(second[end], other, out=second[end])
                np.maximum(first[end], total, out=first[end])
        taken = np.full((rows, length), -1, np.int32)
        row = np.flatnonzero(first[length] > -np.inf)
        end = np.full(len(row), length)
        while len(row):
            size = last[end, row]
            taken[row, end - 1] = pieces[size, end, row]
            end = end - size
            more = np.flatnonzero(end)
            row, end = row[more], end[more]
        there = taken >= 0
        return first[length], second[length], there.sum(axis=1), taken[there]

    def _learn(self, parts: list[str]) -> None:
        """Adds the best segmentations of new parts to those remembered."""
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        start, size = np.zeros((2, len(parts)), np.int64)
        first, second = np.full((2, len(parts)), -np.inf)
        flat, total = [self.ids], len(self.ids)
        order = np.argsort(length, kind="stable")
        order = order[length[order] < LONG]
        for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            for lo in range(0, len(group), ROWS):
                at = group[lo : lo + ROWS]
                codes = np.frombuffer("".join([parts[i] for i in at]).encode("utf-32-le", "surrogatepass"), "<u4")
                first[at], second[at], size[at], ids = self._best(codes.astype(np.int64).reshape(len(at), -1))
                start[at] = total + np.cumsum(size[at]) - size[at]
                flat.append(ids)
                total += len(ids)
        for i in np.flatnonzero(first == -np.inf):
            found = self._searched(parts[i])
            first[i], second[i] = found[0][0], found[1][0] if len(found) > 1 else -np.inf
            start[i], size[i] = total, len(found[0][1])
            flat.append(np.array(found[0][1], np.int32))
            total += len(found[0][1])
        self.ids = np.concatenate(flat)
        first = np.round(first, 6)
        for name, new in (("start", start), ("size", size), ("score", first), ("loss", first - np.round(second, 6))):
            setattr(self, name, np.concatenate((getattr(self, name), new)))

    def _searched(self, part: str) -> list[Choice]:
        """The ``best`` segmentations of ``part``, remembered at least while its lot of texts is worked on."""
        if (found := self.held.get(part)) is None:
            self.chars_held += len(part)
            found = self.held[part] = self.search(part)
        return found

    def __call__(self, text: str | None) -> list[Choice]:
        """The ``best`` segmentations of a whole text; an empty or missing one has one without ids."""
        return [(score, tuple(ids.tolist())) for score, ids in next(self.encode([text]))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``best`` segmentations of each text in turn."""
        lot, chars = [], 0
        for text in texts:
            lot.append(text or "")
            chars += len(lot[-1])
            if chars >= LOT_CHARS:
                yield from self._encode(lot)
                lot, chars = [], 0
        yield from self._encode(lot)

    def _encode(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        if len(self.known) > PARTS_HELD or len(self.ids) > IDS_HELD:
            self._forget()
        if self.chars_held > CHARS_HELD:
            self.held.clear()
            self.chars_held = 0
        places = []
        for text in texts:
            parts = self.parts.findall(self.model.normalize(text)) if text else []
            places.append(np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts)))
        if self.known.new:
            self._learn(self.known.new)
            self.names_known += self.known.new
            self.known.new.clear()
        return map(self._choices, places)

    def _choices(self, at: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """The ``best`` segmentations of the text that has these parts."""
        size = self.size[at]
        ends = np.cumsum(size)
        begins = ends - size
        first = self.ids[np.repeat(self.start[at] - begins, size) + np.arange(ends[-1] if len(ends) else 0)]
        total = float(self.score[at].sum())
        out = [(total, first)]
        if self.best == 1 or not len(at):
            return out
        # the next best texts differ from the best in the parts where a change costs least
        loss = self.loss[at]
        few = min(self.best - 1, len(at))
        cheap = np.flatnonzero((loss <= np.partition(loss, few - 1)[few - 1]) & (loss < np.inf))
        cheap = cheap[np.argsort(loss[cheap], kind="stable")][:few].tolist()
        choices = [self._searched(self.names_known[at[i]]) for i in cheap]
        agenda, seen = [(0.0, (0,) * len(cheap))], set()
        while agenda and len(out) < self.best:
            cost, pick = heapq.heappop(agenda)
            if pick in seen:
                continue
            seen.add(pick)
            if any(pick):
                parts, done = [], 0
                for i, ids in sorted((i, c[p][1]) for i, c, p in zip(cheap, choices, pick, strict=True) if p):
                    parts += [first[done : begins[i]], np.array(ids, np.int32)]
                    done = ends[i]
                out.append((total - cost, np.concatenate((*parts, first[done:]))))
            for k, found in enumerate(choices):
                if pick[k] + 1 < len(found):
                    step = found[pick[k]][0] - found[pick[k] + 1][0]
                    heapq.heappush(agenda, (cost + step, pick[:k] + (pick[k] + 1,) + pick[k + 1 :]))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Text of any segmentation: pieces in a row, spelled bytes as UTF-8, without the blank put in front."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        text = text.replace(BLANK, " ")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def segmenter(model_path: str, best: int) -> Segmenter:
    """One per worker, so that later tasks know the parts of earlier ones."""
    return Segmenter(model_path, best)


def encode_pieces(docs: DataFrame, model_path: str, best: int = 3) -> DataFrame:
    """Per document ``(doc_id, n_pieces, ids, score, other_scores, others, round_trip)``.

    ``ids`` is the best segmentation of the whole text and ``score`` the sum of its pieces'
    scores. The next ones follow in order with ``other_scores``. They differ from the best
    in few places: each is ``ids`` with those from ``start`` to ``stop`` replaced. ``round_trip`` says whether the ids decode to the text.
    Signs without a piece are spelled as bytes. Missing and empty texts have no ids, and a
    score of 0. Only ``doc_id`` and ``text`` are read. The model's file must be readable on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = segmenter(model_path, best)
        for batch in batches:
            found = encode.encode(batch.text)
            for lo in range(0, len(batch), 200):
                part = batch[lo : lo + 200]
                rows = []
                for name, text in zip(part.doc_id, part.text, strict=True):
                    (score, ids), *others = next(found)
                    rows.append(
                        (
                            name, len(ids), ids, score, [s for s, _ in others],
                            [_change(ids, other) for _, other in others], encode.decode(ids.tolist()) == (text or ""),
                        )
                    )
                yield pd.DataFrame(rows, columns=["doc_id", "n_pieces", "ids", "score", "other_scores", "others", "round_trip"])

    return docs.select("doc_id", "text").mapInPandas(
        run,
        "doc_id long, n_pieces long, ids array<int>, score double, other_scores array<double>, "
        "others array<struct<start: int, stop: int, ids: array<int>>>, round_trip boolean",
    )


def _change(a: np.ndarray, b: np.ndarray) -> dict:
    """``b`` is ``a`` with ``a[start:stop]`` replaced by the ids returned."""
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    start = int(differs[0]) if len(differs) else n
    tail = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    same = min(int(tail[0]) if len(tail) else n, n - start)
    return {"start": start, "stop": len(a) - same, "ids": b[start : len(b) - same]}
