"""Words of a text as 64-bit hashes, and their shingles.

A word is a longest run of bytes other than blank and ``\\t \\n \\v \\f \\r``;
A-Z count as a-z. All work is on UTF-8 bytes in numpy, a few passes per byte.
"""

from __future__ import annotations

import hashlib

import numpy as np

# Lower-cases A-Z and turns every white-space byte into a blank.
_PLAIN = bytes(
    32 if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_CHUNK = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_GOLD = np.uint64(_BASE)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists those nobody has looked at yet."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word: str | bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * _GOLD)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _GOLD | np.uint64(1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(256)


def _chunk_hashes(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, dtype=np.uint8)
    inside = b != 32
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edge = np.concatenate(([0] if inside[0] else [], edge, [len(b)] if inside[-1] else [])).astype(np.int64)
    start, end = edge[0::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    size = end - start
    kept = b[inside]
    first = np.cumsum(size) - size
    place = np.arange(len(kept), dtype=np.int64) - np.repeat(first, size)
    longest = int(size.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return _mix(np.add.reduceat(_BYTE[kept] * powers[place], first) + size.astype(np.uint64) * _GOLD)


def word_hashes(text: str | None) -> np.ndarray:
    """One uint64 per word of ``text``, in order; none for a missing or blank text.

    Long texts are read in chunks cut at white space, so memory beyond the
    result does not grow with the text.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    parts, at = [], 0
    while at < len(data):
        cut = len(data) if len(data) - at <= _CHUNK else data.find(b" ", at + _CHUNK)
        cut = len(data) if cut < 0 else cut
        parts.append(_chunk_hashes(data[at:cut]) if cut > at else np.empty(0, np.uint64))
        at = max(cut, at + 1)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One uint64 for every run of ``n`` words; none if there are fewer."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = _mix(total + words[i : len(words) - n + 1 + i] + _GOLD)
    return total


def joined_hashes(grams: np.ndarray, size: int, n: int) -> np.ndarray:
    """One uint64 for every run of ``n`` words, from those of its runs of ``size`` words."""
    while size < n and len(grams):
        step = min(size, n - size)
        grams, size = _mix(_mix(grams[:-step] + _GOLD) + grams[step:]), size + step
    return grams


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, an empty one has none.

    Values have 63 bits, so that they sort alike as signed and unsigned numbers.
    """
    words = word_hashes(text)
    return np.unique(gram_hashes(words, min(n, len(words))) >> np.uint64(1)) if len(words) else words


def set_key(values: np.ndarray) -> bytes:
    """128-bit digest that equal sets share."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
