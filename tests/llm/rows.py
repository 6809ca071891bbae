"""Small tables for the tests, all of it made up, and plain versions of what operators compute."""

from __future__ import annotations

import random
import re

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("mel", "sar", "vin", "dop") for c in ("", "a", "et", "is", "on")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Words in a random order that repeats for a seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def changed(text: str, words: int, seed: int = 0) -> str:
    """``text`` with that many of its words replaced."""
    rng, parts = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(parts)), words):
        parts[i] = f"new{i}"
    return " ".join(parts)


def odd_documents() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    texts = [
        (1, "One two three four five six"), (2, "one  TWO three\tfour five six"), (3, None), (4, ""), (5, " \n "),
        (6, "word"), (7, "word"), (7, "word"), (8, prose(1, 300)), (9, changed(prose(1, 300), 3)), (9, prose(2, 80)),
        (10, prose(3, 30_000)), (11, changed(prose(3, 30_000), 40)), (None, prose(4, 60)), (None, None),
        (12, "déjà vu 日本語   \U0001f600!"), (-5, prose(2, 80)), (13, "x" * 50_000), (14, prose(4, 60)),
    ]
    return [(i, t, None if n % 3 else "en", None if n % 4 == 1 else f"s{n % 3}", None) for n, (i, t) in enumerate(texts)]


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``n`` words; the whole of a shorter text."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def least_reachable(nodes: list, linked) -> dict:
    """Least node that each reaches over ``linked(a, b)``, by trying all pairs."""
    root = {x: x for x in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if root[a] != root[b] and linked(a, b):
                lo, hi = sorted((root[a], root[b]))
                root = {x: lo if r == hi else r for x, r in root.items()}
    return root
