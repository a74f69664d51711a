"""Synthetic text generators for tests."""

from __future__ import annotations

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ... 123",
    "é",
    "\0",
    "漢字かな 😀▁",
    "x" * 5000,
]


def make_words(n_words: int, seed: int, letters: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)]


def make_text(n_words: int, seed: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(make_words(n_words, seed, letters))


def replace_words(words: list[str], positions: list[int], seed: int) -> str:
    replacements = dict(zip(positions, make_words(len(positions), seed, "qrstuvwxyz")))
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(words))
