"""Texts made up for the tests: odd characters, spacing, repeats and lengths."""

from __future__ import annotations

import random

PIECES = [
    "the", "Thing", "of", "and", "é", "É", "ß", "語", "😀", "12", "3.5", "²", "!", "...", "'s", "it's", "<|endoftext|>", "-", "_",
    " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1f", "\x85", "\xa0", " ", "　", "​", "﻿", "\0",
]


def odd_texts(n: int = 120, seed: int = 7) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "\n", "word", "Word\n", "a b", "x" * 5000, "the end " * 2000]
    texts += ["".join(draw.choices(PIECES, k=draw.randint(1, 40))) for _ in range(n)]
    texts += [" ".join(draw.choices(PIECES[:14], k=draw.randint(5, 60))) for _ in range(n)]
    return texts + texts[9:20]


def documents(spark, texts=None):
    """One document per text, with a null id and columns named like the operators' own."""
    texts = odd_texts() if texts is None else texts
    rows = [(None if i == 5 else i, t, f"n{i % 3}", i % 2 == 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, hit boolean")
