"""Sets of hashed word n-grams, computed for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pandas.util import hash_array

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashed_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` members that follow each other."""
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for j in range(width):
        runs = runs * _STEP + hashes[j : j + len(runs)]
    return _mixed(runs)


def shingle_sets(texts: list[bytes | None], width: int, block: int = 250_000) -> Iterator[np.ndarray]:
    """Per UTF-8 text the sorted distinct 64-bit hashes of its runs of ``width`` words.

    Words are cut at ASCII white space and A to Z are lower-cased. A text with fewer words has one
    run, all of them; one without words, or null, has none.
    """
    words: list[bytes] = []
    ends: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        if text:
            words += text.lower().split()
            size += len(text)
        ends.append(len(words))
        if size >= block or i == len(texts) - 1:
            hashes = hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)
            runs = hashed_runs(hashes, width)
            start = 0
            for end in ends:
                if end - start >= width:
                    yield np.unique(runs[start : end - width + 1])
                elif end > start:
                    short = np.zeros(1, np.uint64)
                    for h in hashes[start:end]:
                        short = short * _STEP + h
                    yield _mixed(short + np.uint64(end - start))
                else:
                    yield np.zeros(0, np.uint64)
                start = end
            words, ends, size = [], [], 0
