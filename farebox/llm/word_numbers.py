"""Words as numbers, so that arrays can compare them."""

from __future__ import annotations

from itertools import chain

import numpy as np


class WordNumbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def numbered(texts: list[list[bytes]], sizes: np.ndarray) -> np.ndarray:
    """The words of all texts in a row: equal words have equal numbers, from 1."""
    return np.fromiter(map(WordNumbers().__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
