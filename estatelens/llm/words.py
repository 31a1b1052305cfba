"""Word-by-word work on texts: each distinct word is worked out once per task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: A task forgets its words before the next batch once it knows so many.
WORDS_KEPT = 1_000_000


class WordNumbers(dict):
    """Numbers words in the order they appear; ``new`` lists those not worked out yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class Ragged:
    """Rows of different length in one array."""

    def __init__(self, dtype: type):
        self.values, self.starts, self.sizes = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        starts = len(self.values) + np.cumsum(sizes) - sizes
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    @classmethod
    def of(cls, rows: Iterable[np.ndarray], dtype: type) -> "Ragged":
        rows = list(rows)
        made = cls(dtype)
        if rows:
            made.append(np.concatenate(rows), np.array([len(r) for r in rows], np.int64))
        return made

    def take(self, at: np.ndarray) -> np.ndarray:
        """The rows at ``at``, one after the other."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
