"""Handling each distinct word of a slice of texts once.

Most words of a text occur many times, so work that depends on a word alone
(encoding it, say) is done per distinct word, and the results are laid out in
the order of the texts with NumPy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, count

import numpy as np


def number_words(texts: Iterable[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words in order of first use, the number of each word in turn, and the words per text."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    sizes, codes = [], []
    for words in texts:
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
    return list(numbers), np.concatenate(codes or [np.zeros(0, np.int32)]), np.array(sizes, np.int64)


def flat(lists: list, dtype: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The elements of several lists in one array, and the length of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype, int(sizes.sum())), sizes


def take(sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions, in lists laid end to end, of the elements of the chosen lists in turn."""
    lengths = sizes[chosen]
    starts = (np.cumsum(sizes) - sizes)[chosen]
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; a run of length 0 has the sum 0."""
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[ends - sizes]
