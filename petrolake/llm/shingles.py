"""Hashes of word shingles for whole batches of texts at once.

Words are runs of bytes other than ASCII white space. All texts of a batch
form one byte array; prefix sums over it give every word's hash without a loop
over words.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
# Longest tables of powers that a worker keeps (8 bytes a power).
KEPT_POWERS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _new_powers(base: int, length: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length - 1, base, np.uint64)]))


_kept_powers = functools.lru_cache(maxsize=4)(_new_powers)


def _powers(base: int, length: int) -> np.ndarray:
    # Those for a very long text would fill the worker's memory for good, and are quickly made.
    return (_kept_powers if length <= KEPT_POWERS else _new_powers)(base, length)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a space, and where each text starts."""
    encoded = [(t.as_py() or "").encode() for t in texts]
    joined = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return joined, starts


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word in an array of bytes."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).view(np.int8)))
    begin, end = edges[0::2], edges[1::2]
    length = 1 << max(10, int(len(data)).bit_length())
    up, down = _powers(BASE, length), _powers(INVERSE, length)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)])
    return begin, end, mix((sums[end] - sums[begin]) * down[begin])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each text."""
    data, starts = _bytes_of(texts)
    begin, _, hashes = hash_words(data)
    return hashes, np.diff(np.searchsorted(begin, starts))


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, with the row of each, in text order.

    A text with fewer words has one shingle of all its words, so every text
    has at least one; texts without words share the shingle of no words.
    """
    hashes, counts = word_hashes(texts)
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    per_text = np.maximum(counts - words + 1, 1)
    rows = np.repeat(np.arange(len(counts)), per_text)
    offset = np.arange(len(rows)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at, left = firsts[rows] + offset, counts[rows] - offset
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    result = np.zeros(len(rows), np.uint64)
    for i in range(words):
        result = mix(result * np.uint64(BASE) + np.where(left > i, padded[at + i], np.uint64(i + 1)))
    return result, rows


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs in order of row, and how often each occurs."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)]
    first = np.flatnonzero(new)
    return hashes[first], rows[first], np.diff(np.append(first, len(rows)))
