"""Compact document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once: high bits choose one of the bins,
and the bin keeps its smallest value. Empty bins copy a filled bin, chosen by a
hash of the empty one that is the same for every document (optimal
densification). A fingerprint stores the low bits of each bin, packed. Low bits
also agree by chance, which the likeness of two fingerprints corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from petrolake.llm.batches import parts
from petrolake.llm.shingles import BASE, mix, shingle_hashes

BINS = 512
BITS = 4
# Bytes of text handled at once; hashing takes some tens of bytes for each.
BYTES_AT_ONCE = 1024 * 1024
ROWS_AT_ONCE = 1024
EMPTY = np.uint64(2**64 - 1)


def _fill_empty_bins(bins: np.ndarray) -> np.ndarray:
    """Give every empty bin the value of a filled one, tried in a fixed random order."""
    row, column = np.nonzero(bins == EMPTY)
    filled = bins.copy()
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(column.astype(np.uint64) * np.uint64(2**32) + np.uint64(attempt)) % np.uint64(bins.shape[1])).astype(np.int64)
        value = bins[row, donor]
        hit = value != EMPTY
        filled[row[hit], column[hit]] = value[hit]
        row, column = row[~hit], column[~hit]
    return filled


def sketch(texts: pa.Array) -> np.ndarray:
    """Low bits of every bin for a batch of texts, one row of BINS values each."""
    hashes, rows = shingle_hashes(texts)
    bins = np.full((len(texts), BINS), EMPTY)
    place = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(bins.reshape(-1), rows * BINS + place, mix(hashes) >> np.uint64(1))
    # Mixed with the bin's number, or the copies of one value would agree by chance all at once.
    filled = mix(_fill_empty_bins(bins) + np.arange(BINS, dtype=np.uint64) * np.uint64(BASE))
    return (filled & np.uint64(2**BITS - 1)).astype(np.uint8)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as lower-case hex; one digit holds one bin.

    Equal texts have equal fingerprints. NULL, empty and blank texts share the
    fingerprint of no words.
    """

    @F.arrow_udf("string")
    def pack(texts: pa.Array) -> pa.Array:
        digits = np.frombuffer(b"0123456789abcdef", np.uint8)
        packed = []
        for part in parts(texts, BYTES_AT_ONCE):
            # An empty text takes a row of bins too, so rows are bounded as well.
            for start in range(0, len(part), ROWS_AT_ONCE):
                rows = digits[sketch(part.slice(start, ROWS_AT_ONCE))]
                packed.extend(row.tobytes().decode() for row in rows)
        return pa.array(packed, pa.string())

    return pack(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (Jaccard) from two fingerprints, 0 to 1; NULL if either is."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        by_chance = 2.0**-BITS
        values = []
        for a, b in zip(left, right):
            if a.as_py() is None or b.as_py() is None:
                values.append(None)
                continue
            same = np.mean(np.frombuffer(a.as_py().encode(), np.uint8) == np.frombuffer(b.as_py().encode(), np.uint8))
            values.append(float(max(0.0, (same - by_chance) / (1 - by_chance))))
        return pa.array(values, pa.float64())

    return compare(one, other)
