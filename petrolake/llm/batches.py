"""Arrow batches in the Python workers, cut into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once, in bytes. What is derived from them is a few times larger.
SLICE_BYTES = 4 * 1024 * 1024


def runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs (start, stop) whose sizes add up to at most ``most``; a larger row stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def parts(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """Cut a text array into runs of rows that hold at most ``most`` bytes; a longer text stands alone."""
    for start, stop in runs(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), most):
        yield texts.slice(start, stop - start)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` hold at most ``most`` bytes, as ``parts`` does."""
    for batch in batches:
        start = 0
        for part in parts(batch.column(column), most):
            yield batch.slice(start, len(part))
            start += len(part)
