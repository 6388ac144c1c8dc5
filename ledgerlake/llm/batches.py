"""Helpers for Arrow batches inside tasks: bounded slices and raw bytes of text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; one longer text makes a slice alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of every text of a column; a null is an empty text."""
    return [b or b"" for b in batch.column(column).cast(pa.binary()).to_pylist()]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of each piece, and the end of the last, when pieces of these lengths are laid one after another."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
