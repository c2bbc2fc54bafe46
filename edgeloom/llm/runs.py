"""Arrays that hold runs of different lengths one after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(values: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` holds runs of the given lengths; the ``wanted`` ones in order, and the length of each."""
    sizes = lengths[wanted]
    shift = (np.cumsum(lengths) - lengths)[wanted] - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive runs of the given lengths, which may be 0."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose rows have about ``most`` as the sum of their sizes, or one row."""
    share = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    return (batch.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:]))


def bounded(batch: pa.RecordBatch, column: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts that hold about ``n_bytes`` of text or binary ``column``, or one row."""
    return parts(batch, pc.binary_length(batch.column(column)).to_numpy(), n_bytes)
