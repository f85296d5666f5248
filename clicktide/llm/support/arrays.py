"""Helpers for ragged arrays stored in one flat NumPy array, and conversion to binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment as one binary value.

    Spark copies binary values in bulk, whereas it processes arrays element by element.
    """
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_binary` into its values and bounds."""
    segments = column.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return (
        values,
        lengths_to_bounds([len(segment) for segment in segments]) // values.itemsize,
    )
