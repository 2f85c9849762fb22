"""Helpers for running NumPy code over Arrow batches in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each up to ``slice_size`` bytes or elements plus one row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = offsets(lengths.fill_null(0).to_numpy())[:-1] // slice_size
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    ):
        yield values[start:end]


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of a column, regardless of Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    return arrow_udf(apply, return_type)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list array and their parent row indices. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a string or binary array that has no nulls."""
    _, value_offsets, data = strings.buffers()
    value_offsets = np.frombuffer(
        value_offsets, np.int32, strings.offset + len(strings) + 1
    )[strings.offset :]
    return (
        value_offsets - value_offsets[0],
        np.frombuffer(data, np.uint8)[value_offsets[0] : value_offsets[-1]],
    )


def from_offsets_and_bytes(
    data: np.ndarray, value_offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of ``to_offsets_and_bytes``."""
    buffers = [None, pa.py_buffer(value_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(value_offsets) - 1, buffers)
