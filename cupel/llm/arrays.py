"""NumPy and Arrow helpers for use inside Spark tasks.

A ragged array is a flat array of `values` plus `offsets`: row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# To bound memory usage, a task processes this much text at a time, plus at most one document.
SUB_BATCH_BYTES = 2 * 2**20

# Buffered input is compressed, and spills from memory to the executor's disk above this size.
_SPOOL_MEMORY_BYTES = 16 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a ragged byte array, treating nulls as empty."""
    filled = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets_buffer, values_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
    )
    return (
        np.frombuffer(values_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    values_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, values_buffer]
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def sub_batch_slices(texts: pa.Array, max_bytes: int = SUB_BATCH_BYTES) -> list[slice]:
    """Return slices that divide a batch into sub-batches of about `max_bytes`, without splitting any text."""
    byte_offsets = sizes_to_offsets(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    )[:-1]
    split_indices = np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def iter_sub_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield sub-batches that each hold about `max_bytes` in their `text` column."""
    for batch in batches:
        for row_slice in sub_batch_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def spool_batches(
    batches: Iterable[pa.RecordBatch], memory_bytes: int = _SPOOL_MEMORY_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer all input batches before yielding any, to avoid a deadlock in tasks that output megabytes.

    Input and output share one TCP connection. When unread input overflows Python's receive buffer, Spark's ACKs
    can be dropped too. A large write then blocks, so the input is never read and the task hangs.
    """
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    with SpooledTemporaryFile(memory_bytes, dir=spill_dir) as spool:
        writer, options = None, pa.ipc.IpcWriteOptions(
            compression="lz4", use_threads=False
        )
        for batch in batches:
            writer = writer or pa.ipc.new_stream(spool, batch.schema, options=options)
            writer.write_batch(batch)
        if writer:
            writer.close()
            spool.seek(0)
            yield from pa.ipc.open_stream(
                spool, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
