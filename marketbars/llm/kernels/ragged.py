"""Utilities for ragged arrays, stored as a flat array of values plus row start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions in the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(positions_to_rows(offsets[start] + max_size, offsets)))
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Split text batches by size to bound kernel memory, replacing nulls with empty strings."""
    for batch in batches:
        texts = batch.fill_null("")
        for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array, row_idx: np.ndarray, n_rows: int) -> pa.Array:
    """Group `values` into one list per row. `row_idx` must be sorted in ascending order."""
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
