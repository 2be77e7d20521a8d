"""Utilities for splitting a task's Arrow batches into chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``SLICE_BYTES`` of text excluding its last row."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    bounds = run_bounds(
        (np.cumsum(byte_lengths) - byte_lengths) // SLICE_BYTES
    ).tolist()
    return map(slice, bounds, bounds[1:])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows without splitting a key's rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            table = pa.Table.from_batches(buffer)
            last_group_start = int(run_bounds(table[key].to_numpy())[-2])
            if last_group_start:
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
                buffered_rows = buffered_rows - last_group_start
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and positions, one entry per position."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )
