"""Helpers for processing Arrow batches and arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Release unused Arrow memory to the OS so idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of roughly equal byte size, each at most `max_bytes` plus its last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    if total_bytes:
        chunk_ids = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
        )
        starts = find_run_starts(chunk_ids).tolist()
        yield from map(slice, starts, [*starts[1:], len(sizes)])
    release_memory()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most roughly `max_bytes` per batch."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixing function."""
    # Constants from the SplitMix64 finaliser.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
