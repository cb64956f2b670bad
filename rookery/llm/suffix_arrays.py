"""Suffix arrays, longest common prefixes (LCP) and sorted runs for a bounded shard of strings."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rookery.llm.batches import positions_within_runs

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_POSITIONS = 1 << _POSITION_BITS
_KASAI_LANE_SIZE = 64
_WORD_BYTES = 8


@dataclass(frozen=True)
class Shard:
    """Concatenated byte strings, each followed by a terminator.

    `left` holds the number of bytes from each position to its terminator. Terminators sort before
    all bytes and among themselves by position, so no common prefix extends past one.
    """

    data: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Shard:
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        remaining = np.repeat(lengths, lengths + 1) - positions_within_runs(lengths + 1)
        if len(remaining) > MAX_POSITIONS:
            raise ValueError(f"a shard holds {MAX_POSITIONS} positions at most")
        return cls(
            np.frombuffer(b"\0".join([*strings, b""]), np.uint8),
            remaining.astype(np.int32),
        )


def build_suffix_array(shard: Shard) -> np.ndarray:
    """Build the shard's suffix array by prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the first slot of its group of equal prefixes. Each round splits groups by
    the rank at offset `depth`. Singleton groups are already sorted and are skipped in later rounds.
    """
    slots = np.arange(len(shard.data), dtype=np.int32)
    rank = np.empty(len(slots), np.int32)
    keys, depth, last_symbol_mask = _pack_prefixes(shard)
    unsorted = slots.astype(np.int64)
    _sort_by_key_and_position(keys, unsorted)
    is_terminated = (keys & last_symbol_mask) == 0
    while True:
        is_group_start = np.ones(len(slots) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        is_group_start[:-1] |= is_terminated
        group_ranks = slots * is_group_start[:-1]
        rank[unsorted] = np.maximum.accumulate(group_ranks, out=group_ranks)
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        if not is_tied.any():
            break
        unsorted = unsorted[is_tied]
        slots = slots[is_tied]
        keys = np.left_shift(
            group_ranks[is_tied], _POSITION_BITS, out=keys[: len(slots)], dtype=np.int64
        )
        keys |= rank[depth:].take(unsorted)
        _sort_by_key_and_position(keys, unsorted)
        depth, is_terminated = 2 * depth, False
    suffix_array = np.empty(len(rank), np.int64)
    suffix_array[rank] = np.arange(len(rank))
    return suffix_array


def _pack_prefixes(shard: Shard) -> tuple[np.ndarray, int, int]:
    """Pack the leading symbols of each suffix into an integer sort key.

    Returns the keys, the number of symbols per key and the bit mask of the last symbol.
    """
    alphabet = np.cumsum(np.bincount(shard.data, minlength=256) > 0).astype(np.uint16)
    symbol_bits = int(alphabet[-1]).bit_length()
    depth = 2 * _POSITION_BITS // symbol_bits
    size = len(shard.data)
    symbols = np.pad(alphabet.take(shard.data), (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size] * (shard.left > offset)
    return keys, depth, (1 << symbol_bits) - 1


def _sort_by_key_and_position(keys: np.ndarray, positions: np.ndarray) -> None:
    """Sort both arrays in place, by key and then by position."""
    keys <<= _POSITION_BITS
    keys |= positions
    keys.sort()
    np.bitwise_and(keys, MAX_POSITIONS - 1, out=positions)
    keys >>= _POSITION_BITS


def compute_lcp(shard: Shard, suffix_array: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each position's LCP length with its suffix array predecessor, capped at `max_lcp`.

    Uses Kasai's algorithm (Kasai et al., 2001): the LCP drops by at most one from one position to
    the next, so comparison resumes there. The text is split into lanes to vectorize the scan.
    """
    size = len(suffix_array)
    remaining = np.pad(shard.left, (0, -size % _KASAI_LANE_SIZE))
    predecessors = np.full(len(remaining), size - 1, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    limits = np.minimum(np.minimum(remaining, remaining.take(predecessors)), max_lcp)
    # Transpose to one row per step, so each step reads and writes contiguous memory.
    predecessors, limits = (
        x.reshape(-1, _KASAI_LANE_SIZE).T.copy() for x in (predecessors, limits)
    )
    data = np.pad(shard.data, (0, _KASAI_LANE_SIZE + max_lcp + _WORD_BYTES))
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
    windows = sliding_window_view(data, max_lcp)
    lcp = np.empty_like(limits)
    lane_starts = np.arange(0, size, _KASAI_LANE_SIZE)
    match_len = np.zeros(len(lane_starts), np.int64)
    for step, (predecessor, limit) in enumerate(zip(predecessors, limits)):
        match_len = np.maximum(match_len - 1, 0)
        pos = lane_starts + step + match_len
        pred_pos = predecessor + match_len
        # Most comparisons end within one machine word, at its lowest differing bit.
        diff_bits = words[pos] ^ words[pred_pos]
        extension = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        long_matches = np.flatnonzero(
            (extension == _WORD_BYTES) & (match_len + _WORD_BYTES < limit)
        )
        first_mismatch = (
            windows[pos[long_matches]] != windows[pred_pos[long_matches]]
        ).argmax(axis=1)
        extension[long_matches] = np.where(first_mismatch, first_mismatch, max_lcp)
        lcp[step] = match_len = np.minimum(match_len + extension, limit)
    return lcp.T.ravel()[:size]


@dataclass
class MergedRuns:
    """A set of distinct strings, stored as a few sorted runs of decreasing size."""

    runs: list[np.ndarray] = field(default_factory=list)

    def add(self, run: np.ndarray) -> np.ndarray:
        """Merge a sorted run by binary search and return a mask of the strings already present."""
        is_duplicate = np.zeros(len(run), bool)
        for existing_run in self.runs:
            is_duplicate |= (
                existing_run.take(existing_run.searchsorted(run), mode="clip") == run
            )
        run = run[~is_duplicate]
        while self.runs and len(self.runs[-1]) <= 4 * len(run):
            existing_run = self.runs.pop()
            run = np.insert(existing_run, existing_run.searchsorted(run), run)
        if len(run):
            self.runs.append(run)
        return is_duplicate
