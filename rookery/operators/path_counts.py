"""Executor-side counting of two-hop paths within one tile or block of users."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PATHS_AT_ONCE = 1 << 20
# Adjacency lists at least this long are aggregated once for all starts that share the same ones.
_LONG_LIST = 512


class RaggedArray:
    """Variable-length integer lists, indexed by key and stored contiguously (CSR layout)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, count: int):
        self.values = values[np.argsort(keys, kind="stable")]
        self.sizes = np.bincount(keys, minlength=count)
        self._firsts = np.cumsum(self.sizes) - self.sizes

    def __getitem__(self, key: int) -> np.ndarray:
        return self.values[self._firsts[key] : self._firsts[key] + self.sizes[key]]

    def joined(
        self, keys: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Explode the lists of `keys` into `(labels, values)`, repeating each key's label."""
        sizes = self.sizes[keys]
        return (
            labels.repeat(sizes),
            self.values[self._firsts[keys].repeat(sizes) + _concat_ranges(sizes)],
        )


class Tile:
    """A tile with users indexed in id order and pairs encoded as `start * width + end`."""

    def __init__(self, table: pa.Table):
        is_direct = table["is_direct"].to_numpy()
        self.start_ids, start, start_row = _numbered(table["starts"])
        self.end_ids, end, end_row = _numbered(table["ends"])
        self.width = len(self.end_ids)
        self._ends = RaggedArray(end_row, end, len(table))
        self._start = start
        self._row = start_row
        self._is_direct = is_direct
        self._direct = self._rows_of_starts(is_direct)

    def best_new_ends(self, k: int) -> pa.Table:
        """Return `(start, end, n_paths)` for each start's top `k` non-adjacent ends by path count."""
        is_long = ~self._is_direct & (self._ends.sizes >= _LONG_LIST)
        long_rows, short_rows = (
            self._rows_of_starts(x) for x in (is_long, ~self._is_direct & ~is_long)
        )
        groups: dict[bytes, list[int]] = {
            b"": np.flatnonzero(long_rows.sizes == 0).tolist()
        }
        for start in np.flatnonzero(long_rows.sizes).tolist():
            groups.setdefault(long_rows[start].tobytes(), []).append(start)
        results = [
            result
            for starts in groups.values()
            if starts
            for result in self._best_of_group(
                np.array(starts), long_rows[starts[0]], short_rows, k
            )
        ]
        pairs, counts = map(np.concatenate, zip(*results))
        start, end = np.divmod(pairs, self.width)
        return pa.table(
            {
                "start": self.start_ids[start],
                "end": self.end_ids[end],
                "n_paths": counts,
            }
        )

    def _best_of_group(
        self, starts: np.ndarray, long_rows: np.ndarray, short_rows: RaggedArray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of top-k `(pairs, counts)` for starts that share the same long lists.

        Ends are ranked once by path count over the shared lists. A start with f direct edges needs
        only the first f + 1 + k of that ranking: at least k of these are valid candidates, and each
        outranks any later end that is not in one of the start's short lists.
        """
        shared_ends, shared_counts = np.unique(
            self._ends.joined(long_rows, long_rows)[1], return_counts=True
        )
        ranking = shared_ends[np.argsort(-shared_counts, kind="stable")]
        prefix_sizes = np.minimum(
            self._reach(starts, self._direct) + 1 + k, len(ranking)
        )
        for batch in _parts(self._reach(starts, short_rows) + prefix_sizes):
            batch_starts = starts[batch]
            batch_prefix_sizes = prefix_sizes[batch]
            pairs, counts = np.unique(
                self._pairs(batch_starts, short_rows), return_counts=True
            )
            prefix_pairs = (
                batch_starts.repeat(batch_prefix_sizes) * self.width
                + ranking[_concat_ranges(batch_prefix_sizes)]
            )
            prefix_pairs = prefix_pairs[_look_up(pairs, counts, prefix_pairs) == 0]
            pairs, counts = np.append(pairs, prefix_pairs), np.pad(
                counts, (0, len(prefix_pairs))
            )
            start, end = np.divmod(pairs, self.width)
            counts += _look_up(shared_ends, shared_counts, end)
            is_new = ~self._is_linked(batch_starts, pairs) & (
                self.start_ids[start] != self.end_ids[end]
            )
            order = np.flatnonzero(is_new)[
                np.lexsort([x[is_new] for x in (end, -counts, start)])
            ]
            top_indices = order[
                _concat_ranges(np.unique(start[order], return_counts=True)[1]) < k
            ]
            yield pairs[top_indices], counts[top_indices]

    def _rows_of_starts(self, row_mask: np.ndarray) -> RaggedArray:
        entry_mask = row_mask[self._row]
        return RaggedArray(
            self._start[entry_mask], self._row[entry_mask], len(self.start_ids)
        )

    def _reach(self, starts: np.ndarray, rows: RaggedArray) -> np.ndarray:
        position, row = rows.joined(starts, np.arange(len(starts)))
        return np.bincount(position, self._ends.sizes[row], len(starts)).astype(
            np.int64
        )

    def _pairs(self, starts: np.ndarray, rows: RaggedArray) -> np.ndarray:
        offset, row = rows.joined(starts, starts * self.width)
        return np.add(*self._ends.joined(row, offset))

    def _is_linked(self, starts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        direct_pairs = np.sort(self._pairs(starts, self._direct))
        return _look_up(direct_pairs, np.ones(len(direct_pairs), np.int64), pairs) > 0


def count_closed_paths(
    starts: np.ndarray, targets: np.ndarray, second_hops: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the user ids in a sorted edge list and the number of triangles each is part of.

    A triangle is a two-hop path from a start to one of its own targets. `second_hops` yields
    `(vias, sizes, ends)`: a subset of the targets, their out-degrees and their concatenated
    adjacency lists.
    """
    ids, indices = np.unique(np.append(starts, targets), return_inverse=True)
    starts, targets = np.split(indices, 2)
    edge_keys = starts << 32 | targets
    id_index = pd.Index(ids)
    in_neighbours = RaggedArray(targets, starts, len(ids))
    triangle_counts = np.zeros(len(ids), np.int64)
    for vias, sizes, ends in second_hops:
        vias = ids.searchsorted(vias).repeat(sizes)
        ends = id_index.get_indexer(ends)
        vias, ends = vias[ends >= 0], ends[ends >= 0]
        # A start must have an edge to both endpoints, so scan only the one with lower in-degree.
        low_degree = np.where(
            in_neighbours.sizes[vias] <= in_neighbours.sizes[ends], vias, ends
        )
        high_degree = vias + ends - low_degree
        for batch in _parts(in_neighbours.sizes[low_degree]):
            hop, start = in_neighbours.joined(low_degree[batch], batch)
            lookup_keys = start << 32 | high_degree[hop]
            is_closed = (
                edge_keys.take(edge_keys.searchsorted(lookup_keys), mode="clip")
                == lookup_keys
            )
            for users in (start[is_closed], vias[hop[is_closed]], ends[hop[is_closed]]):
                np.add.at(triangle_counts, users, 1)
    return ids, triangle_counts


def _numbered(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode a list column into sorted distinct ids and each element's code and row."""
    ids, codes = np.unique(pc.list_flatten(lists).to_numpy(), return_inverse=True)
    return (
        ids,
        codes,
        np.arange(len(lists)).repeat(pc.list_value_length(lists).to_numpy()),
    )


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes).repeat(sizes)


def _look_up(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return each lookup key's value, or 0 if absent. `keys` must be sorted and non-negative."""
    positions = keys.searchsorted(lookup_keys)
    return np.append(values, 0)[positions] * (
        np.append(keys, -1)[positions] == lookup_keys
    )


def _parts(path_counts: np.ndarray) -> list[np.ndarray]:
    """Split the indices of `path_counts` into consecutive batches whose paths fit in memory."""
    batch_ids = np.cumsum(path_counts) // _PATHS_AT_ONCE
    return np.split(np.arange(len(path_counts)), np.flatnonzero(np.diff(batch_ids)) + 1)
