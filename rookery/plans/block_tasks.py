"""Executor-side array operations and message passing for `rookery.plans.blocks`."""

from __future__ import annotations

import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_DDL = "block bigint, name string, source bigint, content binary, total double"
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": "int64",
        "name": "string",
        "source": "int64",
        "content": "binary",
        "total": "double",
    }
)
_CHUNK_ROWS = 1 << 19
# For shorter arrays, the per-plane header overhead outweighs the compression gain.
_MIN_BYTE_PLANE_LENGTH = 256


class Combiner(NamedTuple):
    """A reduce function for a user's messages, and the identity value used when there are none."""

    function: np.ufunc
    nothing: float

    def repeated(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return values * counts if self.function is np.add else values

    def into(self, size: int, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        combined = np.full(size, self.nothing)
        self.function.at(combined, indices, values)
        return combined


SUM = Combiner(np.add, 0.0)
MAX = Combiner(np.maximum, 0)
MIN = Combiner(np.minimum, 2**63 - 1)


class BlockRanges(NamedTuple):
    """Range partitioning of user ids into blocks.

    Holds the inclusive upper bound of every block but the last, each block's partition key, and
    the sorted ids of the hot followers with their out-degrees.
    """

    bounds: np.ndarray
    keys: list[int]
    hot_ids: np.ndarray
    hot_degrees: np.ndarray

    def cuts(self, sorted_ids: np.ndarray) -> np.ndarray:
        return sorted_ids.searchsorted(self.bounds, side="right")


def serialize(payload: Any) -> bytes:
    """Pickle and compress losslessly. Long numeric arrays in a tuple use a more compact encoding."""
    encoded_arrays = {}
    if isinstance(payload, tuple):
        encoded_arrays = {
            i: _encode_byte_planes(x)
            for i, x in enumerate(payload)
            if _should_use_byte_planes(x)
        }
        payload = tuple(
            None if i in encoded_arrays else x for i, x in enumerate(payload)
        )
    pickled = pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)
    return pickle.dumps((_compress(pickled), len(pickled), encoded_arrays))


def deserialize(data: pa.Buffer | bytes) -> Any:
    compressed, size, encoded_arrays = pickle.loads(data)
    payload = pickle.loads(_decompress(compressed, size))
    if not encoded_arrays:
        return payload
    return tuple(
        _decode_byte_planes(*encoded_arrays[i]) if i in encoded_arrays else x
        for i, x in enumerate(payload)
    )


def _should_use_byte_planes(value: Any) -> bool:
    is_numeric_array = (
        isinstance(value, np.ndarray)
        and value.ndim == 1
        and value.dtype in ("i4", "i8", "f8")
    )
    return is_numeric_array and len(value) >= _MIN_BYTE_PLANE_LENGTH


def _encode_byte_planes(array: np.ndarray) -> tuple:
    """Encode an array, using delta encoding if it is sorted and a bitmap to omit zeros.

    Nonzero values are compressed either as one buffer, which suits repeated values, or as one
    plane per byte position, whichever is smaller.
    """
    values = np.ascontiguousarray(array).view(f"i{array.itemsize}")
    if is_sorted := bool((values[:-1] <= values[1:]).all()):
        values = np.append(values[:1], np.diff(values))
    is_nonzero = values != 0
    raw_bytes = values[is_nonzero].view(np.uint8)
    encodings = (
        [_compress(raw_bytes[i::n].tobytes()) for i in range(n)]
        for n in (1, array.itemsize)
    )
    planes = min(encodings, key=lambda encoding: sum(map(len, encoding)))
    return (
        array.dtype.str,
        len(array),
        is_sorted,
        _compress(np.packbits(is_nonzero)),
        planes,
    )


def _decode_byte_planes(
    dtype: str, size: int, is_sorted: bool, bitmap: bytes, planes: list[bytes]
) -> np.ndarray:
    is_nonzero = np.unpackbits(_decompress(bitmap, -(-size // 8)), count=size).view(
        bool
    )
    values = np.zeros(size, f"i{np.dtype(dtype).itemsize}")
    raw_bytes = np.empty(values.itemsize * np.count_nonzero(is_nonzero), np.uint8)
    for i, plane in enumerate(planes):
        raw_bytes[i :: len(planes)] = _decompress(plane, len(raw_bytes) // len(planes))
    values[is_nonzero] = raw_bytes.view(values.dtype)
    return (np.cumsum(values, dtype=values.dtype) if is_sorted else values).view(dtype)


def _compress(data: bytes | np.ndarray) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)


class Mailbox:
    """A task's incoming and outgoing messages. Payloads stay compressed until they are read."""

    def __init__(
        self, ranges: BlockRanges, key: int | None = None, inbox: pa.Table | None = None
    ):
        self.ranges = ranges
        self.block = 0 if key is None else ranges.keys.index(key)
        self._sent: list[dict[str, Any]] = []
        self._inbox = defaultdict(list)
        if inbox is not None:
            for i in np.argsort(inbox["source"].to_numpy()).tolist():
                self._inbox[inbox["name"][i].as_py()].append(
                    inbox["content"][i].as_buffer()
                )

    def read(self, name: str) -> list[Any]:
        """Return the payloads received under `name`, ordered by source block."""
        return [deserialize(x) for x in self._inbox[name]]

    def joined(self, name: str, *defaults: np.ndarray) -> list[np.ndarray]:
        """Concatenate tuple-of-array payloads field by field, using `defaults` if there are none."""
        return [np.concatenate(parts) for parts in zip(*self.read(name) or [defaults])]

    def send(self, block: int, name: str, payload: Any) -> None:
        self._post(block, name, serialize(payload))

    def forward(self, name: str) -> None:
        """Forward the `name` payloads to this block's next superstep without deserializing them."""
        for data in self._inbox[name]:
            self._post(self.block, name, data.to_pybytes())

    def send_each(self, name: str, *per_block: Iterable[np.ndarray]) -> None:
        for block, payload in enumerate(zip(*per_block)):
            if any(map(len, payload)):
                self.send(block, name, payload)

    def count(self, name: str, amount: float) -> None:
        """Add `amount` to the named counter for this superstep."""
        self._sent.append({"name": name, "total": float(amount)})

    def outbox(self) -> pa.Table:
        """Drain and return the messages sent since the last call."""
        messages, self._sent = self._sent, []
        return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)

    def _post(self, block: int, name: str, data: bytes) -> None:
        key = self.ranges.keys[block]
        self._sent.append(
            {"block": key, "name": name, "source": self.block, "content": data}
        )


def route_rows_to_blocks(
    ranges: BlockRanges, name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into messages, routed to blocks by the id in their first column."""
    for table in gathered(batches):
        columns = [column.to_numpy() for column in table.columns]
        order = np.argsort(columns[0])
        splits, mail = ranges.cuts(columns[0][order]), Mailbox(ranges)
        mail.send_each(name, *(np.split(column[order], splits) for column in columns))
        yield from mail.outbox().to_batches()


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_rows := n_rows + len(batch)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def count_partial_degrees(
    ranges: BlockRanges, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each id's occurrences per column and send them to its block under the column name."""
    for table in gathered(batches):
        mail = Mailbox(ranges)
        for name in table.column_names:
            ids, counts = np.unique(table[name].to_numpy(), return_counts=True)
            splits = ranges.cuts(ids)
            mail.send_each(name, np.split(ids, splits), np.split(counts, splits))
        yield from mail.outbox().to_batches()


def aggregate_degrees(mail: Mailbox) -> pa.Table:
    empty = np.zeros(0, np.int64)
    followers, out_counts = mail.joined("follower", empty, empty)
    followees, in_counts = mail.joined("followee", empty, empty)
    ids, indices = np.unique(np.append(followers, followees), return_inverse=True)
    out_degree, in_degree = np.zeros((2, len(ids)), np.int64)
    np.add.at(out_degree, indices[: len(followers)], out_counts)
    np.add.at(in_degree, indices[len(followers) :], in_counts)
    return pa.table({"user_id": ids, "out_degree": out_degree, "in_degree": in_degree})


def announce_followees(mail: Mailbox) -> pa.Table:
    """Assign a message slot to each distinct followee and register it with the followee's block."""
    empty_ids = mail.ranges.bounds[:0]
    follower, followee = mail.joined("links", empty_ids, empty_ids)
    followees, slots = np.unique(followee, return_inverse=True)
    followers, follower_indices, counts = np.unique(
        follower, return_inverse=True, return_counts=True
    )
    slots = np.sort(follower_indices << 32 | slots).astype(np.int32)
    mail.send(
        mail.block, "lists", (followers, counts, slots, mail.ranges.cuts(followees))
    )
    for block, block_ids in enumerate(np.split(followees, mail.ranges.cuts(followees))):
        if len(block_ids):
            mail.send(block, "followees", (block_ids, [mail.block], [len(block_ids)]))
    return mail.outbox()


class BlockLayout(NamedTuple):
    """A block's sorted `ids` and its edges. Users are referenced by their index in `ids`.

    `slots` holds the message slot of every out-edge, grouped by user, with `counts` entries each.
    Outgoing slots are split into one message per block. `places` maps the incoming slots from all
    blocks to the indices of their recipients.
    """

    ids: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    slot_cuts: np.ndarray
    places: np.ndarray
    place_cuts: np.ndarray
    own_hot: np.ndarray
    hot_from: np.ndarray
    hot_to: np.ndarray
    hot_weights: np.ndarray


def lay_out(mail: Mailbox) -> pa.Table:
    ranges = mail.ranges
    empty_ids = mail.ranges.bounds[:0]
    empty = np.zeros(0, np.int64)
    [(followers, out_counts, slots, slot_splits)] = mail.read("lists")
    followees, sources, source_sizes = mail.joined("followees", empty_ids, empty, empty)
    hot_dst, hot_src, hot_weights = mail.joined(
        "hot links", empty_ids, empty_ids, empty
    )
    local_hot = np.split(ranges.hot_ids, ranges.cuts(ranges.hot_ids))[mail.block]
    id_arrays = [followers, followees, local_hot, hot_dst]
    ids, indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
    followers, followees, local_hot, hot_dst, _ = np.split(
        indices.astype(np.int32), np.cumsum([len(x) for x in id_arrays])
    )
    counts = np.zeros(len(ids), np.int32)
    message_sizes = np.zeros(len(ranges.keys), np.int64)
    counts[followers], message_sizes[sources] = out_counts, source_sizes
    hot_fields = local_hot, ranges.hot_ids.searchsorted(hot_src), hot_dst, hot_weights
    layout = (
        ids,
        counts,
        slots,
        slot_splits,
        followees,
        np.cumsum(message_sizes)[:-1],
        *hot_fields,
    )
    return pa.table({"block": [ranges.keys[mail.block]], "layout": [serialize(layout)]})


class Block(Mailbox):
    """One block during one superstep. All values are arrays with one entry per user in the block.

    Anything sent or saved under a name can be read under that name in the next superstep.
    """

    def __init__(self, ranges: BlockRanges, layout_table: pa.Table, inbox: pa.Table):
        super().__init__(ranges, layout_table["block"][0].as_py(), inbox)
        self._links = BlockLayout(*deserialize(layout_table["layout"][0].as_buffer()))
        self._hot_cuts = ranges.cuts(ranges.hot_ids)
        self.ids, self.size = self._links.ids, len(self._links.ids)
        self.out_degree = self._links.counts.astype(np.int64)
        hot_degrees = np.split(ranges.hot_degrees, self._hot_cuts)
        self.out_degree[self._links.own_hot] = hot_degrees[self.block]

    def given(self, *dtypes: type) -> list[np.ndarray]:
        """Return the columns of the initial state table, filling in 0 for missing users."""
        ids, *columns = self.joined(
            "given", self.ids[:0], *(np.zeros(0, dtype) for dtype in dtypes)
        )
        _, user_indices, row_indices = np.intersect1d(
            self.ids, ids, return_indices=True
        )
        filled = [np.zeros(self.size, dtype) for dtype in dtypes]
        for values, column in zip(filled, columns):
            values[user_indices] = column[row_indices]
        return filled

    def keep(self, name: str, payload: Any) -> None:
        self.send(self.block, f"kept {name}", payload)

    def kept(self, name: str) -> Any:
        return self.read(f"kept {name}")[0]

    def show(self, **columns: np.ndarray) -> None:
        """Emit output columns for this superstep. They are not shuffled to the next one."""
        self.send(self.block, "shown", columns)

    def shares(self, values: np.ndarray) -> np.ndarray:
        return values / self.out_degree.clip(min=1)

    def want(self, name: str, mask: np.ndarray) -> None:
        """Ask the next superstep's `to_followees` to send `name` values only to users in `mask`."""
        layout = self._links
        for block, slot_mask in enumerate(
            np.split(mask[layout.places], layout.place_cuts)
        ):
            if len(slot_mask):
                self.send(
                    block,
                    f"wanted {name}",
                    (np.packbits(slot_mask).tobytes(), len(slot_mask)),
                )

    def to_followees(
        self, name: str, values: np.ndarray, combiner: Combiner = SUM
    ) -> None:
        layout = self._links
        n_slots = layout.slots.max(initial=-1) + 1
        combined = combiner.into(n_slots, layout.slots, values.repeat(layout.counts))
        if bitmaps := self.read(f"wanted {name}"):
            masks = [
                np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)
                for bitmap, size in bitmaps
            ]
            combined[np.concatenate(masks) == 0] = combiner.nothing
        hot_values = [values[layout.own_hot]] * len(self.ranges.keys)
        self.send_each(name, np.split(combined, layout.slot_cuts), hot_values)

    def from_followers(self, name: str, combiner: Combiner = SUM) -> np.ndarray:
        layout = self._links
        empty = np.full(0, combiner.nothing)
        values, hot_values = self.joined(name, empty, empty)
        combined = combiner.into(self.size, layout.places, values)
        hot_edge_values = combiner.repeated(
            hot_values[layout.hot_from], layout.hot_weights
        )
        combiner.function.at(combined, layout.hot_to, hot_edge_values)
        return combined

    def to_followers(
        self, name: str, values: np.ndarray, combiner: Combiner = SUM
    ) -> None:
        layout = self._links
        hot_edge_values = combiner.repeated(values[layout.hot_to], layout.hot_weights)
        hot_values = combiner.into(
            len(self.ranges.hot_ids), layout.hot_from, hot_edge_values
        )
        block_values = np.split(values[layout.places], layout.place_cuts)
        self.send_each(name, block_values, np.split(hot_values, self._hot_cuts))

    def from_followees(self, name: str, combiner: Combiner = SUM) -> np.ndarray:
        layout = self._links
        empty = np.full(0, combiner.nothing)
        values, hot_values = self.joined(name, empty, empty)
        follower_indices = np.arange(self.size).repeat(layout.counts)
        combined = combiner.into(self.size, follower_indices, values[layout.slots])
        combiner.function.at(
            combined, np.tile(layout.own_hot, len(self.ranges.keys)), hot_values
        )
        return combined

    def tell_followers(self, name: str, levels: np.ndarray) -> None:
        """Send 32-bit levels to followers without combining them. Hot followers get a histogram."""
        layout = self._links
        pairs, pair_indices = np.unique(
            layout.hot_from << 32 | levels[layout.hot_to], return_inverse=True
        )
        hot_histogram = np.column_stack(
            [
                pairs >> 32,
                pairs.astype(np.int32),
                np.bincount(pair_indices, layout.hot_weights).astype(int),
            ]
        )
        block_levels = np.split(levels[layout.places], layout.place_cuts)
        self.send_each(
            name,
            block_levels,
            np.split(hot_histogram, hot_histogram[:, 0].searchsorted(self._hot_cuts)),
        )

    def followee_tallies(self, name: str, max_levels: np.ndarray) -> np.ndarray:
        """Return the concatenated per-user histograms of out-edges by followee level.

        Each user's bins run from 0 to their `max_levels` entry. Higher levels go in the last bin.
        """
        layout = self._links
        levels, hot_histogram = self.joined(
            name, np.zeros(0, np.int32), np.zeros((0, 3), np.int64)
        )
        last_bins = np.cumsum(max_levels + 1) - 1
        first_bins = last_bins - max_levels
        bins = first_bins.repeat(layout.counts)
        bins += np.minimum(levels[layout.slots], max_levels.repeat(layout.counts))
        histograms = np.bincount(bins, minlength=self.size + max_levels.sum())
        hot_indices = layout.own_hot[
            hot_histogram[:, 0] - np.append(0, self._hot_cuts)[self.block]
        ]
        np.add.at(
            histograms,
            np.minimum(
                first_bins[hot_indices] + hot_histogram[:, 1], last_bins[hot_indices]
            ),
            hot_histogram[:, 2],
        )
        return histograms
