"""Exact triangle counts, computed by vertex blocks that exchange packed arrays instead of rows.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. This bounds
every out-degree by sqrt(2E) and leaves the largest hubs with almost no out-edges. Each triangle
then corresponds to exactly one path `src -> via -> dst` that is closed by an edge `src -> dst`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rookery.operators.path_counts import RaggedArray, count_closed_paths
from rookery.plans.block_tasks import (
    MESSAGE_DDL,
    Mailbox,
    BlockRanges,
    gathered,
    deserialize,
)
from rookery.plans.blocks import sample_block_bounds, find_block_partition_keys
from rookery.plans.checkpoints import materialize
from rookery.plans.settings import choose_num_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EMPTY_IDS = np.zeros(0, np.int64)
# In a dense graph these adjacency lists exceed task memory, so they are sorted last and streamed.
_OUT_EDGES = "onward"
# Fibonacci hashing constant: 2^64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = -0x61C8864680B583EB

_Superstep = Callable[[Mailbox, Iterator[tuple]], Iterator[pa.Table]]


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return `(user_id, n_neighbours, n_triangles)` for every id at either end of an edge.

    Edges are hash-partitioned until they are oriented, so no task receives all edges of a hub.
    """
    spark = edges.sparkSession
    n_rows, has_null = edges.selectExpr(
        "count(*)", "any(follower IS NULL OR followee IS NULL)"
    ).first()
    pairs = edges.selectExpr(
        "bigint(least(follower, followee)) AS low",
        "bigint(greatest(follower, followee)) AS high",
    ).dropna()
    bounds = sample_block_bounds(
        pairs, n_rows, choose_num_partitions(spark, 2 * n_rows)
    )
    ranges = BlockRanges(
        bounds,
        find_block_partition_keys(spark, len(bounds) + 1),
        _EMPTY_IDS,
        _EMPTY_IDS,
    )

    def apply_per_block(
        mail: DataFrame, step: _Superstep, schema: str = MESSAGE_DDL
    ) -> DataFrame:
        inboxes = mail.repartition(len(ranges.keys), "block")
        inboxes = inboxes.sortWithinPartitions("block", inboxes["name"] == _OUT_EDGES)
        return inboxes.mapInArrow(partial(_run_superstep, ranges, step), schema)

    messages = pairs.mapInArrow(partial(_hash_partition_edges, ranges), MESSAGE_DDL)
    for step in (
        _send_partial_degrees,
        _send_total_degrees,
        _orient_edges,
        _send_adjacency_lists,
        _count_triangles,
    ):
        messages = apply_per_block(messages, step)
    users = apply_per_block(
        messages,
        _aggregate_triangle_counts,
        "user_id bigint, n_neighbours bigint, n_triangles bigint",
    )
    if has_null:
        users = users.union(
            spark.range(1, numPartitions=1).selectExpr("bigint(NULL)", "0L", "0L")
        )
    return materialize(users)


def _run_superstep(
    ranges: BlockRanges, step: _Superstep, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    messages = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for key, inbox in groupby(messages, lambda message: message["block"][0].as_py()):
        buffered, streamed = None, ()
        for is_out_edges, group in groupby(
            inbox, lambda message: message["name"][0].as_py() == _OUT_EDGES
        ):
            if is_out_edges:
                streamed = group
                break
            buffered = pa.Table.from_batches(list(group))
        out_edges = (
            deserialize(message["content"][0].as_buffer()) for message in streamed
        )
        for table in step(Mailbox(ranges, key, buffered), out_edges):
            yield from table.to_batches()


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `(left, right)` pairs in sorted order."""
    (unique_left, i), (unique_right, j) = (
        np.unique(x, return_inverse=True) for x in (left, right)
    )
    packed = np.sort(i << 32 | j)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return unique_left[packed >> 32], unique_right[packed.astype(np.int32)]


def _send_to_owner_blocks(
    mail: Mailbox, name: str, sorted_ids: np.ndarray, values: np.ndarray
) -> None:
    splits = mail.ranges.cuts(sorted_ids)
    mail.send_each(name, np.split(sorted_ids, splits), np.split(values, splits))


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _hash_partition_edges(
    ranges: BlockRanges, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in gathered(batches):
        low, high = _deduplicate_pairs(*(column.to_numpy() for column in table.columns))
        blocks = ((low * _HASH_MULTIPLIER + high) * _HASH_MULTIPLIER >> 32) % len(
            ranges.keys
        )
        order = np.argsort(blocks, kind="stable")
        mail = Mailbox(ranges)
        splits = blocks[order].searchsorted(np.arange(1, len(ranges.keys)))
        mail.send_each(
            "pairs", np.split(low[order], splits), np.split(high[order], splits)
        )
        yield from mail.outbox().to_batches()


def _send_partial_degrees(mail: Mailbox, _: Iterator[tuple]) -> Iterator[pa.Table]:
    """Send each user's degree within this edge partition to the block that owns the user."""
    low, high = _deduplicate_pairs(*mail.joined("pairs", _EMPTY_IDS, _EMPTY_IDS))
    ids, indices = np.unique(np.append(low, high), return_inverse=True)
    indices = indices.reshape(2, -1)[:, low != high]
    degrees = np.bincount(indices.ravel(), minlength=len(ids))
    splits = mail.ranges.cuts(ids)
    for block, (block_ids, block_degrees) in enumerate(
        zip(np.split(ids, splits), np.split(degrees, splits))
    ):
        if len(block_ids):
            mail.send(
                block,
                "asked",
                (block_ids, block_degrees, [mail.block], [len(block_ids)]),
            )
    mail.send(mail.block, "pairs", tuple(ids[indices]))
    yield mail.outbox()


def _send_total_degrees(mail: Mailbox, _: Iterator[tuple]) -> Iterator[pa.Table]:
    """Sum each user's partial degrees and send the total to the blocks that hold their edges."""
    requested_ids, partial_degrees, sources, lengths = mail.joined(
        "asked", *[_EMPTY_IDS] * 4
    )
    ids, indices = np.unique(requested_ids, return_inverse=True)
    degrees = _sum_by_index(indices, partial_degrees, len(ids))
    responses = np.split(degrees[indices] * (partial_degrees > 0), np.cumsum(lengths))
    for source, response in zip(sources, responses):
        mail.send(source, "sizes", (response[response > 0],))
    mail.send(mail.block, "users", (ids, degrees))
    mail.forward("pairs")
    yield mail.outbox()


def _orient_edges(mail: Mailbox, _: Iterator[tuple]) -> Iterator[pa.Table]:
    """Orient edges by degree, send each to its source's block and request its target's out-edges."""
    low, high = mail.joined("pairs", _EMPTY_IDS, _EMPTY_IDS)
    (degrees,) = mail.joined("sizes", _EMPTY_IDS)
    indices = np.unique(np.append(low, high), return_inverse=True)[1]
    low_is_src = np.less_equal(*np.split(degrees[indices], 2))
    src = np.where(low_is_src, low, high)
    via = np.where(low_is_src, high, low)
    _send_to_owner_blocks(mail, "links", *_deduplicate_pairs(src, via))
    _send_to_owner_blocks(
        mail, "wanted", *_deduplicate_pairs(via, mail.ranges.bounds.searchsorted(src))
    )
    mail.forward("users")
    yield mail.outbox()


def _send_adjacency_lists(mail: Mailbox, _: Iterator[tuple]) -> Iterator[pa.Table]:
    """Send each user's out-edges once to every block that has an edge to that user."""
    src, dst = _deduplicate_pairs(*mail.joined("links", _EMPTY_IDS, _EMPTY_IDS))
    mail.send(mail.block, "links", (src, dst))
    mail.forward("users")
    yield mail.outbox()
    requested_ids, requesting_blocks = mail.joined("wanted", _EMPTY_IDS, _EMPTY_IDS)
    ids, indices = np.unique(np.append(src, requested_ids), return_inverse=True)
    adjacency = RaggedArray(indices[: len(src)], dst, len(ids))
    requests = RaggedArray(
        *_deduplicate_pairs(requesting_blocks, indices[len(src) :]),
        len(mail.ranges.keys),
    )
    for block in np.flatnonzero(requests.sizes):
        vias = requests[block][adjacency.sizes[requests[block]] > 0]
        mail.send(
            block,
            _OUT_EDGES,
            (ids[vias], adjacency.sizes[vias], adjacency.joined(vias, vias)[1]),
        )
        yield mail.outbox()


def _count_triangles(mail: Mailbox, onward: Iterator[tuple]) -> Iterator[pa.Table]:
    ids, counts = count_closed_paths(
        *mail.joined("links", _EMPTY_IDS, _EMPTY_IDS), onward
    )
    _send_to_owner_blocks(mail, "corners", ids[counts > 0], counts[counts > 0])
    mail.forward("users")
    yield mail.outbox()


def _aggregate_triangle_counts(mail: Mailbox, _: Iterator[tuple]) -> Iterator[pa.Table]:
    ids, degrees = mail.joined("users", _EMPTY_IDS, _EMPTY_IDS)
    partial_ids, partial_counts = mail.joined("corners", _EMPTY_IDS, _EMPTY_IDS)
    triangles = _sum_by_index(ids.searchsorted(partial_ids), partial_counts, len(ids))
    yield pa.table({"user_id": ids, "n_neighbours": degrees, "n_triangles": triangles})
