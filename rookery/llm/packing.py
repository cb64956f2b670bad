"""Bin-pack tokenized documents into training sequences, splitting only those that are too long.

Only the histogram of chunk lengths is collected to the driver, with at most one row per length. The
resulting plan maps the n-th chunk of each length to its position, and Spark ranks the chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rookery.llm.batches import positions_within_runs
from rookery.llm.bin_packing import BinGroup, plan_bins
from rookery.llm.frames import temp_column_name, flatten_struct
from rookery.llm.tokenizing import Encoder, sanitized_text, read_tokenizer
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups

_PLACEMENT_COLUMNS = [
    "length",
    "first",
    "last",
    "per_sequence",
    "sequence_id",
    "offset",
]


def chunk_documents(
    docs: DataFrame,
    eos_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append `eos_id` and return `(doc_id, piece, start, length, ids)` chunks.

    Only documents longer than `capacity` are split. The first chunk holds the remainder and the
    others are full. `start` is the chunk's token offset in the document, and `ids` holds its token
    ids as little-endian unsigned 32-bit integers.

    A null or empty text yields one chunk containing only `eos_id`. Rows are chunked independently,
    so null ids pass through and duplicate rows yield duplicate chunks. Other columns are dropped.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            row_offset = 0
            for token_ids, token_counts in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(
                    token_ids, np.cumsum(token_counts), eos_id
                ).astype("<u4")
                doc_ids = batch["doc_id"][row_offset : row_offset + len(token_counts)]
                yield _build_chunk_batch(
                    doc_ids, ids_with_eos, token_counts + 1, capacity
                )
                row_offset += len(token_counts)

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), n_chunks)
    chunk_index = positions_within_runs(n_chunks)
    end = (token_counts - (n_chunks - 1) * capacity)[doc_index] + chunk_index * capacity
    length = np.minimum(end, capacity)
    offsets = np.append(0, np.cumsum(length)) * token_ids.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, groups: int = 512
) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` to `(doc_id, piece, length)` rows.

    A sequence holds at most `capacity` contiguous tokens. Increasing `groups` reduces how much
    lengths are rounded up but slows planning; see `plan_bins`. Chunks of equal length are ordered
    by a hash of their ids, and duplicate rows and null ids each get their own position. A chunk
    whose length is null or not between 1 and `capacity` gets nulls. Empty input returns no rows.
    """
    is_valid_length = col("length").between(1, capacity)
    rows = materialize(
        chunks.select(
            when(is_valid_length, col("length"))
            .otherwise(0)
            .cast("long")
            .alias("length"),
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("copy"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(rows.filter("length > 0").groupBy("length").count().collect())
    full_bins = (
        [BinGroup(histogram.pop(capacity), (capacity,))]
        if capacity in histogram
        else []
    )
    placements = rows.sparkSession.createDataFrame(
        _build_placement_table(full_bins + plan_bins(histogram, capacity, groups))
    )
    ranked = (
        SortedGroups.of(rows, ["length"], "draw", "copy").with_position("rank").rows
    )
    join_condition = (ranked["length"] == placements["length"]) & expr(
        "rank BETWEEN first AND last"
    )
    index_in_run = expr("(rank - first) % per_sequence")
    position = struct(
        expr("sequence_id + (rank - first) div per_sequence").alias("sequence_id"),
        (col("offset") + index_in_run * placements["length"]).alias("offset"),
    )
    temp_col = temp_column_name()
    joined = ranked.join(broadcast(placements), join_condition, "left")
    return flatten_struct(joined.select("row.*", position.alias(temp_col)), temp_col)


def _build_placement_table(plan: list[BinGroup]) -> pa.Table:
    """Map each length's rank ranges to sequences. The table size depends only on the capacity."""
    rows = []
    placed_counts = Counter()
    sequence_id = 0
    for n_bins, lengths in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = placed_counts[length] + 1
            placed_counts[length] += n_bins * per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    placed_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, doc_ids, offsets, ids)` training sequences."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )
