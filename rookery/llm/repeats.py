"""Exact substring deduplication: remove passages that already appear earlier in the corpus.

A *window* is a substring of `length` bytes. Sharding by document would require merging the suffix
arrays of every pair of shards, so the data is sharded by content instead:

1. Each window gets an *anchor* (minimizer), the smallest hash of its short substrings. Equal
   windows have equal anchors. Adjacent windows usually share one and are shuffled as a *fragment*.
2. Fragments with a unique anchor cannot contain a duplicate and are filtered out. Exact duplicates
   of an earlier document are skipped too, since their whole text is removed.
3. The remaining fragments are sorted by anchor and corpus order and split into bounded shards. In
   each shard, a suffix array and its longest common prefix (LCP) array group equal windows.
4. Only a shard's first and last anchors can span other shards, as happens for very common
   passages. Their windows are emitted as sorted runs and merged across shards by binary search.

Anchors only determine which bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    spark_partition_id,
    struct,
)

from rookery.llm.batches import rebatch_by_bytes, find_run_starts
from rookery.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    temp_column_name,
    text_bytes,
    flatten_struct,
    join_doc_results,
)
from rookery.llm.screening import find_duplicate_fingerprints
from rookery.llm.spans import SPANS_TYPE, SPANS_DDL, merge_spans, replace_spans
from rookery.llm.suffix_arrays import MergedRuns, Shard, compute_lcp, build_suffix_array
from rookery.plans.checkpoints import materialize
from rookery.plans.settings import choose_num_partitions
from rookery.plans.skew import skew_join

MAX_SHARD_BYTES = 1 << 20
# Number of windows hashed at once. Also caps the windows per fragment, even in repetitive text.
_HASH_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _HASH_BLOCK_SIZE - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOCATION_DDL = "doc_id long, text_hash long, start long"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller `doc_id`, or at a smaller offset in the
    same document, and may overlap. Substrings never cross documents and are matched against the
    original input.

    Adds `removed_spans`, the maximal removed ranges as byte offsets with exclusive ends, and
    `kept_bytes`. A span may split a character; use `make_valid_utf8` to convert the result to text.

    Null text is treated as empty, and text shorter than `length` is unchanged. A null `doc_id`
    sorts last. Rows with the same ID and text count as one document and get the same result;
    different texts with the same ID are ordered deterministically. Empty input returns no rows.
    """
    if not 8 <= length <= _HASH_BLOCK_SIZE or not 0 < shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"length must be 8 to {_HASH_BLOCK_SIZE}, and shard_bytes 1 to {MAX_SHARD_BYTES}"
        )
    texts = select_keyed_texts(docs).filter(F.length("data") >= length)
    flagged_docs = _flag_exact_duplicates(texts)
    fragments = _find_candidate_fragments(
        texts, flagged_docs.filter("NOT is_copy").select(*DOC_KEY), length
    )
    full_doc_spans = flagged_docs.filter("is_copy").selectExpr(
        *DOC_KEY, "0L AS start", "size AS end"
    )
    spans = _find_duplicate_spans(fragments, length, shard_bytes).unionByName(
        full_doc_spans
    )
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    result_col = temp_column_name()
    remove_spans_udf = arrow_udf(
        _remove_duplicate_spans, f"removed_spans {SPANS_DDL}, kept_bytes binary"
    )
    joined = join_doc_results(docs, spans_by_doc, result_col)
    return flatten_struct(
        joined.withColumn(
            result_col, remove_spans_udf(text_bytes(), col(result_col)["spans"])
        ),
        result_col,
    )


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return `(doc_id, text_hash, size, is_copy)`, flagging duplicates of an earlier document."""
    digests = texts.selectExpr(
        *DOC_KEY, "length(data) AS size", "unhex(sha2(data, 256)) AS digest"
    )
    digests = materialize(digests.distinct())
    first_docs = materialize(
        digests.groupBy("digest").agg(F.min(struct(*DOC_KEY)).alias("first"))
    )
    is_copy = (struct(*DOC_KEY) != col("first")).alias("is_copy")
    return materialize(
        skew_join(digests, first_docs, "digest").select(*DOC_KEY, "size", is_copy)
    )


def _find_candidate_fragments(
    texts: DataFrame, unique_docs: DataFrame, length: int
) -> DataFrame:
    """Return the fragments of `unique_docs` whose anchor occurs more than once.

    The output columns are `(anchor, doc_id, text_hash, start, fragment)`.
    """
    duplicate_anchors = find_duplicate_fingerprints(
        texts, partial(_find_anchor_occurrences, length=length), ["start"]
    )
    starts_by_doc = duplicate_anchors.groupBy("doc_id").agg(
        collect_set("start").alias("starts")
    )
    candidates = materialize(starts_by_doc.join(unique_docs, "doc_id"))

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "data", MAX_SHARD_BYTES):
            anchors, starts, fragments = [], [], []
            for data, candidate_starts in zip(
                batch["data"].to_pylist(), batch["starts"]
            ):
                anchor, start, end = _split_into_fragments(data, length)
                mask = np.isin(start, candidate_starts.values.to_numpy(), kind="table")
                anchors.append(anchor[mask].view(np.int64))
                starts.append(start[mask])
                fragments += [
                    data[a:b] for a, b in zip(start[mask].tolist(), end[mask].tolist())
                ]
            doc_keys = batch.select(DOC_KEY).take(
                np.repeat(range(len(batch)), [*map(len, starts)])
            )
            columns = [
                np.concatenate(anchors),
                *doc_keys.columns,
                np.concatenate(starts),
            ]
            yield pa.record_batch(
                [*columns, pa.array(fragments, pa.binary())],
                ["anchor", *DOC_KEY, "start", "fragment"],
            )

    candidate_docs = texts.dropDuplicates(DOC_KEY).join(candidates, DOC_KEY)
    return candidate_docs.mapInArrow(
        extract_fragments, f"anchor long, {_LOCATION_DDL}, fragment binary"
    )


def _split_into_fragments(
    data: bytes, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and end of each run of consecutive windows with the same anchor."""
    anchors, starts = _find_anchor_occurrences(data, length)
    run_starts = find_run_starts(starts)
    bounds = np.append(starts[run_starts], len(data) - length + 1)
    return anchors[run_starts], bounds[:-1], bounds[1:] + (length - 1)


def _find_anchor_occurrences(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and fragment start offset of each substring that anchors a window.

    In periodic text, a fragment contains its anchor several times and may have internal duplicates.
    """
    anchors = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - length + 1, _HASH_BLOCK_SIZE):
        hashes, minimizers = _compute_minimizers(
            data[offset : offset + _HASH_BLOCK_SIZE + length - 1], length
        )
        run_starts = find_run_starts(minimizers)
        anchors.append(hashes[minimizers[run_starts] & _POSITION_MASK])
        run_starts[1:] *= anchors[-1][1:] != anchors[-1][:-1]
        starts.append(offset + np.maximum.accumulate(run_starts))
    return np.concatenate(anchors), np.concatenate(starts)


def _compute_minimizers(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all fixed-width substrings and the minimizer of each window.

    The width is 8 bytes, doubled while it stays within a third of `length`. Each minimizer stores
    its position in the `_POSITION_MASK` bits.
    """
    width = 8
    hashes = (
        np.ndarray(len(data) - width + 1, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(29)
    while 6 * width <= length:
        hashes = (
            hashes[:-width] * (_HASH_MULTIPLIER + np.uint64(width)) + hashes[width:]
        )
        width *= 2
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, hashes_per_window = 1, length - width + 1
    while step := min(covered, hashes_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return hashes, minimizers


def _find_duplicate_spans(
    fragments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return `(doc_id, text_hash, start, end)` spans covering all duplicates. Spans may overlap."""
    sort_cols = ["anchor", *DOC_KEY, "start"]
    # Materialize first: range partitioning reads its input twice, once to sample the bounds.
    sorted_fragments = (
        materialize(fragments)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    shard_results = materialize(
        sorted_fragments.withColumn("task", spark_partition_id()).mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            f"{_LOCATION_DDL}, end long, anchor long, shard long, window binary",
        )
    )
    local_spans = shard_results.filter("window IS NULL").select(
        *DOC_KEY, "start", "end"
    )
    boundary_windows = shard_results.filter("anchor IS NOT NULL")
    num_partitions = choose_num_partitions(
        shard_results.sparkSession, boundary_windows.count() * (length // 8)
    )
    runs = boundary_windows.repartition(num_partitions, "window").sortWithinPartitions(
        "anchor", "shard", "window"
    )
    merge_fn = partial(_merge_shards, length=length)
    return local_spans.unionByName(
        runs.mapInArrow(merge_fn, f"{_LOCATION_DDL}, end long")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's local duplicate spans, then its windows that may occur in other shards."""
    for shard_index, batch in enumerate(
        rebatch_by_bytes(batches, "fragment", shard_bytes)
    ):
        shard = Shard.of(batch["fragment"].to_pylist())
        is_first = _flag_first_occurrences(shard, length)
        fragment_offsets = np.flatnonzero(np.roll(shard.left == 0, 1))

        edges = np.flatnonzero(
            np.diff((shard.left >= length) & ~is_first, prepend=False)
        )
        spans = _locate_spans(
            batch, fragment_offsets, edges[::2], edges[1::2] - edges[::2] + length - 1
        )
        nulls = partial(pa.nulls, len(edges) // 2)
        null_columns = {
            "anchor": nulls(pa.int64()),
            "shard": nulls(pa.int64()),
            "window": nulls(pa.binary()),
        }
        yield pa.record_batch(spans | null_columns)

        anchor_boundaries = fragment_offsets[
            find_run_starts(batch["anchor"].to_numpy())[1:]
        ]
        if len(anchor_boundaries):
            is_first[anchor_boundaries[0] : anchor_boundaries[-1]] = False
        positions = np.flatnonzero(is_first)
        windows = sliding_window_view(shard.data, length)[positions]
        window_array = pa.Array.from_buffers(
            pa.binary(length), len(positions), [None, pa.py_buffer(windows)]
        )
        shard_id = np.full(len(positions), batch["task"][0].as_py() << 32 | shard_index)
        run_columns = {"shard": shard_id, "window": window_array.cast(pa.binary())}
        yield pa.record_batch(
            _locate_spans(batch, fragment_offsets, positions, length) | run_columns
        )


def _flag_first_occurrences(shard: Shard, length: int) -> np.ndarray:
    """Return a mask of the positions where each distinct window first occurs in the shard."""
    suffix_array = build_suffix_array(shard)
    group_starts = np.flatnonzero(
        compute_lcp(shard, suffix_array, length)[suffix_array] < length
    )
    is_first = np.zeros(len(suffix_array), bool)
    is_first[np.minimum.reduceat(suffix_array, group_starts)] = True
    return is_first & (shard.left >= length)


def _locate_spans(
    batch: pa.RecordBatch,
    fragment_offsets: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray | int,
) -> dict:
    """Map shard positions to document spans, given each fragment's offset in the shard."""
    rows = fragment_offsets.searchsorted(positions, "right") - 1
    start = batch["start"].to_numpy()[rows] + positions - fragment_offsets[rows]
    doc_keys = {name: batch[name].take(rows) for name in DOC_KEY}
    return doc_keys | {
        "start": start,
        "end": start + sizes,
        "anchor": batch["anchor"].take(rows),
    }


def _merge_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that also occur in a shard earlier in corpus order."""
    current_anchor, seen_windows = None, MergedRuns()
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        windows = np.array(batch["window"].to_pylist(), f"S{length}")
        starts = find_run_starts(anchors, batch["shard"].to_numpy()).tolist()
        is_duplicate = np.zeros(len(batch), bool)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if anchors[start] != current_anchor:
                current_anchor = anchors[start]
                seen_windows = MergedRuns()
            is_duplicate[start:end] = seen_windows.add(windows[start:end])
        yield batch.select([*DOC_KEY, "start", "end"]).filter(is_duplicate)


def _remove_duplicate_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans = [merge_spans(doc_spans) for doc_spans in spans]
    kept_bytes = [
        replace_spans(data, doc_spans)
        for data, doc_spans in zip(texts.to_pylist(), removed_spans)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(removed_spans, SPANS_TYPE), pa.array(kept_bytes, pa.binary())],
        ["removed_spans", "kept_bytes"],
    )
