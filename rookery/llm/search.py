"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are hash-partitioned into segments and queries into batches, both of bounded size. Each
(batch, segment) pair, or tile, is searched independently, with no broadcast. A tile emits up to k
rows per query, and Spark applies a partial top-k to these before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, greatest, least, lit, transform, when

from rookery.llm.batches import positions_within_runs, find_run_starts
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import top_k_per_group

_SENTINEL_ID = np.iinfo(np.int64).max
# The largest int64 that a double represents exactly. Components and scores are clamped to it.
_MAX_SCORE = 2**63 - 1024
_SENTINEL_SCORE = -_MAX_SCORE - 1
_QUERY_BATCH_SIZE = 1024


def quantize_embedding(embedding: str | Column, scale: float = 64.0) -> Column:
    """Quantize each component to `floor(scale * x)`, clamped to 64 bits, or null if not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = least(
            greatest(x.cast("double") * scale, lit(-_MAX_SCORE)), lit(_MAX_SCORE)
        )
        return when(F.abs(x) < math.inf, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 32,
    segment_values: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and `vector`, an array of integers; other columns are ignored. A
    candidate with the same ID as the query is excluded, and ties are broken by ascending `vec_id`.
    Each candidate segment and query batch holds about `segment_values` components.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to 64 bits. Duplicate IDs are resolved by keeping the greatest vector. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = materialize(_select_valid_vectors(queries)), materialize(
        _select_valid_vectors(candidates)
    )
    num_batches, num_segments = (
        df.selectExpr(f"coalesce(sum(size(vector) + {k}), 0)").first()[0]
        // segment_values
        + 1
        for df in (queries, candidates)
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        dim = min(_max_dimension(query_table), _max_dimension(candidate_table))
        index = BlockMaxIndex(
            candidate_table["vec_id"].to_numpy(),
            _to_matrix(candidate_table, dim),
            block_rows,
        )
        results = []
        for offset in range(0, len(query_table) + 1, _QUERY_BATCH_SIZE):
            chunk = query_table.slice(offset, _QUERY_BATCH_SIZE)
            query_ids = chunk["vec_id"].to_numpy()
            ids, scores = index.search(query_ids, _to_matrix(chunk, dim), k)
            row, rank = np.nonzero(scores > _SENTINEL_SCORE)
            columns = [query_ids[row], ids[row, rank], scores[row, rank]]
            results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
        return pa.concat_tables(results)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucket_expr = f"pmod(xxhash64(vec_id), {num_buckets}) AS {bucket_col}"
        replica_expr = f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}"
        return df.selectExpr("*", bucket_expr, replica_expr).groupBy("batch", "segment")

    tiles = group_by_tile(
        queries, "batch", num_batches, "segment", num_segments
    ).cogroup(group_by_tile(candidates, "segment", num_segments, "batch", num_batches))
    tile_results = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k = top_k_per_group(tile_results, ["query_id"], k, desc("score"), "vec_id")
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["vector"]).to_numpy()


def _max_dimension(table: pa.Table) -> int:
    return int(_vector_lengths(table).max(initial=1))


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the vectors as a matrix, truncated or zero-padded to `dim` columns.

    Truncation does not affect scores because the other operand has only zeros beyond `dim`.
    """
    matrix = np.zeros((len(table), dim), np.int64)
    mask = np.arange(dim) < _vector_lengths(table)[:, None]
    matrix[mask] = pc.list_flatten(pc.list_slice(table["vector"], 0, dim)).to_numpy()
    return matrix


class BlockMaxIndex:
    """Index of one segment's vectors, with the minimum and maximum of each dimension per block.

    Vectors are sorted by their dominant dimension, so blocks hold similar vectors and have tight
    bounds. `blocks_scored` counts the (query, block) pairs that were not pruned.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.lexsort([ids, np.hstack([vectors, -vectors]).argmax(axis=1)])
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._block_rows = block_rows
        block_starts = np.arange(0, len(ids), block_rows)
        self._highest = np.maximum.reduceat(self._vectors, block_starts)
        self._lowest = np.minimum.reduceat(self._vectors, block_starts)
        self._first_id = np.minimum.reduceat(self._ids, block_starts)
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` IDs and scores, one row per query, padded with sentinel values.

        Each query scans blocks by descending upper bound and stops at the first that cannot beat
        its k-th result. All queries advance together, with a growing number of blocks per step.
        """
        # Floating point is much faster, and exact as long as no sum can reach 2^53.
        max_abs_score = float(np.abs(queries).sum(axis=1, dtype=float).max(initial=0))
        max_abs_score *= float(np.abs(self._vectors).max(initial=0))
        dtype = (
            np.float64
            if max_abs_score < 2**52
            else np.int64 if max_abs_score < 2**62 else object
        )
        queries = queries.astype(dtype)
        vectors = self._vectors.astype(dtype)
        upper_bounds = (
            np.maximum(queries, 0) @ self._highest.T
            + np.minimum(queries, 0) @ self._lowest.T
        )
        upper_bounds = _clamp_scores(upper_bounds)
        block_order = np.lexsort(
            [np.broadcast_to(self._first_id, upper_bounds.shape), -upper_bounds]
        )
        ids = np.full((len(queries), k), _SENTINEL_ID)
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        num_visited = 0
        while num_visited < block_order.shape[1]:
            blocks = block_order[
                :, num_visited : num_visited + min(num_visited // 2 + 1, 64)
            ]
            num_visited += blocks.shape[1]
            block_bounds = np.take_along_axis(upper_bounds, blocks, axis=1)
            row, col = np.nonzero(
                _outranks_kth_result(block_bounds, self._first_id[blocks], scores, ids)
            )
            if not len(row):
                break
            self.blocks_scored += len(row)
            hits = []
            for block, rows in _group_by_key(blocks[row, col], row):
                block_slice = slice(
                    block * self._block_rows, (block + 1) * self._block_rows
                )
                block_ids = self._ids[block_slice]
                block_scores = _clamp_scores(queries[rows] @ vectors[block_slice].T)
                is_better = _outranks_kth_result(
                    block_scores, block_ids, scores[rows, -1:], ids[rows, -1:]
                )
                query_idx, vector_idx = np.nonzero(
                    is_better & (block_ids != query_ids[rows, None])
                )
                hits.append(
                    (
                        rows[query_idx],
                        block_ids[vector_idx],
                        block_scores[query_idx, vector_idx],
                    )
                )
            ids, scores = _merged(ids, scores, *map(np.concatenate, zip(*hits)))
        return ids, scores


def _clamp_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _outranks_kth_result(
    new_scores: np.ndarray, new_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return whether each new (score, ID) pair outranks the current k-th result of its query."""
    return (new_scores > scores[:, -1:]) | (new_scores == scores[:, -1:]) & (
        new_ids < ids[:, -1:]
    )


def _group_by_key(keys: np.ndarray, values: np.ndarray):
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:]))


def _merged(
    ids: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into the top-k results. `rows` gives the query index of each hit."""
    num_queries, k = ids.shape
    rows = np.append(np.arange(num_queries).repeat(k), rows)
    ids = np.append(ids, new_ids)
    scores = np.append(scores, new_scores)
    top_indices = np.lexsort([ids, -scores, rows])[
        positions_within_runs(np.bincount(rows)) < k
    ]
    return ids[top_indices].reshape(num_queries, k), scores[top_indices].reshape(
        num_queries, k
    )
