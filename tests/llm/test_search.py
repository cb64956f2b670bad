import math
import random

import duckdb
import numpy as np
import pytest

from rookery.llm import queries
from rookery.llm.search import BlockMaxIndex, quantize_embedding, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        scores = (
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("k", "largest"), [(5, 2), (500, 9), (5, 10**9)])
def test_matches_brute_force_across_tiles(tiny_tasks, k, largest):
    rng = random.Random(k)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(4)] for i in range(-60, 90)
    }
    vectors |= {i: vectors[0] for i in range(100, 160)} | {
        200: [],
        201: [1],
        205: [0] * 6,
    }
    vectors[311] = [2**31 + 1, -(2**31)]
    ignored_rows = [(None, [1]), (300, None), (305, [1, None]), (201, [0]), (201, [1])]
    vectors_df = with_conflicting_columns(
        tiny_tasks.createDataFrame([*vectors.items(), *ignored_rows], VECTORS_SCHEMA)
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k,
        4,
        segment_values=30 * (4 + k),
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(vectors, [i for i in vectors if i % 5 == 0], k)
    )


def test_block_max_index_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(2000)
    terms = rng.integers(50, size=2000)
    weights = rng.integers(1, 99, (2000, 1))
    vectors = np.eye(50, dtype=np.int64)[terms] * weights
    index = BlockMaxIndex(ids, vectors, block_rows=20)
    _, scores = index.search(ids[:30] - 100, vectors[:30], 10)
    assert (scores == -np.sort(-vectors[:30] @ vectors.T)[:, :10]).all()
    assert index.blocks_scored < 0.05 * 30 * 100


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = [-0.001, 0.5, math.nan, math.inf, None, 3e38]
    embeddings_df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    expected = [-1, 32, None, None, None, 2**63 - 1024]
    assert embeddings_df.select(quantize_embedding("embedding")).first()[0] == expected


def test_large_component_scores_are_exact_and_saturate_on_int64_overflow(spark):
    vectors = [(0, [2**62, 2**62 - 1]), (1, [9, -9]), (2, [9, 9]), (3, [-9, -9])]
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    expected = [(0, 1, 2, 2**63 - 1024), (0, 2, 1, 9), (0, 3, 3, 1024 - 2**63)]
    assert (
        collect_sorted_rows(
            top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 3)
        )
        == expected
    )


def test_self_match_or_empty_input_returns_no_rows(spark):
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    for queries_df, candidates_df in [
        (single_row_df, single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df.limit(0), single_row_df),
    ]:
        assert not top_k_search(queries_df, candidates_df, 3).collect()


def test_nearest_vectors_query_matches_duckdb(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert collect_sorted_rows(queries.nearest_vectors(spark, corpus)) == sorted(
        expected
    )
