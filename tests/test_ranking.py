import pytest

from rookery.operators import ranking, structure
from tests.support.frames import assert_same_rows, frame, collect_sorted_rows

# Includes a duplicate edge, a self-loop, a dangling vertex and a cycle that acts as a rank sink.
EDGES = [(1, 2), (1, 2), (1, 3), (3, 3), (1, 4), (4, 5), (5, 4)]


def test_pagerank_handles_graph_without_dangling_vertices(spark):
    ranks = ranking.pagerank(
        frame(spark, "follow_edges", [(1, 2), (2, 3), (3, 1)]), iterations=3
    )
    assert_same_rows(collect_sorted_rows(ranks), [(user, 1 / 3) for user in (1, 2, 3)])


def test_pagerank_is_empty_for_input_with_no_partitions(spark):
    assert (
        collect_sorted_rows(
            ranking.pagerank(frame(spark, "follow_edges", []), iterations=2)
        )
        == []
    )


def test_duplicates_are_included_in_follower_counts_but_not_edge_count(spark):
    edges = frame(spark, "follow_edges", EDGES[:4])
    assert collect_sorted_rows(structure.graph_counts(edges)) == [(3, 3)]
    assert collect_sorted_rows(structure.follower_counts(edges)) == [(2, 2), (3, 2)]
    assert collect_sorted_rows(structure.dangling_vertices(edges)) == [(2,)]


def test_repeated_pagerank_steps_match_pagerank(spark):
    edges = frame(spark, "follow_edges", EDGES)
    ranks = ranking.uniform_ranks(edges)
    for _ in range(2):
        ranks = ranking.pagerank_step(edges, ranks, damping=0.5).select(
            "user_id", "rank"
        )
    assert_same_rows(
        collect_sorted_rows(ranks),
        collect_sorted_rows(ranking.pagerank(edges, iterations=2, damping=0.5)),
    )


def test_damping_must_be_below_one(spark):
    with pytest.raises(ValueError, match="damping"):
        ranking.pagerank(frame(spark, "follow_edges", EDGES), damping=1.0)
