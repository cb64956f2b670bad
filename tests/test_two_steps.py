"""Compare two-hop neighbourhood operators with brute force on a graph with many hubs."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rookery.operators import neighbourhoods, path_counts
from rookery.plans.settings import MAX_TASK_ROWS
from tests.support import brute_force
from tests.support.frames import frame, collect_sorted_rows
from tests.support.traffic import shuffled_rows


def make_graph_with_hubs() -> list[tuple[int, int]]:
    rng, users = Random(0), range(100, 400)
    edges = [(rng.choice(users), rng.choice(users)) for _ in range(600)]
    for hub in range(70):
        edges += [(user, hub) for user in rng.sample(users, 12)]
        edges += [(hub, user) for user in rng.sample(users, 40)]
    return edges + [(user, 0) for user in users] + [(0, user) for user in users[20:]]


@pytest.mark.parametrize("task_rows", [250, 10**6])
def test_suggestions_and_triangles_match_brute_force(spark, monkeypatch, task_rows):
    monkeypatch.setattr(path_counts, "_LONG_LIST", 3)
    monkeypatch.setattr(path_counts, "_PATHS_AT_ONCE", 500)
    session = spark.newSession()
    edges = make_graph_with_hubs()
    session.conf.set(MAX_TASK_ROWS, str(task_rows))
    edges_df = frame(session, "follow_edges", edges)

    followees_by_user = {
        user: followees - {user}
        for user, followees in brute_force.followees(edges).items()
    }
    expected = []
    for user, followees in sorted(followees_by_user.items()):
        num_paths = Counter(
            dst
            for via in followees
            for dst in followees_by_user[via] - followees - {user}
        )
        top_candidates = sorted(num_paths, key=lambda dst: (-num_paths[dst], dst))[:10]
        expected += [
            (user, rank, dst, num_paths[dst])
            for rank, dst in enumerate(top_candidates, 1)
        ]
    assert (
        collect_sorted_rows(neighbourhoods.friend_of_friend_suggestions(edges_df))
        == expected
    )

    adjacency = brute_force.neighbours(edges)
    expected_triangles = {
        user: sum(b in adjacency[a] for a, b in combinations(adjacency[user], 2))
        for user in adjacency
    }
    actual = neighbourhoods.clustering_coefficients(edges_df).select(
        "user_id", "n_triangles"
    )
    assert dict(collect_sorted_rows(actual)) == expected_triangles


def test_triangles_are_counted_across_blocks_without_shuffling_one_row_per_edge(
    tiny_tasks,
):
    tiny_tasks.conf.set(MAX_TASK_ROWS, "1000")
    min_id, max_id = -(2**63), 2**63 - 1
    edges = (
        make_graph_with_hubs()
        + [(min_id, max_id), (max_id, 0), (0, min_id), (999, 999)] * 3
    )
    edges_df = frame(tiny_tasks, "follow_edges", [*edges, (998, None), (None, None)])
    with shuffled_rows(tiny_tasks) as rows_per_stage:
        rows = neighbourhoods.clustering_coefficients(edges_df).collect()
    actual = {row.user_id: (row.n_neighbours, row.n_triangles) for row in rows}
    adjacency = brute_force.neighbours(edges)
    expected = {
        user: (
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for user, neighbours in adjacency.items()
    }
    assert actual == expected | dict.fromkeys([998, 999, None], (0, 0))
    assert 0 < sum(rows_per_stage) < len(edges) / 4
