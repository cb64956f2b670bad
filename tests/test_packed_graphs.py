"""Block-packed graphs match row-based results without sending one message row per edge."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from rookery.jobs.rank_and_recommend import (
    rank_and_recommend,
    read_outputs,
    resumable_rank_and_recommend,
)
from rookery.learning.backtest import recommendation_backtest
from rookery.operators import cores, cycles, propagation, ranking
from rookery.operators.profiles import profile_interests
from rookery.plans import block_tasks
from rookery.plans.graph import PartitionedEdges, degrees, open_graph
from rookery.plans.settings import PACKED_GRAPH_ROWS
from rookery.sources import sinks
from tests.support import brute_force
from tests.support.datasets import TINY_TASK_SETTINGS, session_with_settings
from tests.support.frames import assert_same_rows, frame, collect_sorted_rows
from tests.support.traffic import shuffled_rows
from tests.test_graph_algorithms import expected_strong_components

_random = Random(0)
# Includes two hot followers, a hot followee, duplicate edges, a chain, a user with only a
# self-loop, and the minimum and maximum 64-bit IDs.
EDGES = [(_random.randrange(40), _random.randrange(40)) for _ in range(110)]
EDGES += [(hub, user) for hub in (-(2**63), 30) for user in range(0, 50, 2)] + [
    (30, 7)
] * 20
EDGES += [(user, 2**63 - 1) for user in range(30)] + [
    *pairwise(range(48, 55)),
    (99, 99),
]
PROFILES = [
    (user, *(float(_random.randrange(8)) for _ in range(3))) for user in range(3, 60)
]


@pytest.fixture
def packed(spark):
    return session_with_settings(spark, {**TINY_TASK_SETTINGS, PACKED_GRAPH_ROWS: "0"})


@pytest.fixture
def row_rounds(monkeypatch) -> list[list[str]]:
    """Record the columns of each row-based send, which emits one message row per edge."""
    sent_columns = []
    original_send = PartitionedEdges.send

    def record_send(edges, values):
        sent_columns.append(values.columns)
        return original_send(edges, values)

    monkeypatch.setattr(PartitionedEdges, "send", record_send)
    return sent_columns


def make_input_frames(session):
    return frame(session, "follow_edges", EDGES), frame(
        session, "user_topics", PROFILES
    )


@pytest.fixture
def check(spark, packed, row_rounds):
    def assert_matches_row_based(operator) -> None:
        actual = operator(*make_input_frames(packed))
        assert not row_rounds
        expected = operator(*make_input_frames(spark))
        assert actual.dtypes == expected.dtypes
        assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))

    return assert_matches_row_based


def test_core_numbers_send_rows_only_for_shortcuts(packed, row_rounds, monkeypatch):
    monkeypatch.setattr(cores, "_PACKED_ROUNDS_PER_SHORTCUT", 4)
    actual = cores.core_numbers(frame(packed, "follow_edges", EDGES))
    assert actual.dtypes == [("user_id", "bigint"), ("core_number", "int")]
    assert dict(collect_sorted_rows(actual)) == brute_force.core_numbers(EDGES)
    assert row_rounds and all(columns == ["user_id", "level"] for columns in row_rounds)


def test_core_number_is_zero_without_neighbours(packed):
    assert collect_sorted_rows(
        cores.core_numbers(frame(packed, "follow_edges", [(1, 1)] * 20))
    ) == [(1, 0)]


def test_pagerank_matches_row_based(check):
    check(lambda edges, _: ranking.pagerank(edges, iterations=3))


def test_packed_ranks_support_self_join(packed):
    ranks = ranking.pagerank(
        frame(packed, "follow_edges", [(1, 2), (2, 1)]), iterations=0
    )
    assert collect_sorted_rows(ranks.join(ranks, "user_id")) == [
        (1, 0.5, 0.5),
        (2, 0.5, 0.5),
    ]


def test_hubs_and_authorities_match_row_based(check):
    check(lambda edges, _: ranking.hubs_and_authorities(edges, iterations=2))


def test_topic_pagerank_matches_row_based(check):
    check(lambda edges, profiles: ranking.topic_pagerank(edges, profiles, iterations=2))


def test_topic_propagation_to_convergence_matches_row_based(check):
    check(
        lambda edges, profiles: propagation.trace_topics(
            edges, profile_interests(profiles), None
        )
    )


def test_resumed_run_matches_row_based(check, tmp_path_factory):
    def stop_and_resume(edges, profiles):
        run_dir = tmp_path_factory.mktemp("run")
        paths = [str(run_dir / name) for name in ("state", "ranks", "picks")]
        resumable_rank_and_recommend(
            edges, profiles, *paths, iterations=3, stop_after=1
        )
        assert resumable_rank_and_recommend(
            edges, profiles, *paths, iterations=3
        ) == range(2, 4)
        return read_outputs(edges.sparkSession, *paths[1:])

    check(stop_and_resume)


def test_strong_components_propagate_labels_in_blocks(spark, row_rounds):
    edges = [*pairwise([1, 2, 3, 1, 4, 2, 5, 6, 7, 5, 8, 6, 9])]
    session = session_with_settings(spark, {PACKED_GRAPH_ROWS: "0"})
    actual = cycles.strong_components(frame(session, "follow_edges", edges))
    assert_same_rows(collect_sorted_rows(actual), expected_strong_components(edges))
    assert row_rounds == [["user_id", "target"]]


def test_rank_and_recommend_job_matches_row_based(check, tmp_path_factory):
    def run_job(edges, profiles):
        run_dir = tmp_path_factory.mktemp("run")
        paths = [str(run_dir / name) for name in ("graph", "topics", "ranks", "picks")]
        sinks.write_edges(edges, paths[0])
        sinks.write_profiles(profiles, paths[1])
        rank_and_recommend(edges.sparkSession, *paths, iterations=1)
        return read_outputs(edges.sparkSession, *paths[2:])

    check(run_job)


def test_backtest_runs_on_packed_graph(spark, row_rounds):
    session = session_with_settings(spark, {PACKED_GRAPH_ROWS: "0"})
    actual = recommendation_backtest(
        frame(session, "follow_edges", [(1, 2)]),
        frame(session, "user_topics", [(1, 9.0, 0.0, 0.0), (2, 4.0, 0.0, 0.0)]),
        frame(session, "follow_events", [(1, 2, 1, "follow", None, None)]),
    )
    assert collect_sorted_rows(actual) == [
        ("popular", 0, 0, 0, None),
        ("topic", 2, 1, 1, 1.0),
    ]
    assert not row_rounds


def test_counting_degrees_shuffles_one_row_per_user(packed):
    edges = packed.range(9000, numPartitions=3).selectExpr(
        "id % 1000 AS follower", "id * 7 % 1500 - 9 AS followee"
    )
    with shuffled_rows(packed) as rows_per_stage, open_graph(edges) as graph:
        assert graph.num_users == 1500
    assert sum(rows_per_stage) < 1.1 * graph.num_users
    assert collect_sorted_rows(graph.users) == collect_sorted_rows(degrees(edges))


@pytest.mark.parametrize("dtype", ["i4", "i8", "f8"])
def test_serialization_round_trip_is_lossless(dtype):
    noise = np.frombuffer(np.random.default_rng(0).bytes(8000), dtype)
    ordered = np.sort(noise.view(f"i{noise.itemsize}")).view(dtype)
    sparse = np.zeros_like(noise)
    sparse[::7] = noise[::7]
    arrays = (
        noise,
        ordered,
        ordered[[0, -1]].repeat(300),
        sparse,
        np.zeros_like(noise),
        noise[::2],
    )
    actual = block_tasks.deserialize(block_tasks.serialize(arrays))
    assert [(x.dtype, x.tobytes()) for x in actual] == [
        (x.dtype, x.tobytes()) for x in arrays
    ]
