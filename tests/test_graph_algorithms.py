"""Test graph algorithms that iterate to convergence against brute-force implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from rookery.model import TOPICS
from rookery.operators import campaigns, connectivity, cores, cycles
from rookery.plans.checkpoints import IterationState
from rookery.queries import audiences, changes, ranking, structure
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    checks_query,
    frame,
    collect_sorted_rows,
)


def expected_strong_components(edges):
    adjacency = brute_force.followees(edges)
    reachable = {
        user: set(brute_force.distances(adjacency, user)) for user in adjacency
    }
    for user in adjacency:
        component = {other for other in reachable[user] if user in reachable[other]}
        yield user, min(component), len(component), bool(adjacency[user]) and reachable[
            user
        ] == component


@checks_query(structure.weak_components)
def test_weak_components(dataset, result):
    adjacency = brute_force.neighbours(dataset.rows("follow_edges"))
    components = {user: brute_force.distances(adjacency, user) for user in adjacency}
    assert_same_rows(
        result.rows, [(user, min(c), len(c)) for user, c in components.items()]
    )


def test_weak_components_contracts_long_chain(spark):
    edges_df = spark.range(100_000).selectExpr("id AS follower", "id + 1 AS followee")
    result_df = connectivity.weak_components(edges_df).drop("user_id").distinct()
    assert collect_sorted_rows(result_df) == [(0, 100_001)]


@checks_query(structure.strong_components)
def test_strong_components(dataset, result):
    assert_same_rows(
        result.rows, expected_strong_components(dataset.rows("follow_edges"))
    )


def test_strong_components_on_sparse_graph_with_many_components(spark):
    rng = Random(3)
    star_edges = [
        (centre, centre + i) for centre in (100, 200, 300, 400) for i in range(1, 11)
    ]
    edges = (
        star_edges
        + [(b, a) for a, b in star_edges]
        + list(pairwise([100, 200, 5, 300, 400, 6]))
    )
    for first_id in range(1000, 1200, 10):
        group = range(first_id, first_id + 10)
        edges += [
            *zip(rng.choices(group, k=16), rng.choices(group, k=16)),
            (first_id, first_id + 13),
        ]
    result_df = cycles.strong_components(frame(spark, "follow_edges", edges))
    assert_same_rows(collect_sorted_rows(result_df), expected_strong_components(edges))


@pytest.fixture
def rounds(monkeypatch) -> list[IterationState]:
    """Return a list that records one entry per iteration run during the test."""
    states = []
    original_advance = IterationState.advance

    def spy_advance(state, *args):
        states.append(state)
        return original_advance(state, *args)

    monkeypatch.setattr(IterationState, "advance", spy_advance)
    return states


def make_ring_and_chain(spark):
    """Build edges that link users 0 to 9,999 in a ring and users 10,000 to 20,000 in a chain."""
    return spark.range(20_000).selectExpr(
        "id AS follower", "if(id = 9999, 0, id + 1) AS followee"
    )


def test_strong_components_converge_quickly_on_long_ring_and_chain(spark, rounds):
    ring_rows = [(user, 0, 10_000, True) for user in range(10_000)]
    chain_rows = [(user, user, 1, False) for user in range(10_000, 20_001)]
    assert (
        collect_sorted_rows(cycles.strong_components(make_ring_and_chain(spark)))
        == ring_rows + chain_rows
    )
    assert len(rounds) < 60


def test_core_numbers_converge_quickly_on_long_ring_and_chain(spark, rounds):
    expected = [(user, 2 if user < 10_000 else 1) for user in range(20_001)]
    assert (
        collect_sorted_rows(cores.core_numbers(make_ring_and_chain(spark))) == expected
    )
    assert len(rounds) < 60


@checks_query(structure.core_numbers)
def test_core_numbers(dataset, result):
    assert_same_rows(
        result.rows, brute_force.core_numbers(dataset.rows("follow_edges")).items()
    )


@checks_query(structure.follow_communities)
def test_communities_are_connected_with_high_modularity(dataset, result):
    edges = dataset.rows("follow_edges")
    adjacency = brute_force.neighbours(edges)
    assert [row[0] for row in result.rows] == sorted(adjacency)
    communities = defaultdict(set)
    for user, community, size in result.rows:
        communities[community, size].add(user)
    for (community, size), members in communities.items():
        assert (community, size) == (min(members), len(members))
        assert members <= brute_force.distances(adjacency, community).keys()
    if dataset.name == "sample":
        assert (
            brute_force.modularity(edges, {row[0]: row[1] for row in result.rows}) > 0.4
        )


def expected_greedy_campaigns(edges, profiles, k):
    followers = brute_force.followers(edges)
    for column_index, topic in enumerate(TOPICS, 1):
        interested_users = {row[0] for row in profiles if (row[column_index] or 0) >= 3}
        reach = {
            account: audience & interested_users - {account}
            for account, audience in followers.items()
        }
        covered = set()
        for rank in range(1, k + 1):
            best = min(reach, key=lambda x: (-len(reach[x] - covered), x), default=None)
            if best is not None and (newly_covered := reach[best] - covered):
                covered |= newly_covered
                yield topic, rank, best, len(reach[best]), len(newly_covered), len(
                    covered
                )


@checks_query(audiences.campaign_accounts)
def test_campaign_accounts(dataset, result):
    edges = dataset.rows("follow_edges")
    profiles = dataset.rows("user_topics")
    assert_same_rows(result.rows, expected_greedy_campaigns(edges, profiles, 50))


def test_campaigns_are_exact_with_small_candidate_pool(spark, monkeypatch):
    monkeypatch.setattr(campaigns, "_CONTENDERS", 3)
    rng = Random(0)
    edges = [(rng.randrange(30), rng.randrange(20)) for _ in range(90)]
    profiles = [(user, 5.0, float(user % 5), 0.0) for user in range(30)]
    inputs = frame(spark, "follow_edges", edges), frame(spark, "user_topics", profiles)
    result_df = campaigns.campaign_accounts(*inputs, k=7)
    assert_same_rows(
        collect_sorted_rows(result_df), expected_greedy_campaigns(edges, profiles, 7)
    )


@checks_query(ranking.pagerank_converged)
def test_converged_pagerank_is_within_relative_tolerance(dataset, result):
    expected = brute_force.stationary_ranks(dataset.rows("follow_edges"))
    assert len(result.rows) == len(expected)
    assert dict(result.rows) == pytest.approx(expected, rel=1e-3)
