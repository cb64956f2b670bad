"""Test that approximate queries stay within their error bounds relative to exact results."""

from itertools import combinations

import pytest
from rookery.estimates.similarity import approx_similar_audiences
from rookery.queries.sql_parts import WHITESPACE_PATTERN
from tests.support import brute_force
from tests.support.frames import assert_same_rows, frame, collect_sorted_rows


def share(outcomes) -> float:
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes) if outcomes else 1.0


def near(estimate, exact, rel_tol, abs_tol=0) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def expected_similar_audiences(edges):
    large_audiences = sorted(
        (u, followers)
        for u, followers in brute_force.followers(edges).items()
        if len(followers) >= 10
    )
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(large_audiences, 2)
    )
    return {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pairs
        if 2 * overlap >= union
    }


def test_oversized_buckets_do_not_drop_similar_audiences(tiny_tasks):
    edges = [
        (follower, 100 + account)
        for account in range(20)
        for follower in range(account, account + 12)
    ]
    edges += [(-1, account) for account in range(100, 120)]
    result_df = approx_similar_audiences(
        frame(tiny_tasks, "follow_edges", edges), crowded_bucket=1
    )
    assert_same_rows(collect_sorted_rows(result_df), expected_similar_audiences(edges))


CHAINS = [(3 * i + step, 3 * i + step + 1) for i in range(1000) for step in (0, 1)]
FAN_IN_EDGES = [(21 * i + 1 + j, 21 * i) for i in range(200) for j in range(10)]
FAN_OUT_EDGES = [(21 * i, 21 * i + 11 + j) for i in range(200) for j in range(10)]
HOT_SINK_EDGES = [(10_000 + i, -1) for i in range(100_000)]
LOCAL_BROKER_GRAPHS = {
    "chains": CHAINS,
    "bow ties": FAN_IN_EDGES + FAN_OUT_EDGES,
    "joined bow ties": FAN_IN_EDGES
    + FAN_OUT_EDGES
    + [(followee, -1) for _, followee in FAN_OUT_EDGES],
    "bow ties beside a hot sink": FAN_IN_EDGES + FAN_OUT_EDGES + HOT_SINK_EDGES,
}
