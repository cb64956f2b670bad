"""Brute-force reference implementations of graph algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Edges = list[tuple[int, int]]


def followees(edges: Edges) -> dict[int, set[int]]:
    """Map each user to the set of users they follow, including self-loops."""
    adjacency = {user: set() for edge in edges for user in edge}
    for follower, followee in edges:
        adjacency[follower].add(followee)
    return adjacency


def followers(edges: Edges) -> dict[int, set[int]]:
    return followees([(b, a) for a, b in edges])


def neighbours(edges: Edges) -> dict[int, set[int]]:
    undirected = followees(edges + [(b, a) for a, b in edges])
    return {user: adjacent - {user} for user, adjacent in undirected.items()}


def distances(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    """Return the hop count from `source` to each reachable user, in breadth-first order."""
    hops, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in adjacency[user]:
            if neighbour not in hops:
                hops[neighbour] = hops[user] + 1
                queue.append(neighbour)
    return hops


def core_numbers(edges: Edges) -> dict[int, int]:
    remaining, cores, k = neighbours(edges), {}, 0
    while remaining:
        user = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[user] = k = max(k, len(remaining[user]))
        for neighbour in remaining.pop(user):
            remaining[neighbour].discard(user)
    return cores


def modularity(edges: Edges, community: dict[int, int]) -> float:
    arcs = [(a, b) for a, adjacent in neighbours(edges).items() for b in adjacent]
    internal_count = sum(community[a] == community[b] for a, b in arcs)
    volumes = Counter(community[a] for a, _ in arcs)
    return internal_count / len(arcs) - sum(
        (volume / len(arcs)) ** 2 for volume in volumes.values()
    )


def betweenness(edges: Edges) -> dict[int, float]:
    adjacency = followees(edges)
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops = distances(adjacency, source)
        successors = {
            u: [v for v in adjacency[u] if hops[v] == hops[u] + 1] for u in hops
        }
        path_counts, dependency = Counter({source: 1}), defaultdict(float)
        for user in hops:
            for successor in successors[user]:
                path_counts[successor] += path_counts[user]
        for user in reversed(hops):
            dependency[user] = sum(
                path_counts[user] / path_counts[v] * (1 + dependency[v])
                for v in successors[user]
            )
            scores[user] += dependency[user] * (user != source)
    return scores


def transition_matrix(edges: Edges) -> tuple[list[int], np.ndarray]:
    """Return the sorted users and their transition probabilities (row = from, column = to)."""
    users = sorted(followees(edges))
    index = {user: i for i, user in enumerate(users)}
    counts = np.zeros((len(users), len(users)))
    for follower, followee in edges:
        counts[index[follower], index[followee]] += 1
    return users, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def stationary_ranks(edges: Edges) -> dict[int, float]:
    users, transitions = transition_matrix(edges)
    uniform = np.ones(len(users)) / max(len(users), 1)
    transitions[transitions.sum(axis=1) == 0] = uniform
    return dict(
        zip(
            users,
            np.linalg.solve(np.eye(len(users)) - 0.85 * transitions.T, 0.15 * uniform),
        )
    )


def walk_endpoint_probabilities(edges: Edges) -> dict[tuple[int, int], float]:
    """Return the probability of each (start, end) pair for random walks of at most ten steps.

    Pairs that start and end at the same user are omitted.
    """
    users, transitions = transition_matrix(edges)
    stop_probs = np.where(transitions.sum(axis=1) == 0, 1, 0.15)
    active_probs, end_probs = np.eye(len(users)), np.zeros_like(transitions)
    for _ in range(10):
        end_probs, active_probs = (
            end_probs + active_probs * stop_probs,
            0.85 * active_probs @ transitions,
        )
    end_probs += active_probs
    return {
        (users[a], users[b]): end_probs[a, b]
        for a, b in zip(*end_probs.nonzero())
        if a != b
    }


def auc(positives: list[float], negatives: list[float]) -> float:
    sorted_negatives = np.sort(negatives)
    doubled_ranks = sum(
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(sorted_negatives)
