"""K-core decomposition of the follower graph."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from rookery.model import EDGE_KEY
from rookery.operators.connectivity import component_labels
from rookery.operators.structure import undirected_edges
from rookery.plans.block_tasks import Block
from rookery.plans.blocks import BlockRounds, BlockGraph
from rookery.plans.checkpoints import materialize
from rookery.plans.graph import Graph, left_join_state, open_graph
from rookery.plans.settings import choose_num_partitions
from rookery.plans.skew import skew_join

# Rounds between shortcuts (`_propagate_cascades`). One shortcut costs about this many rounds.
_ROUNDS_PER_SHORTCUT = 12
_PACKED_ROUNDS_PER_SHORTCUT = 100

# The largest h such that h neighbours have an estimate of at least h, computed from the histogram.
_H_INDEX_SQL = """aggregate(
    sort_array(map_entries(tally), false),
    named_struct('seen', 0L, 'h', 0L),
    (so_far, level) -> named_struct(
        'seen', so_far.seen + level.value,
        'h', greatest(so_far.h, least(level.key, so_far.seen + level.value))),
    so_far -> so_far.h)"""

_UPDATED_HISTOGRAM_SQL = """map_filter(
    map_zip_with(tally, moves, (level, held, moved) -> coalesce(held, 0L) + coalesce(moved, 0L)),
    (level, held) -> held > 0)"""

# How many neighbours at or above a user's last sent estimate can be lost before it must decrease.
_SLACK_SQL = """aggregate(
    map_entries(tally),
    -previous,
    (slack, level) -> slack + if(level.key >= previous, level.value, 0))"""


def core_numbers(edges: DataFrame | Graph) -> DataFrame:
    """Return `(user_id, core_number)`, ignoring edge direction, duplicates and self-loops.

    The core number is the largest k for which the user is in a subgraph of minimum degree k.
    Estimates start at the degree and decrease to the h-index of the neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, 2013). Each user stores a histogram of those
    estimates, of about sqrt(E) entries at most, so only changed estimates need to be sent.
    """
    has_decreased = "estimate < previous"
    decrease_count = expr(f"count_if({has_decreased}) AS falls")
    with open_graph(edges) as graph:
        if graph.is_packed:
            return _packed_core_numbers(graph)
        degrees = graph.to_neighbours.pairs.groupBy(
            col("sender").alias("user_id")
        ).count()
        users = left_join_state(graph.users, degrees).selectExpr(
            "user_id",
            "coalesce(count, 0L) AS estimate",
            f"{graph.num_users}L AS previous",
            "cast(map() AS map<bigint, bigint>) AS tally",
        )
        state = graph.new_state()
        for round_no in count(1):
            if not state.advance(users, decrease_count)["falls"]:
                break
            if round_no % _ROUNDS_PER_SHORTCUT == 0:
                state.advance(_propagate_cascades(graph, state.frame, _SLACK_SQL))
            users = _lower_estimates(
                state.frame, graph.to_neighbours.send(state.frame.filter(has_decreased))
            )
    return state.frame.selectExpr("user_id", "int(estimate) AS core_number")


def _packed_core_numbers(graph: Graph) -> DataFrame:
    """Compute core numbers in blocks, where rebuilding histograms is cheaper than storing them."""
    # A k-core has more than k * k / 2 edges, which bounds the core number.
    max_core_number = math.isqrt(2 * graph.num_rows)

    def publish_estimates(block: Block, estimate: np.ndarray) -> None:
        block.keep("estimate", estimate)
        block.tell_followers("estimate", estimate)

    def init_estimates(block: Block) -> None:
        publish_estimates(
            block, block.out_degree.clip(max=max_core_number).astype(np.int32)
        )

    def update_estimates(block: Block) -> None:
        previous = block.kept("estimate")
        histograms = block.followee_tallies("estimate", previous)
        sizes = previous + 1
        last_bins = np.cumsum(sizes) - 1
        cumulative = np.cumsum(histograms)
        first_bins = last_bins - previous
        suffix_sums = cumulative[last_bins].repeat(sizes) - cumulative + histograms
        is_supported = suffix_sums >= np.arange(len(histograms)) - first_bins.repeat(
            sizes
        )
        estimate = np.add.reduceat(is_supported, first_bins, dtype=np.int32) - 1
        block.count("falls", np.sum(estimate < previous))
        block.show(
            estimate=estimate, previous=previous, slack=histograms[last_bins] - previous
        )
        publish_estimates(block, estimate)

    blocks = _pack_undirected_links(graph)
    rounds = BlockRounds(blocks)
    rounds.advance(init_estimates)
    for round_no in count(1):
        if not rounds.advance(update_estimates, "falls")["falls"]:
            break
        if round_no % _PACKED_ROUNDS_PER_SHORTCUT == 0:
            users = materialize(
                rounds.shown("estimate int, previous int, slack bigint")
            )
            updated = _propagate_cascades(graph, users, "slack")
            rounds = BlockRounds(blocks, updated.select("user_id", "estimate"))
            rounds.advance(
                lambda block: publish_estimates(block, *block.given(np.int32))
            )
    all_users = left_join_state(graph.users, rounds.shown("estimate int"))
    return all_users.selectExpr("user_id", "coalesce(estimate, 0) AS core_number")


def _pack_undirected_links(graph: Graph) -> BlockGraph:
    """Build a block graph with one edge in each direction between neighbours."""
    n_rows = 2 * graph.num_rows
    num_partitions = choose_num_partitions(graph.spark, n_rows)
    pairs = materialize(undirected_edges(graph.edges))
    symmetric_edges = pairs.selectExpr(
        "stack(2, follower, followee, followee, follower)"
    ).toDF(*EDGE_KEY)
    return BlockGraph(
        symmetric_edges,
        n_rows,
        graph.hot_users("out_degree", "in_degree"),
        num_partitions,
    )


def _lower_estimates(users: DataFrame, messages: DataFrame) -> DataFrame:
    histogram_deltas = (
        messages.selectExpr(
            "user_id", "stack(2, previous, -1, estimate, 1) AS (level, moved)"
        )
        .groupBy("user_id", "level")
        .agg(expr("sum(moved) AS moved"))
        .groupBy("user_id")
        .agg(expr("map_from_entries(collect_list(struct(level, moved))) AS moves"))
    )
    updated = left_join_state(users, histogram_deltas).selectExpr(
        "user_id",
        "estimate",
        "moves",
        f"if(moves IS NULL, tally, {_UPDATED_HISTOGRAM_SQL}) AS tally",
    )
    new_estimate = f"if(moves IS NULL, estimate, {_H_INDEX_SQL})"
    return updated.selectExpr(
        "user_id", f"{new_estimate} AS estimate", "estimate AS previous", "tally"
    )


def _propagate_cascades(graph: Graph, users: DataFrame, slack: str) -> DataFrame:
    """Apply in one step the decreases certain to cascade between users with the same estimate.

    A cascade normally advances one hop per round, which is slow along a chain. However, a user with
    no slack decreases as soon as one neighbour with the same estimate does, so each connected
    component of such users can be updated at once.
    """
    no_slack_users = users.filter(f"{slack} <= 0").selectExpr(
        "user_id", "previous", "estimate < previous AS fell"
    )
    messages = graph.to_neighbours.send(
        no_slack_users.selectExpr("user_id", "previous AS level")
    )
    cascade_edges = graph.new_state()
    cascade_edges.advance(
        graph.hot_users("in_degree", "out_degree")
        .join(messages.filter("sender < user_id"), no_slack_users.hint("shuffle_hash"))
        .filter("level = previous")
        .selectExpr("sender AS follower", "user_id AS followee")
    )
    members = materialize(
        component_labels(cascade_edges.frame).join(no_slack_users, "user_id")
    )
    affected = skew_join(
        members, members.filter("fell").select("label").distinct(), "label"
    )
    with_ceiling = left_join_state(
        users, affected.selectExpr("user_id", "previous - 1 AS ceiling")
    )
    return with_ceiling.withColumn("estimate", least("estimate", "ceiling")).drop(
        "ceiling"
    )
