"""Strongly connected components (SCCs) of the follower graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rookery.model import EDGE_KEY
from rookery.operators.connectivity import component_labels, add_group_id_and_size
from rookery.operators.structure import distinct_non_loop_edges
from rookery.plans.block_tasks import MIN, Block
from rookery.plans.checkpoints import materialize
from rookery.plans.graph import Graph, left_join_state, degrees, open_graph
from rookery.plans.skew import join_edge_endpoints, skew_join


def strong_components(edges: DataFrame | Graph) -> DataFrame:
    """Return each user's SCC as `(user_id, component_id, component_size, is_trap)`.

    `is_trap` flags rank sinks: components that have edges, none of which leave the component.

    Each pass trims users who cannot be on a cycle and contracts chains and mutual follows, which
    can be treated as single vertices. Labels then propagate forward and backward from pivots. Users
    who get the same label in both directions are in that pivot's SCC. The rest are split into
    subgraphs that no SCC spans, for the next pass. The first pass uses one high-degree pivot, which
    removes the giant component cheaply. Later passes use every user as a pivot.
    """
    with open_graph(edges) as graph:
        pairs = distinct_non_loop_edges(
            graph.to_followees.pairs.drop("weight").toDF(*EDGE_KEY)
        )
        all_users = graph.users.join(
            _label_cycles(materialize(pairs), 0), "user_id", "left"
        )
        labels = all_users.selectExpr("user_id", "coalesce(label, user_id) AS label")
        return _flag_rank_sinks(
            graph, materialize(add_group_id_and_size(labels, "component"))
        )


def _label_cycles(edges: DataFrame, depth: int) -> DataFrame:
    """Return `(user_id, label)` for users on a cycle, labelled with the id of an SCC member.

    `edges` must be deduplicated.
    """
    candidates = materialize(degrees(edges).filter("in_degree > 0 AND out_degree > 0"))
    if candidates.isEmpty():
        return edges.toDF("user_id", "label").limit(0)
    trimmed = materialize(
        join_edge_endpoints(
            edges,
            candidates.selectExpr("user_id", "in_degree + out_degree = 2 AS passes"),
        )
    )
    groups = _find_contractible_groups(trimmed)
    with_leaders = join_edge_endpoints(
        trimmed, groups.select("user_id", "leader"), "left"
    )
    contracted = distinct_non_loop_edges(
        with_leaders.selectExpr(
            *(f"coalesce({x}_leader, {x}) AS {x}" for x in EDGE_KEY)
        )
    )
    with open_graph(materialize(contracted)) as graph:
        scc_labels, remaining_edges = _split_by_min_labels(graph, depth)
    labels = materialize(scc_labels.union(_label_cycles(remaining_edges, depth + 1)))
    members = skew_join(
        groups, labels.toDF("leader", "label"), "leader", "left"
    ).selectExpr("user_id", "coalesce(label, if(is_cycle, leader, NULL)) AS label")
    return labels.join(groups, "user_id", "left_anti").union(members.dropna())


def _find_contractible_groups(edges: DataFrame) -> DataFrame:
    """Return `(user_id, leader, is_cycle)` for users connected by mutual follows, a chain or a ring.

    The `passes` flag marks users with exactly one follower and one followee. A group contains a
    cycle unless it is a chain, which has fewer edges than users.
    """
    min_id, max_id = (
        expr(f"{func}(follower, followee)") for func in ("least", "greatest")
    )
    undirected = edges.groupBy(min_id.alias("follower"), max_id.alias("followee")).agg(
        count("*").alias("n_edges"),
        expr("every(follower_passes AND followee_passes) AS chained"),
    )
    contractible = materialize(undirected.filter("n_edges = 2 OR chained"))
    edge_counts = contractible.groupBy(col("follower").alias("user_id")).agg(
        F.sum("n_edges").alias("n_edges")
    )
    members = materialize(
        component_labels(contractible)
        .toDF("user_id", "leader")
        .join(edge_counts, "user_id", "left")
    )
    cycle_flags = members.groupBy("leader").agg(
        expr("sum(n_edges) >= count(*) AS is_cycle")
    )
    return materialize(skew_join(members, cycle_flags, "leader").drop("n_edges"))


def _split_by_min_labels(graph: Graph, depth: int) -> tuple[DataFrame, DataFrame]:
    """Run one forward-backward pass and return the SCC labels found and the remaining edges."""
    # xxhash64 permutes the 64-bit integers, so labels are unique, and each pass has a new order.
    initial_label = f"xxhash64({depth}, user_id)"
    is_pivot = "true"
    if not depth:
        best_pivot = expr("max_by(user_id, double(in_degree) * out_degree)")
        is_pivot = f"user_id = {graph.users.agg(best_pivot).first()[0] or 0}"
    propagate = (
        _propagate_min_labels_packed if graph.is_packed else _propagate_min_labels
    )
    min_labels = propagate(graph, f"if({is_pivot}, {initial_label}, NULL)")
    members = min_labels.filter(f"down = up AND down != {initial_label}").select(
        "user_id", "down"
    )
    pivots = min_labels.filter(f"down = {initial_label}").selectExpr(
        "down", "user_id AS label"
    )
    # A pivot is on a cycle only if another user received its label in both directions.
    cyclic_pivots = pivots.join(members.select("down").distinct(), "down", "left_semi")
    scc_labels = skew_join(members, pivots, "down").drop("down")
    scc_labels = scc_labels.union(cyclic_pivots.selectExpr("label AS user_id", "label"))
    unassigned = min_labels.filter("(down = up) IS NOT TRUE")
    remaining_edges = join_edge_endpoints(
        graph.edges, unassigned.selectExpr("user_id", "struct(down, up) AS part")
    )
    return scc_labels, materialize(
        remaining_edges.filter("follower_part = followee_part").select(*EDGE_KEY)
    )


def _propagate_min_labels_packed(graph: Graph, own_mark: str) -> DataFrame:
    """Block-based implementation of `_propagate_min_labels` for packed graphs."""

    def publish_labels(
        block: Block, labels: np.ndarray, previous: np.ndarray | float
    ) -> None:
        down, up = np.where(labels < previous, labels, MIN.nothing)
        block.to_followees("down", down, MIN)
        block.to_followers("up", up, MIN)
        block.count("changes", np.sum(labels < previous))
        block.keep("marks", labels)
        block.show(down=labels[0], up=labels[1])

    def init_labels(block: Block) -> None:
        publish_labels(block, np.array(block.given(np.int64) * 2), MIN.nothing)

    def update_labels(block: Block) -> None:
        previous = block.kept("marks")
        messages = [block.from_followers("down", MIN), block.from_followees("up", MIN)]
        publish_labels(block, np.minimum(previous, messages), previous)

    initial_labels = graph.users.selectExpr(
        "user_id", f"coalesce({own_mark}, {MIN.nothing}) AS mark"
    )
    rounds = graph.block_rounds(initial_labels, lanes=2)
    step = init_labels
    while rounds.advance(step, "changes")["changes"]:
        step = update_labels
    label_exprs = (
        f"nullif({direction}, {MIN.nothing}) AS {direction}"
        for direction in ("down", "up")
    )
    return materialize(
        rounds.shown("down bigint, up bigint").selectExpr("user_id", *label_exprs)
    )


def _propagate_min_labels(graph: Graph, own_mark: str) -> DataFrame:
    """Return each user's minimum label over their ancestors (`down`) and descendants (`up`).

    `own_mark` is a SQL expression for a user's initial label, which counts in both directions.
    """
    links = {"down": graph.to_followees, "up": graph.to_followers}
    min_aggs = [expr(f"min({direction}) AS {direction}_offer") for direction in links]
    update_exprs = [
        *(
            f"least({direction}, {direction}_offer) AS {direction}"
            for direction in links
        ),
        *(
            f"least({direction}, {direction}_offer) IS DISTINCT FROM {direction} AS {direction}_changed"
            for direction in links
        ),
    ]
    change_count = expr("count_if(down_changed OR up_changed) AS changes")
    state = graph.new_state()
    labels = graph.users.selectExpr(
        "user_id",
        *(f"{own_mark} AS {direction}" for direction in links),
        *(f"{own_mark} IS NOT NULL AS {direction}_changed" for direction in links),
    )
    while state.advance(labels, change_count)["changes"]:
        down, up = (
            links[direction].send(
                state.frame.filter(f"{direction}_changed").select("user_id", direction)
            )
            for direction in links
        )
        messages = (
            down.unionByName(up, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(*min_aggs)
        )
        labels = left_join_state(state.frame, messages).selectExpr(
            "user_id", *update_exprs
        )
    return state.frame


def _flag_rank_sinks(graph: Graph, components: DataFrame) -> DataFrame:
    messages = graph.to_followers.send(
        components.selectExpr("user_id", "component_id AS target")
    )
    target_bounds = graph.new_state()
    target_bounds.advance(
        messages.groupBy("user_id").agg(
            expr("min(target) AS low"), expr("max(target) AS high")
        )
    )
    is_sink = expr("every(low = component_id AND high = component_id) AS is_trap")
    sink_flags = (
        components.join(target_bounds.frame, "user_id")
        .groupBy("component_id")
        .agg(is_sink)
    )
    flagged = skew_join(components, sink_flags, "component_id", "left").fillna(
        False, ["is_trap"]
    )
    return flagged.select(*components.columns, "is_trap")
