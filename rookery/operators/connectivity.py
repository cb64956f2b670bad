"""Connected components and shortest-path distances, with no limit on path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rookery.model import EDGE_KEY
from rookery.operators.structure import distinct_non_loop_edges
from rookery.plans.checkpoints import IterationState, materialize
from rookery.plans.graph import Graph, left_join_state, open_graph
from rookery.plans.seeds import SeedSets, iter_seed_sets
from rookery.plans.settings import choose_num_partitions
from rookery.plans.skew import HotKeys, skew_join

# Reusing a seed keeps the hash order fixed, so a large group keeps absorbing all its neighbours.
_LEVELS_PER_SEED = 3


def weak_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as `(user_id, component_id, component_size)`.

    `component_id` is the smallest user id in the component.
    """
    return add_group_id_and_size(component_labels(edges), "component")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return `(user_id, label)`, labelling each weakly connected component with a member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each user merges into a random
    representative chosen from itself and its neighbours, and the resulting graph is contracted in
    turn. The graph shrinks by a constant factor per round, so even long chains converge quickly.
    """
    spark = edges.sparkSession
    current_edges = edges.select(*EDGE_KEY)
    n_edges = current_edges.count()
    levels: list[tuple[DataFrame, HotKeys]] = []
    while n_edges or not levels:
        n_partitions = choose_num_partitions(spark, 2 * n_edges)
        seed = len(levels) // _LEVELS_PER_SEED
        representatives, hot_keys = _choose_representatives(
            current_edges, seed, IterationState(spark, n_partitions)
        )
        levels.append((representatives, hot_keys))
        for endpoint in EDGE_KEY:
            current_edges = _replace_with_representative(
                current_edges, endpoint, representatives, hot_keys
            )
        contracted = IterationState(spark, n_partitions)
        metrics = contracted.advance(
            distinct_non_loop_edges(current_edges), expr("count(*) AS n")
        )
        current_edges = contracted.frame
        n_edges = metrics["n"]

    roots = levels.pop()[0]
    for representatives, hot_keys in reversed(levels):
        members = representatives.toDF("member", "root")
        roots = _replace_with_representative(members, "root", roots, hot_keys).toDF(
            "user_id", "leader"
        )
    return roots.toDF("user_id", "label")


def _choose_representatives(
    edges: DataFrame, seed: int, state: IterationState
) -> tuple[DataFrame, HotKeys]:
    min_endpoint_sql = f"if(xxhash64(follower, {seed}) < xxhash64(followee, {seed}), follower, followee)"
    candidates = edges.selectExpr(
        "explode(array(follower, followee)) AS user_id", f"{min_endpoint_sql} AS winner"
    )
    representatives = candidates.groupBy("user_id").agg(
        expr(f"min_by(winner, xxhash64(winner, {seed})) AS leader"),
        expr("count(*) AS n_rows"),
    )
    metrics = state.advance(
        representatives, expr("coalesce(max(n_rows), 0) AS largest")
    )
    hot_keys = HotKeys.from_sizes(state.frame, ["user_id"], largest=metrics["largest"])
    return state.frame.select("user_id", "leader"), hot_keys


def _replace_with_representative(
    df: DataFrame, column: str, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    joined = hot_keys.join(
        df.withColumnRenamed(column, "user_id"), representatives, "left"
    )
    return joined.withColumn(column, expr("coalesce(leader, user_id)")).select(
        *df.columns
    )


def add_group_id_and_size(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace `label` with `<prefix>_id`, the group's smallest `user_id`, and `<prefix>_size`."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_join(labels, groups, "label").drop("label")


def hops_to_watch_lists(edges: DataFrame | Graph, watch_lists: DataFrame) -> DataFrame:
    """Return the minimum `hops` and `nearest_member` per list for each user who can reach a member.

    Ties go to the lower id. Members that are not in the graph are ignored.
    """
    schema_template = watch_lists.selectExpr(
        "list_name", "user_id", "0 AS hops", "user_id AS nearest_member"
    )
    with open_graph(edges) as graph:
        seed_batches = iter_seed_sets(graph, watch_lists, "list_name")
        results = [
            _find_nearest_members(graph, seed_sets) for seed_sets in seed_batches
        ]
    return reduce(DataFrame.unionByName, results, schema_template.limit(0))


def _find_nearest_members(graph: Graph, seed_sets: SeedSets) -> DataFrame:
    """Run a multi-source breadth-first search over reversed edges for each seed set."""

    def format_per_set(template: str) -> list[str]:
        return [template.format(i=i) for i in seed_sets.lanes]

    message_aggs = [
        expr(sql) for sql in format_per_set("min(nearest_member_{i}) AS offer_{i}")
    ]
    update_exprs = [
        *format_per_set(
            "coalesce(hops_{i}, if(offer_{i} IS NULL, NULL, steps + 1)) AS hops_{i}"
        ),
        *format_per_set(
            "coalesce(nearest_member_{i}, offer_{i}) AS nearest_member_{i}"
        ),
    ]
    in_frontier = " OR ".join(format_per_set("hops_{i} = steps"))
    frontier_size = expr(f"count_if({in_frontier}) AS news")
    users = seed_sets.users.selectExpr(
        "user_id",
        *format_per_set("if(in_set_{i}, 0, NULL) AS hops_{i}"),
        *format_per_set("if(in_set_{i}, user_id, NULL) AS nearest_member_{i}"),
        "0 AS steps",
    )
    state = graph.new_state()
    while state.advance(users, frontier_size)["news"]:
        messages = (
            graph.to_followers.send(state.frame.filter(in_frontier))
            .groupBy("user_id")
            .agg(*message_aggs)
        )
        users = left_join_state(state.frame, messages).selectExpr(
            "user_id", *update_exprs, "steps + 1 AS steps"
        )
    return seed_sets.one_row_each(state.frame, "hops", "nearest_member").filter(
        "hops IS NOT NULL"
    )
