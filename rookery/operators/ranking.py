"""PageRank and related ranking algorithms.

Rank flows from follower to followee and is split evenly over the follower's rows, so duplicate rows
act as edge weights. With damping factor d, one iteration gives each user

    d * (rank received) + restart weight * (1 - d + d * (rank of users who follow nobody))

Standard PageRank uses a restart weight of 1/N for all N users.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, try_divide

from rookery.model import DAMPING, INTEREST_THRESHOLD, ITERATIONS, TOPICS
from rookery.operators.profiles import profile_interests
from rookery.operators.structure import vertices
from rookery.plans.block_tasks import Block
from rookery.plans.checkpoints import IterationState, materialize
from rookery.plans.graph import (
    Graph,
    PartitionedEdges,
    left_join_state,
    degrees,
    open_graph,
)
from rookery.plans.seeds import iter_seed_sets
from rookery.plans.skew import skew_join


def uniform_ranks(edges: DataFrame) -> DataFrame:
    """Assign rank 1/N to each of the N users."""
    users = vertices(edges)
    return users.withColumn(
        "rank", try_divide(lit(1.0), users.groupBy().count().scalar())
    )


def received_rank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return `(user_id, received)`: the undamped sum of rank contributions to each followee."""
    out_degrees = edges.groupBy(col("follower").alias("user_id")).count()
    shares = ranks.join(out_degrees, "user_id").selectExpr(
        "user_id AS follower", "rank / count AS share"
    )
    contribs = skew_join(edges, shares, "follower")
    return contribs.groupBy(col("followee").alias("user_id")).agg(
        F.sum("share").alias("received")
    )


def dangling_mass(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return one row `(mass)`: the total rank of users who follow nobody, or 0 if there are none."""
    followers = edges.selectExpr("follower AS user_id").distinct()
    dangling = ranks.join(followers, "user_id", "left_anti")
    return dangling.selectExpr("coalesce(sum(rank), 0D) AS mass")


def pagerank_step(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one PageRank iteration on `ranks`, keeping the terms that make up each new rank.

    Returns `(user_id, start_rank, received, dangling_mass, rank)` for every user in the graph. A
    user missing from `ranks` starts at 0.
    """
    _check_damping(damping)
    users = materialize(
        degrees(edges).join(ranks, "user_id", "left").fillna(0.0, ["rank"])
    )
    num_users, mass = users.selectExpr(
        "count(*)", "sum(if(out_degree = 0, rank, 0D))"
    ).first()
    terms = users.join(received_rank(edges, users), "user_id", "left").select(
        "user_id",
        col("rank").alias("start_rank"),
        expr("coalesce(received, 0D) AS received"),
        lit(mass).cast("double").alias("dangling_mass"),
    )
    restart = (1 - damping + damping * col("dangling_mass")) / max(num_users, 1)
    return terms.withColumn("rank", restart + damping * col("received"))


@dataclass(frozen=True)
class RankingSpec:
    """The SQL expressions that define one rank column.

    `restart_weight` and `out_degree` are evaluated per user, and `link_weight` per edge.
    """

    column: str
    restart_weight: str
    out_degree: str = "out_degree"
    link_weight: str = "weight"

    @classmethod
    def uniform(
        cls, graph: Graph, column: str = "rank", **expressions: str
    ) -> RankingSpec:
        return cls(column, f"1D / {max(graph.num_users, 1)}", **expressions)


class PowerIteration:
    """Computes one or more rankings together, with one pass and one shuffle per iteration.

    `ranks` has the columns of `users` plus one per ranking. It is initialized from the restart
    weights, or from `resume_from`, a checkpoint of `ranks`. `users` and `links` override the
    graph's defaults when a ranking's expressions need extra columns or deduplicated edges.
    """

    def __init__(
        self,
        graph: Graph,
        damping: float = DAMPING,
        rankings: Sequence[RankingSpec] | None = None,
        users: DataFrame | None = None,
        *,
        resume_from: DataFrame | None = None,
        keep_rounds: bool = False,
        links: PartitionedEdges | None = None,
    ):
        _check_damping(damping)
        self._links = links or graph.to_followees
        self._damping = damping
        self._rankings = rankings = rankings or [RankingSpec.uniform(graph)]
        self._users = graph.users if users is None else users
        self._state = graph.new_state(keep_rounds)
        self._shares = [
            f"try_divide({r.column}, {r.out_degree}) AS {r.column}" for r in rankings
        ]
        self._flows = [
            expr(f"{damping}D * sum({r.column} * {r.link_weight}) AS {r.column}")
            for r in rankings
        ]
        self._totals = [
            expr(f"coalesce(sum({r.column}), 0D) AS {r.column}") for r in rankings
        ]
        initial = [f"{r.restart_weight} AS {r.column}" for r in rankings]
        self.ranks = (
            self._users.selectExpr("*", *initial)
            if resume_from is None
            else resume_from
        )

    def step(self) -> DataFrame:
        contribs = self._links.send(self.ranks.selectExpr("user_id", *self._shares))
        received = contribs.groupBy("user_id").agg(*self._flows)
        totals = self._state.advance(
            left_join_state(self._users, received), *self._totals
        )
        # Ranks sum to 1, so the restart mass is whatever was not propagated along an edge.
        rank_exprs = [
            f"coalesce({r.column}, 0D) + ({r.restart_weight})"
            f" * {1 - min(totals[r.column], self._damping)}D AS {r.column}"
            for r in self._rankings
        ]
        self.ranks = self._state.frame.selectExpr(*self._users.columns, *rank_exprs)
        return self.ranks

    def run(self, iterations: int) -> DataFrame:
        for _ in range(iterations):
            self.step()
        return self.ranks


class PackedPowerIteration:
    """Block-based `PowerIteration` for rankings that differ only in their restart weights.

    `ranks` has `user_id`, `out_degree` and one column per ranking.
    """

    def __init__(
        self,
        graph: Graph,
        damping: float = DAMPING,
        rankings: Sequence[RankingSpec] | None = None,
        users: DataFrame | None = None,
        *,
        resume_from: DataFrame | None = None,
    ):
        _check_damping(damping)
        rankings = rankings or [RankingSpec.uniform(graph)]
        self._damping = damping
        self._columns = [r.column for r in rankings]
        initial = weights = [r.restart_weight for r in rankings]
        if resume_from is not None:
            users, initial = resume_from, self._columns
        initial_state = (graph.users if users is None else users).selectExpr(
            "user_id",
            *(f"double({x}) AS given_{i}" for i, x in enumerate(weights + initial)),
        )
        self._rounds = graph.block_rounds(initial_state, len(rankings))
        self._advance(None)

    @property
    def ranks(self) -> DataFrame:
        rank_schema = ", ".join(f"{column} double" for column in self._columns)
        return self._rounds.shown(f"out_degree bigint, {rank_schema}")

    def step(self) -> DataFrame:
        return self.run(1)

    def run(self, iterations: int) -> DataFrame:
        for _ in range(iterations):
            self._advance(self._sent)
        return self.ranks

    def _advance(self, sent_mass: dict[str, float] | None) -> None:
        """Update the ranks from incoming contributions and send the next contributions.

        `sent_mass` is the total rank sent per column in the previous iteration. If it is None, the
        initial ranks are loaded instead.
        """
        columns, damping = self._columns, self._damping

        def update_block(block: Block) -> None:
            inputs = (
                block.given(*[float] * 2 * len(columns)) if sent_mass is None else []
            )
            for i, column in enumerate(columns):
                if sent_mass is None:
                    weight, rank = inputs[i :: len(columns)]
                else:
                    weight = block.kept(column)
                    restart_mass = 1 - damping * min(sent_mass[column], 1)
                    rank = (
                        damping * block.from_followers(column) + weight * restart_mass
                    )
                block.keep(column, weight)
                block.show(**{column: rank})
                block.count(column, rank[block.out_degree > 0].sum())
                block.to_followees(column, block.shares(rank))
            block.show(out_degree=block.out_degree)

        self._sent = self._rounds.advance(update_block, *columns)


def get_power_iteration_class(
    graph: Graph,
) -> type[PowerIteration | PackedPowerIteration]:
    return PackedPowerIteration if graph.is_packed else PowerIteration


def pagerank(
    edges: DataFrame | Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return `(user_id, rank)` after exactly `iterations` iterations from uniform initial ranks."""
    with open_graph(edges) as graph:
        return (
            get_power_iteration_class(graph)(graph, damping)
            .run(iterations)
            .select("user_id", "rank")
        )


def pagerank_trace(
    edges: DataFrame | Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the dangling mass, maximum rank, total rank and L1 change per iteration, from 0."""
    with open_graph(edges) as graph:
        iteration = PowerIteration(graph, damping, keep_rounds=True)
        snapshots = [iteration.ranks, *(iteration.step() for _ in range(iterations))]
    numbered = (
        ranks.withColumn("round_no", lit(i)) for i, ranks in enumerate(snapshots)
    )
    previous_rank = lag("rank").over(Window.partitionBy("user_id").orderBy("round_no"))
    history = reduce(DataFrame.unionByName, numbered).withColumn(
        "before", previous_rank
    )
    return history.groupBy("round_no").agg(
        expr("sum(if(out_degree = 0, rank, 0D)) AS dangling_mass"),
        expr("max(rank) AS max_rank"),
        expr("sum(rank) AS total_rank"),
        expr("sum(abs(rank - before)) AS total_change"),
    )


def repeated_edge_rank_impact(
    edges: DataFrame | Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compare each user's PageRank with and without duplicate edges and self-follows.

    Returns `raw_rank` (with), `clean_rank` (without) and their ratio, `inflation`.
    """
    with open_graph(edges) as graph:
        links = graph.to_distinct_followees
        non_loop_edges = links.pairs.filter("sender != receiver")
        clean_degrees = non_loop_edges.groupBy(col("sender").alias("user_id")).agg(
            count("*").alias("clean_degree")
        )
        users = graph.new_state()
        users.advance(left_join_state(graph.users, clean_degrees))
        clean_spec = RankingSpec.uniform(
            graph,
            "clean_rank",
            out_degree="clean_degree",
            link_weight="int(sender != user_id)",
        )
        rankings = [RankingSpec.uniform(graph, "raw_rank"), clean_spec]
        ranks = PowerIteration(graph, damping, rankings, users.frame, links=links).run(
            iterations
        )
    return ranks.selectExpr(
        "user_id",
        "raw_rank",
        "clean_rank",
        "try_divide(raw_rank, clean_rank) AS inflation",
    )


def seeded_pagerank(
    edges: DataFrame | Graph,
    seeds: DataFrame,
    label_col: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return `(user_id, <label_col>, rank)`: a ranking per label, restarting uniformly at its seeds.

    `seeds` has `user_id` and the string column named by `label_col`. Seeds outside the graph are
    ignored, and a label with no remaining seeds produces no rows.
    """
    results = [seeds.selectExpr("user_id", label_col, "0D AS rank").limit(0)]
    with open_graph(edges) as graph:
        for batch in iter_seed_sets(graph, seeds, label_col):
            weights = [
                f"int(in_set_{i}) / {size}" for i, size in enumerate(batch.sizes)
            ]
            rankings = [
                RankingSpec(f"rank_{i}", weight) for i, weight in enumerate(weights)
            ]
            ranks = get_power_iteration_class(graph)(
                graph, damping, rankings, batch.users
            ).run(iterations)
            results.append(batch.one_row_each(ranks, "rank"))
    return reduce(DataFrame.unionByName, results)


def topic_pagerank(
    edges: DataFrame | Graph,
    profiles: DataFrame,
    iterations: int = ITERATIONS,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return `(user_id, topic, rank)`: PageRank seeded with the users interested in each topic."""
    interests = profile_interests(profiles, threshold, topics)
    return seeded_pagerank(edges, interests, "topic", iterations)


def personalized_pagerank(
    edges: DataFrame | Graph, watch_lists: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `(list_name, user_id, rank)`: PageRank seeded with each list, omitting zero ranks."""
    ranks = seeded_pagerank(edges, watch_lists, "list_name", iterations)
    return ranks.filter("rank > 0").select("list_name", "user_id", "rank")


def hubs_and_authorities(
    edges: DataFrame | Graph, iterations: int = ITERATIONS
) -> DataFrame:
    """Return `(user_id, hub, authority)` using Kleinberg's HITS, each score normalized to sum to 1.

    Authorities are followed by good hubs, and hubs follow good authorities.
    """
    if iterations < 1:
        raise ValueError("hub and authority scores need at least one round")
    weighted_sum = expr("sum(score * weight) AS score")
    total_score = expr("coalesce(sum(score), 1D) AS total")
    with open_graph(edges) as graph:
        if graph.is_packed:
            return _packed_hubs_and_authorities(graph, iterations)
        hub_state = graph.new_state()
        authority_state = graph.new_state()

        def propagate(
            scores: DataFrame, links: PartitionedEdges, state: IterationState
        ) -> DataFrame:
            totals = state.advance(
                links.send(scores).groupBy("user_id").agg(weighted_sum), total_score
            )
            return state.frame.selectExpr(
                "user_id", f"score / {totals['total']}D AS score"
            )

        hubs = graph.users.selectExpr("user_id", "1D AS score")
        for _ in range(iterations):
            authorities = propagate(hubs, graph.to_followees, authority_state)
            hubs = propagate(authorities, graph.to_followers, hub_state)
    hubs = hubs.toDF("user_id", "hub")
    authorities = authorities.toDF("user_id", "authority")
    joined = hubs.join(authorities, "user_id", "full")
    return joined.fillna(0.0, ["hub", "authority"])


def _packed_hubs_and_authorities(graph: Graph, iterations: int) -> DataFrame:
    def update_authorities(scale: float, is_last: bool, block: Block) -> None:
        authority = block.from_followers("hub") / scale
        block.count("total", authority.sum())
        block.to_followers("authority", authority)
        if is_last:
            block.keep("authority", authority)

    def update_hubs(scale: float, is_last: bool, block: Block) -> None:
        hub = block.from_followees("authority") / scale
        block.count("total", hub.sum())
        if is_last:
            block.show(hub=hub, authority=block.kept("authority"))
        else:
            block.to_followees("hub", hub)

    rounds, totals = graph.block_rounds(), [1.0]
    rounds.advance(lambda block: block.to_followees("hub", np.ones(block.size)))
    for iteration in range(1, iterations + 1):
        for update_fn in (update_authorities, update_hubs):
            update_block = partial(update_fn, totals[-1], iteration == iterations)
            totals.append(rounds.advance(update_block, "total")["total"] or 1.0)
    return rounds.shown("hub double, authority double").selectExpr(
        "user_id",
        f"hub / {totals[-1]}D AS hub",
        f"authority / {totals[-2]}D AS authority",
    )


def _check_damping(damping: float) -> None:
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
