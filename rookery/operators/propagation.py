"""Propagate topic candidates from followers to the accounts they follow.

A candidate is a pair `(freq, src)`: how often a user posts on a topic, and that user's id. The
largest pair wins, so frequency ties go to the higher id. Only users who are interested in a topic,
meaning that they have a row for it, store or forward its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from rookery.model import ITERATIONS
from rookery.operators.structure import distinct_non_loop_edges
from rookery.plans.block_tasks import MAX, Block
from rookery.plans.checkpoints import materialize
from rookery.plans.graph import Graph, PartitionedEdges, left_join_state, open_graph
from rookery.plans.ordering import top_k_per_group
from rookery.plans.skew import skew_join

# Up to this many topics share a message, one column (lane) each. Above it, each is sent separately.
MAX_TOPIC_LANES = 16
# A topic's bit in the interest bitmask. Hash collisions only cause redundant messages.
_TOPIC_BIT_SQL = "shiftleft(1L, int(pmod(xxhash64(topic), 63)))"


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the largest `(freq, src)` per user and topic."""
    best = candidates.groupBy("user_id", "topic").agg(
        expr("max(struct(freq, src)) AS best")
    )
    return best.select("user_id", "topic", "best.freq", "best.src")


def select_best_follower_candidates(
    edges: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the best candidate among direct followers, per account and topic.

    The account itself does not need to be interested in the topic.
    """
    messages = skew_join(
        edges, candidates.withColumnRenamed("user_id", "follower"), "follower"
    )
    return select_best_candidates(messages.withColumnRenamed("followee", "user_id"))


def merge_candidates(candidates: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace each candidate if the incoming one is better, flagging updates in `replaced`."""
    updates = incoming.selectExpr("user_id", "topic", "struct(freq, src) AS offer")
    return candidates.join(updates, ["user_id", "topic"], "left").selectExpr(
        "user_id",
        "topic",
        "greatest(struct(freq, src), offer).freq AS freq",
        "greatest(struct(freq, src), offer).src AS src",
        "coalesce(offer > struct(freq, src), false) AS replaced",
    )


def encode_candidates(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Assign the candidates of the graph's users a `number` that is higher for better candidates.

    A number is half the size of a pair, and Spark can aggregate numbers with a code-generated hash
    aggregate, which it cannot do for structs. The numbering is non-deterministic, so the result
    must be materialized before it is reused.
    """
    in_graph = candidates.join(graph.users.select("user_id"), "user_id", "left_semi")
    ordered = in_graph.select("user_id", "topic", "freq", "src").orderBy(
        "freq", "src", "user_id", "topic"
    )
    return ordered.withColumn("number", monotonically_increasing_id())


def decode_candidates(encoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace `number` with its `freq` and `src`.

    The join key is skewed because a few candidates reach nearly every user.
    """
    return skew_join(encoded, lookup.select("number", "freq", "src"), "number").drop(
        "number"
    )


class Propagation:
    """Propagates the materialized output of `encode_candidates` one hop per iteration.

    `progress` holds the current state; pass a checkpoint of it as `resume_from` to resume.
    Only candidates that changed in the previous iteration are forwarded.
    """

    def __init__(
        self, graph: Graph, encoded: DataFrame, resume_from: DataFrame | None = None
    ):
        self._graph = graph
        self._numbered = encoded
        self._state = graph.new_state()
        topic_rows = encoded.select("topic").distinct().head(MAX_TOPIC_LANES + 1)
        if 0 < len(topic_rows) <= MAX_TOPIC_LANES:
            self._keys = ["user_id"]
            self._lanes = [lit(topic) for topic, in sorted(topic_rows)]
        else:
            self._keys = ["user_id", "topic"]
            self._lanes = [col("topic")]
        lanes = range(len(self._lanes))
        self._offers = [expr(f"max(best_{i}) AS offer_{i}") for i in lanes]
        self._news = [
            f"if(hops_{i} = steps, best_{i}, NULL) AS best_{i}" for i in lanes
        ]
        improved = [f"coalesce(offer_{i} > best_{i}, false)" for i in lanes]
        self._update = [
            *self._keys,
            *(f"if({improved[i]}, offer_{i}, best_{i}) AS best_{i}" for i in lanes),
            *(f"if({improved[i]}, steps + 1, hops_{i}) AS hops_{i}" for i in lanes),
            "steps + 1 AS steps",
            f"{' OR '.join(improved)} AS changed",
        ]
        self._changes = expr("count_if(changed) AS changes")
        self.settled = False
        self._packed: _PackedLanes | None = None
        start = self._start() if resume_from is None else resume_from
        if graph.is_packed and self._keys == ["user_id"]:
            self._packed = _PackedLanes(graph, start, len(lanes))
            self.settled = not self._packed.advance()
        else:
            self._advance(
                start if resume_from is None else start.repartition(*self._keys)
            )

    @property
    def progress(self) -> DataFrame:
        return self._packed.progress() if self._packed else self._state.frame

    def step(self) -> None:
        if self.settled:
            return
        if self._packed:
            self.settled = not self._packed.advance()
            return
        updates = self.progress.filter("changed").selectExpr(*self._keys, *self._news)
        messages = self._graph.to_followees.send(updates)
        incoming = messages.groupBy(*self._keys).agg(*self._offers)
        self._advance(
            left_join_state(self.progress, incoming, self._keys).selectExpr(
                *self._update
            )
        )

    def candidates(self) -> DataFrame:
        """Return the current best candidates as `(user_id, topic, freq, src, hops)`."""
        lane_structs = [
            expr(f"struct(best_{i} AS number, hops_{i} AS hops)").withField(
                "topic", topic
            )
            for i, topic in enumerate(self._lanes)
        ]
        unpivoted = self.progress.select("user_id", inline(array(*lane_structs)))
        encoded = unpivoted.filter("number IS NOT NULL")
        decoded = decode_candidates(encoded, self._numbered)
        return decoded.select("user_id", "topic", "freq", "src", "hops")

    def _start(self) -> DataFrame:
        best_cols = [
            F.max(when(col("topic") == topic, col("number"))).alias(f"best_{i}")
            for i, topic in enumerate(self._lanes)
        ]
        hops_exprs = [f"0 AS hops_{i}" for i in range(len(self._lanes))]
        pivoted = self._numbered.groupBy(*self._keys).agg(*best_cols)
        return pivoted.selectExpr("*", *hops_exprs, "0 AS steps", "true AS changed")

    def _advance(self, progress: DataFrame) -> None:
        self.settled = self._state.advance(progress, self._changes)["changes"] == 0


class _PackedLanes:
    """Block-based state for `Propagation`. Numbers are offset by 1, so 0 means not interested."""

    def __init__(self, graph: Graph, start: DataFrame, lanes: int):
        self._lanes = range(lanes)
        initial_state = start.selectExpr(
            "user_id",
            "steps",
            *(f"coalesce(best_{i} + 1, 0L) AS best_{i}" for i in self._lanes),
            *(f"hops_{i}" for i in self._lanes),
        )
        self._rounds = graph.block_rounds(initial_state, lanes)
        self._has_begun = False

    def advance(self) -> bool:
        """Merge incoming candidates, send the updates and return whether there were any.

        The first call loads the initial state instead of merging.
        """
        lanes, initialized = self._lanes, self._has_begun

        def update_block(block: Block) -> None:
            if initialized:
                steps, inputs = block.kept("steps") + 1, []
            else:
                dtypes = [np.int64] * len(lanes) + [np.int32] * len(lanes)
                steps, *inputs = block.given(np.int32, *dtypes)
            for i in lanes:
                lane = f"best_{i}"
                best, hops = (
                    block.kept(lane) if initialized else inputs[i :: len(lanes)]
                )
                incoming = block.from_followers(lane, MAX) if initialized else best
                improved = (incoming > best) & (best > 0)
                best = np.where(improved, incoming, best)
                hops = np.where(improved, steps, hops)
                updates = np.where(hops == steps, best, 0)
                block.keep(lane, (best, hops))
                block.show(**{lane: best, f"hops_{i}": hops})
                block.count("news", np.count_nonzero(updates))
                block.to_followees(lane, updates, MAX)
                block.want(lane, best > 0)
            block.keep("steps", steps)
            block.show(steps=steps)

        self._has_begun = True
        return self._rounds.advance(update_block, "news")["news"] > 0

    def progress(self) -> DataFrame:
        lane_schema = ", ".join(f"best_{i} bigint, hops_{i} int" for i in self._lanes)
        users = self._rounds.shown(f"steps int, {lane_schema}")
        changed = " OR ".join(f"best_{i} > 0 AND hops_{i} = steps" for i in self._lanes)
        return users.filter(
            " OR ".join(f"best_{i} > 0" for i in self._lanes)
        ).selectExpr(
            "user_id",
            *(f"nullif(best_{i}, 0L) - 1 AS best_{i}" for i in self._lanes),
            *(f"hops_{i}" for i in self._lanes),
            "steps",
            f"{changed} AS changed",
        )


def trace_topics(
    edges: DataFrame | Graph, candidates: DataFrame, iterations: int | None = ITERATIONS
) -> DataFrame:
    """Like `propagate_topics`, but add `hops`, the winning candidate's shortest path length.

    With `iterations=None`, run until convergence.
    """
    with open_graph(edges) as graph:
        propagation = Propagation(
            graph, materialize(encode_candidates(graph, candidates))
        )
        for _ in count() if iterations is None else range(iterations):
            if propagation.settled:
                break
            propagation.step()
        return propagation.candidates()


def propagate_topics(
    edges: DataFrame | Graph, candidates: DataFrame, iterations: int | None = ITERATIONS
) -> DataFrame:
    """Return the best candidate within `iterations` hops, per user and topic of interest.

    Equivalent to that many iterations of `select_best_follower_candidates` and `merge_candidates`,
    for any number of topics. Candidates of users outside the graph are dropped.
    """
    return trace_topics(edges, candidates, iterations).drop("hops")


def propagate_shortlists(
    edges: DataFrame | Graph,
    candidates: DataFrame,
    size: int = 10,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Like `propagate_topics`, but return one row for each of the top `size` candidates."""
    keys = ["user_id", "topic"]

    def aggregate_top_k(messages: DataFrame) -> DataFrame:
        # Followers mostly send the same few candidates, so deduplicate them before the shuffle.
        incoming = messages.select(*keys, explode("fresh").alias("number")).distinct()
        top_k = top_k_per_group(incoming, keys, size, desc("number"))
        return top_k.groupBy(*keys).agg(collect_list("number").alias("fresh"))

    merge_sql = f"slice(sort_array(array_union(shortlist, fresh), false), 1, {size})"
    merge_exprs = [
        *keys,
        "shortlist AS before",
        f"coalesce({merge_sql}, shortlist) AS shortlist",
    ]
    state_exprs = [*keys, "shortlist", "array_except(shortlist, before) AS fresh"]
    change_count = expr("count_if(size(fresh) > 0) AS changes")
    with open_graph(edges, message_width=size) as graph:
        encoded = materialize(encode_candidates(graph, candidates))
        state = graph.new_state()
        start = encoded.selectExpr(
            *keys, "array(number) AS shortlist", "array(number) AS fresh"
        )
        state.advance(start.repartition(*keys))
        with _build_interest_links(graph, encoded) as links:
            for _ in range(iterations):
                updates = state.frame.filter("size(fresh) > 0").select(*keys, "fresh")
                messages = links.send(updates).filter(
                    f"(weight & {_TOPIC_BIT_SQL}) != 0"
                )
                with graph.gathered(messages, aggregate_top_k) as incoming:
                    merged = left_join_state(
                        state.frame.drop("fresh"), incoming, keys
                    ).selectExpr(*merge_exprs)
                    if (
                        state.advance(merged.selectExpr(*state_exprs), change_count)[
                            "changes"
                        ]
                        == 0
                    ):
                        break
    shortlisted = state.frame.selectExpr(*keys, "explode(shortlist) AS number")
    return decode_candidates(shortlisted, encoded)


@contextmanager
def _build_interest_links(
    graph: Graph, candidates: DataFrame
) -> Iterator[PartitionedEdges]:
    """Yield the distinct non-loop edges to followees with at least one interest.

    Each edge's `weight` is the followee's interest bitmask.
    """
    masks = candidates.groupBy(col("user_id").alias("followee")).agg(
        expr(f"bit_or({_TOPIC_BIT_SQL}) AS weight")
    )
    joined = skew_join(
        distinct_non_loop_edges(graph.edges), masks, "followee", skewed_like=graph.edges
    )
    pairs = materialize(joined.select("follower", "followee", "weight"))
    links = PartitionedEdges(pairs, graph.hot_users("out_degree"), graph.partitions)
    try:
        yield links
    finally:
        links.release()
