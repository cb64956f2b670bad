"""An edge list partitioned once and reused by iterative message-passing algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from rookery.plans.blocks import BlockRounds, BlockGraph, packed_degrees
from rookery.plans.checkpoints import IterationState
from rookery.plans.sessions import (
    fixed_partition_settings,
    rebind_to_session,
    planned_with,
)
from rookery.plans.settings import (
    MAX_TASK_ROWS,
    PACKED_GRAPH_ROWS,
    choose_num_partitions,
    build_pass_filters,
    get_setting,
)
from rookery.plans.skew import HotKeys

# After map-side aggregation, a task emits at most one message per user. In a dense graph, tasks
# can therefore be up to this many times larger, which shrinks the shuffle by the same factor.
_DENSE_TASK_FACTOR = 4
# Number of packed values in a block message that take as much space as one row.
_VALUES_PER_ROW = 4
_UNMASKED_ID_EXPR = "user_id ^ _mask"


def degrees(edges: DataFrame) -> DataFrame:
    """Return `(user_id, out_degree, in_degree)`, counting rows as follower and as followee."""
    endpoints = edges.selectExpr(
        "posexplode(array(follower, followee)) AS (is_followee, user_id)"
    )
    return endpoints.groupBy("user_id").agg(
        expr("sum(1 - is_followee) AS out_degree"),
        expr("sum(is_followee) AS in_degree"),
    )


class PartitionedEdges:
    """Edges of sender, receiver and an optional `weight`, cached and partitioned by sender.

    Adjacency lists are never built. A sender with too many edges for one task is salted across
    several. Only the values of these hot senders are replicated and shuffled; all others are
    joined in place. Each partition is sorted by receiver, so a user's messages are contiguous.
    With `distinct`, duplicate pairs are merged into one edge and their weights are summed.
    """

    def __init__(
        self,
        pairs: DataFrame,
        hot_senders: HotKeys,
        partitions: int,
        distinct: bool = False,
    ):
        def ensure_weight(df: DataFrame) -> DataFrame:
            return df if "weight" in df.columns else df.selectExpr("*", "1L AS weight")

        def merge_duplicates(df: DataFrame) -> DataFrame:
            by_pair = ensure_weight(df).groupBy(
                *(col for col in df.columns if col != "weight")
            )
            return by_pair.agg(expr("sum(weight) AS weight"))

        self._hot = hot_senders
        self._partitions = partitions
        edges = pairs.toDF("user_id", "receiver", *pairs.columns[2:])
        if hot_senders:
            non_hot, hot = hot_senders.split(ensure_weight(edges))
            # Duplicates of a single pair can make a sender hot, so merge them before salting.
            hot = hot_senders.scatter(merge_duplicates(hot))
            edges = _with_zero_mask(non_hot).unionByName(self._masked(hot))
        edges = edges.repartition(partitions, "user_id")
        if distinct:
            edges = merge_duplicates(edges)
        with planned_with(edges, fixed_partition_settings(partitions)) as planned:
            self._cached = planned.sortWithinPartitions("receiver").persist()
        self._table = ensure_weight(rebind_to_session(self._cached, pairs.sparkSession))

    @property
    def pairs(self) -> DataFrame:
        sender = _UNMASKED_ID_EXPR if self._hot else "user_id"
        return self._table.selectExpr(f"{sender} AS sender", "receiver", "weight")

    def send(self, values: DataFrame) -> DataFrame:
        """Send each row of `values` as a message along every outgoing edge of its `user_id`.

        The result has the receiver as `user_id`, plus `sender`, `weight` and the other columns of
        `values`. Aggregating it by receiver combines messages map-side before the shuffle, which
        keeps heavily followed accounts cheap.
        """
        if self._hot:
            non_hot, hot = self._hot.split(values)
            copies = self._masked(self._hot.replicate(hot)).repartition(
                self._partitions, "user_id"
            )
            values = (
                _with_zero_mask(non_hot)
                .unionByName(copies)
                .withColumnRenamed("_mask", "_wanted")
            )
            messages = self._table.join(values.hint("shuffle_hash"), "user_id")
            # Compare the masks with XOR rather than equality so the join key stays a single long.
            messages = messages.filter("(_mask ^ _wanted) = 0").withColumn(
                "user_id", expr(_UNMASKED_ID_EXPR)
            )
            messages = messages.drop("_mask", "_wanted")
        else:
            messages = self._table.join(values.hint("shuffle_hash"), "user_id")
        return messages.withColumnsRenamed({"user_id": "sender", "receiver": "user_id"})

    def release(self) -> None:
        self._cached.unpersist()

    def _masked(self, salted: DataFrame) -> DataFrame:
        """Give each salt bucket of a hot sender its own id; XOR with `_mask` restores the id."""
        salted_id = xxhash64("user_id", self._hot.salt)
        masked_columns = {
            "user_id": salted_id,
            "_mask": salted_id.bitwiseXOR(F.col("user_id")),
        }
        return salted.withColumns(masked_columns).drop(self._hot.salt)


def _with_zero_mask(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "0L AS _mask")


class Graph:
    """The users of an edge list, with lazily partitioned edges in either direction.

    `users` is the checkpointed result of `degrees`. It is co-partitioned with the partitioned edges
    and every `new_state`. `message_width` is the approximate number of numeric values per message;
    wider messages get more, smaller tasks. Use `open_graph` to create a graph.

    For large graphs `is_packed` is true, and operators that support it use `block_rounds` instead
    of partitioned edges. This takes longer to set up but makes each iteration much cheaper.
    """

    def __init__(self, edges: DataFrame, message_width: int = 1):
        self.spark = edges.sparkSession
        self.edges = edges.select("follower", "followee")
        self._reversed = edges.select("followee", "follower")
        self._links: list[PartitionedEdges] = []
        self._blocks: dict[int, BlockGraph] = {}
        split_stats = self.edges.groupBy(spark_partition_id()).agg(
            count("*").alias("count"),
            expr("count_if(follower IS NULL OR followee IS NULL) AS incomplete"),
        )
        edge_stats = split_stats.agg(
            F.sum("count"), F.max("count"), F.sum("incomplete")
        )
        num_rows, max_split_rows, num_null_rows = edge_stats.fillna(0).first()
        self.num_rows: int = num_rows
        self.is_packed = num_rows >= get_setting(self.spark, PACKED_GRAPH_ROWS)
        self.partitions = choose_num_partitions(self.spark, num_rows * message_width)
        self._passes = build_pass_filters(
            self.spark, num_rows * message_width, "user_id"
        )
        num_tasks = choose_num_partitions(self.spark, 2 * num_rows)
        ids_packable = not num_null_rows and all(
            dtype == "bigint" for _, dtype in self.edges.dtypes
        )
        if self.is_packed and ids_packable:
            user_degrees = packed_degrees(self.edges, num_rows, num_tasks).repartition(
                "user_id"
            )
        elif max_split_rows * message_width > _DENSE_TASK_FACTOR * get_setting(
            self.spark, MAX_TASK_ROWS
        ):
            # Counting degrees holds every user a task reads in memory, so repartition large splits.
            edges = self.edges.withColumn("split", spark_partition_id())
            user_degrees = degrees(edges.repartition(num_tasks, *edges.columns))
        else:
            user_degrees = degrees(edges)
        user_state = self.new_state()
        metrics = user_state.advance(
            user_degrees,
            expr("count(*) AS num_users"),
            expr("coalesce(max(out_degree), 0) AS out_degree"),
            expr("coalesce(max(in_degree), 0) AS in_degree"),
        )
        self.num_users: int = metrics.pop("num_users")
        self._largest: dict[str, int] = metrics

        max_combined_rows = self.num_users * self.spark.sparkContext.defaultParallelism
        effective_rows = (
            max(max_combined_rows, num_rows // _DENSE_TASK_FACTOR) * message_width
        )
        if (
            num_partitions := choose_num_partitions(self.spark, effective_rows)
        ) < self.partitions:
            self.partitions = user_state.partitions = num_partitions
            user_state.advance(user_state.frame.repartition("user_id"))
        self.users = user_state.frame

    def new_state(self, keep_rounds: bool = False) -> IterationState:
        return IterationState(self.spark, self.partitions, keep_rounds)

    def block_rounds(
        self, user_inputs: DataFrame | None = None, lanes: int = 1
    ) -> BlockRounds:
        """Set up iterations over the packed edges, with each user sending `lanes` values."""
        return BlockRounds(self._packed(lanes), user_inputs)

    @contextmanager
    def gathered(
        self, messages: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield `combine(messages)`, valid only inside the `with` block.

        `combine` must aggregate each receiver independently. Wide messages take many times the
        space of their aggregates, so large graphs are processed in passes, one subset of the
        receivers at a time.
        """
        if len(self._passes) == 1:
            yield combine(messages)
            return
        pass_states = [self.new_state() for _ in self._passes]
        try:
            for state, receiver_filter in zip(pass_states, self._passes):
                state.advance(combine(messages.filter(receiver_filter)))
            yield reduce(DataFrame.unionByName, (state.frame for state in pass_states))
        finally:
            for state in pass_states:
                state.discard()

    @cached_property
    def to_followees(self) -> PartitionedEdges:
        """Edges from follower to followee. Each pair's weights sum to its input row count."""
        return self._lay_out(self.edges, ["out_degree"])

    @cached_property
    def to_followers(self) -> PartitionedEdges:
        return self._lay_out(self._reversed, ["in_degree"])

    @cached_property
    def to_distinct_followees(self) -> PartitionedEdges:
        """Like `to_followees`, deduplicated to one edge per pair."""
        return self._lay_out(self.edges, ["out_degree"], distinct=True)

    @cached_property
    def to_distinct_followers(self) -> PartitionedEdges:
        return self._lay_out(self._reversed, ["in_degree"], distinct=True)

    @cached_property
    def to_neighbours(self) -> PartitionedEdges:
        """Undirected edges without self-loops: one in each direction per connected pair."""
        symmetric_edges = self.edges.filter("follower != followee").selectExpr(
            "stack(2, follower, followee, followee, follower)"
        )
        return self._lay_out(
            symmetric_edges, ["out_degree", "in_degree"], distinct=True
        )

    def hot_users(self, *degree_columns: str) -> HotKeys:
        """Return the users whose summed `degree_columns` exceed the hot key threshold."""
        degree_bound = sum(self._largest[name] for name in degree_columns)
        key_counts = self.users.selectExpr(
            "user_id", f"{' + '.join(degree_columns)} AS n_rows"
        )
        return HotKeys.from_sizes(key_counts, ["user_id"], largest=degree_bound)

    def side_by_side(self, *tasks: Callable[[], Any]) -> list[Any]:
        """Run independent graph algorithms concurrently and return their results.

        An iteration cannot start until the last task of the previous one finishes. With two
        algorithms running, the executors work on one while the other waits or is being planned.
        """
        if self.is_packed:
            self._packed(1)
        else:
            self.to_followees.pairs.count()
        thread_targets = [inheritable_thread_target(self.spark)(task) for task in tasks]
        with ThreadPoolExecutor(len(tasks)) as pool:
            futures = [
                pool.submit(copy_context().run, target) for target in thread_targets
            ]
            return [future.result() for future in futures]

    def release(self) -> None:
        for partitioned_edges in self._links:
            partitioned_edges.release()

    def _packed(self, lanes: int) -> BlockGraph:
        num_blocks = choose_num_partitions(
            self.spark, self.num_rows * math.ceil(lanes / _VALUES_PER_ROW)
        )
        if num_blocks not in self._blocks:
            hot_senders = self.hot_users("out_degree")
            self._blocks[num_blocks] = BlockGraph(
                self.edges, self.num_rows, hot_senders, num_blocks
            )
        return self._blocks[num_blocks]

    def _lay_out(
        self, pairs: DataFrame, degree_columns: Sequence[str], distinct: bool = False
    ) -> PartitionedEdges:
        edges = PartitionedEdges(
            pairs, self.hot_users(*degree_columns), self.partitions, distinct
        )
        self._links.append(edges)
        return edges


@contextmanager
def open_graph(edges: DataFrame | Graph, message_width: int = 1) -> Iterator[Graph]:
    """Yield a `Graph` for an edge list and unpersist its cached edges on exit.

    Iterative operators accept an open graph in place of edges, so several can share its cached
    partitions. An existing `Graph` is yielded as is and left open.
    """
    if isinstance(edges, Graph):
        yield edges
        return
    graph = Graph(edges, message_width)
    try:
        yield graph
    finally:
        graph.release()


def left_join_state(
    state: DataFrame, values: DataFrame, on: str | list[str] = "user_id"
) -> DataFrame:
    """Left-join per-user values to a state, using a shuffled hash join to avoid sorting."""
    return state.join(values.hint("shuffle_hash"), on, "left")
