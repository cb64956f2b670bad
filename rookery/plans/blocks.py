"""A block-partitioned graph whose supersteps shuffle packed arrays instead of one row per edge."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rookery.model import EDGE_KEY
from rookery.plans.block_tasks import (
    MESSAGE_DDL,
    Block,
    Mailbox,
    BlockRanges,
    aggregate_degrees,
    announce_followees,
    route_rows_to_blocks,
    lay_out,
    count_partial_degrees,
)
from rookery.plans.checkpoints import IterationState
from rookery.plans.skew import HotKeys

_SAMPLED_ROWS_PER_BLOCK = 500


class BlockGraph:
    """An edge list, range-partitioned by user id and stored once as one row of arrays per block.

    Routing between each pair of blocks is precomputed, so messages carry values without ids, and a
    block sends one value per followee regardless of how many of its users follow them. The ranges
    hold roughly equal numbers of edge endpoints. A hot follower's edges are stored in the
    followees' blocks, and that follower's value is broadcast to them. Edges with a null endpoint
    are dropped.
    """

    def __init__(
        self, edges: DataFrame, n_rows: int, hot_followers: HotKeys, n_partitions: int
    ):
        self.spark = edges.sparkSession
        self.id_field = StructField("user_id", edges.schema["follower"].dataType)
        edges = edges.select(*EDGE_KEY).dropna()
        regular_edges, hot_edges = hot_followers.split(
            edges.toDF("user_id", "followee")
        )
        bounds = sample_block_bounds(edges, n_rows, n_partitions)
        self.count = len(bounds) + 1

        hot_edge_state = IterationState(self.spark, self.count)
        hot_ids = bounds[:0]
        hot_degrees = np.zeros(0, np.int64)
        if hot_followers:
            hot_edge_state.advance(hot_edges.groupBy("followee", "user_id").count())
            degrees = (
                hot_edge_state.frame.groupBy("user_id")
                .sum("count")
                .toArrow()
                .sort_by("user_id")
            )
            hot_ids, hot_degrees = (column.to_numpy() for column in degrees.columns)
        keys = find_block_partition_keys(self.spark, self.count)
        self.ranges = ranges = BlockRanges(bounds, keys, hot_ids, hot_degrees)

        def apply_per_block(
            messages: DataFrame, func: Callable[[Mailbox], pa.Table], schema: str
        ) -> DataFrame:
            return messages.groupBy("block").applyInArrow(
                lambda key, inbox: func(Mailbox(ranges, key[0].as_py(), inbox)), schema
            )

        all_blocks = self.spark.range(1, numPartitions=1).select(
            explode(lit(ranges.keys)).alias("block"), lit(0).alias("source")
        )
        messages = self.deal(regular_edges, "links").unionByName(
            all_blocks, allowMissingColumns=True
        )
        messages = apply_per_block(messages, announce_followees, MESSAGE_DDL)
        if hot_followers:
            messages = messages.union(self.deal(hot_edge_state.frame, "hot links"))
        layouts = apply_per_block(messages, lay_out, "block bigint, layout binary")
        layout_state = IterationState(self.spark, self.count)
        layout_state.advance(layouts.repartition("block").sortWithinPartitions("block"))
        hot_edge_state.discard()
        self.layouts = layout_state.frame

    def deal(self, df: DataFrame, name: str) -> DataFrame:
        """Pack rows into messages, routed to blocks by the id in their first column."""
        ranges = self.ranges
        return df.mapInArrow(
            lambda batches: route_rows_to_blocks(ranges, name, batches), MESSAGE_DDL
        )


def packed_degrees(edges: DataFrame, n_rows: int, n_blocks: int) -> DataFrame:
    """Return `(user_id, out_degree, in_degree)`, shuffling only partial counts.

    Ids must be non-null 64-bit integers.
    """
    bounds = sample_block_bounds(edges, n_rows, n_blocks)
    keys = find_block_partition_keys(edges.sparkSession, len(bounds) + 1)
    ranges = BlockRanges(bounds, keys, bounds[:0], bounds[:0])
    messages = edges.mapInArrow(
        lambda batches: count_partial_degrees(ranges, batches), MESSAGE_DDL
    )
    inboxes = messages.repartition(len(keys), "block").groupBy("block")
    return inboxes.applyInArrow(
        lambda key, inbox: aggregate_degrees(Mailbox(ranges, key[0].as_py(), inbox)),
        "user_id bigint, out_degree bigint, in_degree bigint",
    )


def find_block_partition_keys(spark: SparkSession, n_blocks: int) -> list[int]:
    """Return keys that hash to distinct partitions, so that no task receives two blocks."""
    candidates = spark.range(50 * n_blocks, numPartitions=1)
    min_keys = candidates.groupBy(expr(f"pmod(hash(id), {n_blocks})")).agg(F.min("id"))
    return sorted(key for _, key in min_keys.collect())


def sample_block_bounds(edges: DataFrame, n_rows: int, n_blocks: int) -> np.ndarray:
    """Return quantiles of sampled endpoint ids as block bounds. They only affect load balancing."""
    sample = edges.sample(
        min(1.0, _SAMPLED_ROWS_PER_BLOCK * n_blocks / max(n_rows, 1)), seed=0
    )
    endpoints = np.sort(
        np.concatenate([column.to_numpy() for column in sample.toArrow().columns])
    )
    return (
        np.unique(endpoints[np.arange(1, n_blocks) * len(endpoints) // n_blocks])
        if len(endpoints)
        else endpoints
    )


class BlockRounds:
    """Runs an algorithm's supersteps on a `BlockGraph`, with one shuffle and reliable checkpoint each.

    `initial_state` has `user_id` and further non-null columns, which the first superstep can read.
    """

    def __init__(self, graph: BlockGraph, initial_state: DataFrame | None = None):
        self._blocks = graph
        self._state = IterationState(graph.spark, graph.count)
        if initial_state is None:
            initial_state = graph.spark.range(0, numPartitions=1).toDF("user_id")
        self._mail = graph.deal(initial_state.where("user_id IS NOT NULL"), "given")

    def advance(
        self, step: Callable[[Block], None], *counter_names: str
    ) -> dict[str, float]:
        """Run `step` on every block and return the named counters, summed across blocks."""

        def run_step(block: Block) -> pa.Table:
            step(block)
            return block.outbox()

        sum_exprs = (
            expr(f"sum(if(name = '{name}', total, NULL)) AS {name}")
            for name in counter_names
        )
        inbox = self._mail.where("block IS NOT NULL AND name != 'shown'")
        counters = self._state.advance(
            self._each_block(inbox, run_step, MESSAGE_DDL), *sum_exprs
        )
        self._mail = self._state.frame
        return counters

    def shown(self, columns_ddl: str) -> DataFrame:
        """Return `user_id` and the last superstep's output columns, as declared in `columns_ddl`."""
        schema = StructType([self._blocks.id_field, *StructType.fromDDL(columns_ddl)])
        arrow_schema = to_arrow_schema(schema)

        def read_output(block: Block) -> pa.Table:
            columns = {
                name: values
                for payload in block.read("shown")
                for name, values in payload.items()
            }
            return pa.table({"user_id": block.ids, **columns}, arrow_schema)

        return self._each_block(self._mail.where("name = 'shown'"), read_output, schema)

    def _each_block(
        self,
        messages: DataFrame,
        func: Callable[[Block], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        ranges = self._blocks.ranges
        cogrouped = self._blocks.layouts.groupBy("block").cogroup(
            messages.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda layout_table, inbox: func(Block(ranges, layout_table, inbox)), schema
        )
