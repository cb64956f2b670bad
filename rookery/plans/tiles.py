"""Two-hop paths grouped into tiles, so adjacency lists are shuffled instead of individual paths."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit

from rookery.plans.checkpoints import materialize
from rookery.plans.graph import degrees
from rookery.plans.settings import MAX_TASK_ROWS, choose_num_partitions, get_setting
from rookery.plans.skew import HotKeys, two_sided_skew_join

# Up to this many paths per edge and block, whole adjacency lists take less space than split ones.
_SPARSE_PATHS = 8


@dataclass(frozen=True)
class TwoHopPaths:
    """All paths `start -> via -> end` over distinct edges, each in either `tiles` or `listed`.

    Users are hashed into blocks, and a tile pairs one start block with one end block, so all paths
    between two users fall in the same tile. A tile has one row of `starts` and `ends` per
    intermediate user, plus one row per start, flagged `is_direct`, with the ends it follows
    directly. Each adjacency list is therefore shuffled at most once per block, and only to tiles
    where it has a match. In a sparse graph this would split short lists into single ids, so fewer
    end blocks and more start blocks are used.

    A start or end with more edges than fit in one task would make its tiles too large. Its paths
    go into `listed` as `(start, via, end)` rows instead.
    """

    tiles: GroupedData
    listed: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> TwoHopPaths:
        """Build the paths from `edges`, a materialized table of `(follower, followee)`."""
        spark = edges.sparkSession
        max_rows = get_setting(spark, MAX_TASK_ROWS)
        users = materialize(degrees(edges))
        stats = users.selectExpr(
            "sum(out_degree)",
            "sum(double(in_degree) * out_degree)",
            "max(in_degree + out_degree)",
            "max(out_degree)",
        )
        n_edges, n_paths, max_degree, max_out_degree = stats.fillna(0).first()
        # With b blocks, a tile holds at most 2 * edges / b ids, and at most 2 * paths / b^2.
        min_blocks = min(
            2 * n_edges / max_rows, math.sqrt(2 * (n_paths + n_edges) / max_rows)
        )
        n_blocks = math.ceil(
            max(min_blocks, math.sqrt(choose_num_partitions(spark, n_edges)))
        )
        key_counts = users.selectExpr(
            "user_id AS via", "in_degree + out_degree AS n_rows"
        )
        hot_keys = HotKeys.from_sizes(key_counts, ["via"], largest=max_degree)

        first_hop = edges.toDF("start", "via")
        second_hop = edges.toDF("via", "end")
        hub_starts = users.filter(f"out_degree > {max_rows}").selectExpr(
            "user_id AS start"
        )
        hub_ends = users.filter(f"in_degree > {max_rows}").selectExpr("user_id AS end")
        # Safe to broadcast: fewer than n_edges / max_rows users can have such a high degree.
        hub_starts = broadcast(hub_starts)
        hub_ends = broadcast(hub_ends)
        tiled_first_hop = first_hop.join(hub_starts, "start", "left_anti")
        tiled_second_hop = second_hop.join(hub_ends, "end", "left_anti")
        hub_paths = first_hop.withColumn("end", col("via")).limit(0)
        if max_degree > max_rows:
            from_hubs = two_sided_skew_join(
                first_hop.join(hub_starts, "start"), second_hop, "via"
            )
            to_hubs = two_sided_skew_join(
                tiled_first_hop, second_hop.join(hub_ends, "end"), "via"
            )
            hub_paths = from_hubs.unionByName(to_hubs)

        start_blocks = end_blocks = n_blocks
        if n_paths <= _SPARSE_PATHS * n_edges * n_blocks:
            # The paths from any single start must still fit in its tiles.
            max_paths = (
                max_out_degree**2
                if max_out_degree**2 <= max_rows
                else _max_paths_per_source(tiled_first_hop, users, hot_keys)
            )
            end_blocks = min(n_blocks, max(1, math.ceil(max_paths / max_rows)))
            start_blocks = math.ceil(
                max(n_blocks**2, 2 * (n_paths + n_edges) / max_rows) / end_blocks
            )

        def build_adjacency_lists(
            hop: DataFrame, side: str, side_blocks: int
        ) -> DataFrame:
            block = expr(f"pmod(xxhash64({side}), {side_blocks}) AS {side}_block")
            return hop.groupBy("via", block).agg(collect_list(side).alias(f"{side}s"))

        starts = build_adjacency_lists(tiled_first_hop, "start", start_blocks)
        ends = materialize(build_adjacency_lists(tiled_second_hop, "end", end_blocks))
        indirect = hot_keys.join(starts, ends).withColumn("is_direct", lit(False))
        direct = ends.selectExpr(
            "*",
            f"pmod(xxhash64(via), {start_blocks}) AS start_block",
            "array(via) AS starts",
            "true AS is_direct",
        )
        tile = expr(f"start_block * {end_blocks} + end_block AS tile")
        tile_rows = indirect.unionByName(direct).select(
            tile, "via", "starts", "ends", "is_direct"
        )
        n_tasks = min(
            2 * start_blocks * end_blocks,
            choose_num_partitions(spark, int(n_paths) + n_edges),
        )
        return cls(tile_rows.repartition(n_tasks, "tile").groupBy("tile"), hub_paths)


def _max_paths_per_source(
    first_hop: DataFrame, users: DataFrame, hot_keys: HotKeys
) -> int:
    """Return the maximum number of two-hop paths from any single start."""
    via_degrees = hot_keys.join(
        first_hop, users.selectExpr("user_id AS via", "out_degree")
    )
    path_counts = via_degrees.groupBy("start").agg(F.sum("out_degree").alias("n_paths"))
    return path_counts.agg(F.max("n_paths")).first()[0] or 0
