"""Exact two-hop neighbourhood metrics, aggregated in the tasks that generate the paths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from rookery.operators.path_counts import Tile
from rookery.operators.structure import distinct_non_loop_edges
from rookery.operators.triangles import triangle_counts
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import top_k_per_group
from rookery.plans.tiles import TwoHopPaths

_ENDPOINT_COLUMNS = ["start", "end"]


def friend_of_friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """Suggest the top `k` accounts each user does not follow, by how many of their followees do.

    Returns `(user_id, place, suggested_user, n_paths)`, with ties broken by the lower id. Each tile
    counts its own paths and emits at most `k` rows per user. Paths through any number of hubs are
    counted once for all users who follow the same hubs.
    """
    follows = materialize(distinct_non_loop_edges(edges))
    paths = TwoHopPaths.of(follows)

    def top_k_in_tile(table: pa.Table) -> pa.Table:
        return Tile(table).best_new_ends(k)

    tile_counts = paths.tiles.applyInArrow(
        top_k_in_tile, "start bigint, end bigint, n_paths bigint"
    )
    listed_counts = (
        paths.listed.filter("start != end")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(count("*").alias("n_paths"))
    )
    candidates = tile_counts.unionByName(
        listed_counts.join(
            follows.toDF(*_ENDPOINT_COLUMNS), _ENDPOINT_COLUMNS, "left_anti"
        )
    )
    suggestions = top_k_per_group(candidates, ["start"], k, desc("n_paths"), "end")
    return suggestions.selectExpr(
        "start AS user_id", "place", "end AS suggested_user", "n_paths"
    )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return each user's neighbour count, triangle count and local clustering coefficient."""
    max_triangles = "n_neighbours * (n_neighbours - 1D) / 2"
    coefficient = expr(f"coalesce(try_divide(n_triangles, {max_triangles}), 0D)")
    return triangle_counts(edges).withColumn("coefficient", coefficient)
