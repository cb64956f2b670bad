"""Distinct counts, heavy hitters and quantiles computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from rookery.model import EDGE_KEY
from rookery.operators.structure import degrees_by_direction, follower_counts
from rookery.sources.readers import parse_edge_lines

# A HyperLogLog sketch with 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
FILE_SKETCH_BITS = 14
FOLLOWER_SKETCH_BITS = 13
DEGREE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def build_edge_file_sketches(
    lines: DataFrame, bits: int = FILE_SKETCH_BITS
) -> DataFrame:
    """Build per-file HyperLogLog sketches of opaque ids (`users`) and edges (`pairs`).

    `lines` has columns `(file_name, line)`. Ids are hashed first because sketches ignore the empty
    string, which is a valid id here.
    """

    def build_sketch(*columns: str):
        return hll_sketch_agg(xxhash64(*columns), bits)

    edges = parse_edge_lines(lines).filter("reason IS NULL")
    return edges.groupBy("file_name").agg(
        hll_union(build_sketch("follower"), build_sketch("followee")).alias("users"),
        build_sketch(*EDGE_KEY).alias("pairs"),
    )


def approx_graph_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and edges per file from the output of `build_edge_file_sketches`.

    An additional row with a null `file_name` holds the estimates across all files.
    """
    overall = sketches.agg(
        *(hll_union_agg(name).alias(name) for name in ("users", "pairs"))
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "file_name",
        hll_sketch_estimate("users").alias("num_vertices"),
        hll_sketch_estimate("pairs").alias("num_edges"),
    )


def approx_distinct_followers(
    edges: DataFrame, events: DataFrame, bits: int = FOLLOWER_SKETCH_BITS
) -> DataFrame:
    """Estimate each account's all-time distinct follower count as `(followee, n_followers)`."""
    follow_events = events.filter("event_type = 'follow'").select(*EDGE_KEY).dropna()
    all_follows = edges.select(*EDGE_KEY).unionByName(follow_events)
    estimate = hll_sketch_estimate(hll_sketch_agg("follower", bits))
    return all_follows.groupBy("followee").agg(estimate.alias("n_followers"))


def approx_top_followed(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return `(followee, count)` for accounts that are the followee in over `share` of all rows.

    The first pass keeps 2 / share counters per task (Misra and Gries, 1982) and has no false
    negatives. The second pass counts only those candidates and drops the false positives.
    """
    frequent_items = edges.stat.freqItems(["followee"], support=share / 2)
    candidates = frequent_items.selectExpr("explode(followee_freqItems) AS followee")
    counts = follower_counts(edges.join(broadcast(candidates), "followee", "left_semi"))
    return counts.filter(col("count") > share * edges.count())


def approx_degree_quantiles(
    edges: DataFrame,
    quantiles: Sequence[float] = DEGREE_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return `(direction, quantile, degree)` with a relative rank error up to 1 / `accuracy`."""
    levels = [float(quantile) for quantile in quantiles]
    percentiles = (
        degrees_by_direction(edges)
        .groupBy("direction")
        .agg(
            lit(levels).alias("quantile"),
            percentile_approx("degree", levels, accuracy).alias("degree"),
        )
    )
    return percentiles.select("direction", inline(arrays_zip("quantile", "degree")))
