"""Structural statistics of a follow graph: counts, degrees, adjacency lists and reciprocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)

from rookery.model import LEADERBOARD_SIZE, EDGE_KEY
from rookery.plans.graph import degrees
from rookery.plans.settings import choose_num_partitions
from rookery.plans.skew import HotKeys


def vertices(edges: DataFrame) -> DataFrame:
    """Return `(user_id)`: the distinct ids at either end of an edge."""
    return edges.selectExpr("explode(array(follower, followee)) AS user_id").distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate directed edges, keeping self-follows."""
    return edges.select(*EDGE_KEY).distinct()


def distinct_non_loop_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate directed edges and drop self-follows."""
    return distinct_edges(edges.filter("follower != followee"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, lower id first, excluding self-follows."""
    normalized = edges.selectExpr(
        "least(follower, followee) AS follower",
        "greatest(follower, followee) AS followee",
    )
    return distinct_non_loop_edges(normalized)


def graph_counts(edges: DataFrame) -> DataFrame:
    """Return one row `(num_vertices, num_edges)` counting distinct users and distinct edges.

    The input is counted first so it can be split into enough partitions before deduplication.
    """
    # For each edge, a task holds the edge itself and both of its endpoints.
    num_partitions = choose_num_partitions(edges.sparkSession, 3 * edges.count())
    return degrees(
        distinct_edges(edges.repartition(num_partitions, *EDGE_KEY))
    ).selectExpr(
        "count(*) AS num_vertices", "coalesce(sum(out_degree), 0) AS num_edges"
    )


def follower_counts(edges: DataFrame) -> DataFrame:
    """Return `(followee, count)`, counting duplicate edges. Users with no followers are omitted."""
    return edges.groupBy("followee").count()


def top_followed(edges: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `k` `follower_counts`. Ties go to the lower id, compared in its own type."""
    return follower_counts(edges).orderBy(desc("count"), "followee").limit(k)


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Return `(user_id)` for the users who follow nobody."""
    return degrees(edges).filter("out_degree = 0").select("user_id")


def adjacency_segments(edges: DataFrame) -> DataFrame:
    """Return `(follower, segment, followees, num_following)`: adjacency lists in bounded segments.

    `followees` is a comma-separated string. Concatenating a follower's segments in `segment` order
    gives their full sorted list. Use this form if a list may be too long for a single row.
    """
    edge_counts = edges.groupBy(*EDGE_KEY).agg(expr("int(count(*)) AS copies"))
    segmented = edge_counts.repartitionByRange(*EDGE_KEY).withColumn(
        "segment", spark_partition_id()
    )
    sorted_runs = "sort_array(collect_list(struct(followee, copies)))"
    expand_run = (
        "run -> concat(run.followee, repeat(concat(',', run.followee), run.copies - 1))"
    )
    return segmented.groupBy("follower", "segment").agg(
        expr(f"array_join(transform({sorted_runs}, {expand_run}), ',') AS followees"),
        expr("sum(copies) AS num_following"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return `(follower, followees, num_following)`: sorted, comma-separated adjacency lists.

    Lists for hot keys are sorted and serialized in segments across many tasks. Only the last step,
    which concatenates the segments into the output row, holds such a list in full.
    """
    hot_keys = HotKeys.find(edges, ["follower"])
    non_hot_edges = (
        edges.join(hot_keys.parts, "follower", "left_anti") if hot_keys else edges
    )
    followees = sort_array(collect_list("followee")).cast("array<string>")
    non_hot_lists = non_hot_edges.groupBy("follower").agg(
        array_join(followees, ",").alias("followees"), count("*").alias("num_following")
    )
    if not hot_keys:
        return non_hot_lists
    segments = adjacency_segments(edges.join(hot_keys.parts, "follower", "left_semi"))
    sorted_segments = sort_array(collect_list(struct("segment", "followees")))[
        "followees"
    ]
    hot_lists = segments.groupBy("follower").agg(
        array_join(sorted_segments, ",").alias("followees"),
        F.sum("num_following").alias("num_following"),
    )
    return non_hot_lists.unionByName(hot_lists)


def degrees_by_direction(edges: DataFrame) -> DataFrame:
    """Return `(direction, degree)` with two rows per user, `in` and `out`."""
    return degrees(edges).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count users per direction and degree, with the share of users at or above that degree."""
    histogram = degrees_by_direction(edges).groupBy("direction", "degree").count()
    # E edges allow only about sqrt(2E) distinct degrees, so the window partitions stay small.
    window = Window.partitionBy("direction")
    tail_count = F.sum("count").over(window.orderBy(desc("degree")))
    return histogram.select(
        "direction",
        "degree",
        col("count").alias("n_users"),
        (tail_count / F.sum("count").over(window)).alias("tail_share"),
    )


def neighbour_relations(edges: DataFrame) -> DataFrame:
    """Return `(user_id, other, follows, followed)` for both endpoints of each adjacent pair.

    A self-follow produces rows with both flags false, so that its user is still listed.
    """
    pairs = edges.groupBy(
        expr("least(follower, followee) AS low"),
        expr("greatest(follower, followee) AS high"),
    ).agg(
        expr("any(follower < followee) AS up"), expr("any(follower > followee) AS down")
    )
    return pairs.selectExpr(
        "stack(2, low, high, up, down, high, low, down, up) AS (user_id, other, follows, followed)"
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Return each user's followee, follower and mutual counts and the share of follows returned.

    Duplicate edges and self-follows are not counted.
    """
    counts = (
        neighbour_relations(edges)
        .groupBy("user_id")
        .agg(
            expr("count_if(follows) AS n_following"),
            expr("count_if(followed) AS n_followers"),
            expr("count_if(follows AND followed) AS n_mutual"),
        )
    )
    return counts.withColumn("returned_share", try_divide("n_mutual", "n_following"))
