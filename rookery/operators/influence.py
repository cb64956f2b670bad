"""Reports on user ranks: leaderboards, influence concentration and top contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, expr, lit

from rookery.functions.numeric import rounded_sort_key
from rookery.model import DAMPING, LEADERBOARD_SIZE, EDGE_KEY
from rookery.operators.structure import follower_counts
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups, top_k, top_k_per_group
from rookery.plans.skew import skew_join


def top_influencers(
    edges: DataFrame, ranks: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `k` users by rank, with their follower count and position by that count."""
    users = materialize(_with_follower_count(edges, ranks))
    # E edges allow only about sqrt(2E) distinct counts, so this unpartitioned window stays small.
    higher_counts_window = Window.orderBy(desc("follower_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    follower_place = 1 + coalesce(F.sum("count").over(higher_counts_window), lit(0))
    places = (
        users.groupBy("follower_count")
        .count()
        .withColumn("follower_place", follower_place)
    )
    top_users = top_k(users, k, rounded_sort_key("rank").desc(), "user_id")
    return places.join(broadcast(top_users), "follower_count").select(
        "place", "user_id", "rank", "follower_count", "follower_place"
    )


def topic_leaders(
    ranks: DataFrame, interests: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `k` interested users by rank for each topic, with their topic frequency."""
    interested_users = interests.join(ranks, "user_id")
    top_users = top_k_per_group(
        interested_users, ["topic"], k, rounded_sort_key("rank").desc(), "user_id"
    )
    return top_users.select("topic", "place", "user_id", "rank", "freq")


def influence_concentration(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the share of total rank and of total followers for each percentile of users.

    Percentile 1 is the top. `cumulative_share` is the running total of `share` from percentile 1.
    """
    users = materialize(_with_follower_count(edges, ranks))
    n_users = max(users.count(), 1)
    unpivoted = users.selectExpr(
        "user_id",
        "stack(2, 'rank', rank, 'followers', double(follower_count)) AS (measure, value)",
    )
    ordered = SortedGroups.of(unpivoted, ["measure"], desc("value"), "user_id")
    percentiles = (
        ordered.with_position("position")
        .rows.groupBy(
            "measure",
            expr(f"int((100 * position + {n_users - 1}) div {n_users}) AS percentile"),
        )
        .agg(
            count("*").alias("n_users"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("held"),
        )
    )
    measure_window = Window.partitionBy("measure")
    total = F.sum("held").over(measure_window)
    running_total = F.sum("held").over(measure_window.orderBy("percentile"))
    share_cols = {
        "share": col("held") / total,
        "cumulative_share": running_total / total,
    }
    return percentiles.withColumns(share_cols).drop("held")


def rank_contributors(
    edges: DataFrame, ranks: DataFrame, k: int = 3, damping: float = DAMPING
) -> DataFrame:
    """Return each followee's top `k` followers by rank contributed, with their share of the total."""
    out_degrees = edges.groupBy(col("follower").alias("user_id")).count()
    rank_per_edge = ranks.join(out_degrees, "user_id").selectExpr(
        "user_id AS follower", f"{damping}D * rank / count AS per_row"
    )
    weighted_edges = skew_join(
        edges.groupBy(*EDGE_KEY).count(), rank_per_edge, "follower", skewed_like=edges
    )
    contributions = weighted_edges.selectExpr(
        "followee AS user_id", "follower", "per_row * count AS contribution"
    )
    totals = contributions.groupBy("user_id").agg(F.sum("contribution").alias("total"))
    sort_keys = (rounded_sort_key("contribution").desc(), "follower")
    return (
        top_k_per_group(contributions, ["user_id"], k, *sort_keys)
        .join(totals, "user_id")
        .selectExpr(
            "user_id",
            "place",
            "follower",
            "contribution",
            "contribution / total AS share",
        )
    )


def _with_follower_count(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    counts = follower_counts(edges).toDF("user_id", "follower_count")
    return ranks.join(counts, "user_id", "left").fillna(0, ["follower_count"])
