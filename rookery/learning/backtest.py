"""Backtest recommendations against the accounts that users later followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, min_by, try_divide

from rookery.learning.features import logged_follows
from rookery.model import EDGE_KEY
from rookery.operators.recommendation import recommend
from rookery.operators.structure import distinct_edges, follower_counts
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups, count_up_to, top_k
from rookery.plans.settings import HOT_KEY_ROWS, get_setting
from rookery.plans.skew import skew_join

# Each of the most followed accounts is assigned one bit in a positive 64-bit bitmask.
_NUM_TOP_ACCOUNTS = 62


def recommendation_backtest(
    edges: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    """Return `(method, n_offers, n_new, n_hits, hit_rate)` over users with a topic interest.

    The `topic` method uses the output of `recommend`. The `popular` baseline recommends the most
    followed account that is new to the user, meaning neither the user nor an existing followee.
    A hit is a new recommendation with a matching follow anywhere in `events`.
    """
    recommendations = recommend(edges, profiles).filter("post_frequency > 0")
    topic_recs = materialize(
        recommendations.select("user_id", "recommended_user").toDF(*EDGE_KEY)
    )
    non_self_recs = topic_recs.filter("follower != followee")
    already_followed = skew_join(
        edges.select(*EDGE_KEY), non_self_recs, EDGE_KEY, "left_semi"
    ).distinct()
    flagged_recs = topic_recs.join(
        already_followed.withColumn("known", lit(True)), EDGE_KEY, "left"
    )
    popular_recs = _recommend_most_followed(edges, topic_recs.select("follower"))
    actual_follows = materialize(
        logged_follows(events).select(*EDGE_KEY, lit(True).alias("followed"))
    )

    def evaluate(method: str, recs: DataFrame, is_new_sql: str) -> DataFrame:
        counts = recs.join(actual_follows, EDGE_KEY, "left").selectExpr(
            f"'{method}' AS method",
            "count(*) AS n_offers",
            f"count_if({is_new_sql}) AS n_new",
            f"count_if({is_new_sql} AND followed) AS n_hits",
        )
        return counts.withColumn("hit_rate", try_divide("n_hits", "n_new"))

    topic_metrics = evaluate(
        "topic", flagged_recs, "follower != followee AND known IS NULL"
    )
    return topic_metrics.union(evaluate("popular", popular_recs, "true"))


def _recommend_most_followed(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the most followed `followee` that is new to each `follower` in `users`, if any.

    For almost all users this is one of the top accounts, so only edges to those accounts are
    shuffled. Users for whom none of the top accounts is new fall back to the full ranking.
    """
    counts = materialize(follower_counts(edges))
    top_accounts = top_k(counts, _NUM_TOP_ACCOUNTS, desc("count"), "followee")
    top_accounts = broadcast(
        materialize(
            top_accounts.selectExpr("followee", "shiftleft(1L, place - 1) AS bit")
        )
    )
    excluded = (
        edges.select(*EDGE_KEY)
        .union(_build_self_edges(users))
        .join(top_accounts, "followee")
    )
    bits = excluded.selectExpr("follower", "bit", "false AS is_user").union(
        users.selectExpr("follower", "0L", "true")
    )
    lowest_unset_bit = expr("~bit_or(bit) & (bit_or(bit) + 1) AS bit")
    first_unfollowed = bits.groupBy("follower").agg(
        lowest_unset_bit, expr("any(is_user) AS is_user")
    )
    first_unfollowed = materialize(first_unfollowed.filter("is_user").drop("is_user"))
    recs = first_unfollowed.join(top_accounts, "bit").select(*EDGE_KEY)
    fallback_users = first_unfollowed.filter(
        col("bit") == 1 << _NUM_TOP_ACCOUNTS
    ).select("follower")
    return (
        recs
        if fallback_users.isEmpty()
        else recs.union(_find_top_unfollowed(edges, fallback_users, counts))
    )


def _find_top_unfollowed(
    edges: DataFrame, users: DataFrame, counts: DataFrame
) -> DataFrame:
    should_broadcast = users.count() <= get_setting(users.sparkSession, HOT_KEY_ROWS)
    user_edges = skew_join(
        edges.select(*EDGE_KEY),
        broadcast(users) if should_broadcast else users,
        "follower",
        "left_semi",
    )
    excluded = materialize(distinct_edges(user_edges.union(_build_self_edges(users))))
    # With n accounts excluded for a user, only the n + 1 most followed need to be checked.
    sorted_counts = SortedGroups.of(counts, [], desc("count"), "followee")
    ranking = sorted_counts.with_position("position").rows.select(
        "position", "followee"
    )
    candidate_positions = count_up_to(
        excluded.groupBy("follower").count(), "count + 1", "position"
    )
    unfollowed = skew_join(candidate_positions, ranking, "position").join(
        excluded, EDGE_KEY, "left_anti"
    )
    return unfollowed.groupBy("follower").agg(
        min_by("followee", "position").alias("followee")
    )


def _build_self_edges(users: DataFrame) -> DataFrame:
    return users.selectExpr("follower", "follower AS followee")
