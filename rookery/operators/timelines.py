"""Home timelines: the latest posts from the accounts each user followed at posting time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, timestamp_micros

from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import SortedGroups, top_k_per_group
from rookery.plans.skew import skew_join

_MAX_TIMESTAMP = 2**63 - 1


def home_timelines(periods: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """Return `(user_id, place, post_id, author, posted_at)` for each user's `k` latest posts.

    A post is visible to users whose `follow_periods` with its author were active at posting time;
    ties go to the higher `post_id`. Each author's posts are numbered chronologically, and a period
    joins only the last `k` before its end. This avoids a cross product of followers and posts.
    """
    follows = materialize(
        periods.filter("follower != followee").selectExpr(
            "follower AS user_id",
            "followee AS author",
            "valid_from",
            f"coalesce(unix_micros(valid_to), {_MAX_TIMESTAMP}) AS moment",
        )
    )
    post_events = posts.filter("user_id IS NOT NULL").selectExpr(
        "user_id AS author", "unix_micros(posted_at) AS moment", "post_id"
    )
    # A period end has a null post_id, so it sorts before posts with the same timestamp.
    period_ends = follows.select("author", "moment")
    events = materialize(
        post_events.unionByName(period_ends, allowMissingColumns=True).distinct()
    )
    ordered = SortedGroups.of(events, ["author"], "moment", "post_id")
    numbered = materialize(
        ordered.with_running_sum("number", expr("int(post_id IS NOT NULL)")).rows
    )

    last_post_numbers = numbered.filter("post_id IS NULL AND number > 0").drop(
        "post_id"
    )
    lookup_keys = skew_join(
        follows, last_post_numbers, ["author", "moment"]
    ).selectExpr(
        "user_id",
        "author",
        "valid_from",
        f"explode(sequence(greatest(number - {k - 1}, 1), number)) AS number",
    )
    visible_posts = (
        skew_join(
            lookup_keys, numbered.filter("post_id IS NOT NULL"), ["author", "number"]
        )
        .withColumn("posted_at", timestamp_micros("moment"))
        .filter("valid_from IS NULL OR valid_from <= posted_at")
    )
    latest = top_k_per_group(
        visible_posts, ["user_id"], k, desc("posted_at"), desc("post_id")
    )
    return latest.select("user_id", "place", "post_id", "author", "posted_at")
