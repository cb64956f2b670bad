"""Topic profiles: building them from posts, cleaning them, and deriving interests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    translate,
    trim,
    when,
)

from rookery.functions.numeric import is_missing, zero_if_missing
from rookery.model import (
    INTEREST_THRESHOLD,
    PROFILE_TOTAL,
    PROFILE_TOTAL_TOLERANCE,
    TOPICS,
)
from rookery.operators.structure import vertices
from rookery.plans.skew import skew_join


def deduplicate_profiles(
    profiles: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return one profile per user with the maximum of each topic, treating null and NaN as 0."""
    max_aggs = [F.max(zero_if_missing(topic)).alias(topic) for topic in topics]
    return profiles.filter("user_id IS NOT NULL").groupBy("user_id").agg(*max_aggs)


def vertex_topics(
    edges: DataFrame, profiles: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Left join profiles onto the graph's vertices, filling missing profiles with zeros."""
    vertex_profiles = vertices(edges).join(
        deduplicate_profiles(profiles, topics), "user_id", "left"
    )
    return vertex_profiles.fillna(0.0, list(topics))


def topic_interests(
    frequencies: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Return candidates `(user_id, topic, freq, src)` for frequencies at or above the threshold.

    Every interested user starts as their own candidate. `frequencies` must have one row per user.
    """
    return _build_initial_candidates(
        frequencies.unpivot("user_id", list(topics), "topic", "freq"), threshold
    )


def profile_interests(
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Compute `topic_interests` from raw profiles, whether or not their users are in a graph."""
    return topic_interests(deduplicate_profiles(profiles, topics), threshold, topics)


def main_topic(
    threshold: float = INTEREST_THRESHOLD, topics: Sequence[str] = TOPICS
) -> Column:
    """Return a profile's most frequent topic, or null if none reaches the threshold.

    Ties are broken by the order of `topics`.
    """
    max_frequency = greatest(lit(threshold), *topics)
    return coalesce(*(when(col(topic) == max_frequency, topic) for topic in topics))


def has_missing_value(topics: Sequence[str] = TOPICS) -> Column:
    return reduce(or_, map(is_missing, topics))


def has_wrong_total(topics: Sequence[str] = TOPICS) -> Column:
    return (
        F.abs(reduce(add, map(col, topics)) - PROFILE_TOTAL) > PROFILE_TOTAL_TOLERANCE
    )


def average_valid_profiles(
    profiles: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Average each user's profile rows that are complete, non-negative and sum to 10."""
    is_negative = array_min(array(*topics)) < 0
    is_invalid = isnull("user_id") | has_missing_value(topics) | has_wrong_total(topics)
    avg_aggs = [avg(topic).alias(topic) for topic in topics]
    return (
        profiles.filter(~(is_invalid | is_negative)).groupBy("user_id").agg(*avg_aggs)
    )


def topic_posts(posts: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return deduplicated posts that have an author and are tagged with one of the topics.

    Tags are trimmed and matched ignoring ASCII case. Supports streaming DataFrames.
    """
    normalized_tag = translate(trim("topic"), ascii_uppercase, ascii_lowercase)
    normalized_posts = posts.filter("user_id IS NOT NULL").withColumn(
        "topic", normalized_tag
    )
    matching_posts = normalized_posts.filter(col("topic").isin(*topics))
    return matching_posts.select("post_id", "user_id", "topic", "posted_at").distinct()


def topic_count_aggregates(topics: Sequence[str] = TOPICS) -> list[Column]:
    """Return aggregates for `topic_posts`: one count named after each topic, and their `total`."""
    counts = [count_if(col("topic") == topic).alias(topic) for topic in topics]
    return [*counts, count("*").alias("total")]


def profiles_from_posts(posts: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Build a profile for each user who posts on the topics, with post shares scaled to sum to 10."""
    counts = (
        topic_posts(posts, topics)
        .groupBy("user_id")
        .agg(*topic_count_aggregates(topics))
    )
    return counts.select(
        "user_id", *(to_profile_frequency(topic).alias(topic) for topic in topics)
    )


def tag_interests(posts: DataFrame, threshold: float = INTEREST_THRESHOLD) -> DataFrame:
    """Return candidates as in `topic_interests`, using every trimmed, lower-case tag as a topic."""
    normalized_posts = posts.selectExpr(
        "post_id", "user_id", "lower(trim(topic)) AS topic"
    )
    valid_posts = normalized_posts.filter(
        "user_id IS NOT NULL AND topic != ''"
    ).distinct()
    tag_counts = valid_posts.groupBy("user_id", "topic").count()
    totals = tag_counts.groupBy("user_id").agg(F.sum("count").alias("total"))
    with_totals = skew_join(tag_counts, totals, "user_id", skewed_like=posts)
    return _build_initial_candidates(
        with_totals.withColumn("freq", to_profile_frequency("count")), threshold
    )


def to_profile_frequency(count_col: str) -> Column:
    """Convert a post count to its share of the `total` column, on the profile scale of 0 to 10."""
    return col(count_col) * PROFILE_TOTAL / col("total")


def _build_initial_candidates(frequencies: DataFrame, threshold: float) -> DataFrame:
    if not threshold > 0:
        raise ValueError(
            "the interest threshold must be above 0, which stands for no profile"
        )
    interests = frequencies.filter(col("freq") >= threshold)
    return interests.selectExpr("user_id", "topic", "freq", "user_id AS src")
