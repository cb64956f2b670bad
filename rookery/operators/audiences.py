"""Audience analytics: topic mix, homophily and follower overlap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from rookery.model import INTEREST_THRESHOLD, LEADERBOARD_SIZE, TOPICS
from rookery.operators.profiles import main_topic, deduplicate_profiles
from rookery.operators.structure import distinct_non_loop_edges, top_followed
from rookery.plans.skew import join_edge_endpoints, skew_join


def audience_topic_mix(
    edges: DataFrame,
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Compute audience size, interested followers and mean frequency per account and topic.

    Self-follows are excluded. Followers without a profile count with frequency 0.
    """
    frequencies = deduplicate_profiles(profiles, topics).withColumnRenamed(
        "user_id", "follower"
    )
    followers = skew_join(
        distinct_non_loop_edges(edges),
        frequencies,
        "follower",
        "left",
        skewed_like=edges,
    )
    topic_stats = [
        struct(
            lit(topic).alias("topic"),
            count("*").alias("audience"),
            count_if(col(topic) >= threshold).alias("n_interested"),
            avg(coalesce(topic, lit(0.0))).alias("mean_freq"),
        )
        for topic in topics
    ]
    accounts = followers.groupBy("followee").agg(array(*topic_stats).alias("mixes"))
    return accounts.select(col("followee").alias("user_id"), inline("mixes"))


def topic_homophily(
    edges: DataFrame,
    profiles: DataFrame,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count edges per pair of main topics. A `lift` above 1 means more than expected by chance."""
    main_topics = deduplicate_profiles(profiles, topics).select(
        "user_id", main_topic(threshold, topics).alias("topic")
    )
    topic_cols = ["follower_topic", "followee_topic"]
    edge_topics = join_edge_endpoints(
        distinct_non_loop_edges(edges), main_topics, "left", skewed_like=edges
    )
    pair_counts = (
        edge_topics.fillna("none", topic_cols)
        .groupBy(*topic_cols)
        .agg(count("*").alias("n_edges"))
    )

    def sum_edges(*keys: str):
        return F.sum("n_edges").over(Window.partitionBy(*keys))

    share = col("n_edges") / sum_edges("follower_topic")
    return pair_counts.withColumns(
        {"share": share, "lift": share / (sum_edges("followee_topic") / sum_edges())}
    )


def audience_overlap(edges: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return `(user_a, user_b, n_shared, jaccard)` for each pair of the `k` most followed accounts.

    To avoid exploding followers into account pairs, each task multiplies its followers' indicator
    vectors into a k-by-k co-occurrence matrix, and Spark sums the matrices.
    """
    top_accounts = sorted(row.followee for row in top_followed(edges, k).collect())

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.array(top_accounts, dtype=np.int64)
        shared = np.zeros((len(ids), len(ids)), dtype=np.int64)
        for batch in batches:
            followed = batch.column("followed")
            row_indices = np.repeat(
                np.arange(len(followed)), followed.value_lengths().to_numpy()
            )
            indicators = np.zeros((len(followed), len(ids)))
            indicators[
                row_indices, np.searchsorted(ids, followed.flatten().to_numpy())
            ] = 1
            shared += (indicators.T @ indicators).astype(np.int64)
        a, b = np.triu_indices(len(ids), 1)
        union_size = shared[a, a] + shared[b, b] - shared[a, b]
        yield pa.record_batch(
            {
                "user_a": ids[a],
                "user_b": ids[b],
                "n_shared": shared[a, b],
                "n_either": union_size,
            }
        )

    return (
        edges.filter(col("followee").isin(top_accounts))
        .groupBy("follower")
        .agg(collect_set("followee").alias("followed"))
        .select("followed")
        .mapInArrow(
            count_shared,
            "user_a bigint, user_b bigint, n_shared bigint, n_either bigint",
        )
        .groupBy("user_a", "user_b")
        .agg(
            expr("sum(n_shared) AS n_shared"),
            expr("sum(n_shared) / sum(n_either) AS jaccard"),
        )
    )
